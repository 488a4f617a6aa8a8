"""Parsing and validation of the raw CSV month files, line by line.

The month files are concatenations of shards: the header repeats, blank
lines occur, and some data lines are broken.  Each line is classified with
built-in expressions (no Python UDF): header, blank, or a data line that is
either valid (typed columns) or quarantined with the first failing check.
A data line is split with one anchored regular expression for exactly nine
CSV fields, where a field is either double-quoted (inner quotes doubled) or
free of commas and quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text

# Header line of the raw month files, in column order.
CSV_COLUMNS = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price",
               "user_id", "user_session"]
HEADER = ",".join(CSV_COLUMNS)

_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
LINE_PATTERN = "^" + ",".join([_FIELD] * len(CSV_COLUMNS)) + "$"
# The same lines; possessive quantifiers keep long quoted fields off the JVM's stack.
_LONG_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
SAFE_LINE_PATTERN = "^" + ",".join([_LONG_FIELD] * len(CSV_COLUMNS)) + "$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
INTEGER_FIELDS = ("product_id", "category_id", "user_id")

OUTPUT_COLUMNS = ["file_name", "line_no", *CSV_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _unquote(raw: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; an empty unquoted field is null."""
    inner = raw.substr(F.lit(2), F.length(raw) - F.lit(2))
    return (F.when(raw == F.lit(""), F.lit(None).cast("string"))
            .when(raw.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .otherwise(raw))


def _is_int64(c: Column) -> Column:
    return c.isNotNull() & c.rlike(INT_PATTERN) & c.try_cast("bigint").isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: ``kind`` is header, blank, valid or invalid; ``reason`` for invalid lines.

    Valid lines carry the typed columns of the header; everything else keeps
    the original text in ``line``.
    """
    line = F.col("line")
    trimmed = clean_text(line)
    matched = line.rlike(SAFE_LINE_PATTERN)
    fields = {c: _unquote(F.regexp_extract(line, SAFE_LINE_PATTERN, i + 1)) for i, c in enumerate(CSV_COLUMNS)}
    df = lines.select("file_name", "line_no", "line", matched.alias("_ok"),
                      *[F.when(matched, e).alias(f"_{c}") for c, e in fields.items()])
    t = F.col("_event_time")
    ts = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss z"))
    time_ok = t.isNotNull() & t.rlike(TIME_PATTERN) & ts.isNotNull()
    ints_ok = F.lit(True)
    for c in INTEGER_FIELDS:
        ints_ok = ints_ok & _is_int64(F.col(f"_{c}"))
    p = F.col("_price")
    price_ok = p.isNull() | p.rlike(DECIMAL_PATTERN)
    kind = (F.when(trimmed == F.lit(HEADER), F.lit("header"))
            .when(trimmed == F.lit(""), F.lit("blank"))
            .when(F.col("_ok") & time_ok & ints_ok & price_ok, F.lit("valid"))
            .otherwise(F.lit("invalid")))
    reason = (F.when(~F.col("_ok"), F.lit("field_count"))
              .when(~time_ok, F.lit("bad_time"))
              .when(~(ints_ok & price_ok), F.lit("bad_number")))
    return df.select(
        "file_name", "line_no", "line", kind.alias("kind"),
        F.when(kind == "invalid", reason).alias("reason"),
        ts.alias("event_time"), F.col("_event_type").alias("event_type"),
        F.col("_product_id").try_cast("bigint").alias("product_id"),
        F.col("_category_id").try_cast("bigint").alias("category_id"),
        F.col("_category_code").alias("category_code"), F.col("_brand").alias("brand"),
        F.col("_price").try_cast("double").alias("price"),
        F.col("_user_id").try_cast("bigint").alias("user_id"),
        F.col("_user_session").alias("user_session"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "valid").select(*OUTPUT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "invalid").select(*QUARANTINE_COLUMNS)
