"""Loading jobs: raw CSV months, the interaction table, the product table and CSV export.

Loads go month by month.  A month that is loaded is skipped on a rerun unless
its rows have changed, for example because some arrived late; then that month
alone is loaded again.  See ``shoplens.operators.resume``.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import month_end, month_start, utc_month
from shoplens.operators.dimension import FIRST_ROW_ORDER, first_row_attributes
from shoplens.operators.resume import finished_load, input_marks, read_loads
from shoplens.session import job_dir, run_dir
from shoplens.sources.csv_lines import (CSV_COLUMNS, DECIMAL_PATTERN, HEADER, INT_PATTERN, LINE_PATTERN,
                                        OUTPUT_COLUMNS, QUARANTINE_COLUMNS, TIME_PATTERN, parse_lines,
                                        quarantined, valid_rows)
from shoplens.sources.tables import (EVENT_COLUMNS, EVENT_CSV_LINES, INTERACTION_COLUMNS, PRODUCT_ATTRIBUTES,
                                     SHOP_EVENTS, SHOP_EVENTS_SCHEMA, event_csv_lines, read_table, shop_events,
                                     table_path)

def in_month(ts: str, month: str) -> Column:
    """Range predicate on a timestamp, pushed down to the Parquet scan."""
    return (F.col(ts) >= month_start(month)) & (F.col(ts) < month_end(month))


# ---------------------------------------------------------------- raw CSV months

def arrival_month(file_name: str = "file_name"):
    """Arrival month of a month file, from its folder name 'events/YYYY-MM/...'."""
    return F.regexp_extract(F.col(file_name), r"([0-9]{4}-[0-9]{2})", 1)


VALID_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    *[f for f in SHOP_EVENTS_SCHEMA.fields if f.name in CSV_COLUMNS],
    T.StructField("event_month", T.StringType()), T.StructField("source_month", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("source_month", T.StringType())])


def _write_csv_month(lines: DataFrame, out: str, load: str) -> None:
    parsed = parse_lines(lines).persist()
    good = valid_rows(parsed).withColumn("event_month", utc_month("event_time"))
    good.write.partitionBy("event_month").parquet(f"{out}/events/{load}")
    bad = quarantined(parsed)
    bad.write.parquet(f"{out}/quarantine/{load}")
    counts = bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_quarantined"))
    counts.write.parquet(f"{out}/quarantine_counts/{load}")
    parsed.unpersist()


def load_csv_months(spark: SparkSession, lines: DataFrame, out: str) -> list[str]:
    """Parse each arrival month's lines unless it is loaded with the same lines; returns the current loads.

    Valid rows go to ``out/events`` partitioned by event month, failing lines
    to ``out/quarantine`` with a per-file count in ``out/quarantine_counts``.
    """
    loads = []
    for m, mark in sorted(input_marks(lines, arrival_month()).items()):
        month = lines.filter(arrival_month() == m)
        loads.append(finished_load(spark, out, f"source_month={m}", mark, partial(_write_csv_month, month, out)))
    return loads


def csv_ingest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event rows of every valid line of the raw CSV month files."""
    out = job_dir(spark, "csv_ingest", table_path(data_dir, EVENT_CSV_LINES))
    loads = load_csv_months(spark, event_csv_lines(spark, data_dir), out)
    return read_loads(spark, f"{out}/events", loads, VALID_SCHEMA).select(*OUTPUT_COLUMNS)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of the raw CSV files that fail validation, with the first failing check."""
    out = job_dir(spark, "csv_ingest", table_path(data_dir, EVENT_CSV_LINES))
    loads = load_csv_months(spark, event_csv_lines(spark, data_dir), out)
    return read_loads(spark, f"{out}/quarantine", loads, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def _csv_parse_sql() -> str:
    fields = ",\n  ".join(
        f"CASE WHEN NOT ok OR regexp_extract(line, '{LINE_PATTERN}', {i + 1}) = '' THEN NULL "
        f"WHEN starts_with(regexp_extract(line, '{LINE_PATTERN}', {i + 1}), '\"') THEN replace("
        f"substr(regexp_extract(line, '{LINE_PATTERN}', {i + 1}), 2, "
        f"length(regexp_extract(line, '{LINE_PATTERN}', {i + 1})) - 2), '\"\"', '\"') "
        f"ELSE regexp_extract(line, '{LINE_PATTERN}', {i + 1}) END AS f_{c}"
        for i, c in enumerate(CSV_COLUMNS))
    ints = " AND ".join(
        f"(f_{c} IS NOT NULL AND regexp_full_match(f_{c}, '{INT_PATTERN}') AND try_cast(f_{c} AS BIGINT) IS NOT NULL)"
        for c in ("product_id", "category_id", "user_id"))
    trim_chars = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
    return f"""
WITH l AS (SELECT file_name, line_no, line, regexp_full_match(line, '{LINE_PATTERN}') AS ok,
                  trim(line, {trim_chars}) AS t FROM event_csv_lines),
f AS (SELECT *, {fields} FROM l),
c AS (SELECT *,
        f_event_time IS NOT NULL AND regexp_full_match(f_event_time, '{TIME_PATTERN}')
          AND try_strptime(f_event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL AS time_ok,
        {ints} AND (f_price IS NULL OR regexp_full_match(f_price, '{DECIMAL_PATTERN}')) AS num_ok
      FROM f WHERE t <> '{HEADER}' AND t <> '')
"""


CSV_INGEST_INTERACTIONS_SQL = _csv_parse_sql() + """
SELECT file_name, line_no, CAST(try_strptime(f_event_time, '%Y-%m-%d %H:%M:%S UTC') AS TIMESTAMP) AS event_time,
       f_event_type AS event_type, CAST(f_product_id AS BIGINT) AS product_id,
       CAST(f_category_id AS BIGINT) AS category_id, f_category_code AS category_code, f_brand AS brand,
       CAST(f_price AS DOUBLE) AS price, CAST(f_user_id AS BIGINT) AS user_id, f_user_session AS user_session
FROM c WHERE ok AND time_ok AND num_ok
"""

CSV_QUARANTINE_SQL = _csv_parse_sql() + """
SELECT file_name, line_no, line,
       CASE WHEN NOT ok THEN 'field_count' WHEN NOT time_ok THEN 'bad_time' ELSE 'bad_number' END AS reason
FROM c WHERE NOT (ok AND time_ok AND num_ok)
"""


# ---------------------------------------------------------------- interaction table

INTERACTIONS_SCHEMA = T.StructType([
    *[f for f in SHOP_EVENTS_SCHEMA.fields if f.name in INTERACTION_COLUMNS],
    T.StructField("event_month", T.StringType())])


def load_interactions(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Interaction table partitioned by event month; a month is loaded again if its rows have changed."""
    def write(month: str, load: str) -> None:
        events.filter(in_month("event_time", month)).select(*INTERACTION_COLUMNS).write.parquet(f"{out}/interactions/{load}")

    loads = [finished_load(spark, out, f"event_month={m}", mark, partial(write, m))
             for m, mark in sorted(input_marks(events, utc_month("event_time")).items())]
    return read_loads(spark, f"{out}/interactions", loads, INTERACTIONS_SCHEMA)


def ingest_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction table split off the wide log, appended month by month."""
    out = job_dir(spark, "ingest_interactions", table_path(data_dir, SHOP_EVENTS))
    return load_interactions(spark, shop_events(spark, data_dir), out).select(*INTERACTION_COLUMNS, "event_month")


INGEST_INTERACTIONS_SQL = """
SELECT event_time, event_type, product_id, user_id, user_session,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS event_month
FROM shop_events
"""


# ---------------------------------------------------------------- product dimension upsert

def batch_dimension(batch: DataFrame, month: str) -> DataFrame:
    """Per product in one batch: earliest row's ordering key and attributes, and the batch month."""
    key = F.struct(*FIRST_ROW_ORDER, *PRODUCT_ATTRIBUTES)
    return batch.groupBy("product_id").agg(F.min(key).alias("first"), F.lit(month).alias("first_month"))


def merge_dimension(stored: DataFrame | None, batch_dim: DataFrame) -> DataFrame:
    """Insert new products, replace a product's row when the batch holds an earlier event."""
    if stored is None:
        return batch_dim
    both = stored.unionByName(batch_dim)
    return both.groupBy("product_id").agg(F.min("first").alias("first"), F.min("first_month").alias("first_month"))


def upsert_products(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Merge each arrival month of the log (by received_at) into the stored product table.

    Version k of the table is made from version k-1 and batch k.  A version is
    used again if no batch up to its own has changed, so a rerun resumes at
    the first batch that is new or has got more rows.
    """
    def write(stored: DataFrame | None, month: str, load: str) -> None:
        batch = batch_dimension(events.filter(in_month("received_at", month)), month)
        merge_dimension(stored, batch).write.parquet(f"{out}/versions/{load}")

    stored, so_far = None, ""
    for m, mark in sorted(input_marks(events, utc_month("received_at")).items()):
        so_far = hashlib.sha256(f"{so_far} {mark}".encode()).hexdigest()
        stored = spark.read.parquet(f"{out}/versions/" + finished_load(spark, out, f"batch={m}", so_far, partial(write, stored, m)))
    if stored is None:
        stored = batch_dimension(events, "")
    return stored.select("product_id", *[F.col(f"first.{a}").alias(a) for a in PRODUCT_ATTRIBUTES], "first_month")


def product_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table kept current by merging each arrival month into it."""
    out = job_dir(spark, "product_dim_upsert", table_path(data_dir, SHOP_EVENTS))
    return upsert_products(spark, shop_events(spark, data_dir), out)


PRODUCT_DIM_UPSERT_SQL = """
WITH d AS (SELECT product_id, category_id, category_code, brand, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time, received_at, user_id,
         category_id, category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST) AS rn
  FROM shop_events) WHERE rn = 1),
f AS (SELECT product_id, strftime(min(received_at) AT TIME ZONE 'UTC', '%Y-%m') AS first_month
      FROM shop_events GROUP BY product_id)
SELECT d.*, f.first_month FROM d JOIN f USING (product_id)
"""


# ---------------------------------------------------------------- CSV export

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Spark's reader turns a quoted empty field into null when it equals the
# null marker; reading it as a NUL sentinel first keeps '' apart from null.
EMPTY_SENTINEL = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_SENTINEL,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    # Text may hold line ends.
    "multiLine": "true",
}
# A file with line ends in its text can't be split, so its size is bounded.
ROWS_PER_FILE = 1_000_000
EXPORT_SCHEMA = T.StructType([*SHOP_EVENTS_SCHEMA.fields, T.StructField("event_month", T.StringType())])


def export_csv(events: DataFrame, path: str) -> None:
    """Headed CSV files, one folder per event month; null is an empty field, '' is written as ""."""
    (events.withColumn("event_month", F.col("event_month") if "event_month" in events.columns
                       else utc_month("event_time"))
     .write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).partitionBy("event_month").csv(path))


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return raw.select(*[F.when(F.col(c) == F.lit(EMPTY_SENTINEL), F.lit("")).otherwise(F.col(c)).alias(c)
                        if c in text else F.col(c) for c in raw.columns])


def csv_export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as headed CSV per event month and return the files read back."""
    path = run_dir(spark, "csv_export_events")
    export_csv(shop_events(spark, data_dir), path)
    return read_exported_csv(spark, path).select(*EVENT_COLUMNS, "event_month")


def interactions_through_csv(interactions: DataFrame, path: str) -> DataFrame:
    """Write interactions as headed CSV files and read them back with declared types."""
    interactions.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return read_exported_csv(interactions.sparkSession, path, interactions.schema)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction table as it comes back from its CSV files."""
    return interactions_through_csv(shop_events(spark, data_dir).select(*INTERACTION_COLUMNS), run_dir(spark, "csv_roundtrip"))


CSV_ROUNDTRIP_SQL = "SELECT event_time, event_type, product_id, user_id, user_session FROM shop_events"


# ---------------------------------------------------------------- monthly batches

def stack_batches(*batches: DataFrame) -> DataFrame:
    """All rows of the batches in one table; columns are matched by name."""
    return reduce(DataFrame.unionByName, [b.select(*INTERACTION_COLUMNS) for b in batches])


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The March and April batches of the interaction table as one."""
    return stack_batches(*[read_table(spark, data_dir, t) for t in ("interactions_march", "interactions_april")])


UNION_BATCHES_SQL = """
SELECT event_time, event_type, product_id, user_id, user_session FROM interactions_march
UNION ALL
SELECT event_time, event_type, product_id, user_id, user_session FROM interactions_april
"""


# ---------------------------------------------------------------- two-table load

class LoadRuleViolation(RuntimeError):
    """Raised when a key rule of the two-table load does not hold."""


def check_key_rules(products: DataFrame, interactions: DataFrame) -> DataFrame:
    """One row per rule: rows examined and offending ids or rows."""
    dup = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    key_rule = dup.agg(F.sum("n").alias("checked_rows"), F.count_if(F.col("n") > 1).alias("violations"))
    orphans = interactions.join(products.select("product_id").distinct(), "product_id", "left_anti")
    fk_rule = interactions.agg(F.count(F.lit(1)).alias("checked_rows")).withColumn("_k", F.lit(1)).join(
        orphans.agg(F.count(F.lit(1)).alias("violations")).withColumn("_k", F.lit(1)), "_k").drop("_k")
    return (key_rule.select(F.lit("product_key_unique").alias("rule"), "checked_rows", "violations")
            .unionByName(fk_rule.select(F.lit("interaction_product_exists").alias("rule"),
                                        "checked_rows", "violations")))


def two_table_load_into(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Write the product table and the month-partitioned interaction table, then check the key rules."""
    first_row_attributes(events).write.mode("overwrite").parquet(f"{out}/products")
    products = spark.read.parquet(f"{out}/products")
    interactions = load_interactions(spark, events, out)
    report = check_key_rules(products, interactions)
    report.write.mode("overwrite").parquet(f"{out}/rules")
    report = spark.read.parquet(f"{out}/rules")
    broken = [r["rule"] for r in report.filter(F.col("violations") > 0).collect()]
    if broken:
        raise LoadRuleViolation(f"key rules violated: {', '.join(broken)}")
    return report


def two_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed product and interaction tables and check the key rules."""
    out = run_dir(spark, "two_table_load")
    return two_table_load_into(spark, shop_events(spark, data_dir), out)


TWO_TABLE_LOAD_SQL = """
SELECT 'product_key_unique' AS rule, count(DISTINCT product_id) AS checked_rows, CAST(0 AS BIGINT) AS violations
FROM shop_events
UNION ALL
SELECT 'interaction_product_exists', count(*), CAST(0 AS BIGINT) FROM shop_events
"""
