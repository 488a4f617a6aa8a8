"""Data-quality checks on the event log and the score table.

Each check is one aggregation or anti-join whose output lists only the
offending keys, so it stays small when the data is clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text, is_blank
from shoplens.session import run_dir
from shoplens.sources.tables import EVENT_COLUMNS, rec_scores, shop_events


def different_rows(events: DataFrame) -> DataFrame:
    """Each different row of the log (nulls equal), with its number of copies.

    Rows are dealt out by shopper and session before they are grouped.  Grouped
    as they are read, nearly all rows of a large file would wait in one task's memory.
    """
    return (events.repartition("user_id", "user_session")
            .groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))


def duplicate_groups(events: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with their size, when above one."""
    return different_rows(events).filter(F.col("copies") > 1)


def dq_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows logged more than once; a deduplicated copy of the log is written alongside."""
    events = shop_events(spark, data_dir)
    out = run_dir(spark, "dq_duplicate_events")
    different_rows(events).select(*EVENT_COLUMNS).write.parquet(f"{out}/deduplicated_events")
    report = duplicate_groups(events)
    report.write.parquet(f"{out}/duplicate_report")
    return spark.read.parquet(f"{out}/duplicate_report")


DQ_DUPLICATE_EVENTS_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, received_at, count(*) AS copies
FROM shop_events GROUP BY ALL HAVING count(*) > 1
"""


def _present_text(c: str):
    return F.when(~is_blank(c), clean_text(c))


def product_conflicts(events: DataFrame) -> DataFrame:
    """Products whose logged attributes take more than one distinct non-missing value."""
    counts = events.groupBy("product_id").agg(
        F.count_distinct("category_id").alias("n_category_ids"),
        F.count_distinct(_present_text("category_code")).alias("n_category_codes"),
        F.count_distinct(_present_text("brand")).alias("n_brands"),
        F.count_distinct("price").alias("n_prices"))
    return counts.filter((F.col("n_category_ids") > 1) | (F.col("n_category_codes") > 1)
                         | (F.col("n_brands") > 1) | (F.col("n_prices") > 1))


def dq_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose attributes disagree across rows (the product key rule would lose data)."""
    return product_conflicts(shop_events(spark, data_dir))


_TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

DQ_PRODUCT_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT product_id,
    count(DISTINCT category_id) AS n_category_ids,
    count(DISTINCT CASE WHEN trim(category_code, {_TRIM_CHARS}) <> '' THEN trim(category_code, {_TRIM_CHARS}) END) AS n_category_codes,
    count(DISTINCT CASE WHEN trim(brand, {_TRIM_CHARS}) <> '' THEN trim(brand, {_TRIM_CHARS}) END) AS n_brands,
    count(DISTINCT price) AS n_prices
  FROM shop_events GROUP BY product_id)
WHERE n_category_ids > 1 OR n_category_codes > 1 OR n_brands > 1 OR n_prices > 1
"""


def orphan_scores(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Score rows whose user or product never occurs in the log, with which side is missing."""
    users = events.select("user_id").distinct().withColumn("_u", F.lit(True))
    products = events.select("product_id").distinct().withColumn("_p", F.lit(True))
    flagged = scores.join(users, "user_id", "left").join(products, "product_id", "left")
    missing = (F.when(F.col("_u").isNull() & F.col("_p").isNull(), F.lit("both"))
               .when(F.col("_u").isNull(), F.lit("user"))
               .when(F.col("_p").isNull(), F.lit("product")))
    return (flagged.withColumn("missing", missing).filter(F.col("missing").isNotNull())
            .select("model", "user_id", "product_id", "score", "missing"))


def dq_orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows whose user or product is unknown to the event log."""
    return orphan_scores(rec_scores(spark, data_dir), shop_events(spark, data_dir))


DQ_ORPHAN_SCORES_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM shop_events), p AS (SELECT DISTINCT product_id FROM shop_events)
SELECT s.model, s.user_id, s.product_id, s.score,
       CASE WHEN u.user_id IS NULL AND p.product_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' ELSE 'product' END AS missing
FROM rec_scores s LEFT JOIN u ON s.user_id = u.user_id LEFT JOIN p ON s.product_id = p.product_id
WHERE u.user_id IS NULL OR p.product_id IS NULL
"""


def missing_report(events: DataFrame) -> DataFrame:
    """Per column: null count, blank-text count and whether anything is missing (one pass)."""
    types = dict(events.dtypes)
    aggs = []
    for c in events.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        blank = F.count_if(clean_text(c) == F.lit("")) if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"{c}__blank"))
    s = events.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`" for c in events.columns)
    rows = s.selectExpr(f"stack({len(events.columns)}, {parts}) AS (column_name, n_null, n_blank)")
    return rows.withColumn("has_missing", (F.col("n_null") + F.col("n_blank")) > 0)


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and blank value counts for every column of the log."""
    return missing_report(shop_events(spark, data_dir))


def _missing_sql() -> str:
    parts = []
    for c in EVENT_COLUMNS:
        text = c in ("event_type", "category_code", "brand", "user_session")
        blank = f"count(*) FILTER (WHERE trim({c}, {_TRIM_CHARS}) = '')" if text else "CAST(0 AS BIGINT)"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
                     f"{blank} AS n_blank FROM shop_events")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT column_name, n_null, n_blank, n_null + n_blank > 0 AS has_missing FROM ({body})"


MISSING_FLAGS_SQL = _missing_sql()
