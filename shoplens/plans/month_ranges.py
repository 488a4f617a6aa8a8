"""Distinct shoppers over any run of months, from a small summary of each month.

Distinct counts of months don't add up, since many shoppers come back.  A
month is therefore kept as two HyperLogLog sketches of 16 KB, which can be
merged.  Their standard error is 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_purchase, utc_month
from shoplens.session import run_dir
from shoplens.sources.tables import shop_events

# Binary logarithm of the number of registers.
REGISTERS = 14
SUMMARY = "month string, users binary, purchasers binary, loaded_at timestamp"


def add_summaries(events: DataFrame, path: str) -> None:
    """Add a summary of each month in ``events``; it takes the place of an earlier one of that month."""
    months = events.groupBy(utc_month("event_time").alias("month")).agg(
        F.hll_sketch_agg("user_id", F.lit(REGISTERS)).alias("users"),
        F.hll_sketch_agg(F.when(is_purchase(), F.col("user_id")), F.lit(REGISTERS)).alias("purchasers"))
    months.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def month_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of each month."""
    latest = Window.partitionBy("month").orderBy(F.desc("loaded_at"))
    return spark.read.schema(SUMMARY).parquet(path).withColumn("_r", F.row_number().over(latest)).filter("_r = 1").drop("_r", "loaded_at")


def shoppers_in_ranges(summaries: DataFrame) -> DataFrame:
    """Estimated users and purchasers from each month to each later one."""
    # One row per month, so these windows are small.
    earlier = F.collect_list("month").over(Window.orderBy("month"))
    ranges = summaries.withColumn("_from", earlier).withColumn("first_month", F.explode("_from"))
    until = Window.partitionBy("first_month").orderBy("month")

    def estimate(sketch: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch).over(until)).alias(sketch)

    return ranges.select("first_month", F.col("month").alias("last_month"), estimate("users"), estimate("purchasers"))


def shoppers_by_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different shoppers and purchasers there were in any run of months."""
    path = run_dir(spark, "shoppers_by_month_range") + "/summaries"
    add_summaries(shop_events(spark, data_dir), path)
    return shoppers_in_ranges(month_summaries(spark, path))


EXACT_SHOPPERS_SQL = """
WITH e AS (SELECT DISTINCT user_id, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS m, lower(trim(event_type)) = 'purchase' AS p FROM shop_events),
m AS (SELECT DISTINCT m FROM e)
SELECT a.m AS first_month, b.m AS last_month, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE p) AS purchasers
FROM m a JOIN m b ON a.m <= b.m JOIN e ON e.m BETWEEN a.m AND b.m GROUP BY 1, 2
"""
