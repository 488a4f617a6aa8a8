"""Turnover at the price in force when each purchase was made.

The product table keeps one price for each product, its first.  The log shows
prices changing, so the history of each product's price is stored as periods,
and every purchase gets the price of its own moment.

Purchases and prices are reduced to one row for each product and second first.
Purchases then find their price in one pass over both in order of time, so a
product sold a million times a day costs a sort, not a join of all its sales
with all its prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_purchase, utc_month
from shoplens.plans.ingest import UNION_BATCHES_SQL, union_batches
from shoplens.session import run_dir
from shoplens.sources.tables import shop_events


def price_periods(events: DataFrame) -> DataFrame:
    """(product_id, price, valid_from, valid_to): periods of unchanged price; the last one has no end.

    Only finite prices above 0 count.  Of several at one moment the highest holds.
    """
    known = F.col("price").between(0, float("inf")) & ~F.col("price").isin(0.0, float("inf"))
    logged = (events.filter(known & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("product_id", "event_time").agg(F.max("price").alias("price")))
    by_time = Window.partitionBy("product_id").orderBy("event_time")
    changes = logged.withColumn("_before", F.lag("price").over(by_time)).filter("_before IS NULL OR _before != price")
    return changes.select("product_id", "price", F.col("event_time").alias("valid_from"),
                          F.lead("event_time").over(by_time).alias("valid_to"))


def turnover_by_month(interactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Purchases and turnover per month and product, at the valid price and at the product's first price.

    A purchase before its product's first known price takes that one; products without any price turn over 0.
    """
    sold = (interactions.filter(is_purchase()).select("event_time", "product_id", "user_id", "user_session").distinct()
            .groupBy("product_id", F.col("event_time").alias("at")).agg(F.count("*").alias("n")))
    prices = periods.select("product_id", F.col("valid_from").alias("at"), F.lit(0).cast("bigint").alias("n"), "price")
    product = Window.partitionBy("product_id").orderBy("at", F.col("price").isNull())
    first = F.first("price", ignorenulls=True).over(product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    valid = F.last("price", ignorenulls=True).over(product.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    priced = (prices.unionByName(sold.withColumn("price", F.lit(None).cast("double")))
              .select("product_id", "at", "n", first.alias("first"), valid.alias("valid")).filter("n > 0"))

    def total(price: str) -> F.Column:
        return F.sum(F.col("n") * F.coalesce(price, F.lit(0.0)))

    return priced.groupBy(utc_month("at").alias("month"), "product_id").agg(
        F.sum("n").alias("n_purchases"), total(F.coalesce("valid", "first")).alias("turnover"),
        total("first").alias("first_price_turnover"))


def turnover_at_valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly turnover of both interaction batches at the prices in the event log; the price history is kept as a table."""
    out = run_dir(spark, "price_history")
    price_periods(shop_events(spark, data_dir)).write.parquet(out)
    return turnover_by_month(union_batches(spark, data_dir), spark.read.parquet(out))


TURNOVER_AT_VALID_PRICE_SQL = f"""
WITH h AS (SELECT product_id, event_time, max(price) AS price FROM shop_events
           WHERE price > 0 AND isfinite(price) GROUP BY ALL),
f AS (SELECT product_id, min_by(price, event_time) AS price FROM h GROUP BY product_id),
b AS (SELECT DISTINCT event_time, product_id, user_id, user_session FROM ({UNION_BATCHES_SQL})
      WHERE lower(trim(event_type)) = 'purchase')
SELECT strftime(b.event_time, '%Y-%m') AS month, b.product_id, count(*) AS n_purchases,
       sum(coalesce(h.price, f.price, 0)) AS turnover, sum(coalesce(f.price, 0)) AS first_price_turnover
FROM b ASOF LEFT JOIN h ON b.product_id = h.product_id AND b.event_time >= h.event_time
LEFT JOIN f ON f.product_id = b.product_id
GROUP BY ALL
"""
