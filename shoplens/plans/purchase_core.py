"""The stable core of the purchase matrix: users and products that meet their limits among each other.

A training filter that counts once leaves users whose products were dropped,
and products whose buyers were.  The core of level k is the largest set of
purchase rows in which every user has more than k rows and every product more
than 3 k, both counted within the set.

All levels are found at once.  Each user and product starts with the level
that its own rows allow.  Then each is lowered to the highest level at which
enough of its rows lead to partners of that level, until nothing changes.
Partners are first added up by level, so that a popular product costs a row
for each level and not for each buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_purchase
from shoplens.operators.storage import stored
from shoplens.session import run_dir
from shoplens.sources.tables import shop_events

# A product needs so many times as many rows as a user.
PRODUCT_FACTOR = 3
TRAINING_LEVEL = 5


def _lowered(pairs: DataFrame, partners: DataFrame, node: str, partner: str, factor: int) -> DataFrame:
    """The level of each ``node`` that the levels of its partners allow."""
    by_level = pairs.join(partners, partner).groupBy(node, "level").agg(F.sum("n_rows").alias("n"))
    from_top = Window.partitionBy(node).orderBy(F.desc("level"))
    allowed = F.floor((F.sum("n").over(from_top) - 1) / factor)
    return stored(by_level.select(node, F.least("level", allowed).alias("level")).groupBy(node).agg(F.max("level").alias("level")), f"{node}-levels")


def purchase_levels(pairs: DataFrame) -> DataFrame:
    """Add ``level``, that of the strictest core, to distinct pairs with their number of purchase rows ``n_rows``."""
    pairs = stored(pairs.select("user_id", "product_id", "n_rows"), "pairs")
    products = pairs.groupBy("product_id").agg(F.floor((F.sum("n_rows") - 1) / PRODUCT_FACTOR).alias("level"))
    before = None
    while True:
        users = _lowered(pairs, products, "user_id", "product_id", 1)
        products = _lowered(pairs, users, "product_id", "user_id", PRODUCT_FACTOR)
        # Levels only fall, so equal sums mean that none has changed.
        total = tuple(t.agg(F.sum("level")).first()[0] for t in (users, products))
        if total == before:
            break
        before = total
    return (pairs.join(users, "user_id").join(products.withColumnRenamed("level", "_of_product"), "product_id")
            .select("user_id", "product_id", "n_rows", F.least("level", "_of_product").cast("int").alias("level")))


def core_triples(levels: DataFrame, level: int = TRAINING_LEVEL) -> DataFrame:
    """Training triples of a core, one per purchase row."""
    return levels.filter(F.col("level") >= level).select(
        "user_id", "product_id", F.explode(F.array_repeat(F.lit(1), F.col("n_rows").cast("int"))).alias("purchased"))


def stable_purchase_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictest core level of every purchased pair; the triples of level 5 are written as a table."""
    bought = shop_events(spark, data_dir).filter(is_purchase())
    levels = stored(purchase_levels(bought.groupBy("user_id", "product_id").agg(F.count("*").alias("n_rows"))), "purchase-levels")
    core_triples(levels).write.parquet(run_dir(spark, "stable_purchase_core") + "/triples")
    return levels
