"""Recommendations renewed as soon as a shopper buys something.

Product similarities are learned from the history once and stay as they are.
Two stored tables follow the stream, each with one row for a shopper: the
products bought so far, and the latest list.  A batch adds its purchases to
the first and renews the lists of its own buyers only, so its cost follows the
batch, not the number of shoppers.  A batch repeated after a restart finds its
purchases merged already and writes the same lists again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import is_purchase
from shoplens.operators.merged_table import MergedTable
from shoplens.plans.cf import DEFAULT_N, IBCF_K, both_directions, jaccard_pairs, nearest, rank_unseen
from shoplens.plans.explore import purchase_pairs
from shoplens.streaming.events import start_batches

BASKETS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("products", T.ArrayType(T.LongType()))])
LISTS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("batch", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("product_id", T.LongType()), T.StructField("score", T.DoubleType())])))])


def _baskets(out: str) -> MergedTable:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"))
    return MergedTable(f"{out}/baskets", BASKETS, "user_id", combine)


def _lists(out: str) -> MergedTable:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(F.max("batch").alias("batch"), F.max_by("items", "batch").alias("items"))
    return MergedTable(f"{out}/lists", LISTS, "user_id", combine)


def _bought(events: DataFrame) -> DataFrame:
    known = events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return purchase_pairs(known).groupBy("user_id").agg(F.collect_set("product_id").alias("products"))


def learn_history(history: DataFrame, out: str, k: int = IBCF_K) -> None:
    """Store each product's k most similar ones and what every shopper has bought, in the folder ``out``."""
    sims = jaccard_pairs(purchase_pairs(history), "user_id", "product_id")
    nearest(both_directions(sims, "jaccard"), k).write.parquet(f"{out}/similar")
    _baskets(out).merge(_bought(history), 0)


def start_live_lists(stream: DataFrame, out: str, checkpoint: str, n: int = DEFAULT_N, available_now: bool = True) -> StreamingQuery:
    """Renew the list of every shopper who buys something in a batch; ``out`` holds what ``learn_history`` stored."""
    baskets, lists = _baskets(out), _lists(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _bought(batch).persist()
        # The history was merge 0.
        baskets.merge(new, batch_id + 1)
        buyers = new.select("user_id")
        bought = (baskets.read(spark).join(buyers, "user_id", "left_semi")
                  .select("user_id", F.explode("products").alias("product_id")))
        similar = spark.read.parquet(f"{out}/similar")
        scores = (bought.join(similar, bought["product_id"] == similar["src"])
                  .groupBy("user_id", F.col("dst").alias("product_id")).agg(F.sum("sim").alias("score")))
        items = rank_unseen(scores, bought, n).groupBy("user_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", "product_id", "score"))).alias("items"))
        # A shopper for whom nothing scores any more gets an empty list in place of the old one.
        renewed = buyers.join(items, "user_id", "left").select("user_id", F.lit(batch_id).cast("long").alias("batch"), "items")
        lists.merge(renewed, batch_id)
        new.unpersist()

    return start_batches(stream.filter(is_purchase()), handle, checkpoint, available_now)


def live_lists(spark: SparkSession, out: str) -> DataFrame:
    """(user_id, rank, product_id, score): the latest list of every shopper renewed so far."""
    return _lists(out).read(spark).select("user_id", F.inline("items"))
