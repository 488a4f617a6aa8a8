"""Ranking operators that scale past one partition.

A window without ``partitionBy`` moves every row into one task.  The global
numbering here instead sorts with a range-partitioned shuffle, numbers rows
inside each sorted partition, and adds the row count of all earlier
partitions, taken from a table with one row per partition (bounded by the
shuffle partition count, so broadcasting it is safe).  The sorted rows are
stored in between: computed twice, they could be cut into other partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.storage import stored

_PART_BITS = 33
_LOCAL_MASK = (1 << _PART_BITS) - 1


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      start: int = 1) -> DataFrame:
    """Add a gap-free row number over the whole frame in the given order.

    ``order`` must be a total order (end it with a unique key); then the result
    is deterministic.  The sorted frame is written to the shared folder at once.
    """
    ordered = stored(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _PART_BITS))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    local = F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    return numbered.withColumn(name, F.col("_off") + local + F.lit(start)).drop("_mid", "_part", "_off")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group, by ``order`` (a total order per group).

    ``row_number() <= n`` lets Spark place a partial window group limit before
    the shuffle, so at most n rows per group and map task cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def score_order(score: str = "score", tie: str = "product_id") -> list[Column]:
    """Score descending with NaN and null after every number, ties by ``tie`` ascending."""
    from shoplens.functions.columns import nan_to_null
    return [nan_to_null(score).desc_nulls_last(), F.col(tie).asc()]
