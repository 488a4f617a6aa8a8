"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node next to it.

    With ``larger_only`` the neighbours above the node move, else the node and
    those below it; taking turns, both keep components whole and flatten them
    into stars in a logarithmic number of steps.
    """
    if larger_only:
        around = links.union(links.select("b", "a")).toDF("u", "v")
    else:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = around.join(lowest, "u")
    if larger_only:
        moved = moved.filter(F.col("v") > F.col("u")).select("v", "m")
    else:
        moved = moved.select("v", "m").union(lowest.select("u", "m"))
    return moved.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id that is reachable) of each linked node but the smallest ones.

    ``links`` has the long columns ``a`` and ``b``; a node linked with nothing has no row.
    """
    links = stored(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = mark
        links = stored(_hang(_hang(links, True), False), "links")
