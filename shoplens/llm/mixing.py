"""Mix sources to target weights by Poisson replication, with built-in expressions only.

Each source has a mean repetition rate: its target share of the corpus over
its present share, by characters.  A document's number of copies is a draw
from the Poisson distribution with that mean, made by inverting the
distribution at a uniform number hashed from the document's id and a seed.
Draws are independent of partitioning, so a lost task is repeated alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

SEED = 17
# A larger mean is the sum of several draws with means of at most this.
MAX_MEAN = 8.0
# The chance of more copies in a single draw of mean MAX_MEAN is below 1e-16.
MAX_COUNT = 48


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def poisson_table(mean: Column) -> Column:
    """The distribution function of a Poisson distribution at 0, 1, ..., MAX_COUNT."""
    start = F.exp(-mean)
    zero = F.struct(start.alias("p"), start.alias("c"), F.array(start).alias("all"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), (acc["c"] + p).alias("c"),
                        F.concat(acc["all"], F.array(acc["c"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_COUNT)), zero, step, lambda acc: acc["all"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per source its characters and mean repetition rate; null is a source of its own.

    Without weights every source is to get the same share; with them, sources
    that are not named get none.  A source without characters keeps each row once on average.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == F.lit(name), F.lit(float(value))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(F.lit(0.0))), "source-sizes")
    total = sizes.agg(F.sum("chars"), F.sum("weight")).first()
    chars, weight_sum = float(total[0] or 0), float(total[1] or 0) or 1.0
    rate = F.when(F.col("chars") > 0, F.col("weight") / weight_sum * chars / F.col("chars")).otherwise(F.lit(1.0))
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN)).cast("int")
    return (sizes.withColumn("rate", rate).withColumn("draws", draws)
            .withColumn("table", poisson_table(F.col("rate") / F.col("draws"))))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """Each document 0, 1 or more times, in a global random order, so that sources reach their weights.

    All columns are kept and ``copy`` (from 0) is added, replacing a column of
    that name.  Rows with equal ids get equal numbers of copies,
    as do rows without an id that have equal texts.  An empty
    table gives an empty table; null and empty texts are repeated like the
    other rows of their source.
    """
    own = [F.col(c) for c in docs.columns if c.lower() != "copy"]
    rates = stored(source_rates(docs, weights).select(
        F.col("source").alias("_source"), F.col("draws").alias("_draws"), F.col("table").alias("_table")), "source-rates")

    # Null for rows with an id, and hashes pass over nulls.
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))

    def draw(j: Column) -> Column:
        u = uniform(F.col("doc_id"), F.lit(seed), j, unnamed)
        return F.size(F.filter("_table", lambda c: c <= u))

    count = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, j: n + draw(j))
    copies = (docs.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_count", count)
              .filter(F.col("_count") > 0)
              .select(*own, F.explode(F.sequence(F.lit(0), F.col("_count") - 1)).alias("copy")))
    place = F.xxhash64("doc_id", "copy", F.lit(seed), unnamed)
    return copies.repartition(place).sortWithinPartitions(F.xxhash64("copy", "doc_id", F.lit(seed + 1), unnamed))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that every source has the same expected share of the characters."""
    return mix_sources(read_table(spark, data_dir, "documents"))
