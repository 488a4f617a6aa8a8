"""Finished parts of resumable jobs, recognised by their input.

A part (a month, a batch, a stage) is written to a new folder of its own.
Once it is complete, a row in the job's table of loads names that folder
together with a mark of the input it was made from.  A rerun uses the folder
again only if the input still has the same mark, so rows that arrive late for
a finished month are loaded, and a part left incomplete is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOADS_SCHEMA = "part string, mark string, load string"


def input_marks(df: DataFrame, part: Column) -> dict[str, str]:
    """For each part of a table its number of rows and a sum of row hashes, which doesn't depend on their order."""
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    marks = df.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("hashes"))
    return {r["part"]: f"{r['n']}:{r['hashes']}" for r in marks.collect()}


def finished_load(spark: SparkSession, out: str, part: str, mark: str, write: Callable[[str], None]) -> str:
    """Folder of a part below the job's tables; ``write`` makes it unless it is there for the same input."""
    try:
        loads = spark.read.schema(LOADS_SCHEMA).parquet(f"{out}/_loads")
        done = loads.filter((F.col("part") == part) & (F.col("mark") == mark)).first()
    except AnalysisException:
        done = None
    if done:
        return done["load"]
    load = f"{part}/load={uuid.uuid4().hex}"
    write(load)
    spark.createDataFrame([(part, mark, load)], LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/_loads")
    return load


def read_loads(spark: SparkSession, table: str, loads: Sequence[str], schema: T.StructType) -> DataFrame:
    """The given loads of a table as one; columns may come from the names of their folders."""
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/{load}" for load in loads])
