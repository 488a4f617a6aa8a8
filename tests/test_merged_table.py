"""Merges into a stored table, also repeated ones and by a new process; the rows are made up for the test."""

import glob

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.merged_table import MergedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])


def table(path: str) -> MergedTable:
    return MergedTable(path, SCHEMA, "id", lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n")), buckets=8)


def test_merges(spark, tmp_path):
    path = str(tmp_path / "t")
    first = table(path)
    assert first.read(spark).count() == 0
    first.merge(spark.range(100).withColumn("n", F.lit(1)), 0)
    first.merge(spark.createDataFrame([(5, 10), (None, 2), (5, 1)], SCHEMA), 1)
    first.merge(spark.createDataFrame([(5, 10), (200, 7)], SCHEMA), 1)
    rows = {r["id"]: r["n"] for r in first.read(spark).collect()}
    assert len(rows) == 101 and rows[5] == 12 and rows[None] == 2 and rows[6] == 1
    # Replaced buckets of the same process are gone, so a plain read finds each row once.
    assert spark.read.parquet(f"{path}/rows").count() == 101
    untouched = {f for f in glob.glob(f"{path}/rows/*/bucket=*/*.parquet")}
    again = table(path)
    again.merge(spark.createDataFrame([(5, 1)], SCHEMA), 2)
    again.merge(spark.createDataFrame([], SCHEMA), 3)
    assert again.read(spark).filter("id = 5").first()["n"] == 13 and again.read(spark).count() == 101
    assert untouched < set(glob.glob(f"{path}/rows/*/bucket=*/*.parquet"))
