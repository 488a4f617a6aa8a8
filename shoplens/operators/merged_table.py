"""A stored table with one row per key that takes merges.

Rows lie in buckets by a hash of their key.  A merge reads and writes only the
buckets that its rows fall into, each as a new folder.  A small table of
versions names the current folder of every bucket and is written last, so
readers see a merge as a whole, and a merge that is repeated after a restart
is recognised by its number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VERSIONS = "number long, bucket int, load string"
BUCKETS = 16


class MergedTable:
    """The table in the folder ``path`` with rows of ``schema``.

    ``combine`` turns rows of the same keys into one row for each key.  The
    number of buckets must stay the same for the life of the table: enough for
    a bucket to fit a task.  One process at a time may merge.
    """

    def __init__(self, path: str, schema: T.StructType, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.path, self.schema, self.key, self.combine, self.buckets = path, schema, key, combine, buckets
        self.own: set[str] = set()
        self.known: tuple[int, dict[int, str]] | None = None

    def _current(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """The number of the last merge and the folder of each bucket; as many rows as buckets."""
        try:
            versions = spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        except AnalysisException:
            return -1, {}
        latest = versions.groupBy("bucket").agg(F.max("number").alias("number"), F.max_by("load", "number").alias("load")).collect()
        folders = {r["bucket"]: f"{self.path}/rows/{r['load']}/bucket={r['bucket']}" for r in latest if r["bucket"] is not None}
        return max([-1, *(r["number"] for r in latest)]), folders

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, list(self._current(spark)[1].values()))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def merge(self, rows: DataFrame, number: int) -> None:
        """Merge rows with the stored ones of the same keys, unless the merge of this number is done.  Numbers must rise."""
        spark = rows.sparkSession
        last, current = self.known or self._current(spark)
        if number <= last:
            return
        touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}
        before, load = [current[b] for b in touched if b in current], f"load={uuid.uuid4().hex}"
        if touched:
            merged = self.combine(rows.unionByName(self._rows(spark, before)))
            merged.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/rows/{load}")
        done = [(number, b, load) for b in touched] or [(number, None, None)]
        spark.createDataFrame(done, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        new = {b: f"{self.path}/rows/{load}/bucket={b}" for b in touched}
        self.known = number, current | new
        # Only folders that this object has written itself are removed.
        self._remove(spark, [folder for folder in before if folder in self.own])
        self.own |= set(new.values())

    def _remove(self, spark: SparkSession, folders: list[str]) -> None:
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            self.own.discard(folder)
