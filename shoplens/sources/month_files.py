"""Lines of CSV month files of any size, with their numbers.

Spark cuts a large text file into splits that are read by different tasks, so
no task knows how many lines stand before its own.  The lines of each split
are therefore numbered on their own, and the lines of all earlier splits of
the file are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.storage import stored

# Splits are sent to all executors up to this number (about 64 MB); it stands for some 250 TB of text.
BROADCAST_SPLITS = 2_000_000


def text_pieces(reader) -> DataFrame:
    """Rows ``line``, ``path`` and ``start`` (of the split) from a batch or stream reader with its folder set by ``load``."""
    return reader.select(F.regexp_replace("value", r"\r$", "").alias("line"), F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.file_block_start").alias("start"))


def _below(path: Column, folder: str) -> Column:
    """The part of a path below the folder; both may or may not name a file system."""
    place = F.regexp_replace(F.lit(folder.rstrip("/") + "/"), "^[a-z0-9]+:/*", "/")
    plain = F.regexp_replace(F.url_decode(F.regexp_replace(path, r"\+", "%2B")), "^[a-z0-9]+:/*", "/")
    return F.substr(plain, F.instr(plain, place) + F.length(place))


def number_lines(pieces: DataFrame, folder: str) -> DataFrame:
    """``file_name`` below the folder, ``line_no`` from 1 and ``line``; the text is read a second time for the numbers."""
    key = F.xxhash64("path", "start").alias("split")
    placed = pieces.select("path", "start", "line", key, F.monotonically_increasing_id().alias("at"))
    splits = placed.groupBy("path", "start", "split").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored(splits.select("split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "splits")
    if splits.count() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return placed.join(splits, "split").select(
        _below(F.col("path"), folder).alias("file_name"), (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def month_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of all files below a folder.

    A line ends with a line feed, and a carriage return before it is dropped.
    """
    return number_lines(text_pieces(spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)), folder)
