"""Typed access to the shop's stored tables.

Each table is one Parquet data set under a data folder.  Readers return lazy
DataFrames; Catalyst prunes the columns a job does not use and pushes its
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_EVENTS = "shop_events"
REC_SCORES = "rec_scores"
EVENT_CSV_LINES = "event_csv_lines"

# Raw wide event log: one row per logged event.
SHOP_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

EVENT_COLUMNS = [f.name for f in SHOP_EVENTS_SCHEMA.fields]

# Columns of the interaction (fact) table split off the wide log.
INTERACTION_COLUMNS = ["event_time", "event_type", "product_id", "user_id", "user_session"]

# Product attributes carried by the wide log.
PRODUCT_ATTRIBUTES = ["category_id", "category_code", "brand", "price"]

# Scored candidates written by recommenders.
REC_SCORES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

# Raw CSV month files kept line by line.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw wide event log, columns as in ``SHOP_EVENTS_SCHEMA``."""
    return read_table(spark, data_dir, SHOP_EVENTS).select(*EVENT_COLUMNS)


def rec_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REC_SCORES).select(*REC_SCORES_SCHEMA.fieldNames())


def event_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_CSV_LINES).select(*CSV_LINES_SCHEMA.fieldNames())
