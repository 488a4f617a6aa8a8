"""Structured Streaming jobs over the live event log.

A batch takes files up to a number of bytes, so a backlog of many small files
is worked off in few batches.

The first job appends arriving rows to the interaction store, each different
row once.  Copies of a row carry the same ``received_at``, so a batch is
compared with the store's rows of the same arrival days only.  Both are moved
once, by arrival time, which also gives the store few files for each day.  No
row is too late, however files are ordered, and no state is kept.  A batch replayed after
a restart finds what it had written before and appends only the rest, so
files of the store are never replaced.

Downstream jobs (daily counts, late rows, per-user purchase counts, hourly
trending products) read that deduplicated store as a stream, so each row is
counted once without keeping dedup state twice.  Purchases per user are merged
into a table with a row for each user.  Other per-batch results go to tables partitioned by batch id and written with partition overwrite, so a
batch replayed after a restart replaces its own output and changes
nothing; the served tables are compacted from those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.utils import AnalysisException

from shoplens.functions.columns import event_kind, is_purchase, is_view, utc_day, utc_day_end, utc_hour_start, utc_month
from shoplens.operators.merged_table import MergedTable
from shoplens.sources.tables import EVENT_COLUMNS, SHOP_EVENTS_SCHEMA

LATENESS_BOUND = "48 hours"
LATENESS_SECONDS = 48 * 3600
TOP_PRODUCTS = 10
# The most that a batch reads.
BATCH_BYTES = 4 << 30
# Rows are compared and stored in spans of this many seconds of arrival, a few for each day.
ARRIVAL_SPAN = 6 * 3600

STORE_SCHEMA = T.StructType([*SHOP_EVENTS_SCHEMA.fields, T.StructField("event_month", T.StringType()),
                             T.StructField("arrival_day", T.StringType())])


# ---------------------------------------------------------------- sources

def _in_batches(reader: DataStreamReader, files_per_trigger: int | None) -> DataStreamReader:
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def event_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of the raw log, read with the declared schema."""
    reader = spark.readStream.schema(SHOP_EVENTS_SCHEMA).option("recursiveFileLookup", "true")
    return _in_batches(reader, files_per_trigger).parquet(landing)


def store_stream(spark: SparkSession, store: str, files_per_trigger: int | None = None) -> DataFrame:
    """The deduplicated interaction store, read as a stream of its files."""
    return _in_batches(spark.readStream.schema(STORE_SCHEMA), files_per_trigger).parquet(store)


def run_stream(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- dedup ingest

def new_rows(batch: DataFrame, store: str) -> DataFrame:
    """Different rows of a batch that the store doesn't hold; only the batch's arrival days are looked up."""
    rows = batch.select(*EVENT_COLUMNS, utc_day("received_at").cast("string").alias("arrival_day"), F.lit(True).alias("_new"))
    try:
        known = batch.sparkSession.read.schema(STORE_SCHEMA).parquet(store)
    except AnalysisException:
        known = None
    if known is not None:
        days = [r["arrival_day"] for r in rows.select("arrival_day").distinct().collect()]
        known = known.filter(F.col("arrival_day").isin(days) | F.col("arrival_day").isNull())
        rows = rows.unionByName(known.select(*EVENT_COLUMNS, "arrival_day", F.lit(False).alias("_new")))
    span = F.floor(F.unix_seconds("received_at") / F.lit(ARRIVAL_SPAN))
    return (rows.withColumn("_span", span).repartition("_span").groupBy("_span", "arrival_day", *EVENT_COLUMNS)
            .agg(F.bool_and("_new").alias("_new")).filter("_new").select(*EVENT_COLUMNS, "arrival_day"))


def start_ingest(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each different row to the store once, partitioned by event month and arrival day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (new_rows(batch, store).withColumn("event_month", utc_month("event_time"))
         .write.mode("append").partitionBy("event_month", "arrival_day").parquet(store))

    return start_batches(stream, handle, checkpoint, available_now)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*EVENT_COLUMNS, "event_month")


# ---------------------------------------------------------------- lateness rule

def day_deadline():
    """End of the event's UTC day plus the lateness bound."""
    return utc_day_end("event_time") + F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS")


def hour_deadline():
    return utc_hour_start("event_time") + F.expr(f"INTERVAL {3600 + LATENESS_SECONDS} SECONDS")


def write_batch(df: DataFrame, batch_id: int, path: str, partitions: tuple[str, ...] = ()) -> None:
    """Replace this batch's partitions only, so a replayed batch changes nothing."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partitions).parquet(path))


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


# ---------------------------------------------------------------- daily counts and late rows

def start_daily_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per batch, counts per (UTC day, event type) of rows within the lateness bound."""
    on_time = stream.filter(F.col("received_at") <= day_deadline())

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = on_time_counts(batch)
        write_batch(counts, batch_id, out)

    def on_time_counts(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(utc_day("event_time").alias("day"), event_kind().alias("event_type"))
                .agg(F.count(F.lit(1)).alias("n")))

    return start_batches(on_time, handle, checkpoint, available_now)


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Served daily counts: the batch partitions summed per (day, event_type)."""
    return (spark.read.parquet(out).groupBy("day", "event_type").agg(F.sum("n").alias("n"))
            .select("day", "event_type", F.col("n").cast("bigint").alias("n")))


def late_row_columns() -> list:
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000))
    return ["event_time", "event_type", "product_id", "user_id", "user_session", "received_at",
            delay.cast("bigint").alias("delay_seconds")]


def start_late_rows(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows past the lateness bound, appended to an audit table (file sink, exactly once)."""
    late = stream.filter(F.col("received_at") > day_deadline()).select(*late_row_columns())
    writer = (late.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


# ---------------------------------------------------------------- per-user purchases

USER_PURCHASES = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("n_purchases", T.LongType()),
    T.StructField("products", T.ArrayType(T.LongType())), T.StructField("last_purchase", T.TimestampType())])


def _one_row_per_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.sum("n_purchases").alias("n_purchases"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("products")))).alias("products"),
        F.max("last_purchase").alias("last_purchase"))


def user_purchase_table(out: str) -> MergedTable:
    """One row per purchasing user, with the distinct products bought."""
    return MergedTable(out, USER_PURCHASES, "user_id", _one_row_per_user)


def start_user_purchases(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch's purchases into the user table."""
    purchases, table = stream.filter(is_purchase()), user_purchase_table(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("user_id").agg(F.count("*").alias("n_purchases"), F.collect_set("product_id").alias("products"),
                                            F.max("event_time").alias("last_purchase")).persist()
        table.merge(rows, batch_id)
        rows.unpersist()

    return start_batches(purchases, handle, checkpoint, available_now)


def user_purchase_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row per purchasing user: distinct purchase rows, distinct products, latest purchase."""
    return user_purchase_table(out).read(spark).select(
        "user_id", "n_purchases", F.size("products").cast("bigint").alias("n_products"), "last_purchase")


# ---------------------------------------------------------------- hourly trending products

def start_hourly_views(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per batch, on-time view counts per (UTC hour, product)."""
    views = stream.filter(is_view() & (F.col("received_at") <= hour_deadline()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(utc_hour_start("event_time").alias("hour_start"), "product_id").agg(
            F.count(F.lit(1)).alias("views"))
        write_batch(delta, batch_id, out)

    return start_batches(views, handle, checkpoint, available_now)


def hourly_top_products(spark: SparkSession, out: str, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k most-viewed products per hour (ties by product_id)."""
    counts = spark.read.parquet(out).groupBy("hour_start", "product_id").agg(
        F.sum("views").cast("bigint").alias("views"))
    w = Window.partitionBy("hour_start").orderBy(F.col("views").desc(), F.col("product_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("hour_start", "rank", "product_id", "views"))
