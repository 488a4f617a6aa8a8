"""Streaming ingest of raw CSV month files as they land in a folder.

Files can be of any size: several tasks read a large one, and its lines are
numbered across them.  Lines are classified by the same rules as the batch
loader.  The file source's checkpoint remembers every file it has
processed, so a restart does not read a file again.  Valid rows and
quarantined lines are written per micro-batch into batch-id partitions
(replaced on replay), and the served tables drop repeated
(file_name, line_no) in case a file is offered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import utc_month
from shoplens.sources.csv_lines import OUTPUT_COLUMNS, QUARANTINE_COLUMNS, parse_lines, quarantined, valid_rows
from shoplens.sources.month_files import number_lines, text_pieces
from shoplens.streaming.events import start_batches, write_batch


def csv_file_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Lines of the CSV files arriving under ``landing`` (any depth), not numbered yet."""
    files = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_trigger).load(landing))
    return text_pieces(files)


def start_csv_ingest(pieces: DataFrame, landing: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Number and parse each batch's lines, and write valid rows (by event month) and quarantined lines."""

    def handle(pieces: DataFrame, batch_id: int) -> None:
        batch = parse_lines(number_lines(pieces, landing)).persist()
        good = valid_rows(batch).withColumn("event_month", utc_month("event_time"))
        write_batch(good, batch_id, f"{out}/events", ("event_month",))
        write_batch(quarantined(batch), batch_id, f"{out}/quarantine")
        batch.unpersist()

    return start_batches(pieces, handle, checkpoint, available_now)


def streamed_rows(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/events").dropDuplicates(["file_name", "line_no"])
    return rows.select(*OUTPUT_COLUMNS)


def streamed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/quarantine").dropDuplicates(["file_name", "line_no"])
    return rows.select(*QUARANTINE_COLUMNS)
