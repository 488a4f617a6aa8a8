"""Load a shop's CSV month files into the two tables that other jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.storage import stored
from shoplens.sources.csv_lines import parse_lines, valid_rows
from shoplens.sources.month_files import month_file_lines
from shoplens.sources.tables import INTERACTION_COLUMNS, PRODUCT_ATTRIBUTES


def load_month_files(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Read all month files below ``folder`` and write ``interactions`` and ``products`` below ``out``; returns both.

    Headers, blank lines and invalid lines are skipped.  A product has the
    attributes of its first valid line, by file name and then from the top,
    also where these are missing, and the number of its lines.
    """
    rows = stored(valid_rows(parse_lines(month_file_lines(spark, folder))), "valid-lines")
    rows.select(*INTERACTION_COLUMNS).write.parquet(f"{out}/interactions")
    first = F.min_by(F.struct(*PRODUCT_ATTRIBUTES), F.struct("file_name", "line_no"))
    products = rows.groupBy("product_id").agg(first.alias("first"), F.count("*").alias("n_interactions"))
    products.select("product_id", "first.*", "n_interactions").write.parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/interactions"), spark.read.parquet(f"{out}/products")
