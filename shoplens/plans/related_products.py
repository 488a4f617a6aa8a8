"""Lists of similar products that are kept current month by month.

Co-purchase counts are additive, so a month adds only what its new purchases
change: each is paired with everything else its buyer has bought.  Stored are
the new purchase pairs, the changes of the counts, and the lists of each
month.  A rerun goes on at the first month that isn't merged yet or whose rows,
or those of a month before it, have changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import is_purchase, utc_month
from shoplens.operators.ranking import top_n_per_group
from shoplens.operators.resume import finished_load, input_marks, read_loads
from shoplens.plans.cf import jaccard, meeting_rows
from shoplens.session import job_dir
from shoplens.sources.tables import SHOP_EVENTS, shop_events, table_path

RELATED = 5
TABLES = {"pairs": "user_id long, product_id long", "counts": "a long, b long, n long", "buyers": "product_id long, n long",
          "lists": "month string, product_id long, rank int, similar_id long, n_common long, jaccard double"}


def _table(spark: SparkSession, out: str, name: str, loads: list[str]) -> DataFrame:
    schema = T.StructType.fromDDL(TABLES[name])
    return read_loads(spark, f"{out}/{name}", loads, schema).select(*schema.names)


def merge_purchases(bought: DataFrame, out: str, merged: list[str], load: str, k: int = RELATED) -> None:
    """Merge purchases (``user_id``, ``product_id``) into the tables below ``out`` and write the new lists.

    ``merged`` names the loads so far, and ``load`` the folder of this one.
    """
    spark = bought.sparkSession
    known = _table(spark, out, "pairs", merged)
    bought.distinct().join(known, ["user_id", "product_id"], "left_anti").write.parquet(f"{out}/pairs/{load}")
    new, loads = _table(spark, out, "pairs", [load]), [*merged, load]
    new.groupBy("product_id").agg(F.count("*").alias("n")).write.parquet(f"{out}/buyers/{load}")
    own = known.join(new.select("user_id").distinct(), "user_id", "left_semi").withColumn("new", F.lit(False))
    met = meeting_rows(own.unionByName(new.withColumn("new", F.lit(True))), "user_id", "product_id", ["new"]).filter("x_new or y_new")
    met.groupBy("a", "b").agg(F.count("*").alias("n")).write.parquet(f"{out}/counts/{load}")

    common = _table(spark, out, "counts", loads).groupBy("a", "b").agg(F.sum("n").alias("n_common"))
    buyers = _table(spark, out, "buyers", loads).groupBy("product_id").agg(F.sum("n").alias("n"))
    pairs = (common.join(buyers.toDF("a", "n_a"), "a").join(buyers.toDF("b", "n_b"), "b")
             .withColumn("jaccard", jaccard(F.col("n_common"), F.col("n_a"), F.col("n_b"))))
    ways = [F.struct(F.col(x).alias("product_id"), F.col(y).alias("similar_id")) for x, y in ("ab", "ba")]
    both = pairs.select("n_common", "jaccard", F.inline(F.array(*ways)))
    lists = top_n_per_group(both, ["product_id"], [F.round("jaccard", 9).desc(), F.col("similar_id")], k)
    lists.select("product_id", F.col("rank").cast("int").alias("rank"), "similar_id", "n_common", "jaccard").write.parquet(f"{out}/lists/{load}")


def merge_months(events: DataFrame, out: str) -> DataFrame:
    """Merge every month of receipt that isn't merged yet, oldest first; returns the lists of all months."""
    month, loads, mark = utc_month("received_at"), [], ""
    rows = events.select("user_id", "product_id", "event_type", "received_at")
    for name, own in sorted(input_marks(rows, month).items()):
        mark = hashlib.sha1(f"{mark} {own}".encode()).hexdigest()
        bought = rows.filter((month == name) & is_purchase()).select("user_id", "product_id")
        loads.append(finished_load(events.sparkSession, out, f"month={name}", mark, lambda load: merge_purchases(bought, out, loads, load)))
    return _table(events.sparkSession, out, "lists", loads)


def related_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's five most similar ones as of the end of each month of receipt."""
    return merge_months(shop_events(spark, data_dir), job_dir(spark, "related_products", table_path(data_dir, SHOP_EVENTS)))


RELATED_PRODUCTS_MONTHLY_SQL = f"""
WITH e AS (SELECT *, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS m FROM shop_events),
f AS (SELECT user_id, product_id, min(m) AS m FROM e WHERE lower(trim(event_type)) = 'purchase' GROUP BY ALL),
p AS (SELECT t.m AS month, user_id, product_id FROM (SELECT DISTINCT m FROM e) t JOIN f ON f.m <= t.m),
s AS (SELECT month, product_id, count(*) AS n FROM p GROUP BY ALL),
c AS (SELECT x.month, x.product_id, y.product_id AS similar_id, count(*) AS n_common FROM p x JOIN p y USING (month, user_id)
      WHERE x.product_id <> y.product_id GROUP BY ALL),
j AS (SELECT c.*, n_common::DOUBLE / (a.n + b.n - n_common) AS jaccard FROM c JOIN s a ON a.month = c.month AND a.product_id = c.product_id
      JOIN s b ON b.month = c.month AND b.product_id = similar_id)
SELECT month, product_id, CAST(rank AS INTEGER) AS rank, similar_id, n_common, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY month, product_id ORDER BY round(jaccard, 9) DESC, similar_id) AS rank FROM j) WHERE rank <= {RELATED}
"""
