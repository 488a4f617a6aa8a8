"""Forecast what shoppers newly buy in the latest month, from the months before.

A hash split mixes past and future.  Here the log is cut in time, as it is
when a shop refits its model each month: everything before the latest month
with purchases is learned from, and that month's new purchases are the truth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import event_kind, is_purchase, month_end, month_start, utc_month
from shoplens.operators.storage import stored
from shoplens.plans.als import fit_factors, unseen_top_n
from shoplens.plans.cf import popular_top_n
from shoplens.plans.evaluate import SWEEP_NS
from shoplens.session import run_dir
from shoplens.sources.tables import shop_events

RANKINGS = ("popular", "purchases", "behaviour")
# How much a row of each type says about an interest; other types say nothing.
WEIGHTS = {"purchase": 1.0, "cart": 0.5, "view": 0.1}


def cut_by_month(events: DataFrame) -> DataFrame:
    """For each user and product: purchase rows and weighted rows before the test month, and if bought in it.

    The test month is the latest UTC month with a purchase.  Later rows are left out.
    """
    month = events.filter(is_purchase()).agg(F.max(utc_month("event_time"))).first()[0] or "1970-01"
    weight = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in WEIGHTS.items() for x in kv]), event_kind()), F.lit(0.0))
    before = F.col("event_time") < month_start(month)
    pairs = events.filter(F.col("event_time") < month_end(month)).groupBy("user_id", "product_id").agg(
        F.count_if(before & is_purchase()).alias("n_bought"), F.sum(F.when(before, weight).otherwise(0.0)).alias("weight"),
        F.bool_or(~before & is_purchase()).alias("later"))
    return stored(pairs.filter("later or weight > 0"), "months")


def forecast(pairs: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """The n best new products of each user by every ranking: ``ranking``, ``user_id``, ``rank`` and ``product_id``.

    Candidates are the products bought so far.  The factor model of all
    behaviour gives no weight to products that nobody has bought.
    """
    bought = pairs.filter("n_bought > 0").select("user_id", "product_id", "n_bought")
    known = bought.select("user_id", "product_id")
    rows = bought.select("user_id", "product_id", F.explode(F.array_repeat(F.lit(1.0), F.col("n_bought").cast("int"))).alias("purchased"))
    behaviour = (pairs.filter("weight > 0").join(known.select("product_id").distinct(), "product_id", "left_semi")
                 .select("user_id", "product_id", F.col("weight").alias("purchased")))
    lists = {"popular": popular_top_n(known, n, users=users),
             "purchases": unseen_top_n(fit_factors(rows), users, known, n),
             "behaviour": unseen_top_n(fit_factors(behaviour), users, known, n)}
    found = [own.select(F.lit(name).alias("ranking"), "user_id", "rank", "product_id") for name, own in lists.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def backtest(events: DataFrame, out: str, ns: Sequence[int] = SWEEP_NS) -> DataFrame:
    """For each list length the tested users and, by ranking, the mean share of their new purchases that was forecast.

    Tested are users who bought something before the test month and something
    new in it.  Their lists are written to ``out``.
    """
    pairs = cut_by_month(events)
    truth = stored(pairs.filter("later and n_bought = 0").join(
        pairs.filter("n_bought > 0").select("user_id").distinct(), "user_id", "left_semi").select("user_id", "product_id"), "truth")
    sizes = stored(truth.groupBy("user_id").agg(F.count("*").alias("n_truth")), "tested-users")
    n_users, spark = sizes.count(), events.sparkSession
    shares = {}
    if n_users:
        forecast(pairs, sizes.select("user_id"), max(ns)).write.parquet(out)
        hits = spark.read.parquet(out).join(truth, ["user_id", "product_id"]).join(sizes, "user_id")
        found = hits.groupBy("ranking").agg(*[F.sum(F.when(F.col("rank") <= n, 1 / F.col("n_truth")).otherwise(0.0)).alias(f"n{n}") for n in ns])
        shares = {r["ranking"]: r for r in found.collect()}
    rows = [(n, n_users, *[(shares[r][f"n{n}"] if r in shares else 0.0) / n_users if n_users else None for r in RANKINGS]) for n in ns]
    return spark.createDataFrame(rows, "n int, n_users bigint, " + ", ".join(f"{r}_tpr double" for r in RANKINGS))


def next_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the latest month's new purchases are forecast by popularity, by purchases and by all behaviour."""
    return backtest(shop_events(spark, data_dir), run_dir(spark, "next_month_backtest") + "/forecasts")


# The part that doesn't depend on a fitted model.
POPULAR_FORECAST_SQL = f"""
WITH e AS (SELECT user_id, product_id, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS m FROM shop_events
           WHERE lower(trim(event_type)) = 'purchase'),
p AS (SELECT DISTINCT user_id, product_id FROM e WHERE m < (SELECT max(m) FROM e)),
t AS (SELECT DISTINCT user_id, product_id FROM e WHERE m = (SELECT max(m) FROM e) AND user_id IN (SELECT user_id FROM p)
      EXCEPT SELECT * FROM p),
u AS (SELECT user_id, count(*) AS n_truth FROM t GROUP BY user_id),
s AS (SELECT product_id, count(*) AS c FROM p GROUP BY product_id),
r AS (SELECT u.user_id, s.product_id, u.n_truth, row_number() OVER (PARTITION BY u.user_id ORDER BY s.c DESC, s.product_id) AS rank
      FROM u, s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = u.user_id AND p.product_id = s.product_id)),
h AS (SELECT r.rank, 1.0 / r.n_truth AS share FROM r JOIN t USING (user_id, product_id)),
n AS (SELECT unnest([{', '.join(map(str, SWEEP_NS))}]) AS n)
SELECT CAST(n AS INTEGER) AS n, (SELECT count(*) FROM u) AS n_users,
       coalesce((SELECT sum(share) FROM h WHERE rank <= n.n), 0) / nullif((SELECT count(*) FROM u), 0) AS popular_tpr
FROM n
"""
