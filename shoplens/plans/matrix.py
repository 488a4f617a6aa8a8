"""The user-item matrix in long form, training filters and bounded wide views.

The purchase matrix is never pivoted in full: it stays a table of
(user_id, product_id) pairs.  Wide views exist only over a bounded set of
top products.  Filters that use lists of users or products are semi-joins,
never lists built on the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_view, utc_day
from shoplens.operators.ranking import global_row_number
from shoplens.plans.explore import purchase_pairs, purchases, user_product_counts_of
from shoplens.session import ensure_checkpoint_dir, run_dir
from shoplens.sources.tables import EVENT_COLUMNS, rec_scores, shop_events

MIN_USER_PURCHASES = 5
MIN_PRODUCT_PURCHASES = 15
DEFAULT_HEAD_ROWS = 150_000
HEAD_ORDER = ("event_time", "received_at", "user_id", "product_id", "event_type", "category_id",
              "category_code", "brand", "price", "user_session")
TOP_PLACES = 10


# ---------------------------------------------------------------- training filters

def active_users_of(events: DataFrame, min_rows: int = MIN_USER_PURCHASES) -> DataFrame:
    """Users with more than ``min_rows`` purchase rows."""
    return (purchases(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_purchases"))
            .filter(F.col("n_purchases") > min_rows))


def popular_products_of(events: DataFrame, min_rows: int = MIN_PRODUCT_PURCHASES) -> DataFrame:
    """Products with more than ``min_rows`` purchase rows."""
    return (purchases(events).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_purchases"))
            .filter(F.col("n_purchases") > min_rows))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than five purchase rows."""
    return active_users_of(shop_events(spark, data_dir))


ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS n_purchases FROM shop_events
WHERE lower(trim(event_type)) = 'purchase' GROUP BY user_id HAVING count(*) > 5
"""


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than fifteen purchase rows."""
    return popular_products_of(shop_events(spark, data_dir))


POPULAR_PRODUCTS_SQL = """
SELECT product_id, count(*) AS n_purchases FROM shop_events
WHERE lower(trim(event_type)) = 'purchase' GROUP BY product_id HAVING count(*) > 15
"""


def training_triples(events: DataFrame, min_user_rows: int = MIN_USER_PURCHASES,
                     min_product_rows: int = MIN_PRODUCT_PURCHASES) -> DataFrame:
    """Purchase rows of active users on popular products, purchased = 1, copies kept.

    The log is scanned once: purchase rows are counted per (user, product)
    pair with map-side combining, and the pair counts (far smaller than the
    log) are written under the session's checkpoint folder, so the user
    counts, the product counts and the filtered pairs read them instead of
    scanning the log three times.
    Both lists come from the unfiltered purchases and are applied as
    semi-joins (AQE broadcasts a side when it measures small).  Each kept pair
    is expanded back to one row per purchase row.
    """
    spark = events.sparkSession
    # Written as a table rather than checkpoint(), which would compute the pairs twice.
    path = f"{ensure_checkpoint_dir(spark, run_dir(spark, 'checkpoints'))}/training-pairs-{uuid.uuid4().hex}"
    (purchases(events).groupBy("user_id", "product_id")
     .agg(F.count(F.lit(1)).alias("_rows"))).write.parquet(path)
    pairs = spark.read.parquet(path)
    users = (pairs.groupBy("user_id").agg(F.sum("_rows").alias("_n"))
             .filter(F.col("_n") > min_user_rows).select("user_id"))
    products = (pairs.groupBy("product_id").agg(F.sum("_rows").alias("_n"))
                .filter(F.col("_n") > min_product_rows).select("product_id"))
    kept = pairs.join(users, "user_id", "left_semi").join(products, "product_id", "left_semi")
    return kept.select("user_id", "product_id",
                       F.explode(F.array_repeat(F.lit(1), F.col("_rows").cast("int"))).alias("purchased"))


def filter_users_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training triples: purchases of active users on popular products."""
    return training_triples(shop_events(spark, data_dir))


FILTER_USERS_PRODUCTS_SQL = """
WITH p AS (SELECT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
u AS (SELECT user_id FROM p GROUP BY user_id HAVING count(*) > 5),
q AS (SELECT product_id FROM p GROUP BY product_id HAVING count(*) > 15)
SELECT user_id, product_id, 1 AS purchased FROM p
WHERE user_id IN (SELECT user_id FROM u) AND product_id IN (SELECT product_id FROM q)
"""


# ---------------------------------------------------------------- pairs and triples

def dedup_purchases_of(events: DataFrame) -> DataFrame:
    return purchases(events).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("event_time").alias("first_time"))


def dedup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchased pairs with their row count and first purchase time."""
    return dedup_purchases_of(shop_events(spark, data_dir))


DEDUP_PURCHASES_SQL = """
SELECT user_id, product_id, count(*) AS n_rows, min(event_time) AS first_time FROM shop_events
WHERE lower(trim(event_type)) = 'purchase' GROUP BY user_id, product_id
"""


def purchase_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating triples (user, product, purchased = 1), one per purchase row."""
    return purchases(shop_events(spark, data_dir)).select("user_id", "product_id", F.lit(1).alias("purchased"))


PURCHASE_TRIPLES_SQL = """
SELECT user_id, product_id, 1 AS purchased FROM shop_events WHERE lower(trim(event_type)) = 'purchase'
"""


def user_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchased pairs with the text key 'user product'."""
    pairs = purchase_pairs(shop_events(spark, data_dir))
    return pairs.select(F.concat_ws(" ", "user_id", "product_id").alias("pair_key"), "user_id", "product_id")


USER_PRODUCT_KEY_SQL = """
SELECT DISTINCT CAST(user_id AS VARCHAR) || ' ' || CAST(product_id AS VARCHAR) AS pair_key, user_id, product_id
FROM shop_events WHERE lower(trim(event_type)) = 'purchase'
"""


# ---------------------------------------------------------------- bounded extract

def head_in_time_order(rows: DataFrame, n: int) -> DataFrame:
    """The first n rows by (event_time, received_at, user_id, product_id), with rank.

    A per-day row count (one row per day) finds the last day needed; only rows
    up to that day are sorted, with the range-partitioned global numbering, so
    no single task merges n rows from every partition.
    """
    day = utc_day("event_time")
    per_day = rows.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (per_day.select("_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
            .filter(F.col("_before") < n).select("_day"))
    needed = rows.withColumn("_day", day).join(F.broadcast(days), "_day", "left_semi").drop("_day")
    # Event order, then the remaining columns so that even rows that
    # tie on it but are not copies get a fixed place.
    order = [F.col(c).asc_nulls_first() for c in HEAD_ORDER]
    ranked = global_row_number(needed, order, "rank")
    return ranked.filter(F.col("rank") <= n)


def purchase_head(spark: SparkSession, data_dir: str, n: int = DEFAULT_HEAD_ROWS) -> DataFrame:
    """The first n purchase rows of the log in event order."""
    head = head_in_time_order(purchases(shop_events(spark, data_dir)), n)
    return head.select("rank", *EVENT_COLUMNS)


PURCHASE_HEAD_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in HEAD_ORDER)}) AS rank,
         event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
         user_session, received_at
  FROM shop_events WHERE lower(trim(event_type)) = 'purchase') WHERE rank <= {DEFAULT_HEAD_ROWS}
"""


# ---------------------------------------------------------------- aligned views

def view_pairs(events: DataFrame) -> DataFrame:
    return events.filter(is_view()).select("user_id", "product_id").distinct()


def aligned_view_pairs(events: DataFrame) -> DataFrame:
    """View pairs of purchasing users on purchased products, flagged when also bought."""
    bought = purchase_pairs(events)
    views = (view_pairs(events)
             .join(bought.select("user_id").distinct(), "user_id", "left_semi")
             .join(bought.select("product_id").distinct(), "product_id", "left_semi"))
    return (views.join(bought.withColumn("bought", F.lit(True)), ["user_id", "product_id"], "left")
            .select("user_id", "product_id", F.coalesce("bought", F.lit(False)).alias("bought")))


def aligned_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """View pairs restricted to the users and products of the purchase matrix."""
    return aligned_view_pairs(shop_events(spark, data_dir))


ALIGNED_VIEWS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
v AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'view')
SELECT v.user_id, v.product_id, b.user_id IS NOT NULL AS bought
FROM v LEFT JOIN b ON v.user_id = b.user_id AND v.product_id = b.product_id
WHERE v.user_id IN (SELECT user_id FROM b) AND v.product_id IN (SELECT product_id FROM b)
"""


# ---------------------------------------------------------------- bounded wide views

def _top_places(scored: DataFrame, value: str, k: int = TOP_PLACES) -> DataFrame:
    """(product_id, place) of the k products with the largest ``value`` (ties by product_id).

    At most k rows, so broadcasting the result is safe.
    """
    top = scored.orderBy(F.col(value).desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col("product_id").asc())
    return top.select("product_id", F.row_number().over(w).alias("place"))


def top_bought_places(pairs: DataFrame, k: int = TOP_PLACES) -> DataFrame:
    """(product_id, place) of the k products with most buyers."""
    buyers = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return _top_places(buyers, "n", k)


def pivot_top_products_of(events: DataFrame, k: int = TOP_PLACES) -> DataFrame:
    pairs = purchase_pairs(events)
    places = top_bought_places(pairs, k)
    marked = pairs.join(F.broadcast(places), "product_id", "left")
    cols = [F.coalesce(F.max(F.when(F.col("place") == i, F.lit(1))), F.lit(0)).alias(f"p{i:02d}")
            for i in range(1, k + 1)]
    return marked.groupBy("user_id").agg(*cols)


def pivot_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide 0/1 view of the purchase matrix over the ten most-bought products."""
    return pivot_top_products_of(shop_events(spark, data_dir))


def _pivot_top_products_sql() -> str:
    cols = ", ".join(f"coalesce(max(CASE WHEN t.place = {i} THEN 1 END), 0) AS p{i:02d}" for i in range(1, 11))
    return f"""
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
t AS (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
      FROM b GROUP BY product_id ORDER BY place LIMIT 10)
SELECT b.user_id, {cols} FROM b LEFT JOIN t USING (product_id) GROUP BY b.user_id
"""


PIVOT_TOP_PRODUCTS_SQL = _pivot_top_products_sql()


def unpivot_wide(wide: DataFrame, id_col: str, name: str = "column", value: str = "value",
                 drop_zero: bool = True) -> DataFrame:
    """Wide matrix back to long (id, column name, value) rows.

    Holes (nulls) are dropped, and zeros too unless ``drop_zero`` is False, so
    a 0/1 matrix comes back as its pair table.  ``unpivot`` is a narrow
    operation: each wide row expands inside its own task.
    """
    cols = [c for c in wide.columns if c != id_col]
    long = wide.unpivot([id_col], cols, name, value).filter(F.col(value).isNotNull())
    return long.filter(F.col(value) != 0) if drop_zero else long


def unpivot_matrix_of(events: DataFrame, k: int = TOP_PLACES) -> DataFrame:
    """The bounded wide purchase view turned back into (user_id, product_id, purchased) rows."""
    places = top_bought_places(purchase_pairs(events), k).select(
        F.format_string("p%02d", "place").alias("column"), "product_id")
    long = unpivot_wide(pivot_top_products_of(events, k), "user_id", "column", "purchased")
    return long.join(F.broadcast(places), "column").select("user_id", "product_id", "purchased")


def unpivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide 0/1 view over the ten most-bought products back to long triples."""
    return unpivot_matrix_of(shop_events(spark, data_dir))


UNPIVOT_MATRIX_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
t AS (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
      FROM b GROUP BY product_id ORDER BY place LIMIT 10)
SELECT b.user_id, b.product_id, 1 AS purchased FROM b JOIN t USING (product_id)
"""


def pivot_top_product_counts_of(events: DataFrame, k: int = TOP_PLACES) -> DataFrame:
    counts = user_product_counts_of(events).select("user_id", "product_id", "n_events")
    totals = counts.groupBy("product_id").agg(F.sum("n_events").alias("n"))
    places = _top_places(totals, "n", k)
    marked = counts.join(F.broadcast(places), "product_id")
    cols = [F.max(F.when(F.col("place") == i, F.col("n_events"))).alias(f"c{i:02d}") for i in range(1, k + 1)]
    return marked.groupBy("user_id").agg(*cols)


def pivot_top_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide count view over the ten products with most events, holes left null."""
    return pivot_top_product_counts_of(shop_events(spark, data_dir))


def _pivot_top_product_counts_sql() -> str:
    cols = ", ".join(f"max(CASE WHEN t.place = {i} THEN c.n_events END) AS c{i:02d}" for i in range(1, 11))
    return f"""
WITH c AS (SELECT user_id, product_id, count(*) AS n_events FROM shop_events GROUP BY user_id, product_id),
t AS (SELECT product_id, row_number() OVER (ORDER BY sum(n_events) DESC, product_id) AS place
      FROM c GROUP BY product_id ORDER BY place LIMIT 10)
SELECT c.user_id, {cols} FROM c JOIN t USING (product_id) GROUP BY c.user_id
"""


PIVOT_TOP_PRODUCT_COUNTS_SQL = _pivot_top_product_counts_sql()


# ---------------------------------------------------------------- normalised counts

def centered_counts(events: DataFrame) -> DataFrame:
    """Per pair: n_events minus the user's mean over their pairs, and the z-score."""
    counts = user_product_counts_of(events).select("user_id", "product_id", "n_events")
    stats = counts.groupBy("user_id").agg(F.avg("n_events").alias("_mean"),
                                          F.stddev_samp("n_events").alias("_sd"))
    joined = counts.join(stats, "user_id")
    centered = F.col("n_events") - F.col("_mean")
    z = F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0), centered / F.col("_sd"))
    return joined.select("user_id", "product_id", "n_events", centered.alias("centered"), z.alias("z"))


def user_centered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-product event counts centred on the user's mean, with a z-score variant."""
    return centered_counts(shop_events(spark, data_dir))


USER_CENTERED_COUNTS_SQL = """
WITH c AS (SELECT user_id, product_id, count(*) AS n_events FROM shop_events GROUP BY user_id, product_id),
s AS (SELECT user_id, avg(n_events) AS m, stddev_samp(n_events) AS sd FROM c GROUP BY user_id)
SELECT c.user_id, c.product_id, c.n_events, c.n_events - s.m AS centered,
       CASE WHEN s.sd IS NOT NULL AND s.sd <> 0 THEN (c.n_events - s.m) / s.sd END AS z
FROM c JOIN s USING (user_id)
"""


# ---------------------------------------------------------------- dense ids

def dense_index(ids: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """Gap-free 0-based int index of the distinct values of ``column`` in ascending order."""
    distinct = ids.select(column).distinct()
    ranked = global_row_number(distinct, [F.col(column).asc()], name, start=0)
    return ranked.select(column, F.col(name).cast("int").alias(name))


def id_index_of(events: DataFrame) -> DataFrame:
    users = dense_index(events, "user_id").select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "idx")
    products = dense_index(events, "product_id").select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), "idx")
    return users.unionByName(products)


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 32-bit indexes of user and product ids, for factor models."""
    return id_index_of(shop_events(spark, data_dir))


ID_INDEX_SQL = """
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM shop_events)
UNION ALL
SELECT 'product', product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT product_id FROM shop_events)
"""


# ---------------------------------------------------------------- candidate sets

def unpurchased_candidates(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct scored (user, product) pairs the user never bought."""
    candidates = scores.select("user_id", "product_id").distinct()
    return candidates.join(purchase_pairs(events), ["user_id", "product_id"], "left_anti")


def unpurchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scored user, the candidate products they have never bought."""
    return unpurchased_candidates(rec_scores(spark, data_dir), shop_events(spark, data_dir))


UNPURCHASED_ITEMS_SQL = """
SELECT DISTINCT s.user_id, s.product_id FROM rec_scores s
WHERE NOT EXISTS (SELECT 1 FROM shop_events e WHERE lower(trim(e.event_type)) = 'purchase'
                  AND e.user_id = s.user_id AND e.product_id = s.product_id)
"""
