"""Descriptive report over the event log.

Headline counts (rows, views, purchases, users, purchasers), per-user and
per-product distributions, histograms, the size of the purchase matrix and
purchases per category.  Every job is one or two aggregations; per-user
tables are reduced map-side before their shuffle, and ranked outputs use the
range-partitioned global numbering instead of a single-partition window.

Each job has the signature ``(spark, data_dir) -> DataFrame``; the core
functions take DataFrames.  SQL constants state the same results in plain SQL
over the tables (``shop_events``), for tests against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import event_kind, is_blank, is_purchase, is_view, ratio
from shoplens.operators.dimension import first_row_attributes
from shoplens.operators.ranking import global_row_number
from shoplens.sources.tables import shop_events

PRICE_BIN_WIDTHS = (5, 10, 25, 50)
DEFAULT_TOP_CATEGORIES = 5
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


# ---------------------------------------------------------------- building blocks

def purchases(events: DataFrame) -> DataFrame:
    """Purchase rows (event type trimmed and lower-cased), repeated rows kept."""
    return events.filter(is_purchase())


def purchase_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs with a purchase: the binary matrix in long form."""
    return purchases(events).select("user_id", "product_id").distinct()


def purchases_per_user(events: DataFrame) -> DataFrame:
    """(user_id, n_purchases) for users with at least one purchase row."""
    return purchases(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_purchases"))


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: all rows, view rows and purchase rows (one shuffle on user_id)."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_view()).alias("n_views"),
        F.count_if(is_purchase()).alias("n_purchases"))



# ---------------------------------------------------------------- report

def report_metrics(events: DataFrame) -> DataFrame:
    """Headline metrics as (metric, value) rows, from one per-user aggregation."""
    per_user = user_activity(events)
    buyers = F.when(F.col("n_purchases") > 0, F.col("n_purchases"))
    s = per_user.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_views").alias("views"),
        F.sum("n_purchases").alias("purchases"),
        F.count(F.lit(1)).alias("users"),
        F.count(buyers).alias("purchasers"),
        F.stddev_samp(buyers).alias("sd_per_purchaser"),
        F.median(buyers).alias("median_per_purchaser"))
    s = s.select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        "users", "purchasers",
        ratio(F.coalesce("purchases", F.lit(0)), "purchasers").alias("mean_per_purchaser"),
        ratio(F.coalesce("purchases", F.lit(0)), "users").alias("mean_per_user"),
        "sd_per_purchaser", "median_per_purchaser")
    names = s.columns
    pairs = ", ".join(f"'{n}', CAST({n} AS DOUBLE)" for n in names)
    return s.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")


def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The descriptive report: views, purchases, users, purchasers and their ratios."""
    return report_metrics(shop_events(spark, data_dir))


SQL_REPORT_SQL = """
WITH u AS (
  SELECT user_id, count(*) AS n_rows,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS n_views,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS n_purchases
  FROM shop_events GROUP BY user_id),
s AS (
  SELECT sum(n_rows) AS n_rows, sum(n_views) AS views, sum(n_purchases) AS purchases,
         count(*) AS users, count(*) FILTER (WHERE n_purchases > 0) AS purchasers,
         stddev_samp(n_purchases) FILTER (WHERE n_purchases > 0) AS sd,
         median(n_purchases) FILTER (WHERE n_purchases > 0) AS med
  FROM u)
SELECT * FROM (
  SELECT 'n_rows' AS metric, CAST(n_rows AS DOUBLE) AS value FROM s UNION ALL
  SELECT 'views', CAST(views AS DOUBLE) FROM s UNION ALL
  SELECT 'purchases', CAST(purchases AS DOUBLE) FROM s UNION ALL
  SELECT 'users', CAST(users AS DOUBLE) FROM s UNION ALL
  SELECT 'purchasers', CAST(purchasers AS DOUBLE) FROM s UNION ALL
  SELECT 'mean_per_purchaser', CAST(purchases AS DOUBLE) / NULLIF(purchasers, 0) FROM s UNION ALL
  SELECT 'mean_per_user', CAST(purchases AS DOUBLE) / NULLIF(users, 0) FROM s UNION ALL
  SELECT 'sd_per_purchaser', sd FROM s UNION ALL
  SELECT 'median_per_purchaser', CAST(med AS DOUBLE) FROM s)
"""


# ---------------------------------------------------------------- counts

def count_event_types(events: DataFrame) -> DataFrame:
    """Exactly two rows, 'view' and 'purchase', with their row counts (0 if none)."""
    s = events.agg(F.count_if(is_view()).alias("view"), F.count_if(is_purchase()).alias("purchase"))
    return s.selectExpr("stack(2, 'view', view, 'purchase', purchase) AS (event_type, n)")


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of view rows and purchase rows in the log."""
    return count_event_types(shop_events(spark, data_dir))


EVENT_TYPE_COUNTS_SQL = """
SELECT k.event_type, count(e.event_type) AS n
FROM (VALUES ('view'), ('purchase')) k(event_type)
LEFT JOIN shop_events e ON lower(trim(e.event_type)) = k.event_type
GROUP BY k.event_type
"""


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct shoppers in the log."""
    return shop_events(spark, data_dir).agg(F.count_distinct("user_id").alias("users"))


TOTAL_USERS_SQL = "SELECT count(DISTINCT user_id) AS users FROM shop_events"


def purchasing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct shoppers with at least one purchase."""
    return purchases(shop_events(spark, data_dir)).agg(F.count_distinct("user_id").alias("purchasers"))


PURCHASING_USERS_SQL = """
SELECT count(DISTINCT user_id) AS purchasers FROM shop_events
WHERE lower(trim(event_type)) = 'purchase'
"""


def total_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of purchase rows in the log."""
    return shop_events(spark, data_dir).agg(F.count_if(is_purchase()).alias("total_purchases"))


TOTAL_PURCHASES_SQL = """
SELECT count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS total_purchases FROM shop_events
"""


def mean_purchases_of(events: DataFrame) -> DataFrame:
    """Purchases per purchasing user and per user, in one aggregation."""
    s = events.agg(
        F.count_if(is_purchase()).alias("p"),
        F.count_distinct(F.when(is_purchase(), F.col("user_id"))).alias("buyers"),
        F.count_distinct("user_id").alias("users"))
    return s.select(ratio("p", "buyers").alias("per_purchaser"), ratio("p", "users").alias("per_user"))


def mean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average purchases per purchasing user and per user of any kind."""
    return mean_purchases_of(shop_events(spark, data_dir))


MEAN_PURCHASES_SQL = """
SELECT CAST(count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS DOUBLE)
         / NULLIF(count(DISTINCT user_id) FILTER (WHERE lower(trim(event_type)) = 'purchase'), 0) AS per_purchaser,
       CAST(count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS DOUBLE)
         / NULLIF(count(DISTINCT user_id), 0) AS per_user
FROM shop_events
"""


def sd_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of purchase rows per purchasing user."""
    per_user = purchases_per_user(shop_events(spark, data_dir))
    return per_user.agg(F.stddev_samp("n_purchases").alias("sd_purchases"))


SD_PURCHASES_SQL = """
SELECT stddev_samp(n) AS sd_purchases FROM (
  SELECT user_id, count(*) AS n FROM shop_events
  WHERE lower(trim(event_type)) = 'purchase' GROUP BY user_id)
"""


# ---------------------------------------------------------------- per user, ranked

def rank_users_by(df: DataFrame, value: str) -> DataFrame:
    """Global rank: ``value`` descending, ties by user_id ascending, from 1."""
    ranked = global_row_number(df, [F.col(value).desc(), F.col("user_id").asc()], "rank")
    return ranked.select("rank", "user_id", value)


def unique_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products bought per purchasing user, largest first."""
    per_user = (purchase_pairs(shop_events(spark, data_dir))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_products")))
    return rank_users_by(per_user, "n_products")


UNIQUE_PRODUCTS_PER_USER_SQL = """
SELECT row_number() OVER (ORDER BY n_products DESC, user_id) AS rank, user_id, n_products
FROM (SELECT user_id, count(DISTINCT product_id) AS n_products FROM shop_events
      WHERE lower(trim(event_type)) = 'purchase' GROUP BY user_id)
"""


def products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per purchasing user, largest first."""
    return rank_users_by(purchases_per_user(shop_events(spark, data_dir)), "n_purchases")


PRODUCTS_PER_USER_SQL = """
SELECT row_number() OVER (ORDER BY n_purchases DESC, user_id) AS rank, user_id, n_purchases
FROM (SELECT user_id, count(*) AS n_purchases FROM shop_events
      WHERE lower(trim(event_type)) = 'purchase' GROUP BY user_id)
"""


# ---------------------------------------------------------------- categories

def purchases_per_dim_category(events: DataFrame) -> DataFrame:
    """(category_code, n_purchases) with each purchase taking its product's first-row category.

    Purchases are counted per product first, so the join with the product
    dimension sees one row per product, and both sides are already
    partitioned on product_id.
    """
    per_product = purchases(events).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    dim = first_row_attributes(events).select("product_id", "category_code")
    return (per_product.join(dim, "product_id")
            .groupBy("category_code").agg(F.sum("n").alias("n_purchases")))


def purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per product category of the product dimension, largest first."""
    per_cat = purchases_per_dim_category(shop_events(spark, data_dir))
    ranked = global_row_number(
        per_cat, [F.col("n_purchases").desc(), F.col("category_code").asc_nulls_last()], "rank")
    return ranked.select("rank", "category_code", "n_purchases")


_PRODUCT_DIM_FIRST_SQL = """
SELECT product_id, category_id, category_code, brand, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time, received_at, user_id,
    category_id, category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST) AS rn
  FROM shop_events) WHERE rn = 1
"""

PURCHASES_BY_CATEGORY_SQL = f"""
WITH d AS ({_PRODUCT_DIM_FIRST_SQL})
SELECT row_number() OVER (ORDER BY count(*) DESC, d.category_code ASC NULLS LAST) AS rank,
       d.category_code, count(*) AS n_purchases
FROM shop_events e JOIN d USING (product_id)
WHERE lower(trim(e.event_type)) = 'purchase'
GROUP BY d.category_code
"""


def others_label(c: str = "category_code"):
    """Missing or blank category reported as 'Others'."""
    return F.when(is_blank(c), F.lit("Others")).otherwise(F.col(c))


def purchases_per_category_with_others(events: DataFrame) -> DataFrame:
    per_cat = purchases_per_dim_category(events)
    return (per_cat.withColumn("category_code", others_label())
            .groupBy("category_code").agg(F.sum("n_purchases").alias("n_purchases")))


def category_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per category with missing and blank categories together as 'Others'."""
    return purchases_per_category_with_others(shop_events(spark, data_dir))


CATEGORY_OTHERS_SQL = f"""
WITH d AS ({_PRODUCT_DIM_FIRST_SQL})
SELECT CASE WHEN d.category_code IS NULL OR trim(d.category_code) = '' THEN 'Others'
            ELSE d.category_code END AS category_code,
       count(*) AS n_purchases
FROM shop_events e JOIN d USING (product_id)
WHERE lower(trim(e.event_type)) = 'purchase'
GROUP BY 1
"""


def top_categories_of(events: DataFrame, k: int = DEFAULT_TOP_CATEGORIES) -> DataFrame:
    """The k categories with most purchases ('Others' included); a top-k report."""
    per_cat = purchases_per_category_with_others(events)
    top = per_cat.orderBy(F.col("n_purchases").desc(), F.col("category_code").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n_purchases").desc(), F.col("category_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "category_code", "n_purchases")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categories with most purchases."""
    return top_categories_of(shop_events(spark, data_dir))


TOP_CATEGORIES_SQL = f"""
WITH c AS ({CATEGORY_OTHERS_SQL})
SELECT CAST(rank AS INTEGER) AS rank, category_code, n_purchases FROM (
  SELECT row_number() OVER (ORDER BY n_purchases DESC, category_code COLLATE "C" ASC) AS rank, *
  FROM c) WHERE rank <= {DEFAULT_TOP_CATEGORIES}
"""


# ---------------------------------------------------------------- distributions

def purchase_dist_stats_of(events: DataFrame) -> DataFrame:
    """Mean and median of products per purchaser and of purchasers per product."""
    pairs = purchase_pairs(events)
    sides = []
    for side, key in (("user", "user_id"), ("product", "product_id")):
        sizes = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        sides.append(sizes.agg(
            F.count(F.lit(1)).alias("n_members"),
            F.avg("n").alias("mean"),
            F.median("n").cast("double").alias("median")).select(F.lit(side).alias("side"), "*"))
    return sides[0].unionByName(sides[1])


def purchase_dist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column size statistics of the binary purchase matrix."""
    return purchase_dist_stats_of(shop_events(spark, data_dir))


PURCHASE_DIST_STATS_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
u AS (SELECT user_id, count(*) AS n FROM p GROUP BY user_id),
q AS (SELECT product_id, count(*) AS n FROM p GROUP BY product_id)
SELECT 'user' AS side, count(*) AS n_members, avg(n) AS mean, CAST(median(n) AS DOUBLE) AS median FROM u
UNION ALL
SELECT 'product', count(*), avg(n), CAST(median(n) AS DOUBLE) FROM q
"""


def hist_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-bin histogram of distinct products per purchasing user."""
    per_user = purchase_pairs(shop_events(spark, data_dir)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_products"))
    return per_user.groupBy("n_products").agg(F.count(F.lit(1)).alias("n_users"))


HIST_PRODUCTS_PER_USER_SQL = """
SELECT n_products, count(*) AS n_users FROM (
  SELECT user_id, count(DISTINCT product_id) AS n_products FROM shop_events
  WHERE lower(trim(event_type)) = 'purchase' GROUP BY user_id) GROUP BY n_products
"""


def hist_purchases_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-bin histogram of distinct buyers per purchased product."""
    per_product = purchase_pairs(shop_events(spark, data_dir)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_buyers"))
    return per_product.groupBy("n_buyers").agg(F.count(F.lit(1)).alias("n_products"))


HIST_PURCHASES_PER_PRODUCT_SQL = """
SELECT n_buyers, count(*) AS n_products FROM (
  SELECT product_id, count(DISTINCT user_id) AS n_buyers FROM shop_events
  WHERE lower(trim(event_type)) = 'purchase' GROUP BY product_id) GROUP BY n_buyers
"""


def price_histograms_of(products: DataFrame, widths=PRICE_BIN_WIDTHS) -> DataFrame:
    """Product price histograms for several bin widths in one pass."""
    w = F.explode(F.array(*[F.lit(x) for x in widths])).alias("width")
    priced = products.filter(F.col("price").isNotNull()).select("price", w)
    binned = priced.select(F.col("width").cast("int").alias("width"),
                           (F.floor(F.col("price") / F.col("width")) * F.col("width")).cast("double").alias("bin_start"))
    return binned.groupBy("width", "bin_start").agg(F.count(F.lit(1)).alias("n_products"))


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of first-row product prices at widths 5, 10, 25 and 50."""
    return price_histograms_of(first_row_attributes(shop_events(spark, data_dir)))


PRICE_HISTOGRAMS_SQL = f"""
WITH d AS ({_PRODUCT_DIM_FIRST_SQL})
SELECT CAST(w.width AS INTEGER) AS width, CAST(floor(d.price / w.width) * w.width AS DOUBLE) AS bin_start,
       count(*) AS n_products
FROM d, (VALUES (5), (10), (25), (50)) w(width)
WHERE d.price IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- matrix views

def user_product_counts_of(events: DataFrame) -> DataFrame:
    """Long-form count matrix: events, views and purchases per occurring (user, product)."""
    return events.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(is_view()).alias("n_views"),
        F.count_if(is_purchase()).alias("n_purchases"))


def user_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event, view and purchase counts for each user and product ever paired."""
    return user_product_counts_of(shop_events(spark, data_dir))


USER_PRODUCT_COUNTS_SQL = """
SELECT user_id, product_id, count(*) AS n_events,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS n_views,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS n_purchases
FROM shop_events GROUP BY user_id, product_id
"""


def matrix_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column sums of the binary purchase matrix."""
    pairs = purchase_pairs(shop_events(spark, data_dir))
    users = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "n")
    products = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("product").alias("side"), F.col("product_id").alias("id"), "n")
    return users.unionByName(products)


MATRIX_MARGINS_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase')
SELECT 'user' AS side, user_id AS id, count(*) AS n FROM p GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*) FROM p GROUP BY product_id
"""


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, products, cells, non-zeros and density of the binary purchase matrix."""
    pairs = purchase_pairs(shop_events(spark, data_dir))
    s = pairs.agg(F.count_distinct("user_id").alias("n_users"),
                  F.count_distinct("product_id").alias("n_products"),
                  F.count(F.lit(1)).alias("nnz"))
    cells = F.col("n_users") * F.col("n_products")
    return s.select("n_users", "n_products", cells.alias("cells"), "nnz", ratio("nnz", cells).alias("density"))


MATRIX_DENSITY_SQL = """
WITH p AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
s AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products, count(*) AS nnz FROM p)
SELECT n_users, n_products, n_users * n_products AS cells, nnz,
       CAST(nnz AS DOUBLE) / NULLIF(n_users * n_products, 0) AS density FROM s
"""


# ---------------------------------------------------------------- approximate

def approx_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users and purchasers (1 % relative error target)."""
    events = shop_events(spark, data_dir)
    return events.agg(
        F.approx_count_distinct("user_id", 0.01).alias("users"),
        F.approx_count_distinct(F.when(is_purchase(), F.col("user_id")), 0.01).alias("purchasers"))


def approx_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of purchase rows per purchasing user (rank error 1e-4)."""
    per_user = purchases_per_user(shop_events(spark, data_dir))
    qs = list(QUANTILES)
    est = per_user.agg(F.percentile_approx("n_purchases", qs, 10000).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))


# ---------------------------------------------------------------- sessions

def funnel_by_category(events: DataFrame) -> DataFrame:
    """Sessions per category that viewed, filled a cart, bought, or left a cart behind.

    A session's rows are reduced to three flags per category before they are
    counted.  Rows without a session only help to name their category: by the
    smallest of its codes, or null if it has none.
    """
    flags = [F.max(event_kind() == kind).alias(name)
             for kind, name in (("view", "viewed"), ("cart", "carted"), ("purchase", "bought"))]
    sessions = events.filter("user_session is not null").groupBy("category_id", "user_session").agg(*flags)
    counts = sessions.groupBy("category_id").agg(
        *[F.count_if(F.col(c)).alias(c) for c in ("viewed", "carted", "bought")],
        F.count_if(F.col("carted") & ~F.col("bought")).alias("abandoned"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("_both"))
    codes = (events.filter(~is_blank("category_code")).select("category_id", "category_code").distinct()
             .groupBy("category_id").agg(F.min("category_code").alias("category_code")))
    return counts.join(codes, "category_id", "left").select(
        "category_id", "category_code", "viewed", "carted", "bought", "abandoned",
        ratio("_both", "viewed").alias("buy_rate"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where shoppers drop out: views, carts, purchases and abandoned carts by category, counted in sessions."""
    return funnel_by_category(shop_events(spark, data_dir))


SESSION_FUNNEL_SQL = """
WITH s AS (SELECT category_id, user_session, bool_or(lower(trim(event_type)) = 'view') AS v,
                  bool_or(lower(trim(event_type)) = 'cart') AS c, bool_or(lower(trim(event_type)) = 'purchase') AS b
           FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1, 2),
n AS (SELECT category_id, min(category_code) AS category_code FROM shop_events
      WHERE trim(category_code) <> '' GROUP BY 1)
SELECT s.category_id, any_value(n.category_code) AS category_code, count(*) FILTER (v) AS viewed,
       count(*) FILTER (c) AS carted, count(*) FILTER (b) AS bought, count(*) FILTER (c AND NOT b) AS abandoned,
       CAST(count(*) FILTER (v AND b) AS DOUBLE) / nullif(count(*) FILTER (v), 0) AS buy_rate
FROM s LEFT JOIN n ON n.category_id = s.category_id GROUP BY s.category_id
"""
