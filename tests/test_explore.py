import pytest

from shoplens.plans import explore as X
from tests.oracle import assert_same

CASES = [
    (X.sql_report, X.SQL_REPORT_SQL),
    (X.event_type_counts, X.EVENT_TYPE_COUNTS_SQL),
    (X.total_users, X.TOTAL_USERS_SQL),
    (X.purchasing_users, X.PURCHASING_USERS_SQL),
    (X.total_purchases, X.TOTAL_PURCHASES_SQL),
    (X.mean_purchases, X.MEAN_PURCHASES_SQL),
    (X.sd_purchases, X.SD_PURCHASES_SQL),
    (X.unique_products_per_user, X.UNIQUE_PRODUCTS_PER_USER_SQL),
    (X.products_per_user, X.PRODUCTS_PER_USER_SQL),
    (X.purchases_by_category, X.PURCHASES_BY_CATEGORY_SQL),
    (X.category_others, X.CATEGORY_OTHERS_SQL),
    (X.top_categories, X.TOP_CATEGORIES_SQL),
    (X.purchase_dist_stats, X.PURCHASE_DIST_STATS_SQL),
    (X.hist_products_per_user, X.HIST_PRODUCTS_PER_USER_SQL),
    (X.hist_purchases_per_product, X.HIST_PURCHASES_PER_PRODUCT_SQL),
    (X.price_histograms, X.PRICE_HISTOGRAMS_SQL),
    (X.user_product_counts, X.USER_PRODUCT_COUNTS_SQL),
    (X.matrix_margins, X.MATRIX_MARGINS_SQL),
    (X.matrix_density, X.MATRIX_DENSITY_SQL),
    (X.session_funnel, X.SESSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_approx_users_within_bound(spark, sf001):
    got = X.approx_total_users(spark, sf001).first()
    exact_users = X.total_users(spark, sf001).first()["users"]
    exact_buyers = X.purchasing_users(spark, sf001).first()["purchasers"]
    assert abs(got["users"] - exact_users) <= 0.05 * exact_users
    assert abs(got["purchasers"] - exact_buyers) <= 0.05 * exact_buyers


def test_approx_quantiles_rank_error(spark, sf001):
    counts = sorted(r["n_purchases"] for r in X.purchases_per_user(
        X.shop_events(spark, sf001)).collect())
    m = len(counts)
    for row in X.approx_purchase_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == row["value"]]
        assert ranks, row
        target = row["q"] * m
        assert min(abs(r - target) for r in ranks) <= 0.01 * m + 1


def test_global_rank_is_gap_free(spark):
    from pyspark.sql import functions as F
    from shoplens.operators.ranking import global_row_number
    df = spark.range(0, 5000, numPartitions=7).withColumn("v", (F.col("id") * 7919) % 101)
    ranked = global_row_number(df.repartition(5), [F.col("v").desc(), F.col("id")], "rank")
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    expected = sorted(((-(i * 7919 % 101), i) for i in range(5000)))
    assert [(-r["v"], r["id"]) for r in rows] == expected


def test_global_rank_keeps_all_rows_of_wide_tables(spark):
    from pyspark.sql import functions as F
    from shoplens.operators.ranking import global_row_number
    from shoplens.operators.storage import stored
    wide = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), F.repeat(
        F.sha2((-F.col("id")).cast("string"), 256), F.lit(8)).alias("wide"))
    ranked = global_row_number(stored(wide, "wide"), [F.col("key")], "rank").orderBy("rank").toPandas()
    assert ranked["rank"].tolist() == list(range(1, 60_001)) and ranked["key"].is_monotonic_increasing and ranked["wide"].nunique() == 60_000
