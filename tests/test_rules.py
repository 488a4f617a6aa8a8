import pytest
from pyspark.sql import functions as F

from shoplens.plans import cf as C
from shoplens.plans import rules as R
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feature_rules_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    n = assert_same(R.feature_rules(spark, data_dir), R.FEATURE_RULES_SQL, data_dir, rel=1e-6)
    assert n > 0


def test_approx_similarity_against_exact(spark, sf001):
    exact = {(r["product_a"], r["product_b"]): r["jaccard"]
             for r in C.item_similarity_jaccard(spark, sf001).filter(F.col("jaccard") >= 0.3).collect()}
    approx = {(r["product_a"], r["product_b"]): r["jaccard"]
              for r in R.approx_item_similarity(spark, sf001).collect()}
    wanted = {k for k, v in exact.items() if v >= 0.5}
    assert len(wanted & set(approx)) >= 0.9 * len(wanted)
    for k, v in approx.items():
        assert k in exact and abs(v - exact[k]) <= 0.2 * exact[k]


def test_hybrid_and_count_based_lists(spark, sf001):
    from shoplens.plans.explore import purchase_pairs
    from shoplens.sources.tables import shop_events
    events = shop_events(spark, sf001)
    hyb = C.hybrid_top_n(events)
    rows = hyb.collect()
    assert rows and all(0 < r["score"] <= 1.0 + 1e-12 and 1 <= r["rank"] <= 10 for r in rows)
    bought = {(r["user_id"], r["product_id"]) for r in purchase_pairs(events).collect()}
    assert not any((r["user_id"], r["product_id"]) in bought for r in rows)
    counts = C.ubcf_counts_top_n(events, nn=50).collect()
    assert {r["normalization"] for r in counts} <= {"center", "z"}
    per_user = {}
    for r in counts:
        per_user.setdefault((r["normalization"], r["user_id"]), []).append((r["rank"], r["score"]))
    for ranks in per_user.values():
        ranks.sort()
        assert [x for x, _ in ranks] == list(range(1, len(ranks) + 1))
        # Lists are ordered by scores of 9 decimals.
        assert [round(s, 9) for _, s in ranks] == sorted((round(s, 9) for _, s in ranks), reverse=True)
