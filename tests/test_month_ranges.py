import pytest
from pyspark.sql import functions as F

from shoplens.plans import month_ranges as M
from shoplens.sources.tables import shop_events
from tests.oracle import duckdb_frame


def check(found, exact) -> None:
    found, exact = ({(r.first_month, r.last_month): (r.users, r.purchasers) for r in t.itertuples()} for t in (found, exact))
    assert found.keys() == exact.keys() and found
    assert all(abs(a - b) <= 0.05 * b for k in exact for a, b in zip(found[k], exact[k]))


@pytest.mark.parametrize("which", ["sf0001", "sf001"])
def test_ranges_are_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check(M.shoppers_by_month_range(spark, data_dir).toPandas(), duckdb_frame(M.EXACT_SHOPPERS_SQL, data_dir))


def test_a_reloaded_month_replaces_its_own_summary(spark, tmp_path):
    """Five made-up months, in each 3000 users of whom half come back in the next month."""
    def month(k: int, first: int):
        return spark.range(first, first + 3000).select(
            F.to_timestamp(F.lit(f"2026-0{k}-11")).alias("event_time"), F.col("id").alias("user_id"),
            F.when(F.lit(k == 3), "view").when(F.col("id") % 3 == 0, " Purchase").otherwise("view").alias("event_type"))

    path = str(tmp_path / "summaries")
    M.add_summaries(month(2, 90_000).union(month(3, 3000)), path)
    for k in (1, 2, 4, 5):
        M.add_summaries(month(k, (k - 1) * 1500).union(month(k, (k - 1) * 1500)), path)
    rows = {(r["first_month"][-1], r["last_month"][-1]): r for r in M.shoppers_in_ranges(M.month_summaries(spark, path)).collect()}
    assert len(rows) == 15 and rows["3", "3"]["purchasers"] == 0
    for (a, b), r in rows.items():
        assert abs(r["users"] - 1500 * (int(b) - int(a) + 2)) <= 0.05 * r["users"]
