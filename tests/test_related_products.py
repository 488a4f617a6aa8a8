import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import utc_month
from shoplens.plans import related_products as R
from shoplens.sources.tables import shop_events
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lists_equal_a_fresh_count(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(R.related_products_monthly(spark, data_dir), R.RELATED_PRODUCTS_MONTHLY_SQL, data_dir)


def test_reruns_late_months_and_changed_months(spark, sf0001, tmp_path, monkeypatch):
    events, out = shop_events(spark, sf0001), str(tmp_path / "tables")
    merged, plain = [], R.merge_purchases
    monkeypatch.setattr(R, "merge_purchases", lambda bought, out, done, load: merged.append(load[6:13]) or plain(bought, out, done, load))
    first = events.filter(utc_month("received_at") == "2026-03")
    R.merge_months(first, out)
    R.merge_months(events, out)
    months = sorted(r[0] for r in events.select(utc_month("received_at")).distinct().collect())
    assert merged == months
    lists = R.merge_months(events, out)
    assert_same(lists, R.RELATED_PRODUCTS_MONTHLY_SQL, sf0001)
    assert merged == months
    # Without a few rows of April, April and all later months are merged again, and March is not.
    R.merge_months(events.filter((utc_month("received_at") != "2026-04") | (F.col("user_id") % 9 != 0)), out)
    assert merged == months + months[1:]
