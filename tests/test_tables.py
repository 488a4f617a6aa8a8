import pytest

from shoplens.plans import matrix as M
from shoplens.plans import quality as Q
from shoplens.sources.tables import SHOP_EVENTS_SCHEMA


def test_purchase_head_small_n(spark, sf001):
    from shoplens.plans.explore import purchases
    from shoplens.sources.tables import shop_events
    head = M.head_in_time_order(purchases(shop_events(spark, sf001)), 37).orderBy("rank").collect()
    assert [r["rank"] for r in head] == list(range(1, 38))
    keys = [(r["event_time"], r["received_at"], r["user_id"], r["product_id"]) for r in head]
    assert keys == sorted(keys)


def test_unpivot_wide_drops_holes_and_zeros(spark):
    wide = spark.createDataFrame([(1, 1, 0, None), (2, None, None, None), (3, 0, 1, 1)],
                                 "user_id bigint, p01 int, p02 int, p03 int")
    got = {tuple(r) for r in M.unpivot_wide(wide, "user_id", "column", "v").collect()}
    assert got == {(1, "p01", 1), (3, "p02", 1), (3, "p03", 1)}
    kept = {tuple(r) for r in M.unpivot_wide(wide, "user_id", "column", "v", drop_zero=False).collect()}
    assert kept == got | {(1, "p02", 0), (3, "p01", 0)}


def test_equal_rows_are_grouped_after_the_shuffle_only(spark, capsys):
    row = (None, "view", 1, 2, None, "", 3.0, 4, None, None)
    events = spark.createDataFrame([row, row, (*row[:5], None, *row[6:])], SHOP_EVENTS_SCHEMA)
    groups = Q.duplicate_groups(events)
    assert [tuple(r) for r in groups.collect()] == [(*row, 2)]
    groups.explain()
    above, shuffle, below = capsys.readouterr().out.rpartition("Exchange")
    assert shuffle and "Aggregate" in above and "Aggregate" not in below
