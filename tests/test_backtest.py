"""Forecasts of a month that is held back."""

import datetime

from shoplens.plans import backtest as B
from shoplens.sources.tables import SHOP_EVENTS_SCHEMA, shop_events
from tests.oracle import assert_same


def test_popular_forecast_matches_sql(spark, sf001, tmp_path):
    found = B.backtest(shop_events(spark, sf001), str(tmp_path / "lists")).persist()
    assert_same(found.select("n", "n_users", "popular_tpr"), B.POPULAR_FORECAST_SQL, sf001)
    for name in B.RANKINGS:
        rates = [r[f"{name}_tpr"] for r in found.orderBy("n").collect()]
        assert rates == sorted(rates) and 0 <= rates[0] and rates[-1] <= 1
    lists = spark.read.parquet(str(tmp_path / "lists"))
    known = B.cut_by_month(shop_events(spark, sf001)).filter("n_bought > 0")
    assert lists.join(known, ["user_id", "product_id"]).count() == 0
    assert lists.join(known.select("product_id").distinct(), "product_id", "left_anti").count() == 0


def log(spark, rows):
    """A made-up log of two months: (month, type, user, product)."""
    return spark.createDataFrame([(datetime.datetime(2026, month, 5, tzinfo=datetime.timezone.utc), kind, product, 1, None, None, 1.0, user, None,
                                   datetime.datetime(2026, month, 6, tzinfo=datetime.timezone.utc)) for month, kind, user, product in rows], SHOP_EVENTS_SCHEMA)


def test_rates_of_a_small_log(spark, tmp_path):
    # Two groups of shoppers with tastes of their own; only views tell what users 1 and 11 will buy.
    rows = [(3, "purchase", g * 10 + u, g * 100 + p) for g in (0, 1) for u in range(2, 8) for p in range(6) if (u + p) % 3]
    rows += [(3, " Purchase", g * 10 + 1, g * 100) for g in (0, 1)] + [(3, "view", g * 10 + 1, g * 100 + p) for g in (0, 1) for p in (1, 2, 3)]
    rows += [(4, "PURCHASE", g * 10 + 1, g * 100 + p) for g in (0, 1) for p in (0, 1, 2)] + [(4, "purchase", 99, 1), (4, "view", 2, 0), (5, "view", 1, 5)]
    found = {r["n"]: r for r in B.backtest(log(spark, rows * 2), str(tmp_path / "lists")).collect()}
    assert {r["n_users"] for r in found.values()} == {2}
    # Products 0 and 100 have five buyers and the others four, so user 1's truth has ranks 2 and 3, and user 11's ranks 7 and 8.
    assert [found[n]["popular_tpr"] for n in (1, 3, 5, 10)] == [0.0, 0.5, 0.5, 1.0]
    assert found[3]["behaviour_tpr"] >= 0.5 and found[25]["purchases_tpr"] == 1


def test_nobody_to_test(spark, tmp_path):
    found = B.backtest(log(spark, [(3, "purchase", 1, 1), (3, "view", 1, 2)]), str(tmp_path / "lists")).collect()
    assert {(r["n_users"], r["popular_tpr"]) for r in found} == {(0, None)} and len(found) == 7
    assert B.backtest(log(spark, []), str(tmp_path / "none")).count() == 7
