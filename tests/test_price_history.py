import pytest

from shoplens.plans import price_history as P
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_turnover_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same(P.turnover_at_valid_price(spark, data_dir), P.TURNOVER_AT_VALID_PRICE_SQL, data_dir) > 0


def test_periods_and_turnover_by_hand(spark):
    # Made-up prices: product 1 goes from 5 to 8 and back; zero, negative, infinite and missing prices don't count.
    log = [(1, 10, 5.0), (1, 20, 5.0), (1, 30, 8.0), (1, 30, 7.0), (1, 40, 5.0), (1, 35, 0.0), (1, 36, float("inf")),
           (1, 37, float("nan")), (1, 38, None), (1, 39, -2.0), (2, 10, None)]
    events = spark.createDataFrame(log, "product_id long, s long, price double").selectExpr(
        "product_id", "timestamp_seconds(s) AS event_time", "price")
    periods = P.price_periods(events)
    rows = periods.selectExpr("product_id", "price", "unix_seconds(valid_from)", "unix_seconds(valid_to)").collect()
    assert sorted(map(tuple, rows)) == [(1, 5.0, 10, 30), (1, 5.0, 40, None), (1, 8.0, 30, 40)]
    sales = [(1, 1), (1, 29), (1, 30), (1, 30), (1, 99), (2, 50)]
    bought = spark.createDataFrame(sales, "product_id long, s long").selectExpr(
        "timestamp_seconds(s) AS event_time", "' Purchase' AS event_type", "product_id", "7L AS user_id", "CAST(NULL AS string) AS user_session")
    got = P.turnover_by_month(bought, periods).collect()
    assert sorted(map(tuple, got)) == [("1970-01", 1, 4, 23.0, 20.0), ("1970-01", 2, 1, 0.0, 0.0)]
