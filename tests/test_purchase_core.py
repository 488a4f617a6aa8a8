"""Core levels against plain peeling, level by level."""

import random
from collections import Counter

import pytest

from shoplens.plans import purchase_core as C
from shoplens.plans.matrix import filter_users_products
from tests.oracle import duckdb_frame


def peeled(pairs: dict) -> dict:
    levels, k = dict.fromkeys(pairs, 0), 1
    while pairs:
        while True:
            users, products = Counter(), Counter()
            for (u, p), n in pairs.items():
                users[u] += n
                products[p] += n
            kept = {(u, p): n for (u, p), n in pairs.items() if users[u] > k and products[p] > 3 * k}
            if len(kept) == len(pairs):
                break
            pairs = kept
        levels |= dict.fromkeys(pairs, k)
        k += 1
    return levels


@pytest.mark.parametrize("seed", [1, 2])
def test_levels_of_random_purchases(spark, seed):
    draw = random.Random(seed)
    pairs = Counter((int(draw.paretovariate(0.8)) % 40, int(draw.paretovariate(0.6)) % 25) for _ in range(900))
    # A chain in which each user holds up the next product.
    pairs |= Counter({(100 + i, 100 + i + j): 2 for i in range(12) for j in (0, 1)})
    rows = spark.createDataFrame([(*k, n) for k, n in pairs.items()], "user_id long, product_id long, n_rows long")
    found = {(r["user_id"], r["product_id"]): r["level"] for r in C.purchase_levels(rows).collect()}
    assert found == peeled(dict(pairs)) and max(found.values()) > 5


def test_core_of_the_log(spark, sf001):
    levels = C.stable_purchase_core(spark, sf001).persist()
    rows = duckdb_frame("SELECT user_id, product_id, count(*) AS n FROM shop_events WHERE lower(trim(event_type)) = 'purchase' GROUP BY ALL", sf001)
    pairs = {(r.user_id, r.product_id): r.n for r in rows.itertuples()}
    assert {(r["user_id"], r["product_id"]): r["level"] for r in levels.collect()} == peeled(pairs)
    assert C.core_triples(levels).exceptAll(filter_users_products(spark, sf001)).count() == 0


def test_no_purchases(spark):
    assert C.purchase_levels(spark.createDataFrame([], "user_id long, product_id long, n_rows long")).count() == 0
