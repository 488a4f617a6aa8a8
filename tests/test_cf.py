import pytest
from shoplens.plans import cf as C
from tests.oracle import assert_same

CASES = [
    (C.item_similarity_jaccard, C.ITEM_SIMILARITY_JACCARD_SQL),
    (C.user_similarity_jaccard, C.USER_SIMILARITY_JACCARD_SQL),
    (C.similarity_metrics, C.SIMILARITY_METRICS_SQL),
    (C.ibcf_topn, C.IBCF_TOPN_SQL),
    (C.ubcf_topn, C.UBCF_TOPN_SQL),
    (C.neighbour_probability, C.NEIGHBOUR_PROBABILITY_SQL),
    (C.hybrid_topn, C.HYBRID_TOPN_SQL),
    (C.popular_topn, C.POPULAR_TOPN_SQL),
    (C.random_topn, C.RANDOM_TOPN_SQL),
    (C.item_similarity_cosine, C.ITEM_SIMILARITY_COSINE_SQL),
    (C.serve_all_shoppers, C.SERVE_ALL_SHOPPERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, rel=1e-6)


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, product_id bigint")


def test_measures_by_hand(spark):
    # Three users, four products with known overlaps.
    pairs = _pairs(spark, [(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 12), (3, 13)])
    got = {(r["product_a"], r["product_b"]): r for r in C.similarity_measures(pairs).collect()}
    r = got[(10, 11)]
    assert r["jaccard"] == pytest.approx(1.0) and r["cosine"] == pytest.approx(1.0)
    assert r["manhattan"] == 0 and r["euclidean"] == 0
    r = got[(11, 12)]
    assert r["jaccard"] == pytest.approx(1 / 3) and r["cosine"] == pytest.approx(1 / 2)
    assert r["manhattan"] == 2
    assert r["pearson"] == pytest.approx((3 * 1 - 2 * 2) / (2 * 1 * 2 * 1) ** 0.5)
    assert (10, 13) not in got


@pytest.mark.parametrize("k", [1, 5, 30, 100])
def test_nearest_users_when_everyone_bought_the_same_product(spark, k):
    # Product 1 is in every basket, 2 to 5 in many; the others vary.  User 60 bought nothing else.
    rows = {(u, 1) for u in range(1, 61)} | {(u, p) for p in (2, 3, 4, 5) for u in range(1, 60) if u * p % 7 < 4}
    rows |= {(u, 10 + (u * j) % 23) for u in range(1, 60) for j in range(u % 4)}
    baskets = {}
    for u, p in rows:
        baskets.setdefault(u, set()).add(p)
    want = set()
    for u, mine in baskets.items():
        sims = [(-len(mine & b) / len(mine | b), v) for v, b in baskets.items() if v != u and mine & b]
        want |= {(u, v, round(-s, 9)) for s, v in sorted(sims)[:k]}
    got = C.user_neighbours(_pairs(spark, sorted(rows)), k).collect()
    assert {(r["src"], r["dst"], round(r["sim"], 9)) for r in got} == want and len(got) == len(want)


def test_crowded_keys_give_the_same_pairs_in_blocks(spark):
    rows = [(u, p) for u in range(1, 30) for p in range(1, 12) if (u * p) % 7 < 3 or p == 1]
    whole, cut = (C.cooccurrence(_pairs(spark, rows), "product_id", "user_id", block).collect() for block in (1000, 4))
    assert sorted(map(tuple, whole)) == sorted(map(tuple, cut)) and len(cut) == 29 * 28 / 2


def test_popular_matches_brute_force(spark):
    pairs = _pairs(spark, [(u, p) for u in range(1, 30) for p in range(1, 40) if (u * p) % 7 < 3])
    got = {(r["user_id"], r["rank"]): r["product_id"] for r in C.popular_top_n(pairs, 5).collect()}
    rows = pairs.collect()
    pop = {}
    for r in rows:
        pop[r["product_id"]] = pop.get(r["product_id"], 0) + 1
    order = sorted(pop, key=lambda p: (-pop[p], p))
    bought = {}
    for r in rows:
        bought.setdefault(r["user_id"], set()).add(r["product_id"])
    want = {}
    for u, b in bought.items():
        for i, p in enumerate([p for p in order if p not in b][:5]):
            want[(u, i + 1)] = p
    assert got == want


def test_blocks_rank_like_separate_runs(spark):
    # Two blocks with overlapping user and product numbers; user 99 of block 1 has bought nothing.
    rows = [(b, u, p) for b in (0, 1) for u in range(1, 12) for p in range(1, 15) if (u * p + b) % 5 < 2]
    pairs = spark.createDataFrame(rows, "blk int, user_id bigint, product_id bigint")
    users = spark.createDataFrame([(b, u) for b, u, _ in rows] + [(1, 99)], "blk int, user_id bigint")
    tagged = pairs.selectExpr("blk", "user_id * 2 + blk AS user_id", "product_id * 2 + blk AS product_id")
    tagged_users = users.selectExpr("blk", "user_id * 2 + blk AS user_id")
    for job in (lambda p, u, **kw: C.popular_top_n(p, 4, users=u, **kw).select("user_id", "rank", "product_id"),
                lambda p, u, **kw: C.random_top_n(p, 4, users=u, **kw)):
        got = {tuple(r) for r in job(tagged, tagged_users, block="blk").collect()}
        want = set()
        for b in (0, 1):
            part = tagged.filter(f"blk = {b}").select("user_id", "product_id")
            part_users = tagged_users.filter(f"blk = {b}").select("user_id")
            want |= {tuple(r) for r in job(part, part_users).collect()}
        assert got == want
        assert {u for u, _, _ in got} >= {99 * 2 + 1}


def test_random_lists_are_full_and_unseen(spark):
    # Eight products (not a prime count); user 1 bought seven, user 2 one, user 3 bought one product twice.
    rows = [(1, p) for p in range(1, 8)] + [(2, 8), (3, 5), (3, 5)] + [(4, p) for p in (2, 4, 6, 8)]
    pairs = spark.createDataFrame(rows, "user_id bigint, product_id bigint")
    got = C.random_top_n(pairs, 4).collect()
    lists = {}
    for r in got:
        lists.setdefault(r["user_id"], []).append((r["rank"], r["product_id"]))
    bought = {}
    for u, p in rows:
        bought.setdefault(u, set()).add(p)
    for u, b in bought.items():
        items = [p for _, p in sorted(lists.get(u, []))]
        assert [k for k, _ in sorted(lists.get(u, []))] == list(range(1, len(items) + 1))
        assert len(items) == len(set(items)) == min(4, 8 - len(b))
        assert not set(items) & b and set(items) <= set(range(1, 9))
    assert sorted(map(tuple, got)) == sorted(map(tuple, C.random_top_n(pairs, 4).collect()))


def test_order_of_addition_does_not_change_a_list(spark):
    from pyspark.sql import functions as F

    from shoplens.plans.cf import rank_unseen
    sums = [(1, 7, 0.1 + 0.2 + 0.3), (1, 5, 0.3 + 0.2 + 0.1), (2, 7, 0.3 + 0.2 + 0.1), (2, 5, 0.1 + 0.2 + 0.3)]
    assert sums[0][2] != sums[1][2]
    scores = spark.createDataFrame(sums, "user_id long, product_id long, score double")
    lists = rank_unseen(scores, scores.filter(F.lit(False)).select("user_id", "product_id"), 2).collect()
    assert {(r["user_id"], r["product_id"]): r["rank"] for r in lists} == {(1, 5): 1, (1, 7): 2, (2, 5): 1, (2, 7): 2}


def test_everyone_gets_a_list(spark):
    # Made-up log: users 1 and 2 bought products 1 and 2, user 3 only product 3; user 4 viewed product 1 and user 5 put it in a cart.
    log = [(1, 1, "purchase"), (1, 2, "purchase"), (2, 1, "purchase"), (2, 2, "purchase"), (3, 3, "purchase"), (4, 1, "view"), (5, 1, "cart")]
    events = spark.createDataFrame(log, "user_id bigint, product_id bigint, event_type string")
    neighbours = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "src bigint, dst bigint, sim double")
    got = {(r["user_id"], r["rank"]): (r["product_id"], r["source"]) for r in C.lists_for_everyone(events, neighbours, 2).collect()}
    assert got == {(1, 1): (3, "popular"), (2, 1): (3, "popular"), (3, 1): (1, "popular"), (3, 2): (2, "popular"),
                   (4, 1): (2, "similar"), (4, 2): (1, "popular"), (5, 1): (1, "popular"), (5, 2): (2, "popular")}
