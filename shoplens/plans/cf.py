"""Neighbourhood recommenders on the binary purchase matrix.

Similarities come from one co-occurrence self-join of the long pair table
on the shared key (users for item-item, products for user-user), kept only
for a < b and aggregated map-side.  All five measures (Jaccard, cosine,
Pearson, Euclidean, Manhattan) follow from the counts (n_a, n_b, c, M) of
binary data, so one pass serves all of them.  Neighbour lists are
``row_number() <= k`` windows, which Spark limits per partition before the
shuffle.  A key shared by a very large group (one product bought by a third
of all users) gives a number of pairs that grows with its square.  Jobs that
list all pairs split such a key into blocks, each a task of its own.  Nearest
users are found without pairing up the buyers of popular products.

Every recommender returns (user_id, rank, product_id, score) for products
the user has not bought, ranked by score descending, then product_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_view
from shoplens.operators.crowd_votes import crowd_votes, nearest_in_crowd
from shoplens.operators.near_baskets import near_baskets
from shoplens.operators.ranking import global_row_number, top_n_per_group
from shoplens.operators.storage import stored
from shoplens.plans.explore import purchase_pairs
from shoplens.plans.matrix import ALIGNED_VIEWS_SQL, aligned_view_pairs, centered_counts
from shoplens.session import run_dir
from shoplens.sources.tables import shop_events

IBCF_K = 5
UBCF_NN = 500
# A key with more rows than this is joined with itself in several tasks.
BLOCK_ROWS = 10_000
CROWDED_KEYS = 10_000
DEFAULT_N = 10
SERVED_N = 15
DEFAULT_SEED = 42
HYBRID_WEIGHTS = (0.8, 0.2)


# ---------------------------------------------------------------- similarity

def meeting_rows(rows: DataFrame, key: str, item: str, values: Sequence[str] = (),
                 block: int = BLOCK_ROWS) -> DataFrame:
    """Rows joined with each other on ``key``: items a < b, and each value column as x_<name> and y_<name>.

    The rows of a crowded key are cut into blocks by item, and each pair of
    blocks meets under a join key of its own, so no task gets all pairs of a
    popular product.
    """
    blocks = (rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
              .filter("_blocks > 1").orderBy(F.desc("_blocks"), key).limit(CROWDED_KEYS))
    cut = rows.join(F.broadcast(blocks), key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = cut.select(key, own.alias("_i"), every.alias("_j"), F.col(item).alias("a"),
                      *[F.col(v).alias(f"x_{v}") for v in values])
    right = cut.select(key, every.alias("_i"), own.alias("_j"), F.col(item).alias("b"),
                       *[F.col(v).alias(f"y_{v}") for v in values])
    return left.join(right, [key, "_i", "_j"]).filter(F.col("a") < F.col("b")).drop("_i", "_j")


def cooccurrence(pairs: DataFrame, key: str, item: str, block: int = BLOCK_ROWS) -> DataFrame:
    """(a, b, n_common, n_a, n_b) for item pairs a < b sharing at least one key."""
    sizes = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    common = (meeting_rows(pairs.select(key, item), key, item, block=block)
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common")))
    return (common
            .join(sizes.select(F.col(item).alias("a"), F.col("n").alias("n_a")), "a")
            .join(sizes.select(F.col(item).alias("b"), F.col("n").alias("n_b")), "b")
            .select("a", "b", "n_common", "n_a", "n_b"))


def jaccard(c: Column, n_a: Column, n_b: Column) -> Column:
    return c.cast("double") / (n_a + n_b - c).cast("double")


def jaccard_pairs(pairs: DataFrame, key: str, item: str) -> DataFrame:
    co = cooccurrence(pairs, key, item)
    return co.select("a", "b", "n_common",
                     jaccard(F.col("n_common"), F.col("n_a"), F.col("n_b")).alias("jaccard"))


def item_similarity_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of every pair of products with a common buyer."""
    sims = jaccard_pairs(purchase_pairs(shop_events(spark, data_dir)), "user_id", "product_id")
    return sims.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "n_common", "jaccard")


_PAIRS_SQL = "SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'"


def _jaccard_sql(key: str, item: str, prefix: str) -> str:
    return f"""
WITH p AS ({_PAIRS_SQL}), s AS (SELECT {item}, count(*) AS n FROM p GROUP BY {item}),
c AS (SELECT x.{item} AS a, y.{item} AS b, count(*) AS n_common FROM p x JOIN p y
      ON x.{key} = y.{key} AND x.{item} < y.{item} GROUP BY 1, 2)
SELECT c.a AS {prefix}_a, c.b AS {prefix}_b, c.n_common,
       CAST(c.n_common AS DOUBLE) / (sa.n + sb.n - c.n_common) AS jaccard
FROM c JOIN s sa ON sa.{item} = c.a JOIN s sb ON sb.{item} = c.b
"""


ITEM_SIMILARITY_JACCARD_SQL = _jaccard_sql("user_id", "product_id", "product")


def user_similarity_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of every pair of purchasing users with a common product."""
    sims = jaccard_pairs(purchase_pairs(shop_events(spark, data_dir)), "product_id", "user_id")
    return sims.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "n_common", "jaccard")


USER_SIMILARITY_JACCARD_SQL = _jaccard_sql("product_id", "user_id", "user")


def similarity_measures(pairs: DataFrame) -> DataFrame:
    """Jaccard, cosine, Pearson, Euclidean and Manhattan for co-bought product pairs."""
    m = pairs.agg(F.count_distinct("user_id").alias("M"))
    co = cooccurrence(pairs, "user_id", "product_id").crossJoin(F.broadcast(m))
    c, na, nb, mm = (F.col(x).cast("double") for x in ("n_common", "n_a", "n_b", "M"))
    root = F.sqrt(na * (mm - na) * nb * (mm - nb))
    return co.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"),
        (c / (na + nb - c)).alias("jaccard"),
        (c / F.sqrt(na * nb)).alias("cosine"),
        F.when(root != 0, (mm * c - na * nb) / root).alias("pearson"),
        F.sqrt(na + nb - 2 * c).alias("euclidean"),
        (na + nb - 2 * c).alias("manhattan"))


def similarity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five similarity measures for every co-bought product pair."""
    return similarity_measures(purchase_pairs(shop_events(spark, data_dir)))


SIMILARITY_METRICS_SQL = f"""
WITH p AS ({_PAIRS_SQL}), s AS (SELECT product_id, count(*) AS n FROM p GROUP BY product_id),
m AS (SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS M FROM p),
c AS (SELECT x.product_id AS a, y.product_id AS b, CAST(count(*) AS DOUBLE) AS c FROM p x JOIN p y
      ON x.user_id = y.user_id AND x.product_id < y.product_id GROUP BY 1, 2),
d AS (SELECT c.a, c.b, c.c, CAST(sa.n AS DOUBLE) AS na, CAST(sb.n AS DOUBLE) AS nb, m.M
      FROM c JOIN s sa ON sa.product_id = c.a JOIN s sb ON sb.product_id = c.b, m)
SELECT a AS product_a, b AS product_b, c / (na + nb - c) AS jaccard, c / sqrt(na * nb) AS cosine,
       CASE WHEN na * (M - na) * nb * (M - nb) <> 0
            THEN (M * c - na * nb) / sqrt(na * (M - na) * nb * (M - nb)) END AS pearson,
       sqrt(na + nb - 2 * c) AS euclidean, na + nb - 2 * c AS manhattan
FROM d
"""


def both_directions(sims: DataFrame, score: str) -> DataFrame:
    """(src, dst, score) rows in both directions from a < b pairs."""
    fwd = sims.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col(score).alias("sim"))
    back = sims.select(F.col("b").alias("src"), F.col("a").alias("dst"), F.col(score).alias("sim"))
    return fwd.unionByName(back)


def nearest(sims: DataFrame, k: int) -> DataFrame:
    """Each src keeps its k most similar dst (similarity descending, ties by dst)."""
    w = Window.partitionBy("src").orderBy(F.col("sim").desc(), F.col("dst").asc())
    return sims.filter(F.col("sim") > 0).withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= k).drop("_r")


def rank_unseen(scores: DataFrame, bought: DataFrame, n: int, score: str = "score") -> DataFrame:
    """Top-n (user, product) by score among products the user has not bought, score > 0.

    Scores count to 9 decimals: their last digits depend on the order in which similarities are added.
    """
    unseen = scores.filter(F.col(score) > 0).join(bought, ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.round(score, 9).desc(), F.col("product_id").asc())
    ranked = unseen.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "product_id", F.col(score).cast("double").alias(score))


# ---------------------------------------------------------------- item-based

def ibcf_scores(pairs: DataFrame, k: int = IBCF_K) -> DataFrame:
    """Score(u, j) = sum of sim(i, j) over bought i whose k-nearest list holds j."""
    sims = jaccard_pairs(pairs, "user_id", "product_id")
    kept = nearest(both_directions(sims, "jaccard"), k)
    bought = pairs.select("user_id", F.col("product_id").alias("src"))
    return (bought.join(kept, "src").groupBy("user_id", F.col("dst").alias("product_id"))
            .agg(F.sum("sim").alias("score")))


def ibcf_top_n(pairs: DataFrame, k: int = IBCF_K, n: int = DEFAULT_N, users: DataFrame | None = None) -> DataFrame:
    scores = ibcf_scores(pairs, k)
    if users is not None:
        scores = scores.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return rank_unseen(scores, pairs, n)


def ibcf_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based CF (Jaccard, 5 nearest items): top-10 unseen products per user."""
    return ibcf_top_n(purchase_pairs(shop_events(spark, data_dir)))


_RANK_UNSEEN_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS rank FROM (
    SELECT s.* FROM sc s WHERE s.score > 0 AND NOT EXISTS (
      SELECT 1 FROM p WHERE p.user_id = s.user_id AND p.product_id = s.product_id)))
WHERE rank <= {n}
"""

IBCF_TOPN_SQL = f"""
WITH p AS ({_PAIRS_SQL}), j AS ({ITEM_SIMILARITY_JACCARD_SQL}),
d AS (SELECT product_a AS src, product_b AS dst, jaccard AS sim FROM j
      UNION ALL SELECT product_b, product_a, jaccard FROM j),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY sim DESC, dst) AS r
      FROM d WHERE sim > 0) WHERE r <= {IBCF_K}),
sc AS (SELECT p.user_id, k.dst AS product_id, sum(k.sim) AS score FROM p JOIN k ON p.product_id = k.src
       GROUP BY 1, 2)
{_RANK_UNSEEN_SQL.format(n=DEFAULT_N)}
"""


NAMED_METRICS = ("cosine", "pearson")


def item_neighbours(pairs: DataFrame, metrics: Sequence[str] = NAMED_METRICS, k: int = IBCF_K) -> DataFrame:
    """(metric, src, dst, sim): each product's k most similar ones by each named measure."""
    stacked = ", ".join(f"'{m}', {m}" for m in metrics)
    sims = similarity_measures(pairs).selectExpr(
        "product_a", "product_b", f"stack({len(metrics)}, {stacked}) as (metric, sim)").filter("sim > 0")
    both = sims.selectExpr("metric", "product_a as src", "product_b as dst", "sim").union(
        sims.selectExpr("metric", "product_b", "product_a", "sim"))
    w = Window.partitionBy("metric", "src").orderBy(F.round("sim", 9).desc(), "dst")
    return both.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def metric_top_n(pairs: DataFrame, neighbours: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Per metric and user the n unseen products with the largest sum of similarities to bought ones."""
    scores = (pairs.select("user_id", F.col("product_id").alias("src")).join(neighbours, "src")
              .groupBy("metric", "user_id", F.col("dst").alias("product_id")).agg(F.sum("sim").alias("score"))
              .join(pairs, ["user_id", "product_id"], "left_anti"))
    w = Window.partitionBy("metric", "user_id").orderBy(F.round("score", 9).desc(), "product_id")
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("metric", "user_id", "rank", "product_id", "score")


def item_similarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based top-10 lists with cosine and with Pearson similarity; the neighbour lists are kept as a table."""
    pairs, out = purchase_pairs(shop_events(spark, data_dir)), run_dir(spark, "item_similarity_cosine")
    item_neighbours(pairs).write.parquet(f"{out}/neighbours")
    return metric_top_n(pairs, spark.read.parquet(f"{out}/neighbours"))


ITEM_SIMILARITY_COSINE_SQL = f"""
WITH p AS ({_PAIRS_SQL}), s AS ({SIMILARITY_METRICS_SQL}),
m AS (SELECT 'cosine' AS metric, product_a AS a, product_b AS b, cosine AS sim FROM s
      UNION ALL SELECT 'pearson', product_a, product_b, pearson FROM s),
d AS (SELECT metric, a AS src, b AS dst, sim FROM m WHERE sim > 0 UNION ALL SELECT metric, b, a, sim FROM m WHERE sim > 0),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY metric, src ORDER BY round(sim, 9) DESC, dst) AS r FROM d)
      WHERE r <= {IBCF_K}),
sc AS (SELECT k.metric, p.user_id, k.dst AS product_id, sum(k.sim) AS score FROM p JOIN k ON p.product_id = k.src
       WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.user_id = p.user_id AND q.product_id = k.dst) GROUP BY 1, 2, 3)
SELECT metric, user_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, user_id ORDER BY round(score, 9) DESC, product_id) AS rank FROM sc)
WHERE rank <= {DEFAULT_N}
"""


# ---------------------------------------------------------------- user-based

def user_neighbours(pairs: DataFrame, nn: int = UBCF_NN) -> DataFrame:
    """(src user, dst user, sim): each user's nn most Jaccard-similar users."""
    baskets = stored(pairs.select(F.lit(0).alias("fold"), "user_id", "product_id"), "pairs")
    sim = jaccard(F.col("c"), F.col("n_src"), F.col("n_dst")).alias("sim")
    return nearest(near_baskets(baskets, nn).select("src", "dst", sim), nn)


def neighbour_scores(neighbours: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score(u, j) = sum of sim(u, v) over neighbours v with pair (v, j); also the voter count."""
    held = pairs.select(F.col("user_id").alias("dst"), "product_id")
    return (neighbours.join(held, "dst").groupBy(F.col("src").alias("user_id"), "product_id")
            .agg(F.sum("sim").alias("score"), F.count(F.lit(1)).alias("voters")))


def ubcf_top_n(pairs: DataFrame, nn: int = UBCF_NN, n: int = DEFAULT_N, users: DataFrame | None = None) -> DataFrame:
    neighbours = user_neighbours(pairs, nn)
    if users is not None:
        neighbours = neighbours.join(users.select(F.col("user_id").alias("src")).distinct(), "src", "left_semi")
    return rank_unseen(neighbour_scores(neighbours, pairs), pairs, n)


def ubcf_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based CF (Jaccard, 500 nearest users): top-10 unseen products per user."""
    return ubcf_top_n(purchase_pairs(shop_events(spark, data_dir)))


_NEIGHBOURS_SQL = f"""
WITH j AS ({USER_SIMILARITY_JACCARD_SQL}),
d AS (SELECT user_a AS src, user_b AS dst, jaccard AS sim FROM j UNION ALL SELECT user_b, user_a, jaccard FROM j)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY sim DESC, dst) AS r
               FROM d WHERE sim > 0) WHERE r <= {UBCF_NN}
"""

UBCF_TOPN_SQL = f"""
WITH p AS ({_PAIRS_SQL}), k AS ({_NEIGHBOURS_SQL}),
sc AS (SELECT k.src AS user_id, p.product_id, sum(k.sim) AS score FROM k JOIN p ON p.user_id = k.dst
       GROUP BY 1, 2)
{_RANK_UNSEEN_SQL.format(n=DEFAULT_N)}
"""


def neighbour_probability_of(pairs: DataFrame, nn: int = UBCF_NN, n: int = DEFAULT_N) -> DataFrame:
    neighbours = user_neighbours(pairs, nn)
    m = neighbours.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("m"))
    votes = neighbour_scores(neighbours, pairs).join(m, "user_id")
    probs = votes.select("user_id", "product_id", (F.col("voters") / F.col("m")).alias("probability"))
    return rank_unseen(probs, pairs, n, "probability")


def neighbour_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a user's 500 nearest users who bought each unseen product, top 10."""
    return neighbour_probability_of(purchase_pairs(shop_events(spark, data_dir)))


NEIGHBOUR_PROBABILITY_SQL = f"""
WITH p AS ({_PAIRS_SQL}), k AS ({_NEIGHBOURS_SQL}),
m AS (SELECT src, count(*) AS m FROM k GROUP BY src),
sc AS (SELECT k.src AS user_id, p.product_id, CAST(count(*) AS DOUBLE) / max(m.m) AS score
       FROM k JOIN p ON p.user_id = k.dst JOIN m ON m.src = k.src GROUP BY 1, 2)
SELECT user_id, rank, product_id, score AS probability FROM ({_RANK_UNSEEN_SQL.format(n=DEFAULT_N)})
"""


# ---------------------------------------------------------------- hybrid

def scaled(scores: DataFrame) -> DataFrame:
    """Scores divided by the user's largest one."""
    top = scores.groupBy("user_id").agg(F.max("score").alias("_max"))
    return scores.join(top, "user_id").select("user_id", "product_id", (F.col("score") / F.col("_max")).alias("s"))


def scaled_ubcf_scores(pairs: DataFrame, bought: DataFrame, nn: int = UBCF_NN) -> DataFrame:
    """User-based scores of products that aren't bought yet, divided by the user's largest score."""
    return scaled(neighbour_scores(user_neighbours(pairs, nn), pairs).join(bought, ["user_id", "product_id"], "left_anti"))


def hybrid_top_n(events: DataFrame, weights: Sequence[float] = HYBRID_WEIGHTS, nn: int = UBCF_NN,
                 n: int = DEFAULT_N) -> DataFrame:
    """0.8 x scaled purchase-based score + 0.2 x scaled view-based score, top n unseen.

    Products without a purchase-based score are ranked by views alone, so each
    user needs the n best of these only.
    """
    bought = stored(purchase_pairs(events), "pairs")
    views = stored(aligned_view_pairs(events).select("user_id", "product_id", F.lit(1.0).alias("x")), "views")
    p = stored(scaled_ubcf_scores(bought, bought, nn).withColumnRenamed("s", "sp"), "by-purchases")
    v = scaled(crowd_votes(nearest_in_crowd(views, nn), views, n, left_out=bought, wanted=p)).withColumnRenamed("s", "sv")
    both = p.join(v, ["user_id", "product_id"], "full_outer")
    hybrid = (F.lit(weights[0]) * F.coalesce("sp", F.lit(0.0)) + F.lit(weights[1]) * F.coalesce("sv", F.lit(0.0)))
    scored = both.select("user_id", "product_id", hybrid.alias("score"))
    buyers = bought.select("user_id").distinct()
    return rank_unseen(scored.join(buyers, "user_id", "left_semi"), bought, n)


def hybrid_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid of user-based purchase and view scores (0.8 / 0.2), top 10 per purchasing user."""
    return hybrid_top_n(shop_events(spark, data_dir))


_VIEWS_SQL = f"SELECT user_id, product_id FROM ({ALIGNED_VIEWS_SQL})"


def _scaled_sql(pairs: str) -> str:
    return f"""
SELECT user_id, product_id, score / max(score) OVER (PARTITION BY user_id) AS s FROM (
  SELECT k.src AS user_id, x.product_id, sum(k.sim) AS score
  FROM ({_NEIGHBOURS_SQL.replace(_PAIRS_SQL, pairs)}) k JOIN ({pairs}) x ON x.user_id = k.dst
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = k.src AND p.product_id = x.product_id) GROUP BY 1, 2)
"""


HYBRID_TOPN_SQL = f"""
WITH p AS ({_PAIRS_SQL}), b AS ({_scaled_sql(_PAIRS_SQL)}), v AS ({_scaled_sql(_VIEWS_SQL)}),
sc AS (SELECT user_id, product_id, {HYBRID_WEIGHTS[0]} * coalesce(b.s, 0) + {HYBRID_WEIGHTS[1]} * coalesce(v.s, 0) AS score
       FROM b FULL JOIN v USING (user_id, product_id))
{_RANK_UNSEEN_SQL.format(n=DEFAULT_N)}
"""


# ---------------------------------------------------------------- real-valued counts

def ubcf_counts_top_n(events: DataFrame, nn: int = UBCF_NN, n: int = DEFAULT_N) -> DataFrame:
    """User-based recommendations from normalised event counts, for 'center' and 'z' normalisation.

    Predicted score of an unseen product: similarity-weighted mean of the
    neighbours' normalised counts, over neighbours who have a count for it.
    Neighbours are the nn users with the largest cosine similarity above 0.
    They are the same for both normalisations, which differ by a factor for
    each user.
    """
    counts = stored(centered_counts(events), "counts")
    seen = counts.select("user_id", "product_id")
    near = nearest_in_crowd(counts.select("user_id", "product_id", F.col("centered").alias("x")), nn, cosine=True)
    out = None
    for name, value in (("center", "centered"), ("z", "z")):
        ratings = counts.select("user_id", "product_id", F.col(value).alias("x"))
        pred = crowd_votes(near, ratings, n, left_out=seen, mean=True)
        top = rank_unseen(pred, seen, n).select(F.lit(name).alias("normalization"), "*")
        out = top if out is None else out.unionByName(top)
    return out


def ubcf_counts_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based top-10 from event counts centred per user, and the z-score variant."""
    return ubcf_counts_top_n(shop_events(spark, data_dir))


# ---------------------------------------------------------------- baselines

def popular_top_n(pairs: DataFrame, n: int = DEFAULT_N, users: DataFrame | None = None,
                  block: str | None = None) -> DataFrame:
    """Most-bought unseen products per user without a users x products join.

    Products get a global popularity rank.  A user's top-n unseen products lie
    within the first n + (products the user bought) ranks, so each user
    expands only that many rank slots, minus the slots of bought products.

    ``block`` names a column of ``pairs`` and ``users`` that splits both into
    independent parts (such as cross-validation folds): products are ranked
    within their block and users only get products of their own block.  The
    ranks run block after block, so a user's slots start at the first rank of
    the user's block.
    """
    if block is None:
        # A single block: one constant key, so the per-block span joins by key like any other block.
        block = "_block"
        pairs = pairs.withColumn(block, F.lit(0))
        users = None if users is None else users.withColumn(block, F.lit(0))
    keys = [block]
    buyers = pairs.groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("score"))
    order = [*[F.col(k).asc() for k in keys], F.col("score").desc(), F.col("product_id").asc()]
    ranked = global_row_number(buyers, order, "pop_rank")
    # One row per block: its first rank and product count.
    spans = ranked.groupBy(*keys).agg(F.min("pop_rank").alias("first_rank"),
                                      F.count(F.lit(1)).alias("n_products"))
    bought = pairs.join(ranked.select(*keys, "product_id", "pop_rank"), [*keys, "product_id"])
    per_user = bought.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n_bought"))
    if users is not None:
        per_user = (users.select(*keys, "user_id").distinct().join(per_user, [*keys, "user_id"], "left")
                    .fillna(0, ["n_bought"]))
    slots = per_user.join(F.broadcast(spans), keys).select("user_id", F.explode(F.sequence(
        F.col("first_rank").cast("bigint"),
        (F.col("first_rank") - 1 + F.least(F.col("n_bought") + F.lit(n), F.col("n_products"))).cast("bigint")
    )).alias("pop_rank"))
    free = slots.join(bought.select("user_id", "pop_rank"), ["user_id", "pop_rank"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("pop_rank")
    top = free.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return (top.join(ranked.select("pop_rank", "product_id", "score"), "pop_rank")
            .select("user_id", "rank", "product_id", F.col("score").cast("double").alias("score")))


def popular_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity baseline: the 10 most-bought products each user has not bought."""
    return popular_top_n(purchase_pairs(shop_events(spark, data_dir)))


POPULAR_TOPN_SQL = f"""
WITH p AS ({_PAIRS_SQL}), s AS (SELECT product_id, count(*) AS score FROM p GROUP BY product_id),
u AS (SELECT DISTINCT user_id FROM p),
sc AS (SELECT u.user_id, s.product_id, CAST(s.score AS DOUBLE) AS score FROM u, s)
{_RANK_UNSEEN_SQL.format(n=DEFAULT_N)}
"""


def lists_for_everyone(events: DataFrame, neighbours: DataFrame, n: int = SERVED_N) -> DataFrame:
    """(user_id, rank, product_id, source): n products for each user of the log.

    ``neighbours`` holds each product's most similar ones (src, dst, sim).
    Products similar to those a user bought, or viewed if none was bought,
    come first.  The most popular products fill the list; as at most n of
    them can be in it already, 2 n are enough.
    """
    bought = purchase_pairs(events)
    viewed = (events.filter(is_view()).select("user_id", "product_id").distinct()
              .join(bought.select("user_id").distinct(), "user_id", "left_anti"))
    similar = (bought.unionByName(viewed).withColumnRenamed("product_id", "src").join(neighbours, "src")
               .groupBy("user_id", F.col("dst").alias("product_id")).agg(F.round(F.sum("sim"), 9).alias("score"))
               .join(bought, ["user_id", "product_id"], "left_anti"))
    similar = top_n_per_group(similar, ["user_id"], [F.desc("score"), F.col("product_id")], n, "place")
    popular = popular_top_n(bought, 2 * n, users=events.select("user_id").distinct())
    popular = popular.join(similar, ["user_id", "product_id"], "left_anti")
    both = (similar.select("user_id", "product_id", F.lit("similar").alias("source"), "place")
            .unionByName(popular.select("user_id", "product_id", F.lit("popular").alias("source"),
                                        (F.col("rank") + n).alias("place"))))
    return top_n_per_group(both, ["user_id"], [F.col("place")], n).select("user_id", "rank", "product_id", "source")


def serve_all_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full list of 15 products for every shopper, also for those who never bought; the neighbour lists are kept."""
    events, out = shop_events(spark, data_dir), run_dir(spark, "serve_all_shoppers")
    sims = jaccard_pairs(purchase_pairs(events), "user_id", "product_id")
    nearest(both_directions(sims, "jaccard"), IBCF_K).write.parquet(f"{out}/neighbours")
    return lists_for_everyone(events, spark.read.parquet(f"{out}/neighbours"))


SERVE_ALL_SHOPPERS_SQL = f"""
WITH p AS ({_PAIRS_SQL}), j AS ({ITEM_SIMILARITY_JACCARD_SQL}),
d AS (SELECT product_a AS src, product_b AS dst, jaccard AS sim FROM j
      UNION ALL SELECT product_b, product_a, jaccard FROM j),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY sim DESC, dst) AS r FROM d)
      WHERE r <= {IBCF_K}),
base AS (SELECT * FROM p UNION ALL SELECT DISTINCT user_id, product_id FROM shop_events
         WHERE lower(trim(event_type)) = 'view' AND user_id NOT IN (SELECT user_id FROM p)),
sc AS (SELECT base.user_id, k.dst AS product_id, round(sum(k.sim), 9) AS score
       FROM base JOIN k ON base.product_id = k.src GROUP BY 1, 2),
c AS (SELECT u.user_id, b.product_id, b.buyers FROM (SELECT DISTINCT user_id FROM shop_events) u,
      (SELECT product_id, count(*) AS buyers FROM p GROUP BY 1) b),
r AS (SELECT c.user_id, c.product_id, sc.score, row_number() OVER (PARTITION BY c.user_id ORDER BY
        sc.score DESC NULLS LAST, CASE WHEN sc.score IS NULL THEN c.buyers END DESC, c.product_id) AS rank
      FROM c LEFT JOIN sc USING (user_id, product_id) ANTI JOIN p USING (user_id, product_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id,
       CASE WHEN score IS NULL THEN 'popular' ELSE 'similar' END AS source
FROM r WHERE rank <= {SERVED_N}
"""


def next_prime(m: int) -> int:
    """Smallest prime not below ``m`` (at least 2); gaps between primes are short."""
    x = max(int(m), 2)
    while any(x % d == 0 for d in range(2, int(x ** 0.5) + 1)):
        x += 1
    return x


def random_top_n(pairs: DataFrame, n: int = DEFAULT_N, seed: int = DEFAULT_SEED,
                 users: DataFrame | None = None, block: str | None = None) -> DataFrame:
    """n repeatable pseudo-random unseen products per user, without a users x products join.

    Products get a dense index 0..m-1 (by product_id).  Each user walks its
    own permutation of 0..q-1, q the smallest prime not below m:
    slot j maps to (a * j + b) mod q, with a in 1..q-1 and b in 0..q-1 taken
    from the MD5 of seed|user.  At most q - m slots fall outside the index
    and at most k (products the user bought) hit bought products, so the
    first n + k + (q - m) slots hold the user's n products: the work per user
    is bounded by its own purchases, not by the catalogue.  ``block`` names a
    column of ``pairs`` and ``users`` that splits both into independent parts
    (such as folds); each block has its own index and prime.
    """
    if block is None:
        block = "_block"
        pairs = pairs.withColumn(block, F.lit(0))
        users = None if users is None else users.withColumn(block, F.lit(0))
    products = pairs.select(block, "product_id").distinct()
    ranked = global_row_number(products, [F.col(block).asc(), F.col("product_id").asc()], "_r")
    spans = ranked.groupBy(block).agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_m"))
    # One row per block; the prime of each block is found on the driver.
    sizes = [(r[block], r["_first"], r["_m"]) for r in spans.collect()]
    moduli = pairs.sparkSession.createDataFrame(
        [(b, f, m, next_prime(m)) for b, f, m in sizes],
        f"{block} {dict(pairs.dtypes)[block]}, _first bigint, _m bigint, _q bigint")
    index = ranked.join(F.broadcast(moduli), block).select(
        block, (F.col("_r") - F.col("_first")).alias("_idx"), "product_id")
    per_user = pairs.groupBy(block, "user_id").agg(F.count(F.lit(1)).alias("_k"))
    if users is not None:
        per_user = (users.select(block, "user_id").distinct().join(per_user, [block, "user_id"], "left")
                    .fillna(0, ["_k"]))
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("user_id").cast("string")))
    h1 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    h2 = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    walkers = per_user.join(F.broadcast(moduli), block).select(
        block, "user_id", "_m", "_q",
        (F.lit(1) + h1 % (F.col("_q") - 1)).alias("_a"), (h2 % F.col("_q")).alias("_b"),
        F.least(F.lit(n) + F.col("_k") + F.col("_q") - F.col("_m"), F.col("_q")).alias("_slots"))
    slots = walkers.select(block, "user_id", "_m", "_q", "_a", "_b",
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_slots") - 1)).alias("_j"))
    picks = (slots.select(block, "user_id", "_j", ((F.col("_a") * F.col("_j") + F.col("_b")) % F.col("_q"))
                          .alias("_idx"), "_m")
             .filter(F.col("_idx") < F.col("_m")))
    cands = picks.join(index, [block, "_idx"]).join(
        pairs.select(block, "user_id", "product_id"), [block, "user_id", "product_id"], "left_anti")
    w = Window.partitionBy(block, "user_id").orderBy("_j")
    return (cands.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("user_id", "rank", "product_id"))


def random_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random baseline: 10 repeatable pseudo-random unseen products per user."""
    return random_top_n(purchase_pairs(shop_events(spark, data_dir)))


RANDOM_TOPN_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
x AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS idx FROM (SELECT DISTINCT product_id FROM p)),
mm AS (SELECT count(*) AS m FROM x),
cand AS (SELECT unnest(range(m, 2 * m + 3)) AS c FROM mm),
qq AS (SELECT min(c) AS q FROM cand
       WHERE c >= 2 AND NOT EXISTS (SELECT 1 FROM range(2, 1000000) t(d) WHERE d * d <= c AND c % d = 0)),
u AS (SELECT user_id, count(*) AS k, md5('{DEFAULT_SEED}|' || user_id) AS h FROM p GROUP BY user_id),
w AS (SELECT u.user_id, 1 + CAST(('0x' || substr(h, 1, 8)) AS BIGINT) % (q - 1) AS a,
             CAST(('0x' || substr(h, 9, 8)) AS BIGINT) % q AS b, least({DEFAULT_N} + k + q - m, q) AS slots, q, m
      FROM u, qq, mm),
s AS (SELECT user_id, j, (a * j + b) % q AS idx, m FROM w, LATERAL (SELECT unnest(range(0, slots)) AS j)),
c AS (SELECT s.user_id, s.j, x.product_id FROM s JOIN x ON s.idx = x.idx
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = s.user_id AND p.product_id = x.product_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id FROM (
  SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY j) AS rank FROM c)
WHERE rank <= {DEFAULT_N}
"""
