"""Repeatable splits, samples and cross-validation folds.

Every split is a comparison of an MD5 prefix with a hex threshold, so the
same rows land on the same side on any cluster size or partitioning
(``randomSplit`` changes with partitioning).  All copies of a pair share the
hash, so they land on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import hash_hex8
from shoplens.plans.explore import purchase_pairs
from shoplens.plans.matrix import training_triples
from shoplens.sources.tables import shop_events

DEFAULT_SEED = 42
# Hex thresholds: 'f3333333' keeps 95 % for training, 'cccccccc' 80 %.
TRAIN_95 = "f3333333"
TRAIN_80 = "cccccccc"
# Fold boundaries splitting the 8-hex range into five equal parts.
FOLD_THRESHOLDS = ("33333333", "66666666", "99999999", "cccccccc")
DEFAULT_SAMPLE_USERS = 1000
N_RUNS = 5
GIVEN_N = 1
TAIL_USERS = 1000


def split_triples(triples: DataFrame, seed: int = DEFAULT_SEED, threshold: str = TRAIN_95) -> DataFrame:
    """Triples with h = md5 prefix of seed|user|product and split 'train'/'test'."""
    h = hash_hex8(seed, "user_id", "product_id")
    return (triples.withColumn("h", h)
            .withColumn("split", F.when(F.col("h") < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))))


def split_rows_of(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return split_triples(training_triples(events), seed)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """95/5 train-test split of the filtered purchase triples by pair hash."""
    return split_rows_of(shop_events(spark, data_dir))


_TRIPLES_SQL = """
WITH p AS (SELECT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
u AS (SELECT user_id FROM p GROUP BY user_id HAVING count(*) > 5),
q AS (SELECT product_id FROM p GROUP BY product_id HAVING count(*) > 15)
SELECT user_id, product_id, 1 AS purchased FROM p
WHERE user_id IN (SELECT user_id FROM u) AND product_id IN (SELECT product_id FROM q)
"""

SPLIT_ROWS_SQL = f"""
SELECT user_id, product_id, purchased, h, CASE WHEN h < '{TRAIN_95}' THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, substr(md5('{DEFAULT_SEED}|' || user_id || '|' || product_id), 1, 8) AS h FROM ({_TRIPLES_SQL}))
"""


def split_users(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 split of purchasing users by user hash."""
    users = purchase_pairs(shop_events(spark, data_dir)).select("user_id").distinct()
    h = hash_hex8(seed, "user_id")
    return users.select("user_id", h.alias("h")).withColumn(
        "split", F.when(F.col("h") < F.lit(TRAIN_80), F.lit("train")).otherwise(F.lit("test")))


SPLIT_USERS_SQL = f"""
SELECT user_id, h, CASE WHEN h < '{TRAIN_80}' THEN 'train' ELSE 'test' END AS split FROM (
  SELECT DISTINCT user_id, substr(md5('{DEFAULT_SEED}|' || user_id), 1, 8) AS h FROM shop_events
  WHERE lower(trim(event_type)) = 'purchase')
"""


def sample_test_users(split: DataFrame, k: int = DEFAULT_SAMPLE_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The k test users with the smallest user hash (ties by id), with their position.

    A sampling operator: the limit is its purpose, and k bounds what is kept.
    """
    users = split.filter(F.col("split") == "test").select("user_id").distinct()
    keyed = users.withColumn("_h", hash_hex8(seed, "user_id"))
    top = keyed.orderBy("_h", "user_id").limit(k)
    w = Window.orderBy("_h", "user_id")
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "user_id")


def sample_users_of(events: DataFrame, k: int = DEFAULT_SAMPLE_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    return sample_test_users(split_rows_of(events, seed), k, seed)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 1000 distinct test users."""
    return sample_users_of(shop_events(spark, data_dir))


SAMPLE_USERS_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, user_id FROM (
  SELECT row_number() OVER (ORDER BY substr(md5('{DEFAULT_SEED}|' || user_id), 1, 8), user_id) AS pos, user_id
  FROM (SELECT DISTINCT user_id FROM ({SPLIT_ROWS_SQL}) WHERE split = 'test'))
WHERE pos <= {DEFAULT_SAMPLE_USERS}
"""


def fold_of(h) -> "F.Column":
    """Number of fold thresholds at or below the hash: 0..4."""
    total = F.lit(0)
    for t in FOLD_THRESHOLDS:
        total = total + F.when(F.lit(t) <= h, F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


def cv_folds_of(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    pairs = purchase_pairs(events)
    return pairs.select("user_id", "product_id", fold_of(hash_hex8(seed, "user_id")).alias("fold"))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation folds of purchasing users by user hash."""
    return cv_folds_of(shop_events(spark, data_dir))


_FOLD_SQL = " + ".join(f"CASE WHEN '{t}' <= h THEN 1 ELSE 0 END" for t in FOLD_THRESHOLDS)

CV_FOLDS_SQL = f"""
SELECT user_id, product_id, CAST({_FOLD_SQL} AS INTEGER) AS fold FROM (
  SELECT DISTINCT user_id, product_id, substr(md5('{DEFAULT_SEED}|' || user_id), 1, 8) AS h
  FROM shop_events WHERE lower(trim(event_type)) = 'purchase')
"""


def all_but_one_of(events: DataFrame, seed: int = DEFAULT_SEED, n_folds: int = 5) -> DataFrame:
    """Per fold: train pairs of other folds; for test users one hidden pair, the rest known.

    The hidden pair of a user does not depend on the fold, so it is found once
    with ``min_by`` (partial aggregation, no sort of a user's pairs).
    """
    folds = cv_folds_of(events, seed)
    keyed = folds.withColumn("_ph", F.struct(hash_hex8(seed, "user_id", "product_id"), F.col("product_id")))
    hidden = keyed.groupBy("user_id").agg(F.min_by("product_id", "_ph").alias("_hidden"))
    marked = folds.join(hidden, "user_id")
    per_fold = marked.withColumn("f", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    role = (F.when(F.col("fold") != F.col("f"), F.lit("train"))
            .when(F.col("product_id") == F.col("_hidden"), F.lit("unknown"))
            .otherwise(F.lit("known")))
    return per_fold.select(F.col("f").cast("int").alias("fold"), "user_id", "product_id", role.alias("role"))


def all_but_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-but-one protocol over five folds: one hidden product per test user."""
    return all_but_one_of(shop_events(spark, data_dir))


ALL_BUT_ONE_SQL = f"""
WITH c AS ({CV_FOLDS_SQL}),
x AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
        substr(md5('{DEFAULT_SEED}|' || user_id || '|' || product_id), 1, 8), product_id) AS rn FROM c),
f AS (SELECT * FROM range(5) t(f))
SELECT CAST(f.f AS INTEGER) AS fold, x.user_id, x.product_id,
       CASE WHEN x.fold <> f.f THEN 'train' WHEN x.rn = 1 THEN 'unknown' ELSE 'known' END AS role
FROM x, f
"""


def given_n_of(events: DataFrame, n: int = GIVEN_N, runs: int = N_RUNS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Given-n protocol over repeated user splits: n revealed pairs per test user, the rest hidden."""
    pairs = purchase_pairs(events)
    per_run = pairs.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    per_run = per_run.withColumn("_hu", hash_hex8(seed, "run", "user_id"))
    train = per_run.filter(F.col("_hu") < F.lit(TRAIN_80)).select(
        F.col("run").cast("int").alias("run"), "user_id", "product_id", F.lit("train").alias("role"))
    test = per_run.filter(F.col("_hu") >= F.lit(TRAIN_80))
    w = Window.partitionBy("run", "user_id").orderBy(hash_hex8(seed, "run", "user_id", "product_id"), "product_id")
    size = F.count(F.lit(1)).over(Window.partitionBy("run", "user_id"))
    ranked = test.withColumn("_pos", F.row_number().over(w)).withColumn("_size", size)
    test_rows = ranked.filter(F.col("_size") > n).select(
        F.col("run").cast("int").alias("run"), "user_id", "product_id",
        F.when(F.col("_pos") <= n, F.lit("known")).otherwise(F.lit("unknown")).alias("role"))
    return train.unionByName(test_rows)


def given_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given-1 protocol: reveal one product per test user over five repeated splits."""
    return given_n_of(shop_events(spark, data_dir))


GIVEN_N_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
r AS (SELECT p.*, CAST(t.run AS INTEGER) AS run,
        substr(md5('{DEFAULT_SEED}|' || t.run || '|' || p.user_id), 1, 8) AS hu,
        substr(md5('{DEFAULT_SEED}|' || t.run || '|' || p.user_id || '|' || p.product_id), 1, 8) AS hp
      FROM p, range({N_RUNS}) t(run)),
x AS (SELECT *, row_number() OVER (PARTITION BY run, user_id ORDER BY hp, product_id) AS pos,
             count(*) OVER (PARTITION BY run, user_id) AS size FROM r WHERE hu >= '{TRAIN_80}')
SELECT run, user_id, product_id, 'train' AS role FROM r WHERE hu < '{TRAIN_80}'
UNION ALL
SELECT run, user_id, product_id, CASE WHEN pos <= {GIVEN_N} THEN 'known' ELSE 'unknown' END FROM x
WHERE size > {GIVEN_N}
"""


def holdout_tail_users_of(events: DataFrame, n: int = TAIL_USERS) -> DataFrame:
    """The n purchasing users with the largest ids form the prediction batch."""
    pairs = purchase_pairs(events)
    tail = pairs.select("user_id").distinct().orderBy(F.col("user_id").desc()).limit(n)
    flagged = pairs.join(F.broadcast(tail.withColumn("_tail", F.lit(True))), "user_id", "left")
    role = F.when(F.col("_tail"), F.lit("predict")).otherwise(F.lit("train"))
    return flagged.select("user_id", "product_id", role.alias("role"))


def holdout_tail_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 1000 users by id held out for prediction; the rest train."""
    return holdout_tail_users_of(shop_events(spark, data_dir))


HOLDOUT_TAIL_USERS_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE lower(trim(event_type)) = 'purchase'),
t AS (SELECT DISTINCT user_id FROM p ORDER BY user_id DESC LIMIT {TAIL_USERS})
SELECT p.user_id, p.product_id, CASE WHEN t.user_id IS NOT NULL THEN 'predict' ELSE 'train' END AS role
FROM p LEFT JOIN t USING (user_id)
"""


def evaluation_candidates(split: DataFrame, users: DataFrame) -> DataFrame:
    """Sampled users crossed with every test product, purchased = 1 for test pairs.

    The result is by definition the product of the two sets; the user side is
    the sample, bounded by its k, so it is the broadcast side.
    """
    test = split.filter(F.col("split") == "test")
    products = test.select("product_id").distinct()
    truth = test.select("user_id", "product_id").distinct().withColumn("purchased", F.lit(1))
    grid = products.crossJoin(F.broadcast(users.select("user_id")))
    return (grid.join(truth, ["user_id", "product_id"], "left")
            .select("user_id", "product_id", F.coalesce("purchased", F.lit(0)).cast("int").alias("purchased")))


def eval_candidates_of(events: DataFrame, k: int = DEFAULT_SAMPLE_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    split = split_rows_of(events, seed)
    return evaluation_candidates(split, sample_test_users(split, k, seed))


def eval_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation candidates: 1000 sampled test users x all test products, flagged when bought in test."""
    return eval_candidates_of(shop_events(spark, data_dir))


EVAL_CANDIDATES_SQL = f"""
WITH s AS ({SPLIT_ROWS_SQL}), t AS (SELECT * FROM s WHERE split = 'test'),
u AS ({SAMPLE_USERS_SQL}),
p AS (SELECT DISTINCT product_id FROM t),
b AS (SELECT DISTINCT user_id, product_id FROM t)
SELECT u.user_id, p.product_id, CAST(CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS purchased
FROM u CROSS JOIN p LEFT JOIN b ON b.user_id = u.user_id AND b.product_id = p.product_id
"""
