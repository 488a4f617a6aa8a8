"""Association rules over item features and approximate item neighbours.

Rules use Spark ML's FP-growth (parallel FP-growth over transactions, here
one transaction per product holding its feature strings).  Approximate
Jaccard neighbours use MinHash signatures computed as plain ``min``
aggregations per product, so a product bought by millions of users is reduced
map-side instead of being collected into one vector; candidate pairs come
from LSH bands and are then checked exactly.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.explore import purchase_pairs
from shoplens.plans.products import ITEM_FEATURES_SQL, feature_table, features_long
from shoplens.sources.tables import shop_events

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.01

# MinHash LSH layout: BANDS bands of ROWS_PER_BAND hash values each.  With
# 3 rows and 50 bands a pair with Jaccard 0.5 becomes a candidate with
# probability 1 - (1 - 0.5**3)**50 > 0.998.
ROWS_PER_BAND = 3
BANDS = 50
APPROX_THRESHOLD = 0.5
# Universal hashing (a * x + b) mod p over 64-bit ids, p the Mersenne prime 2^31 - 1.
_PRIME = 2_147_483_647


def association_rules(features: DataFrame, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules X -> y with support, confidence and lift; antecedent sorted ascending."""
    baskets = features.groupBy("product_id").agg(F.collect_set("feature").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"))


def feature_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules between product features at support 0.01 and confidence 0.01."""
    return association_rules(features_long(feature_table(shop_events(spark, data_dir))))


def feature_rules_sql(features_sql: str) -> str:
    """Rules with one or two antecedent features (products hold at most three features)."""
    return f"""
WITH f AS ({features_sql}), n AS (SELECT CAST(count(DISTINCT product_id) AS DOUBLE) AS n FROM f),
one AS (SELECT feature, count(*) AS c FROM f GROUP BY feature),
r1 AS (SELECT [a.feature] AS antecedent, b.feature AS consequent, count(*) AS cxy
       FROM f a JOIN f b ON a.product_id = b.product_id AND a.feature <> b.feature GROUP BY 1, 2),
x1 AS (SELECT [feature] AS antecedent, count(*) AS cx FROM f GROUP BY 1),
r2 AS (SELECT [a.feature, b.feature] AS antecedent, c.feature AS consequent, count(*) AS cxy
       FROM f a JOIN f b ON a.product_id = b.product_id AND a.feature < b.feature
       JOIN f c ON c.product_id = a.product_id AND c.feature <> a.feature AND c.feature <> b.feature
       GROUP BY 1, 2),
x2 AS (SELECT [a.feature, b.feature] AS antecedent, count(*) AS cx
       FROM f a JOIN f b ON a.product_id = b.product_id AND a.feature < b.feature GROUP BY 1),
r AS (SELECT r1.*, x1.cx FROM r1 JOIN x1 USING (antecedent)
      UNION ALL SELECT r2.*, x2.cx FROM r2 JOIN x2 USING (antecedent))
SELECT r.antecedent, r.consequent, r.cxy / n.n AS support, CAST(r.cxy AS DOUBLE) / r.cx AS confidence,
       (CAST(r.cxy AS DOUBLE) / r.cx) / (one.c / n.n) AS lift
FROM r, n, one WHERE one.feature = r.consequent AND r.cxy / n.n >= {MIN_SUPPORT}
  AND CAST(r.cxy AS DOUBLE) / r.cx >= {MIN_CONFIDENCE}
"""


# ---------------------------------------------------------------- approximate neighbours

def _hash_params(n: int, seed: int) -> list[tuple[int, int]]:
    import random
    rnd = random.Random(seed)
    return [(rnd.randrange(1, _PRIME), rnd.randrange(0, _PRIME)) for _ in range(n)]


def minhash_signatures(pairs: DataFrame, n_hashes: int, seed: int = 7) -> DataFrame:
    """(product_id, sig array<bigint>): per hash function the minimum over the product's buyers."""
    x = F.pmod(F.col("user_id"), F.lit(_PRIME))
    mins = [F.min(F.pmod(F.lit(a) * x + F.lit(b), F.lit(_PRIME))).alias(f"h{i}")
            for i, (a, b) in enumerate(_hash_params(n_hashes, seed))]
    per_product = pairs.groupBy("product_id").agg(*mins)
    return per_product.select("product_id", F.array(*[f"h{i}" for i in range(n_hashes)]).alias("sig"))


def approximate_jaccard_pairs(pairs: DataFrame, threshold: float = APPROX_THRESHOLD,
                              bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Product pairs with Jaccard >= threshold, found by MinHash LSH and confirmed exactly.

    Candidates are pairs sharing a band bucket; their exact common-buyer count
    comes from joining the candidate list with each side's buyers, which costs
    the candidates' buyer lists, not a full self-join of the pair table.
    """
    sigs = minhash_signatures(pairs, bands * rows)
    banded = sigs.select("product_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    left = banded.select("band", "bucket", F.col("product_id").alias("a"))
    right = banded.select("band", "bucket", F.col("product_id").alias("b"))
    cands = left.join(right, ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    sizes = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    buyers_a = pairs.select(F.col("product_id").alias("a"), "user_id")
    buyers_b = pairs.select(F.col("product_id").alias("b"), "user_id")
    common = (cands.join(buyers_a, "a").join(buyers_b, ["b", "user_id"])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("c")))
    scored = (common.join(sizes.select(F.col("product_id").alias("a"), F.col("n").alias("na")), "a")
              .join(sizes.select(F.col("product_id").alias("b"), F.col("n").alias("nb")), "b")
              .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"),
                      (F.col("c") / (F.col("na") + F.col("nb") - F.col("c"))).alias("jaccard")))
    return scored.filter(F.col("jaccard") >= threshold)


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs with Jaccard at least 0.5, found without the full co-purchase join."""
    return approximate_jaccard_pairs(purchase_pairs(shop_events(spark, data_dir)))


FEATURE_RULES_SQL = feature_rules_sql(ITEM_FEATURES_SQL)
