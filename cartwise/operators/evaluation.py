"""Offline evaluation of ranked lists against held-out engagement.

Lists are long tables ``(user_id, pos, product_id)`` and ground truth is
``(user_id, product_id)``.  Every metric is computed with joins and grouped
aggregations -- hits are a join of list rows to relevant rows -- so no
user's relevant set is ever gathered into one array.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.scores import RELEVANT_ACTIONS, round_half_up
from cartwise.operators.order_stats import global_positions
from cartwise.operators.vectors import dot

METRICS = ("precision", "recall", "f1", "ndcg", "hit_rate", "mrr")
DEFAULT_K = 10
SAMPLE_SIZE = 100
SAMPLE_SEED = 42


def ground_truth(test: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs with strong engagement (add to cart or purchase) in test."""
    return (test.where(F.col("action").isin(*RELEVANT_ACTIONS))
            .select("user_id", "product_id").distinct())


def sample_users(truth: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample without replacement: the n users with the smallest
    seeded hash.  Every user has the same chance; the same seed and data give
    the same sample.  A top-n over a hash is a bounded ``TakeOrderedAndProject``."""
    users = truth.select("user_id").distinct()
    return (users.orderBy(F.xxhash64(F.lit(seed), F.col("user_id")), F.col("user_id")).limit(n))


def _ideal_dcg(n_rel: F.Column, k: int) -> F.Column:
    terms = [F.when(n_rel >= i, F.lit(1.0 / math.log2(i + 1))).otherwise(F.lit(0.0))
             for i in range(1, k + 1)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def ranking_metrics(lists: DataFrame, truth: DataFrame, users: DataFrame,
                    k: int = DEFAULT_K) -> DataFrame:
    """Per-user precision, recall, F1, NDCG, hit rate at k and MRR (whole list).

    ``users`` names every evaluated user; users without a list or without
    relevant products score 0.
    """
    rel_n = truth.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n_relevant"))
    rec_n = lists.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n_recommended"))
    hits_rows = lists.join(truth, ["user_id", "product_id"])
    hit_stats = hits_rows.groupBy("user_id").agg(
        F.count_if(F.col("pos") <= k).alias("hits"),
        F.sum(F.when(F.col("pos") <= k, F.lit(1.0) / F.log2(F.col("pos") + 1))).alias("dcg"),
        F.min("pos").alias("first_hit"))
    u = (users.select("user_id").distinct().join(rel_n, "user_id", "left")
         .join(rec_n, "user_id", "left").join(hit_stats, "user_id", "left")
         .fillna(0, subset=["n_relevant", "n_recommended", "hits"]))
    p = F.col("hits") / F.lit(float(k))
    r = F.coalesce(F.try_divide(F.col("hits"), F.col("n_relevant")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))
    ndcg = F.coalesce(F.try_divide(F.coalesce("dcg", F.lit(0.0)), _ideal_dcg(F.col("n_relevant"), k)),
                      F.lit(0.0))
    hit = F.when(F.col("hits") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    mrr = F.coalesce(F.lit(1.0) / F.col("first_hit"), F.lit(0.0))
    return u.select("user_id", "n_relevant", "n_recommended", p.cast("double").alias("precision"),
                    r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                    ndcg.cast("double").alias("ndcg"), hit.alias("hit_rate"), mrr.cast("double").alias("mrr"))


def list_diversity(lists: DataFrame, dense_vectors: DataFrame, known: DataFrame,
                   users: DataFrame) -> DataFrame:
    """``1 - mean cosine`` over every unordered pair of list positions.

    Only products in ``known`` (the similarity domain) count; fewer than two
    gives 1.  Pairs come from a self-join on the user within one list,
    bounded by the list length, never from a truncated neighbour table.
    """
    items = lists.join(known.select("product_id").distinct(), "product_id", "left_semi").join(
        dense_vectors, "product_id", "left")
    a = items.select("user_id", F.col("pos").alias("pa"), F.col("vec").alias("va"))
    b = items.select("user_id", F.col("pos").alias("pb"), F.col("vec").alias("vb"))
    pairs = a.join(b, "user_id").where(F.col("pa") < F.col("pb"))
    cos = F.coalesce(dot(F.col("va"), F.col("vb")), F.lit(0.0))
    means = pairs.groupBy("user_id").agg(F.avg(cos).alias("mean_cos"))
    return (users.select("user_id").distinct().join(means, "user_id", "left")
            .select("user_id", (F.lit(1.0) - F.coalesce("mean_cos", F.lit(0.0))).alias("diversity")))


def popularity_lists(users: DataFrame, popularity: DataFrame, purchases: DataFrame,
                     k: int = DEFAULT_K) -> DataFrame:
    """Most popular train products per user, skipping the user's own purchases.

    Products are numbered by popularity once.  A user who bought ``s`` of them reads
    positions ``1 .. k + s`` only, so the rows per user are bounded by ``k`` plus their
    own purchases.
    """
    u = users.select("user_id").distinct()
    owned = purchases.select("user_id", "product_id").distinct().join(u, "user_id", "left_semi")
    ranked = global_positions(popularity.select("product_id", "popularity"),
                              [F.col("popularity").desc(), F.col("product_id").asc()], "slot")
    skips = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("s"))
    reach = (u.join(skips, "user_id", "left")
             .select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(k) + F.coalesce("s", F.lit(0))))
                     .alias("slot")))
    rows = reach.join(ranked, "slot").join(owned, ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("slot")
    return (rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
            .select("user_id", "pos", "product_id"))


def report_by_type(metrics: DataFrame, user_types: DataFrame, coverage: DataFrame) -> DataFrame:
    """Mean metrics per user type and over all users, rounded half up to 4 decimals."""
    m = metrics.join(user_types, "user_id")
    aggs = [F.count(F.lit(1)).alias("n_users")] + [
        round_half_up(F.avg(c), 4).alias(c) for c in METRICS]
    per_type = m.groupBy(F.col("user_type").cast("string").alias("user_type")).agg(*aggs)
    overall = m.agg(*aggs).select(F.lit("MEAN").alias("user_type"), "n_users", *METRICS)
    return per_type.unionByName(overall).crossJoin(F.broadcast(coverage))  # one-row table


def catalog_coverage(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    rec = lists.agg(F.count_distinct("product_id").alias("_r"))
    cat = catalog.agg(F.count_distinct("product_id").alias("_c"))
    return rec.crossJoin(cat).select((F.col("_r") / F.col("_c")).alias("coverage"))  # one-row tables
