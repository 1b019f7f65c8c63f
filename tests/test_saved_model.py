"""Serving from a saved model, score parts, blend weights and diet warnings."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators import health
from cartwise.plans import jobs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def fitted(spark, folder):
    return jobs.model_of(spark, folder, with_rules=True)


def test_weights_of_the_blend(spark, folder):
    mixes = jobs.tune_blend_weights(spark, folder).collect()
    metrics = ["precision", "recall", "ndcg", "hit_rate", "mrr"]
    evaluated = {r.user_type: r for r in jobs.evaluate_recommender(spark, folder).where("scope = 'type'").collect()}
    assert {r.user_type for r in mixes} == {int(t) for t in evaluated}
    for user_type, row in evaluated.items():
        mine = sorted((r for r in mixes if r.user_type == int(user_type)), key=lambda r: r.weight_pct)
        assert [r.weight_pct for r in mine] == list(range(0, 101, 10)) and len({r.n_users for r in mine}) == 1
        assert [mine[4][m] for m in metrics] == pytest.approx([row[m] for m in metrics])
        best = max(mine, key=lambda r: (round(r.ndcg, 9), -r.weight_pct))
        assert [r.weight_pct for r in mine if r.is_best] == [best.weight_pct]


def test_every_condition_is_checked_against_the_cart(spark):
    # Made-up shoppers, carts and rules.
    shoppers = spark.createDataFrame([(1, " Vegan. Celiac disease,,Vegan"), (2, "vegan"), (3, None), (4, "Vegan")],
                                     "id long, health_profile string")
    carts = spark.createDataFrame(
        [(10, 1, [(5, 1), (6, 1), (5, 2), (None, 1)]), (11, 2, [(5, 1)]), (12, 3, [(5, 1)]), (13, None, [(5, 1)]),
         (14, 4, None), (15, 4, []), (16, 9, [(5, 1)])],
        "cart_id long, user_id long, current_cart array<struct<product_id long, quantity int>>")
    forbidden = spark.createDataFrame([("Vegan", 5, True, False), ("Celiac disease", 5, False, True), ("Celiac disease", 7, True, True)],
                                      "profile string, product_id long, by_keyword boolean, by_similarity boolean")
    assert rows(health.cart_conflicts(carts, shoppers, forbidden)) == [
        (10, 5, "Celiac disease", False, True), (10, 5, "Vegan", True, False)]
    assert health.named_conditions(shoppers).where(F.col("user_id") == 1).count() == 2
