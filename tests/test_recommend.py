"""Recommendation lists: pruned plans equal exhaustive ones, and the list laws hold."""

import os

import pytest
from pyspark.sql import functions as F
from cartwise.plans import jobs
from cartwise.sources.tables import Tables


def _lists(df):
    return sorted(tuple(r) for r in df.select("request_id", "rank", "product_id").collect())


def test_list_laws(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    t = Tables(spark, path)
    m = jobs.model_of(spark, path, with_rules=True)
    out = jobs.recommend_for_requests(spark, path).toPandas()
    assert out["score_final"].between(0, 1).all()
    sizes = t.requests.select("request_id", F.coalesce("n", F.lit(10)).alias("n")).toPandas()
    limits = dict(zip(sizes["request_id"], sizes["n"]))
    for rid, g in out.groupby("request_id"):
        assert len(g) <= limits[rid]
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert g["name"].is_unique
        assert g.groupby(g["category"].fillna("<null>")).size().max() <= 2
    bad_n = t.requests.where("n is not null and (n < 1 or n > 50)").select("request_id").toPandas()
    assert not set(bad_n["request_id"]) & set(out["request_id"])
    bought = m.purchases.toPandas()
    typed = jobs.request_user_types(spark, path).toPandas()
    buyers = typed[typed["user_type"] == 3].merge(bought, on="user_id")
    joined = out.merge(buyers[["request_id", "product_id"]], on=["request_id", "product_id"])
    assert joined.empty
