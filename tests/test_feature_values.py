"""The feature table, its summary, the evaluation sample and the leading terms, recomputed row by row."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from cartwise.operators import evaluation
from cartwise.plans import jobs

SCORES = {"search": 1, "view": 2, "click": 2, "add_to_cart": 3, "purchase": 4}


@pytest.fixture(scope="module")
def model(spark, data_root):
    return jobs.model_of(spark, os.path.join(data_root, "sf0.001"))


def test_sample_is_drawn_from_all_users_alike(spark):
    truth = spark.range(3000).selectExpr("id % 1000 as user_id", "id as product_id")
    drawn = [frozenset(r.user_id for r in evaluation.sample_users(truth, 100, seed).collect()) for seed in (1, 1, 2, 3, 4)]
    assert drawn[0] == drawn[1] and len(set(drawn)) == 4 and all(len(d) == 100 for d in drawn)
    assert all(20 <= sum(u < 500 for u in d) <= 80 for d in drawn)
    assert evaluation.sample_users(truth, 5000, 1).count() == 1000


def test_leading_terms(spark, data_root):
    folder = os.path.join(data_root, "odd")
    filler = r"\b(fresh|no|preservatives|added|natural|vary|product|by)\b"
    stop = {"ingredients", "contains", "water", "and", "with", "products", "daily", "catch", "added", "100"}
    docs = [Counter(t for t in re.findall(r"\w\w+", re.sub(filler, "", (r.ingredients or "").lower())) if t not in stop)
            for r in spark.read.parquet(f"{folder}/products.parquet").select("ingredients").collect()]
    df, total = Counter(t for d in docs for t in d), sum(docs, Counter())
    vocabulary = sorted((t for t in total if df[t] >= 2), key=lambda t: (-total[t], t))[:15]
    weights = Counter()
    for d in docs:
        row = {t: d[t] * (math.log((1 + len(docs)) / (1 + df[t])) + 1) for t in vocabulary if t in d}
        for t, w in row.items():
            weights[t] += w / math.sqrt(sum(x * x for x in row.values())) / len(docs)
    got = jobs.top_tfidf_terms(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.term) for r in got] == list(enumerate(sorted(vocabulary, key=lambda t: (-weights[t], t)), 1))
    assert [r.mean_weight for r in got] == pytest.approx([weights[r.term] for r in got])
