"""Ties, odd lengths and recall of the vector searches.  All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import neighbours, top_k

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("relaxed", [1.0, 1.5])
def test_equal_vectors_come_in_order_of_their_ids(spark, relaxed):
    random_numbers = np.random.default_rng(3)
    rows = [(i, [.3, -.7, .2]) for i in range(1, 401)] + [(i, random_numbers.normal(size=3).tolist()) for i in range(401, 800)]
    rows = [(i, (np.array(v) / np.linalg.norm(v)).tolist()) for i, v in rows]
    table = spark.createDataFrame(rows[::-1] + [(900, [1.0] * 4)], SCHEMA)
    got = neighbours.nearest_vectors(table, F.col("vec_id") == 200, 5, relaxed).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]
    assert top_k.top_products(table, F.col("vec_id") == 200, 5).where("vec_id <= 5").count() == 5


def test_recall_of_the_relaxed_search(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()}
    nearest = {(q, int(i)) for q in range(0, 3000, 20) for i in [i for i in np.argsort(-vectors @ vectors[q]) if i != q][:20]}
    assert len(found & nearest) >= .9 * len(nearest)
