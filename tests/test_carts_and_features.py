"""Cart suggestions on small made-up tables; the feature table and lookups on the sample folders."""

import os
import random

import pytest

from cartwise.operators import vectors
from cartwise.plans import jobs


def unit(values):
    return [v / sum(w * w for w in values) ** .5 for v in values]


def made_up_catalog():
    """Products of few names and ingredients, some without a vector, so that carts' neighbours share names."""
    random.seed(6)
    return {i: (f"name {random.randrange(25)}", i % 4, None if i % 11 == 0 else unit([random.choice([0, 0, 1, 2]) for _ in range(5)] + [1]))
            for i in range(1, 121)}


def test_common_terms_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "POSTINGS", 5)
    rows = [(i, "everywhere", .5) for i in range(60)] + [(i, f"term {i % 7}", i / 60) for i in range(60)]
    left = spark.createDataFrame(rows, "a long, term string, weight double")
    right = left.withColumnRenamed("a", "b")
    got = {(r.a, r.b): r.sim for r in vectors.pair_similarity(left, right, "a", "b").collect()}
    assert got == pytest.approx({(a, b): .25 + (a * b / 3600 if a % 7 == b % 7 else 0) for a in range(60) for b in range(60)})
    dealt, _ = vectors.deal_postings(left.withColumnRenamed("a", "id"), left.withColumnRenamed("a", "id"))
    tasks = dealt.where("term = 'everywhere'").groupBy("left_part", "right_part").count().collect()
    assert len(tasks) == 144 and max(r["count"] for r in tasks) <= 15


def test_similar_products_equal_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    model = jobs.model_of(spark, folder)
    known = {r.product_id: r.vec for r in model.dense_vectors.collect()}
    ids = [r.product_id for r in model.train_products.collect()]
    expected = {}
    for a in ids:
        cosines = sorted((-round(sum(x * y for x, y in zip(known.get(a, ()), known.get(b, ()))), 9), b) for b in ids if b != a)
        expected |= {(a, rank): (b, -cosine) for rank, (cosine, b) in enumerate(cosines[:5], 1)}
    got = {(r.seed_id, r.rank): (r.product_id, r.similarity) for r in jobs.similar_products(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_table_can_be_written(spark, data_root, tmp_path, scale):
    folder = os.path.join(data_root, scale)
    jobs.build_feature_table(spark, folder).write.parquet(str(tmp_path / "features"))
    table = spark.read.parquet(str(tmp_path / "features"))
    log = {r.id: r for r in jobs.timed_interaction_log(spark, folder).collect()}
    train = {log[r.id].action for r in table.where("split = 'train'").select("id").collect()}
    levels = sorted(train)[1:]
    rows = table.select("id", "action_flags").collect()
    assert len(rows) == len(log)
    assert all(r.action_flags == ({log[r.id].action: 1} if log[r.id].action in levels else {}) for r in rows)


def test_product_lookup_and_rejected_requests(spark, data_root):
    folder = os.path.join(data_root, "odd")
    wanted = {p.product_id for r in spark.read.parquet(f"{folder}/carts.parquet").collect() for p in r.current_cart or ()}
    log = {r.id for r in spark.read.parquet(f"{folder}/interactions.parquet").collect() if r.product_id in wanted}
    assert sorted(r.id for r in jobs.lookup_product_interactions(spark, folder).collect()) == sorted(log)
    requests = spark.read.parquet(f"{folder}/requests.parquet").collect()
    assert {r.request_id for r in jobs.report_rejected_requests(spark, folder).collect()} == {
        r.request_id for r in requests if r.n is not None and not 1 <= r.n <= 50}
