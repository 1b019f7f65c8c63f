"""Writers are idempotent, exports round-trip, and streams equal their batch jobs."""

import os

from pyspark.sql import functions as F
from cartwise.plans import jobs
from cartwise.sources import csv_io
from cartwise.sources.tables import Tables


def _rows(df, order):
    return sorted((tuple(r) for r in df.select(*order).collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    batch = jobs.ingest_interaction_posts(spark, folder)
    first = jobs.stream_ingest_interaction_posts(spark, folder)
    again = jobs.stream_ingest_interaction_posts(spark, folder)
    cols = batch.columns
    assert _rows(first, cols) == _rows(batch, cols)
    assert _rows(again, cols) == _rows(batch, cols)
    assert batch.select("post_id").distinct().count() == batch.count()
    ids = Tables(spark, folder).interactions.select(F.col("id").alias("interaction_id"))
    assert batch.join(ids, "interaction_id").count() == 0


def test_partitioned_log_rerun_keeps_one_copy(spark, data_root):
    folder = os.path.join(data_root, "odd")
    first = _rows(jobs.partition_interaction_log(spark, folder), ["event_date", "n_rows"])
    second = jobs.partition_interaction_log(spark, folder)
    assert first == _rows(second, ["event_date", "n_rows"])
    timed = Tables(spark, folder).interactions.where("timestamp is not null").select("id").distinct().count()
    assert second.agg(F.sum("n_rows")).first()[0] == timed


def test_export_round_trip(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    out = csv_io.export_tables(spark, {"interactions": t.interactions, "products": t.products,
                                       "empty": t.products.limit(0)}, str(tmp_path))
    counts = {r["table_name"]: r["rows_written"] for r in out.collect()}
    assert counts == {"interactions": t.interactions.count(), "products": t.products.count()}
    back = csv_io.read_csv(spark, str(tmp_path / "interactions"), t.interactions.schema)
    assert back.exceptAll(t.interactions).count() == 0
    assert t.interactions.exceptAll(back).count() == 0


def test_product_dimension_and_rules_upserts_are_idempotent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    a = jobs.merge_products_by_barcode(spark, folder)
    a_rows = _rows(a, a.columns)
    b = jobs.merge_products_by_barcode(spark, folder)
    assert _rows(b, b.columns) == a_rows
    assert b.select("barcode").distinct().count() == b.count()
    r1 = _rows(jobs.upsert_diet_rule(spark, folder), ["profile", "keyword"])
    r2 = _rows(jobs.upsert_diet_rule(spark, folder), ["profile", "keyword"])
    assert r1 == r2
    assert ("Low sodium diet", "salt") in r1 and ("Low sodium diet", "sodium") in r1


def test_request_stream_equals_batch_serving(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    cols = ["request_id", "rank", "product_id", "reason", "source"]
    batch = _rows(jobs.serve_recommendations(spark, folder), cols)
    streamed = _rows(jobs.stream_recommend_requests(spark, folder), cols)
    again = _rows(jobs.stream_recommend_requests(spark, folder), cols)
    assert streamed == batch
    assert again == batch
