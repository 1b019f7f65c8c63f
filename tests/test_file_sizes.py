"""Small files are read together, and large ones are written in parts."""

import datetime as dt
import glob

from cartwise.operators import log
from cartwise.sources import csv_io


def log_in_files(spark, path, files):
    # made-up log
    rows = [(i, i % 5, dt.datetime(2025, 3, 1, i % 24, tzinfo=dt.timezone.utc), "view", i % 7, "Dairy") for i in range(100)]
    log = spark.createDataFrame(rows, "id long, user_id long, timestamp timestamp, action string, product_id long, category string")
    log.repartition(files, "id").write.parquet(path)
    assert len(glob.glob(f"{path}/*.parquet")) == files


def test_csv_is_written_in_files_of_limited_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "FILE_ROWS", 10)
    rows = spark.range(35).selectExpr("id", "'two\\nlines' text").coalesce(1)
    csv_io.write_csv(rows, f"{tmp_path}/csv")
    assert len(glob.glob(f"{tmp_path}/csv/*.csv")) == 4
    assert sorted(csv_io.read_csv(spark, f"{tmp_path}/csv", rows.schema).collect()) == sorted(rows.collect())


def test_large_logs_are_dealt_out_over_more_tasks(spark, monkeypatch):
    # made-up log with a repeated row
    rows = [(i % 99, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)) for i in range(100)]
    table = spark.createDataFrame(rows, "id long, timestamp timestamp")
    assert log.tasks_for(table) is None
    monkeypatch.setattr(log, "TASK_ROWS", 5)
    clean = log.timed_log(table, ["id", "timestamp"], log.tasks_for(table))
    assert clean.rdd.getNumPartitions() == 20 and clean.count() == 99
