"""Requests see the log up to their own time, and ingestion adds to what is there, in any time zone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwise.functions.dates import season_of, utc_date, utc_hour
from cartwise.sources import posts


@pytest.fixture
def far_east(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates_are_utc_in_any_session(far_east):
    row = far_east.sql("select timestamp'2024-02-29 23:30:00Z' t").select(
        utc_date(F.col("t")), utc_hour(F.col("t")), season_of(F.col("t"))).first()
    assert tuple(row) == (dt.date(2024, 2, 29), 23, "winter")


def test_post_times_are_utc_in_any_session(far_east):
    # Bodies made up for this test.
    times = {1: "2024-05-01T10:00:00", 2: "2024-05-01 10:00", 3: "2024-05-01T10:00Z", 4: "2024-05-01T12:00:00+02:00"}
    body = '{{"user_id": "7", "product_id": 8, "product_name": "tea", "action": "view", "timestamp": "{}"}}'
    rows = far_east.createDataFrame([(i, body.format(t)) for i, t in times.items()], "post_id long, body string")
    found = posts.validate_posts(rows).select("reason", F.unix_seconds("timestamp").alias("s")).collect()
    assert [tuple(r) for r in found] == [(None, 1714557600)] * 4
