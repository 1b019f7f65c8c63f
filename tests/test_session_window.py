"""The bucketed 24-hour session equals a direct range filter, edges included."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cartwise.functions.scores import live_action_score
from cartwise.operators.recommend import recent_session_scores


def test_bucketed_window_equals_range_filter(spark):
    as_of = dt.datetime(2025, 4, 2, 10, 0, 0)
    # made-up events around the edges of the window of request 1 and request 2
    times = [as_of - dt.timedelta(hours=24), as_of - dt.timedelta(hours=24, microseconds=1),
             as_of, as_of + dt.timedelta(microseconds=1), as_of - dt.timedelta(hours=23, minutes=59),
             as_of - dt.timedelta(minutes=30), as_of - dt.timedelta(hours=12), None]
    actions = ["view", "purchase", "add_to_cart", "view", "share", "purchase", "VIEW", "view"]
    log = spark.createDataFrame(
        [(i, 7, 100 + i % 3, t, a) for i, (t, a) in enumerate(zip(times, actions))]
        + [(50, 8, 100, as_of - dt.timedelta(hours=1), "view")],
        "id long, user_id long, product_id long, timestamp timestamp, action string")
    requests = spark.createDataFrame(
        [(1, 7, as_of), (2, 7, as_of + dt.timedelta(minutes=17, seconds=3)), (3, None, as_of), (4, 9, as_of)],
        "request_id long, user_id long, as_of timestamp")
    got = sorted(tuple(r) for r in recent_session_scores(requests, log)
                 .select("request_id", "product_id", "session_score").collect())
    brute = (requests.join(log, "user_id")
             .where((F.col("timestamp") >= F.col("as_of") - F.expr("INTERVAL 24 HOURS"))
                    & (F.col("timestamp") <= F.col("as_of")))
             .groupBy("request_id", "product_id")
             .agg(F.sum(live_action_score("action")).cast("bigint").alias("s")))
    assert got == sorted(tuple(r) for r in brute.collect())
    assert {r[0] for r in got} == {1, 2}


def test_requests_of_a_busy_account_are_dealt_out(spark):
    as_of = dt.datetime(2025, 4, 2, 10, 0, 0)
    # made-up events and requests of one account that many people share; one product is unknown
    log = spark.createDataFrame(
        [(i, 7, i % 40 or None, as_of - dt.timedelta(minutes=20 * i), "purchase" if i % 3 else "view") for i in range(200)],
        "id long, user_id long, product_id long, timestamp timestamp, action string")
    requests = spark.createDataFrame([(i, 7, as_of - dt.timedelta(minutes=i)) for i in range(300)],
                                     "request_id long, user_id long, as_of timestamp")
    rows = recent_session_scores(requests, log).withColumn("task", F.spark_partition_id()).collect()
    brute = (requests.join(log, "user_id")
             .where((F.col("timestamp") >= F.col("as_of") - F.expr("INTERVAL 24 HOURS")) & (F.col("timestamp") <= F.col("as_of")))
             .groupBy("request_id", "product_id").agg(F.sum(live_action_score("action")).alias("s")))
    assert {(r.request_id, r.product_id, r.session_score) for r in rows} == {tuple(r) for r in brute.collect()}
    assert len(rows) == brute.count() and len({r.task for r in rows}) > 4
