"""The exact k-th value search equals sorting, with ties and wide ranges."""

import random

from pyspark.sql import functions as F

from cartwise.operators.log import split_bounds
from cartwise.operators.order_stats import global_positions, kth_smallest_long


def test_kth_matches_sorting(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.randint(-10**15, 10**15), rng.randint(0, 5), 7]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values)
    for k in (1, 2, 500, 1500, 2999, 3000):
        value, n_less = kth_smallest_long(df, "v", k, min(values), max(values), buckets=64)
        assert value == ordered[k - 1]
        assert n_less == sum(1 for x in values if x < value)


def test_split_cut_is_the_floor_of_80_percent(spark):
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    # made-up log rows: many share a timestamp so the cut falls inside a tie
    rows = [(i, base + dt.timedelta(seconds=i // 7)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp")
    b = split_bounds(df)
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    cut = ordered[799]
    assert (b.n_rows, b.n_train, b.last_id) == (1000, 800, cut[0])


def test_positions_count_on_over_ranges(spark):
    rows = spark.range(1000).withColumn("score", F.col("id") % 7).repartition(5)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = global_positions(rows, order, "place")
    assert {r.id: r.place for r in got.collect()} == {
        i: place for place, i in enumerate(sorted(range(1000), key=lambda i: (-(i % 7), i)), 1)}
    assert global_positions(rows.limit(0), order, "place").count() == 0
