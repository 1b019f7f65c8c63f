"""The clean interaction log and its exact time-ordered train/test split.

The raw log may hold replayed copies (rows sharing an ``id`` are identical)
and rows without event time.  Every model-side job reads the *timed log*:
one row per id, timestamp present.  The split puts the first
``floor(fraction * n)`` timed rows in ``(timestamp, id)`` order in train.

The cut is found exactly without a global sort or a one-task window: the
order-statistic search in :mod:`cartwise.operators.order_stats` locates the
cut timestamp and, among rows sharing it, the cut id.  Train is then a plain
predicate ``(ts, id) <= (t*, id*)`` that every later stage can push down.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.order_stats import kth_smallest_long

LOG_COLUMNS = ("id", "user_id", "session_id", "timestamp", "health_profile", "product_id",
               "product_name", "barcode", "category", "ingredients", "season", "action",
               "dlc_days", "hour")

TRAIN_FRACTION = 0.8
#: Rows of the log, with all its columns, that one task should hold.
TASK_ROWS = 100_000


def tasks_for(interactions: DataFrame) -> int | None:
    """How many tasks whole rows of a log need, if the session's shuffles have fewer."""
    tasks = interactions.count() // TASK_ROWS
    return tasks if tasks > int(interactions.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_log(interactions: DataFrame, columns: tuple[str, ...] | list[str] | None = None,
                 tasks: int | None = None) -> DataFrame:
    """One row per log id (replayed copies collapsed).

    Rows sharing an id are identical, so a plain ``distinct`` over the id and
    the ``columns`` a job needs is the same as keeping one copy per id.  All
    columns are then grouping keys: later filters on any of them are pushed
    below the deduplication into the Parquet scan, only the named columns
    are read, and the aggregation stays hash-based.

    Rows are dealt out by id first.  Copies are few, so collecting distinct rows
    while reading would hold nearly all of a file's rows in one task for nothing.
    A task holds all its rows, so a job that reads whole rows of a large log should name
    the number of ``tasks`` (:func:`tasks_for`).
    """
    if columns is None:
        return interactions.dropDuplicates(["id"])
    cols = ["id"] + [c for c in columns if c != "id"]
    return interactions.select(*cols).repartition(*([tasks] if tasks else []), "id").distinct()


def timed_log(interactions: DataFrame, columns: tuple[str, ...] | list[str] | None = None,
              tasks: int | None = None) -> DataFrame:
    """Distinct log rows that carry an event time.

    The null filter runs before deduplication (copies are identical, so the
    order does not matter) and is pushed to the Parquet scan.
    """
    return distinct_log(interactions.where(F.col("timestamp").isNotNull()), columns, tasks)


@dataclass(frozen=True)
class SplitBounds:
    """Last train key in ``(timestamp, id)`` order; ``None`` fields mean no train rows."""
    n_rows: int
    n_train: int
    ts_micros: int | None
    last_id: int | None


def split_bounds(timed: DataFrame, fraction: float = TRAIN_FRACTION) -> SplitBounds:
    """Exact cut of the timed log: the ``floor(fraction*n)``-th row's key."""
    keys = (timed.select(F.unix_micros("timestamp").alias("t"), F.col("id"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        stats = keys.agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"),
                         F.max("t").alias("hi")).first()
        n = int(stats["n"])
        k = math.floor(fraction * n)
        if k == 0:
            return SplitBounds(n, 0, None, None)
        t_cut, n_less = kth_smallest_long(keys, "t", k, int(stats["lo"]), int(stats["hi"]))
        ties = keys.where(F.col("t") == t_cut)
        id_stats = ties.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        id_cut, _ = kth_smallest_long(ties, "id", k - n_less, int(id_stats["lo"]),
                                      int(id_stats["hi"]))
        return SplitBounds(n, k, t_cut, id_cut)
    finally:
        keys.unpersist()


def is_train(bounds: SplitBounds):
    """Predicate selecting train rows of the timed log."""
    if bounds.ts_micros is None:
        return F.lit(False)
    t = F.unix_micros("timestamp")
    return (t < F.lit(bounds.ts_micros)) | (
        (t == F.lit(bounds.ts_micros)) & (F.col("id") <= F.lit(bounds.last_id)))


def with_split(timed: DataFrame, bounds: SplitBounds) -> DataFrame:
    """Timed log with a ``split`` column, 'train' or 'test'."""
    return timed.withColumn("split", F.when(is_train(bounds), F.lit("train")).otherwise(F.lit("test")))


class SplitLog:
    """The timed log of one interaction table with its split, computed once.

    ``train`` and ``test`` are lazy DataFrames filtered by the exact cut.
    """

    def __init__(self, interactions: DataFrame, fraction: float = TRAIN_FRACTION):
        self.interactions = interactions
        self.timed = timed_log(interactions)
        self.keys = timed_log(interactions, ["timestamp"])
        self.bounds = split_bounds(self.keys, fraction)

    @property
    def labelled(self) -> DataFrame:
        return with_split(self.timed, self.bounds)

    @property
    def train(self) -> DataFrame:
        # Filter before deduplication so the predicate reaches the scan.
        return timed_log(self.interactions.where(is_train(self.bounds)))

    @property
    def test(self) -> DataFrame:
        return timed_log(self.interactions.where(~is_train(self.bounds)))
