"""Exact order statistics and positions without sorting a whole table in one task.

``kth_smallest`` finds the k-th smallest value of a column by repeated
histograms: each pass groups the rows inside the current value range into at
most ``buckets`` equal-width buckets (a map-side partial aggregation, so hot
values never land in one task), brings the bucket counts to the driver
(bounded by ``buckets``), and narrows the range to the bucket holding rank k.
A 64-bit range shrinks to one value in a handful of passes.  Only bounded
bucket counts ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.session import work_root

DEFAULT_BUCKETS = 65536


def kth_smallest_long(df: DataFrame, col: str, k: int, lo: int, hi: int,
                      n_below_lo: int = 0, buckets: int = DEFAULT_BUCKETS) -> tuple[int, int]:
    """Return ``(value, n_less)``: the k-th smallest (1-based) integer value of
    ``col`` and the number of rows with a smaller value.

    ``lo``/``hi`` bound the values considered and ``n_below_lo`` counts rows
    below ``lo``; rank ``k`` is over the whole column.
    """
    before = n_below_lo
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)
        c = F.col(col)
        rows = (df.where((c >= lo) & (c <= hi))
                .groupBy(F.floor((c - F.lit(lo)) / F.lit(width)).alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("mn"), F.max(c).alias("mx"))
                .collect())
        for row in sorted(rows, key=lambda r: r["b"]):
            if before + row["n"] >= k:
                lo, hi = int(row["mn"]), int(row["mx"])
                break
            before += row["n"]
        else:
            raise ValueError(f"rank {k} exceeds the number of rows")
    return lo, before


def global_positions(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their position from 1 in the given ``order``, which must be total.

    Rows are sorted into ranges, numbered within each, and shifted by the size of the
    ranges before, so no task sees them all.  The ranges are saved, as a range that is
    made again may begin elsewhere.
    """
    work_root(rows.sparkSession)
    ranges = rows.orderBy(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(starts, "_range").select(
        *rows.columns, (F.col("_before") + F.col("_place")).alias(name))
