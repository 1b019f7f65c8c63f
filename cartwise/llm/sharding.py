"""Stable assignment of rows to shards by jump consistent hashing.

A key's shard depends only on the key and the number of shards, so no ring or
lookup table is kept.  When one shard is appended, a key either stays where it
is or moves to the new shard, and about ``1 / (shards + 1)`` of them move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import work_root

LAW = "key"


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards - 1``) of ``key`` as an int column.

    The walk jumps forward through shard numbers with random draws that are
    fixed by the key and the draw's index; the last stop below ``shards`` is the
    shard.  Every jump advances by one at least, so ``shards`` draws are enough.
    Keys are hashed as text, so a key keeps its shard if its column changes
    between int and bigint.  Null is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    text = key.cast("string")

    def jump(state: Column, draw: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(text, draw), 33)
        target = F.floor((state["next"] + 1) * (F.lit(2.0 ** 31) / (bits + 1)))
        moved = F.struct(state["next"].alias("at"), target.cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump,
                       lambda state: state["at"].cast("int"))


def shard_rows(rows: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into a shard and number the rows of each shard from 0.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (``key``: key and shard count decide), ``shard``, ``slot`` (without
    gaps within the shard) and ``grown_shard``, the shard after appending one.

    A null text counts as empty.  Repeated rows are all kept; equal keys, null
    included, share a shard and get slots of their own.  Other columns of
    ``rows`` are ignored, so their names can't clash.  An empty table gives an
    empty result.

    Slots are numbered inside each (shard, input partition) and then moved up by
    the sizes of the earlier partitions, so neither a shard nor a repeated key
    is ever sorted in one task.
    """
    work_root(rows.sparkSession)
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = rows.select(
        F.col(key),
        (F.octet_length(data).cast("long") + 1).alias("size"),
        F.crc32(data).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint()  # both uses below must see the same row numbers
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("shard", "_part").orderBy("_row")
    return (placed.withColumn("_at", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "_part"])
            .select(key, "size", "text_crc32", F.lit(LAW).alias("law"), "shard",
                    (F.col("_before") + F.col("_at")).alias("slot"), "grown_shard"))
