"""Tables whose result is every pair of two sets, worked out block by block.

The rows of both sides are dealt into blocks, and each two blocks meet in one task,
which makes their pairs.  So only the rows of both sides are shuffled, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

#: Rows of a block.
BLOCK = 2048
#: Rows of the left side whose pairs are made at once.
SLICE = 64
#: Most tasks in which blocks meet.
TASKS = 200


def block_count(rows: DataFrame) -> int:
    return -(-rows.count() // BLOCK) or 1


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def meeting(left: DataFrame, right: DataFrame, tasks: int) -> PandasCogroupedOps:
    """The rows of both sides grouped together by ``group`` and ``block``."""
    tasks = min(2 * tasks, TASKS)
    # New names, as both sides may come from one table.
    right = right.select(*[F.col(name).alias(name) for name in right.columns])
    sides = [side.repartition(tasks, "group", "block").groupBy("group", "block") for side in (left, right)]
    return sides[0].cogroup(sides[1])


def meet(left: DataFrame, right: DataFrame, tasks: int, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on the rows of both sides for each ``group`` and ``block``."""
    return meeting(left, right, tasks).applyInArrow(work, schema)


def best_by_name(order: np.ndarray, names: np.ndarray, wanted: np.ndarray, unrivalled: np.ndarray | None = None,
                 cap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``wanted`` highest values of each row, no name twice; negative values don't count.

    If ``unrivalled`` columns are given, a row ends early, with its ``cap``-th value from one of them.

    Names that repeat take places from others.  Rows that lack names for this reason
    are looked at again, four times as deep.
    """
    rows, found, width = np.arange(len(order)), [], order.shape[1]
    depth = int(wanted.max(initial=0))
    if unrivalled is not None:
        depth = min(depth, 8 * cap)
    while len(rows) and width:
        depth = min(depth, width)
        place = np.argpartition(order, width - depth, axis=1)[:, width - depth:]
        place = np.take_along_axis(place, np.argsort(-np.take_along_axis(order, place, 1), axis=1, kind="stable"), 1)
        value, name = np.take_along_axis(order, place, 1), names[place]
        by_name = np.argsort(name, axis=1, kind="stable")
        name = np.take_along_axis(name, by_name, 1)
        new = np.ones(name.shape, bool)
        np.put_along_axis(new, by_name[:, 1:], name[:, 1:] != name[:, :-1], 1)
        new &= value >= 0
        place_of = np.cumsum(new, axis=1)
        done = (place_of[:, -1] >= wanted) | (value[:, -1] < 0) | (depth == width)
        chosen = new & (place_of <= wanted[:, None])
        if unrivalled is not None:
            sure = new & unrivalled[place]
            count = np.cumsum(sure, axis=1)
            chosen &= count - sure < cap
            done |= count[:, -1] >= cap
        row, column = np.nonzero(chosen & done[:, None])
        found.append((rows[row], place[row, column]))
        rows, order, wanted, depth = rows[~done], order[~done], wanted[~done], 4 * depth
    return tuple(np.concatenate([np.empty(0, int), *part]) for part in zip(*found)) if found else (np.empty(0, int),) * 2


def together(parts: list[pa.Table], columns: dict[str, str]) -> pa.Table:
    return pa.concat_tables(parts) if parts else pa.table({name: pa.array([], kind) for name, kind in columns.items()})


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; one that is missing counts as zero."""
    out = np.zeros((len(vectors), width))
    there = vectors.is_valid().to_numpy()
    if there.any():
        out[there] = vectors.combine_chunks().flatten().to_numpy().reshape(there.sum(), -1)
    return out


def dot_products(left: DataFrame, left_key: str, right: DataFrame, right_key: str, width: int, name: str,
                 ordered: bool = False) -> DataFrame:
    """``(left_key, right_key, name)``: the dot product of each left and right ``vec``, 0 if one is missing.

    With ``ordered``, only pairs whose left key is smaller and whose product is positive.
    """
    groups, blocks = block_count(left), block_count(right)

    def work(lefts: pa.Table, rights: pa.Table) -> pa.Table:
        out, others = [], matrix(rights["vec"], width).T
        ids = rights[right_key].combine_chunks()
        for at in range(0, lefts.num_rows, SLICE):
            part = lefts.slice(at, SLICE)
            dots = matrix(part["vec"], width) @ others
            kept = np.ones(dots.shape, bool)
            if ordered:
                kept = (dots > 0) & (part[left_key].to_numpy()[:, None] < ids.to_numpy())
            row, column = np.nonzero(kept)
            out.append(pa.table({left_key: part[left_key].combine_chunks().take(pa.array(row)),
                                 right_key: ids.take(pa.array(column)), name: dots[kept]}))
        return together(out, {left_key: "int64", right_key: "int64", name: "float64"})

    return meet(left.select(left_key, "vec", block_of(left_key, groups).alias("group"), every(blocks).alias("block")),
                right.select(right_key, "vec", block_of(right_key, blocks).alias("block"), every(groups).alias("group")),
                groups * blocks, work, f"{left_key} long, {right_key} long, {name} double")
