"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Anchors are taken in groups of bounded size.  For each group, every task multiplies
its vectors tile by tile with the group's, by Strassen's recursion on whole numbers,
and keeps only the best few rows per anchor.  Those short lists merge by taking the
best of their union.  The first run over the vectors finds the positives, whose
scores set the windows in which the second run looks for negatives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import work_root

#: Anchors that are sent to all tasks at once, and rows of a tile.
ANCHORS, TILE = 16_384, 1024
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32
#: The score of a row that doesn't count.
NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices.  Odd sides are padded with a zero.

    Sums of quarters may wrap around; the result is right as long as it fits itself.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = strassen(a11 + a22, b11 + b22)
    lower = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    left = strassen(a22, b21 - b11)
    upper = strassen(a11 + a12, b22)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c] = both + left - upper + strassen(a12 - a22, b21 + b22)
    product[:r, c:] = right + upper
    product[r:, :c] = lower + left
    product[r:, c:] = both - lower + right + strassen(a21 - a11, b11 + b12)
    return product[:rows, :columns]


class BestRows:
    """The ``k`` highest scores of each anchor so far; equal scores go to smaller ids."""

    def __init__(self, anchors: int, k: int):
        self.scores, self.ids = np.full((anchors, k), NONE), np.zeros((anchors, k), np.int64)

    def offer(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile's ``scores`` for the anchors ``at``; ``ids`` must be in ascending order."""
        every = np.arange(len(scores))
        for _ in range(self.scores.shape[1]):
            best = scores.argmax(axis=1)
            score = scores[every, best]
            if ((score == NONE) | (score < self.scores[at, -1])).all():
                return
            all_scores = np.column_stack([self.scores[at], score])
            all_ids = np.column_stack([self.ids[at], ids[best]])
            order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :-1]
            self.scores[at] = np.take_along_axis(all_scores, order, axis=1)
            self.ids[at] = np.take_along_axis(all_ids, order, axis=1)
            scores[every, best] = NONE


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector[:width]
    return out


class Anchors:
    """A group of anchors and, once they are known, their positives' scores and ids."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = matrix(rows["embedding"], rows["embedding"].map(len).max())

    def tiles(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, scores, whether labels agree, and ids, for each tile of the vectors in ``batches``."""
        for batch in batches:
            for start in range(0, len(batch), TILE):
                part = batch.iloc[start:start + TILE].sort_values("vec_id")
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                vectors = matrix(part["embedding"], self.vectors.shape[1]).T
                for first in range(0, len(self.ids), TILE):
                    at = slice(first, first + TILE)
                    yield at, strassen(self.vectors[at], vectors), self.labels[at, None] == labels, ids


def find_positives(anchors: Anchors, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestRows(len(anchors.ids), k)
        for at, scores, same, ids in anchors.tiles(batches):
            best.offer(at, np.where(same & (anchors.ids[at, None] != ids), scores, NONE), ids)
        row, place = np.nonzero(best.scores != NONE)
        yield pd.DataFrame({"anchor": row, "id": best.ids[row, place], "score": best.scores[row, place]})
    return task


def find_negatives(anchors: Anchors, positives: np.ndarray, k: int, least: int, most: int
                   ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``positives`` holds a column of scores for each place, ``NONE`` where there is no positive."""
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [BestRows(len(anchors.ids), k) for _ in positives.T]
        for at, scores, same, ids in anchors.tiles(batches):
            for found, positive in zip(best, positives.T):
                limit = positive[at, None]
                inside = (limit != NONE) & ~same & (least * limit <= 100 * scores) & (100 * scores <= most * limit)
                found.offer(at, np.where(inside, scores, NONE), ids)
        for number, found in enumerate(best):
            row, place = np.nonzero(found.scores != NONE)
            yield pd.DataFrame({"anchor": row, "positive": number, "id": found.ids[row, place],
                                "score": found.scores[row, place]})
    return task


def merge(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` rows of each list out of those that the tasks found, with their ``rank`` from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def usable_rows(vectors: DataFrame, levels: int) -> DataFrame:
    """``vec_id``, ``label`` and the components as whole numbers ``floor(levels * x)``, one row per id."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(levels))).cast("long"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(whole.alias("embedding"), F.col("label").cast("long").alias("label"))).alias("row"))
            .select("vec_id", "row.label", "row.embedding"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100, levels: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label within a window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    ``is_anchor`` is a condition on ``vec_id``.  A score is the inner product of
    ``floor(levels * x)`` over the components.  An anchor's positives are its first
    ``positives`` other rows of the same label, its negatives those of other labels
    whose score is from ``least`` to ``most`` percent of the positive's.  Higher scores
    come first, then smaller ids.  Returns ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label or vector is null, or if the vector is empty
    or has a component that is null or not finite.  Of rows with the same id the least
    vector counts, then the least label.  Of vectors of unequal length the shorter one
    ends in zeros.  Without anchors, positives or negatives there are no rows.  Scores
    must stay below 2**56.
    """
    spark = vectors.sparkSession
    folder = f"{work_root(spark)}/hard-negatives-{uuid.uuid4().hex}"
    rows = usable_rows(vectors, levels).checkpoint()
    groups = -(-rows.where(is_anchor).count() // ANCHORS)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    spark.createDataFrame([], schema).write.parquet(folder)
    for group in range(groups):
        mine = is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)
        chosen = rows.where(mine).toPandas()
        if not len(chosen):
            continue
        anchors = Anchors(chosen)
        lists = rows.mapInPandas(find_positives(anchors, positives), "anchor long, id long, score long")
        found = merge(lists, ["anchor"], positives).toPandas()
        scores = np.full((len(chosen), positives), NONE)
        scores[found["anchor"], found["rank"] - 1] = found["score"]
        known = spark.createDataFrame(pd.DataFrame({
            "anchor": found["anchor"], "positive": found["rank"] - 1, "anchor_id": anchors.ids[found["anchor"]],
            "positive_id": found["id"], "positive_score": found["score"]}),
            "anchor long, positive long, anchor_id long, positive_id long, positive_score long")
        lists = rows.mapInPandas(find_negatives(anchors, scores, negatives, least, most),
                                 "anchor long, positive long, id long, score long")
        (merge(lists, ["anchor", "positive"], negatives).join(known, ["anchor", "positive"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(folder))
    return spark.read.schema(schema).parquet(folder)
