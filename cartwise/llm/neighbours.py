"""Approximate nearest neighbours by inner product, with a vantage-point tree per block.

Vectors get one more component that brings all of them to the same length, and
queries get a zero there.  The nearest vector by distance is then the one with the
largest inner product, and distances obey the triangle inequality.

A node splits its vectors by their distance to a vantage point.  The far side of a
query is searched only if ``relaxed`` times the query's distance to the border is no
more than its k-th best distance so far.  With ``relaxed = 1`` nothing is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.vector_blocks import search_all, usable_vectors
from cartwise.session import work_root

LEAF = 128
#: Squared distances that differ by less than this share of the largest are ties.
TIE = 1e-12


class VantageTree:
    def __init__(self, points: np.ndarray, rows: np.ndarray, random: np.random.Generator):
        self.rows, self.points, self.inside = rows, points[rows], None
        if len(rows) > LEAF:
            self.vantage = points[random.choice(rows)]
            distance = np.linalg.norm(self.points - self.vantage, axis=1)
            self.border = np.median(distance)
            if (near := distance <= self.border).all():
                return
            self.inside = VantageTree(points, rows[near], random)
            self.outside = VantageTree(points, rows[~near], random)
            self.points = None


class Nearest:
    """The ``k`` nearest rows found so far for each query."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, relaxed: float,
                 longest: float):
        self.queries, self.query_ids, self.ids, self.relaxed = queries, query_ids, ids, relaxed
        self.squares = (queries ** 2).sum(axis=1)
        self.tie = TIE * (self.squares.max() + longest ** 2)
        self.distance, self.row = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1)

    def search(self, tree: VantageTree, active: np.ndarray) -> None:
        if not len(active):
            return
        if tree.inside is None:
            return self.compare(tree, active)
        margin = np.linalg.norm(self.queries[active] - tree.vantage, axis=1) - tree.border
        near = margin <= 0
        self.search(tree.inside, active[near])
        self.search(tree.outside, active[~near])
        crosses = self.relaxed * np.abs(margin) <= self.distance[active].max(axis=1)
        self.search(tree.outside, active[near & crosses])
        self.search(tree.inside, active[~near & crosses])

    def compare(self, leaf: VantageTree, active: np.ndarray) -> None:
        squares = self.squares[active, None] + (leaf.points ** 2).sum(axis=1) - 2 * self.queries[active] @ leaf.points.T
        distance = np.sqrt(np.maximum(np.round(squares / self.tie), 0) * self.tie)
        distance[self.query_ids[active, None] == self.ids[leaf.rows]] = np.inf
        distance = np.hstack([self.distance[active], distance])
        row = np.hstack([self.row[active], np.broadcast_to(leaf.rows, (len(active), len(leaf.rows)))])
        best = np.lexsort((self.ids[row], distance), axis=1)[:, :self.distance.shape[1]]
        self.distance[active] = np.take_along_axis(distance, best, axis=1)
        self.row[active] = np.take_along_axis(row, best, axis=1)


def tree_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                relaxed: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    squares = (vectors ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
    nearest = Nearest(np.column_stack([queries, np.zeros(len(queries))]), query_ids, ids, k, relaxed,
                      np.sqrt(squares.max()))
    nearest.search(VantageTree(points, np.arange(len(ids)), np.random.default_rng(1)), np.arange(len(queries)))
    query, place = np.nonzero(np.isfinite(nearest.distance))
    row = nearest.row[query, place]
    return query, row, np.einsum("ij,ij->i", queries[query], vectors[row])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, relaxed: float = 1.5) -> DataFrame:
    """Each query's ``k`` nearest other vectors found, by largest inner product.

    ``is_query`` selects the queries among the rows of ``vectors`` (``vec_id``,
    ``embedding``).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the inner product in double precision; equal scores go to the smaller
    ``vec_id``.  Zero vectors take no part, nor do rows that ``usable_vectors``
    leaves out.  Every vector is indexed.
    """
    work_root(vectors.sparkSession)
    usable = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    return search_all(usable, is_query, k, partial(tree_search, relaxed=relaxed), "double")
