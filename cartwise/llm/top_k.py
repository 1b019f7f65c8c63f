"""Exact top-k search by the threshold algorithm.

Every component has a list of the block's vectors sorted by it.  A query reads all
lists from the end that suits the sign of its own component and scores each vector
when it first meets it.  No vector that is still unseen can score more than the
values read last would together; once the k-th best score is above that, the
search is over.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.vector_blocks import search_all, usable_vectors
from cartwise.session import work_root

FIRST_DEPTH = 16


def threshold_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``vectors`` for each query; equal scores go to smaller ids.

    The lists are read in steps that double in depth, so the bound is checked a few
    times only and at most twice as many entries are read as needed.
    """
    n = len(vectors)
    lists = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, lists, axis=0)
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    for number, query in enumerate(queries):
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = ids == query_ids[number]
        rows, scores, before, depth = np.zeros(0, int), np.zeros(0), 0, FIRST_DEPTH
        while True:
            depth = n if depth > n // 4 else depth
            met = np.zeros(n, bool) if depth < n else np.ones(n, bool)
            if depth < n:
                met[lists[n - depth:n - before, up]] = True
                met[lists[before:depth, down]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            rows, scores = np.append(rows, new), np.append(scores, vectors[new] @ query)
            if len(rows) > k:
                kept = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[kept], scores[kept]
            bound = values[n - depth, up] @ query[up] + values[depth - 1, down] @ query[down]
            if depth == n or len(rows) >= k and scores.min() > bound:
                break
            before, depth = depth, 2 * depth
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((number, rows[best], scores[best]))
    return (np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
            np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found]))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, levels: int = 64) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other vectors.

    Components are turned into ``floor(levels * x)`` first.  ``is_query`` selects the
    queries among the rows of ``vectors`` (``vec_id``, ``embedding``).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller ``vec_id``.  Queries get fewer rows if there are fewer other vectors.
    ``usable_vectors`` says which rows take part.  Scores are exact up to 2**53.
    """
    work_root(vectors.sparkSession)
    whole = usable_vectors(vectors).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * F.lit(float(levels))).cast("double")))
    return search_all(whole, is_query, k, threshold_search, "long")
