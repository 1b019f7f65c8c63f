"""Search a set of query vectors against all vectors, block by block.

Vectors and queries are dealt into blocks of bounded size.  Each pair of a vector
block and a query block is one small search task, which returns the best rows for
each query; the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
#: ids and vectors of a block, ids and vectors of queries, k -> query row, vector row and score of what was found
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can take part in a search.

    Rows without an id are left out, and vectors that are null or empty or hold a
    component that is null or not finite.  Of rows with the same id the least
    vector counts.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def search_all(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """Each query's ``k`` highest scores: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` comes from ``usable_vectors``.  Vectors whose number of components isn't the most
    common one (the greatest of several) take no part.  Without vectors or queries
    there are no rows.
    """
    vectors = vectors.checkpoint()
    width = F.size("embedding").alias("width")
    sizes = vectors.groupBy(width).agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries"))
    rows, queries, width = sizes.orderBy(F.desc("rows"), F.desc("width")).select("rows", "queries", "width").first() or (0, 0, 0)
    if not queries:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, vec_id long, score {score_type}")
    blocks, query_blocks = -(-rows // BLOCK), -(-queries // BLOCK)
    dealt = vectors.where(F.size("embedding") == width)

    def side(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))})

    def task(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = block["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        query, row, score = search(ids, np.stack(block["embedding"]), query_ids, np.stack(queries["embedding"]), k)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": score})

    keys = ["block", "query_block"]
    found = (side(dealt, "block", blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(side(dealt.where(is_query), "query_block", query_blocks, "block", blocks).groupBy(*keys))
             .applyInPandas(task, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
