"""Searching all rows for each query of a stated set, block against block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import stored


def finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & ok, F.lit(False))


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties to smaller ids."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def search_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], k: int,
                  score_type: str, smallest: bool = False, block_rows: int = 8192, block_queries: int = 2048
                  ) -> DataFrame:
    """The ``k`` best ``rows`` of each query as query_id, rank (from 1), vec_id, score.

    Both tables start with a bigint ``id``.  Ids are hashed into blocks, so a frequent value
    spreads evenly, and each block of queries meets each block of rows in a task of its own;
    ``search`` returns query_id, vec_id and score of the block's best.  What is merged
    afterwards is ``k`` rows per query and block.
    """
    rows, queries = stored(rows, "rows"), stored(queries, "queries")
    parts = max(1, -(-rows.count() // block_rows))
    query_parts = max(1, -(-queries.count() // block_queries))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("_rows", block(parts)).withColumn("_queries", each(query_parts))
    queries = queries.withColumn("_queries", block(query_parts)).withColumn("_rows", each(parts))
    found = queries.groupBy("_rows", "_queries").cogroup(rows.groupBy("_rows", "_queries")).applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {score_type}")
    order = F.col("score") if smallest else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(lists: pa.ChunkedArray, dtype) -> np.ndarray:
    """Lists of one length as a matrix."""
    flat = lists.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)
