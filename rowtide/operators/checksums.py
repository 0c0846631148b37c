"""Comparing two versions of a table through a tree of checksums over key ranges.

Each version is summed up once: a row count and a checksum for each range of keys, and for runs of
ranges above them.  Two trees are compared from the top, so only ranges that differ are looked
at again, and only their rows are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.capture import diff_snapshots

FAN_OUT = 64


def range_of(key: str, span: int) -> Column:
    """The range of ``span`` consecutive keys that a row is in; null keys have a range of their own."""
    return F.floor(F.col(key) / F.lit(span)).cast("bigint")


def checksum_tree(rows: DataFrame, key: str, cols: Sequence[str], span: int, path: str) -> list[DataFrame]:
    """Store the checksums of ``rows`` below ``path``, lowest level first, until ``FAN_OUT`` nodes suffice.

    A node is ``node``, ``rows`` and ``total``, the sum of its rows' 64-bit hashes, which does not
    depend on their order.  Keep it with the version, and later versions are compared without reading it again.
    """
    hashed = F.xxhash64(key, *(F.struct(F.col(c)) for c in cols), *(F.col(c).isNull() for c in cols))
    level = rows.groupBy(range_of(key, span).alias("node")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hashed.cast("decimal(38,0)")).alias("total"))
    levels: list[DataFrame] = []
    while True:
        level.write.parquet(f"{path}/{len(levels)}")
        levels.append(rows.sparkSession.read.parquet(f"{path}/{len(levels)}"))
        if len(levels[-1].take(FAN_OUT + 1)) <= FAN_OUT:
            return levels
        level = levels[-1].groupBy(F.floor(F.col("node") / FAN_OUT).alias("node")).agg(
            F.sum("rows").alias("rows"), F.sum("total").cast("decimal(38,0)").alias("total"))


def differing_ranges(old: list[DataFrame], new: list[DataFrame]) -> DataFrame:
    """The lowest nodes (``node``) whose rows differ between two trees of the same span."""
    parents = None
    for depth in range(min(len(old), len(new)) - 1, -1, -1):
        below = [t[depth] if parents is None else t[depth].join(
            parents, F.floor(t[depth]["node"] / FAN_OUT).eqNullSafe(parents["parent"]), "left_semi") for t in (old, new)]
        # Equal nodes pair up; a node that differs or is on one side only is left over.
        both = below[0].withColumn("_side", F.lit(1)).unionByName(below[1].withColumn("_side", F.lit(-1)))
        parents = both.groupBy("node", "rows", "total").agg(F.sum("_side").alias("_left")).where("_left <> 0").select(
            F.col("node").alias("parent")).distinct()
    return parents.withColumnRenamed("parent", "node")


def rows_in(rows: DataFrame, ranges: DataFrame, key: str, span: int) -> DataFrame:
    """The rows whose key is in one of ``ranges``."""
    return rows.join(ranges, range_of(key, span).eqNullSafe(ranges["node"]), "left_semi")


def diff_by_checksums(old: DataFrame, new: DataFrame, key: str, cols: Sequence[str], span: int,
                      old_tree: list[DataFrame], new_tree: list[DataFrame]) -> DataFrame:
    """The same changes as ``diff_snapshots``, joining only rows of ranges that differ."""
    ranges = differing_ranges(old_tree, new_tree)
    return diff_snapshots(rows_in(old, ranges, key, span), rows_in(new, ranges, key, span), [key], cols)
