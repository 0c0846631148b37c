"""Capturing changes from table snapshots.

When a source gives full exports instead of a log, comparing consecutive versions by key
yields the net inserts, updates and deletes -- what log-based capture would have published,
minus the intermediate states.  The first export of a table becomes a run of read events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))
    return out


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str],
                   compare: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Net changes from ``old`` to ``new``, one row per differing key.

    Returns ``by``, ``keys``, ``op`` (c, u or d) and the structs ``before`` (old row, null for
    c) and ``after`` (new row, null for d).  Comparison is exact and null-safe on
    ``compare``; other columns are ignored.  One full outer join on ``(by, keys)``.
    """
    join_on = [*by, *keys]
    o = old.select(*join_on, F.struct(*keys, *compare).alias("_o"))
    n = new.select(*join_on, F.struct(*keys, *compare).alias("_n"))
    j = o.join(n, join_on, "full_outer")
    op = (F.when(F.col("_o").isNull(), F.lit("c"))
          .when(F.col("_n").isNull(), F.lit("d"))
          .when(_changed(compare), F.lit("u")))
    return (j.withColumn("op", op).where(F.col("op").isNotNull())
            .select(*join_on, "op", F.col("_o").alias("before"), F.col("_n").alias("after")))


def flatten_diff(diff: DataFrame, keys: Sequence[str], compare: Sequence[str],
                 by: Sequence[str] = ()) -> DataFrame:
    """Diff rows as flat columns: values from the new row, or the old one for deletes."""
    row = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return diff.select(*by, *keys, "op", *[row[c].alias(c) for c in compare])


def diff_consecutive(snapshots: DataFrame, snap: str, keys: Sequence[str],
                     compare: Sequence[str]) -> DataFrame:
    """The diff between every snapshot and the next, for all snapshots in one pass.

    Each snapshot's rows are labelled with the id of the snapshot that follows it, then a
    single full outer join on ``(to_snap, keys)`` compares every pair at once.  The mapping
    from a snapshot to its successor has one row per snapshot.
    """
    ids = snapshots.select(snap).distinct()
    order = Window.orderBy(snap)
    succ = ids.select(F.col(snap), F.lead(snap).over(order).alias("to_snap")).where(
        F.col("to_snap").isNotNull())
    old = snapshots.join(succ, snap).drop(snap)
    new = snapshots.join(succ.select(F.col("to_snap").alias(snap)), snap).withColumnRenamed(
        snap, "to_snap")
    return diff_snapshots(old, new, keys, compare, by=["to_snap"])


def snapshot_events(table: DataFrame, seq_value: int, cols: Sequence[str]) -> DataFrame:
    """Every row of an initial snapshot as a read (``r``) event at position ``seq_value``,
    which sorts before every live change.  There is no before image."""
    return table.select(*cols[:1], F.lit("r").alias("op"), F.lit(seq_value).cast("bigint").alias("seq"),
                        *cols[1:])


def chunk_reads_as_changes(reads: DataFrame, low: str = "low_lsn", seq: str = "lsn", op: str = "op") -> DataFrame:
    """Rows read in chunks of a table that went on changing, as changes for the same mirror as its log.

    A read takes the log position noted before its chunk began.  It includes every change up to there, and
    any change after it, also one made while the chunk was read, replaces the row.  So reads and
    changes may arrive in any order, and a chunk that stopped part-way and was read again does no harm.
    """
    return reads.withColumnRenamed(low, seq).withColumn(op, F.lit("r"))
