"""Gapless, ordered numbering of rows without funnelling them through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[str], out: str = "n", start: int = 1,
                group: str | None = None) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... (from ``start``) in ``order``, restarting per ``group``.

    The rows are range-partitioned and sorted on ``(group, order)``, so every task numbers a
    contiguous slice locally; a summary of one row per (task, group) -- at most the number
    of tasks plus the number of groups -- gives each slice its starting number.  The sorted
    rows are checkpointed to the shared checkpoint folder so that both passes see the same
    slices.  ``order`` should be a total order for repeatable numbers.
    """
    checkpoint_root(df.sparkSession)
    lead = [group] if group else []
    cols = [*lead, *order]
    s = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    t = (s.withColumn("_pid", F.spark_partition_id())
         .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(
             F.spark_partition_id().cast("bigint"), 33)))
    t = t.checkpoint(eager=True)
    g = [F.col(group)] if group else []
    summary = t.groupBy("_pid", *g).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    keys = ["_pid", *lead]
    numbered = t.join(F.broadcast(summary.select(*keys, "_before", "_first")), keys)
    return numbered.withColumn(
        out, (F.col("_before") + F.col("_local") - F.col("_first") + F.lit(start)).cast("bigint")
    ).drop("_pid", "_local", "_before", "_first")
