"""Queries over a raw landed table: one row per landed message with its micro-batch.

The raw table is append-only and partitioned by ``batch_id``; a version of the table is
"everything up to batch n", so pinning ``batch_id <= n`` gives repeatable reads while
ingestion continues, and Spark prunes the partitions of later batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE = ("topic", "partition", "offset")
PREVIEW_ORDER = ("batch_id", "topic", "partition", "offset", "event_time", "json_value", "key")


def count_rows(df: DataFrame) -> DataFrame:
    """``COUNT(*)``: nulls and repeats included; an empty table gives 0."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 100, order: Sequence[str] = PREVIEW_ORDER) -> DataFrame:
    """The first ``min(n, rows)`` rows in a total order, numbered from 1 as ``pos``.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a final merge of at most
    ``n`` rows per partition.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*cols).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*cols)).cast("int").alias("pos"), *df.columns)


def table_at_version(df: DataFrame, batch_id: int) -> DataFrame:
    """The table as it stood after micro-batch ``batch_id`` (inclusive)."""
    return df.where(F.col("batch_id") <= F.lit(batch_id))


def table_versions(df: DataFrame) -> DataFrame:
    """One row per micro-batch: rows added, running total and commit (processing) time.

    The running total is a window over the per-batch summary, one row per batch.
    """
    per = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_added"),
                                     F.min("event_time").alias("committed_at"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("batch_id", "rows_added", F.sum("rows_added").over(w).alias("total_rows"),
                      "committed_at")


def first_landings(df: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset) from its first landing: the least
    batch_id and the least event_time within that batch.  A partial aggregate, so retried
    and replayed copies collapse before the shuffle."""
    rec = F.struct("batch_id", "event_time", "key", "json_value")
    return df.groupBy(*MESSAGE).agg(F.min(rec).alias("_f")).select(
        *MESSAGE, "_f.key", "_f.json_value", "_f.batch_id", "_f.event_time")


def batch_audit(df: DataFrame) -> DataFrame:
    """Per micro-batch: rows, distinct messages, repeats within the batch, and messages that
    an earlier batch had already landed."""
    per = df.groupBy("batch_id", *MESSAGE).agg(F.count(F.lit(1)).alias("_n"))
    first = per.groupBy(*MESSAGE).agg(F.min("batch_id").alias("_first"))
    j = per.join(first, list(MESSAGE))
    return j.groupBy("batch_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("messages"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats"),
        F.count(F.when(F.col("batch_id") > F.col("_first"), F.lit(1))).alias("replayed"),
    )


def inspect(df: DataFrame, n: int = 100, show: bool = True) -> DataFrame:
    """Describe one consistent version of a raw table: row count, latest batch and number of
    batches, and print up to ``n`` untruncated rows of that same version.

    The version is pinned by reading the latest ``batch_id`` first and then filtering both
    the summary and the preview to it; query errors propagate.
    """
    latest = df.agg(F.max("batch_id").alias("b")).first()["b"]
    version = df if latest is None else table_at_version(df, latest)
    summary = version.agg(
        F.count(F.lit(1)).alias("row_count"), F.max("batch_id").alias("latest_batch_id"),
        F.countDistinct("batch_id").alias("batches"))
    if show:
        preview(version, n).drop("pos").show(n, truncate=False)
    return summary
