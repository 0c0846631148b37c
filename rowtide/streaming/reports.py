"""Stateful streaming reports: deduplicated change streams, windowed counts and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.messages import first_line
from rowtide.operators.keyed import KeyedOrder
from rowtide.sinks.tables import overwrite_partition
from rowtide.sinks.deltas import Deltas


def dedupe_stream(stream: DataFrame, keys: Sequence[str] = ("lsn", "id")) -> DataFrame:
    """Drop redelivered copies from a change stream, even when a copy arrives in a later
    micro-batch.  No watermark: the state keeps every change key, so no change is ever
    dropped as late (use the RocksDB state store at scale)."""
    return stream.dropDuplicates(list(keys))


def append_batches(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch to ``table`` (partitioned by ``batch_id``), retry-safe.  A stateful
    stream is evaluated once per batch."""
    w = (stream.writeStream.outputMode("append")
         .foreachBatch(lambda df, bid: overwrite_partition(df, table, "batch_id", bid))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()


def windowed_counts(stream: DataFrame, ts: F.Column, duration: str = "1 hour",
                    by: Sequence[str] = ("op",), keys: Sequence[str] = ("lsn", "id")) -> DataFrame:
    """Distinct changes per time window of commit time and ``by`` columns, late arrivals
    counted in their own window.  The result has one row per window and group, so it is
    emitted in complete mode; no watermark drops a late change."""
    d = stream.dropDuplicates(list(keys))
    return d.groupBy(F.window(ts, duration).alias("w"), *by).agg(F.count(F.lit(1)).alias("changes")).select(
        F.col("w.start").alias("window_start"), *by, "changes")


def overwrite_each_batch(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the complete result of each micro-batch over the previous one."""
    w = (result.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(path))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()


ALERT_STATE_COLUMNS = "connector STRING, task_id INT, checked_at TIMESTAMP, state STRING"
ALERT_COLUMNS = "connector STRING, task_id INT, failed_at TIMESTAMP, trace_head STRING, batch_id BIGINT"


def last_polls(spark: SparkSession, table: str, location: str) -> Deltas:
    """The latest poll of every connector task."""
    def latest(polls: DataFrame) -> DataFrame:
        newest = polls.groupBy("connector", "task_id").agg(F.max(F.struct("checked_at", "state")).alias("_l"))
        return newest.select("connector", "task_id", "_l.checked_at", "_l.state")

    return Deltas(spark, table, ALERT_STATE_COLUMNS, location, latest)


def failure_alerts_batch(polls: DataFrame, batch_id: int, last_poll: Deltas, alerts_table: str) -> None:
    """Alerts of one micro-batch of polls: a poll is an alert when it is FAILED and the
    task's previous poll (possibly from an earlier batch, kept in the ``last_poll`` state
    table) is not.  Polls recorded twice at one time count once (least ``check_id``).  A task
    with very many polls in the batch is scanned in several ranges of poll time."""
    if polls.isEmpty():
        return
    p = polls.groupBy("connector", "task_id", "checked_at").agg(
        F.min(F.struct("check_id", "state", "trace")).alias("_p")).select(
        "connector", "task_id", "checked_at", "_p.state", "_p.trace", F.lit(True).alias("_new"))
    last = last_poll.read(before=batch_id)
    both = p.unionByName(last.select("connector", "task_id", "checked_at", "state",
                                     F.lit(None).cast("string").alias("trace"), F.lit(False).alias("_new")))
    ko = KeyedOrder(both, ["connector", "task_id"], ["checked_at", "_new"])
    before = F.col("_prev.state")
    alerts = ko.neighbours(ko.df, ["state"], nxt=None).where(
        F.col("_new") & (F.col("state") == "FAILED") & (before.isNull() | (before != "FAILED")))
    overwrite_partition(alerts.select("connector", "task_id", F.col("checked_at").alias("failed_at"),
                                      first_line(F.col("trace")).alias("trace_head")),
                        alerts_table, "batch_id", batch_id)
    last_poll.write(p, batch_id)


def failure_alerts(stream: DataFrame, last_poll: Deltas, alerts_table: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    w = (stream.writeStream.foreachBatch(lambda df, bid: failure_alerts_batch(df, bid, last_poll, alerts_table))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(**trigger) if trigger else w).start()
