"""Resuming the raw ingest without its checkpoint.

What is missing is found from the raw table itself: per topic partition, the runs of offsets that
have landed.  A new run reads the topic from the start and lands only messages outside those runs.
The runs are stored beside the new checkpoint, so a restart goes on with the same ones, and
micro-batches are numbered from the first number that the table has not used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.keyed import KeyedOrder
from rowtide.sinks.tables import overwrite_partition
from rowtide.streaming.ingest import raw_rows

PARTITION = ("topic", "partition")
#: Runs of offsets are cut at multiples of this, so a message meets its run through an equality.
SPAN = 1 << 20


def landed_runs(landed: DataFrame, by: Sequence[str] = PARTITION, offset: str = "offset") -> DataFrame:
    """The runs of consecutive offsets in ``landed``: ``first`` and ``last`` of each, copies counted once.

    A run ends at a missing message, at an offset that the topic itself never used, and at each
    multiple of ``SPAN`` (``span`` says which), so the number of runs follows the gaps and not the rows.
    """
    rows = landed.select(*by, offset).distinct()
    order = KeyedOrder(rows, by, [offset])
    starts = order.neighbours(order.df, [offset], nxt=None).withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col(f"_prev.{offset}") < F.col(offset) - 1)
                         | (F.col(offset) % SPAN == 0), F.col(offset)))
    runs = order.running_last(starts, "_start", "first").groupBy(*by, "first").agg(F.max(offset).alias("last"))
    return runs.withColumn("span", F.floor(F.col("first") / SPAN))


def not_landed(messages: DataFrame, runs: DataFrame, by: Sequence[str] = PARTITION, offset: str = "offset"
               ) -> DataFrame:
    """The messages outside all ``runs``.

    Only runs between a partition's first and last message here are compared.  There may be as many runs as
    messages, so they are never sent to every task.
    """
    ends = messages.groupBy(*by).agg(F.min(offset).alias("_from"), F.max(offset).alias("_to"))
    near = runs.join(F.broadcast(ends), list(by)).where("first <= _to AND last >= _from").drop("_from", "_to")
    m = messages.withColumn("_span", F.floor(F.col(offset) / SPAN)).alias("m")
    r = near.hint("merge").alias("r")
    same = F.col("m._span") == F.col("r.span")
    for name in by:
        same &= F.col(f"m.{name}") == F.col(f"r.{name}")
    return m.join(r, same & F.col(f"m.{offset}").between(F.col("r.first"), F.col("r.last")), "left_anti").drop("_span")


def recovery_point(spark: SparkSession, table: str, checkpoint: str) -> tuple[DataFrame, int]:
    """The stored runs and the first free batch number of a recovery, found now if this is its first start."""
    path = f"{checkpoint}/recovery"
    try:
        number = spark.read.parquet(f"{path}/first_batch").first()[0]
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        landed = spark.table(table)
        landed_runs(landed).write.mode("overwrite").parquet(f"{path}/runs")
        free = landed.agg((F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).alias("first_batch"))
        free.write.mode("overwrite").parquet(f"{path}/first_batch")  # last, as it marks the runs as whole
        number = spark.read.parquet(f"{path}/first_batch").first()[0]
    return spark.read.parquet(f"{path}/runs"), number


def recover_ingest(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Ingest ``stream`` from its start into an existing raw table, landing only what the table lacks.

    ``checkpoint`` is a new folder for the first start and the same one for restarts.  The rows
    already in the table stay as they are.
    """
    runs, first = recovery_point(stream.sparkSession, table, checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        overwrite_partition(not_landed(batch, runs), table, "batch_id", first + batch_id)

    w = raw_rows(stream).writeStream.outputMode("append").foreachBatch(land).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def recovered_counts(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """How many messages below the last landed offset were missing, and how many new ones came, per
    topic partition."""
    runs, first = recovery_point(spark, table, checkpoint)
    spark.catalog.refreshTable(table)
    ends = runs.groupBy(*PARTITION).agg(F.max("last").alias("_end"))
    rows = spark.table(table).where(F.col("batch_id") >= first).join(ends, list(PARTITION), "left")
    missing = F.col("offset") < F.col("_end")
    return rows.groupBy(*PARTITION).agg(F.count(F.when(missing, 1)).alias("missing"),
                                        F.count(F.when(missing, None).otherwise(1)).alias("new"))
