"""Delivery of a change stream in whole source transactions.

Two queries work together.  The first lands every change in a table partitioned by micro-batch.
The second counts changes and end markers per transaction in the streaming state store, which
holds one small row per transaction however many changes it has.  When a count is reached, the
changes of that transaction are read from the landed batches that hold them and delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.sinks.tables import ensure_table, overwrite_partition, table_location
from rowtide.streaming.reports import append_batches


class WholeTransactions:
    """The tables of one delivery below ``location``: ``landed`` and ``delivered`` changes, and the
    ``complete`` transactions.

    ``columns`` are those of a change, with ``change`` (a string that names it within its
    transaction) and the ``tx`` columns, of which the last is null outside a transaction.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, columns: str, tx: dict[str, str]):
        self.spark, self.tx = spark, list(tx)
        self.landed, self.delivered, self.complete = (f"{database}.{t}" for t in ("landed", "delivered", "complete"))
        keys = ", ".join(f"{name} {kind}" for name, kind in tx.items())
        for table, schema in ((self.landed, columns), (self.delivered, columns),
                              (self.complete, f"{keys}, batches ARRAY<BIGINT>")):
            ensure_table(spark, table, schema + ", batch_id BIGINT", f"{location}/{table.rsplit('.', 1)[1]}")

    def _read(self, table: str) -> DataFrame:
        """A table as it is now; streams write to it in sessions of their own."""
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def land(self, changes: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return append_batches(changes, self.landed, checkpoint, trigger)

    def release(self, markers: DataFrame, checkpoint: str, trigger: dict | None = None,
                options: dict | None = None) -> StreamingQuery:
        """Deliver each transaction once as many distinct changes have landed as its end marker in the
        stream ``markers`` (tx columns, ``status``, ``event_count``) announces."""
        landed = self.spark.readStream.schema(self.spark.table(self.landed).schema).options(**(options or {})).parquet(
            table_location(self.spark, self.landed))
        changes = landed.where(F.col(self.tx[-1]).isNotNull()).select(
            *self.tx, F.concat(F.lit("change "), "change").alias("part"), F.lit(None).cast("bigint").alias("announced"),
            "batch_id")
        ends = markers.where("status = 'END'").select(
            *self.tx, F.lit("end").alias("part"), F.col("event_count").alias("announced"),
            F.lit(None).cast("bigint").alias("batch_id"))
        counts = changes.unionByName(ends).dropDuplicates([*self.tx, "part"]).groupBy(*self.tx).agg(
            F.count("batch_id").alias("arrived"), F.max("announced").alias("announced"),
            F.collect_set("batch_id").alias("batches"))
        w = (counts.writeStream.outputMode("update").foreachBatch(self._deliver)
             .option("checkpointLocation", checkpoint))
        return (w.trigger(**trigger) if trigger else w).start()

    def _deliver(self, counts: DataFrame, batch_id: int) -> None:
        # Written first: the counts come from the state store and can be evaluated only once.
        overwrite_partition(counts.where("arrived >= announced"), self.complete, "batch_id", batch_id)
        complete = self._read(self.complete).where(F.col("batch_id") == batch_id)
        batches = [b for b, in complete.select(F.explode("batches")).distinct().collect()]
        if batches:
            landed = self._read(self.landed).where(F.col("batch_id").isin(batches)).drop("batch_id")
            whole = landed.join(complete.select(*self.tx), self.tx, "left_semi").dropDuplicates([*self.tx, "change"])
            overwrite_partition(whole, self.delivered, "batch_id", batch_id)

    def outside(self, keys: Sequence[str]) -> DataFrame:
        """Landed changes that belong to no transaction, each once; nothing holds them back."""
        return self._read(self.landed).where(F.col(self.tx[-1]).isNull()).drop("batch_id").dropDuplicates(
            list(keys))

    def waiting(self) -> DataFrame:
        """Landed changes whose transaction is not complete yet, copies included."""
        landed = self._read(self.landed).where(F.col(self.tx[-1]).isNotNull()).drop("batch_id")
        return landed.join(self._read(self.complete).select(*self.tx), self.tx, "left_anti")
