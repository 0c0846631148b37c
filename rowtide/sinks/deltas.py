"""Keyed state as appended deltas: a micro-batch writes what it changes, and reading merges.

Each micro-batch is reduced to its deciding rows and appended as a partition of its own, so what it
writes follows its own size and not that of the state.  A retried batch replaces its partition.
Every ``compact_every`` batches a Spark job merges all rows so far into one partition of a second
table; readers start from the newest of those and add the deltas after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sinks.tables import ensure_table, overwrite_partition, table_location


class Deltas:
    """``merge`` reduces rows to those that still matter; merging merged rows gives the same again.

    Deltas older than the newest merged partition are no longer read.  They stay for whoever sets
    the table's retention.
    """

    def __init__(self, spark: SparkSession, table: str, columns: str, location: str,
                 merge: Callable[[DataFrame], DataFrame], compact_every: int = 50):
        self.spark, self.merge, self.compact_every = spark, merge, compact_every
        self.deltas, self.merged = table, f"{table}_merged"
        ensure_table(spark, self.deltas, columns + ", batch_id BIGINT", f"{location}/deltas")
        ensure_table(spark, self.merged, columns + ", batch_id BIGINT", f"{location}/merged")

    def _rows(self, merged_below: int | None, below: int | None) -> DataFrame:
        """The newest merged partition of a batch below ``merged_below`` and the deltas after it below ``below``."""
        found = [int(row[0].split("=")[1]) for row in self.spark.sql(f"SHOW PARTITIONS {self.merged}").collect()]
        start = max([b for b in found if merged_below is None or b < merged_below], default=None)
        self.spark.catalog.refreshTable(self.deltas)  # a stream writes in a session of its own
        later = self.spark.table(self.deltas)
        if below is not None:
            later = later.where(F.col("batch_id") < below)
        if start is None:
            return later.drop("batch_id")
        # Read by its path: Spark does not write to a table that the same query reads.
        later = later.where(F.col("batch_id") > start).drop("batch_id")
        path = f"{table_location(self.spark, self.merged)}/batch_id={start}"
        return self.spark.read.schema(later.schema).parquet(path).unionByName(later)

    def rows(self, before: int | None = None) -> DataFrame:
        """The stored rows of all batches below ``before`` (all when omitted), not merged yet."""
        return self._rows(before, before)

    def read(self, before: int | None = None) -> DataFrame:
        return self.merge(self.rows(before))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch; the batch is evaluated once."""
        overwrite_partition(self.merge(batch), self.deltas, "batch_id", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Merge all rows up to ``batch_id`` into one partition; again, it starts from the same older one."""
        rows = self._rows(batch_id, batch_id + 1)
        overwrite_partition(self.merge(rows), self.merged, "batch_id", batch_id)
