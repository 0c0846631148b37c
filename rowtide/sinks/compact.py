"""Merging the small files that frequent appends leave in a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sinks.tables import table_location


def data_files(rows: DataFrame) -> tuple[int, int]:
    """Number and total bytes of the files that hold ``rows``, a table read from files."""
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.sum("file_size"), F.lit(0))).first())


def compact_table(spark: SparkSession, table: str, file_bytes: int = 256 << 20) -> dict[str, tuple[int, int]]:
    """Rewrite an unpartitioned ``table`` into files of about ``file_bytes``, without a shuffle.

    The rows are written to a new folder beside the old one, and only then does the table
    point there, in one catalog change.  A rewrite that fails part-way leaves the table as it
    was.  The old files stay for readers that still use them; removing them is up to the
    table's owner.  Appends must wait until the rewrite has ended.  Returns the number and
    bytes of the files ``before`` and ``after``; a table that cannot get fewer files is left alone.
    """
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned; only unpartitioned tables can be compacted")
    rows = spark.table(table)
    before = data_files(rows)
    wanted = max(1, -(-before[1] // file_bytes))
    if before[0] <= wanted:
        return {"before": before, "after": before}
    folder = f"{table_location(spark, table)}-{uuid.uuid4().hex[:12]}"
    rows.coalesce(wanted).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return {"before": before, "after": data_files(spark.table(table))}
