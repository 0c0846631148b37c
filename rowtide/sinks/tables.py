"""Retry-safe table sinks for micro-batches.

A raw table is an append-only Parquet table partitioned by ``batch_id``.  Each micro-batch
is written with ``INSERT OVERWRITE ... PARTITION (batch_id = n)``, which replaces only that
batch's partition: a retried batch (``foreachBatch`` is at-least-once) replaces its own
partial or complete earlier attempt and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = ("json_value STRING, event_time TIMESTAMP, key STRING, topic STRING, "
               "partition INT, offset BIGINT, batch_id BIGINT")


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def ensure_table(spark: SparkSession, table: str, columns: str, location: str,
                 partition_by: str | None = "batch_id", fmt: str = "parquet") -> None:
    """Create a table if it does not exist, and pick up partitions already in its folder."""
    part = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {fmt}{part} LOCATION '{location}'")
    if partition_by:
        try:
            spark.catalog.recoverPartitions(table)
        except Exception as e:  # a new table has no folder yet, so nothing to recover
            if "FileNotFoundException" not in str(e) and "does not exist" not in str(e):
                raise


def overwrite_partition(batch: DataFrame, table: str, partition: str, value: int) -> None:
    """Replace one partition of ``table`` with ``batch`` (all table columns but the partition
    column, in table order).  Safe to repeat."""
    spark = batch.sparkSession
    cols = [f.name for f in spark.table(table).schema.fields if f.name != partition]
    view = f"_rowtide_batch_{abs(hash((table, value))) % 10**9}"
    batch.select(*cols).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition} = {int(value)}) "
                  f"SELECT {', '.join('`' + c + '`' for c in cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def checkpoint_is_new(spark: SparkSession, checkpoint: str) -> bool:
    """True when no micro-batch was ever started under ``checkpoint``."""
    try:
        return spark.read.text(f"{checkpoint}/offsets").isEmpty()
    except AnalysisException:
        return True


def append_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Append rows without deduplicating."""
    df.write.format(fmt).mode("append").saveAsTable(table)


def console_sink(df: DataFrame) -> None:
    """Print every row of a batch, untruncated, fetching one partition at a time.

    The tasks put the lines together in compressed blocks, all at the same time, so what is left to do
    here is to print large texts.
    The source's rate limit bounds what a batch prints.
    """
    print(" | ".join(df.columns))
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in df.columns]
    blocks = df.select(F.concat_ws(" | ", *cells).cast("binary").alias("line")).mapInArrow(
        _text_blocks, "text binary, size bigint").persist()
    try:
        blocks.count()
        for block in blocks.toLocalIterator(prefetchPartitions=True):
            print(pa.decompress(block.text, block.size, "zstd", asbytes=True).decode("utf-8", "replace"))
    finally:
        blocks.unpersist()


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            text = b"\n".join(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({"text": [pa.compress(text, "zstd", asbytes=True)], "size": [len(text)]})


def table_location(spark: SparkSession, table: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/")


def skip_empty(write):
    """Wrap a ``foreachBatch`` writer so that an empty micro-batch causes no DDL and no write."""
    def guarded(batch: DataFrame, batch_id: int, *args) -> None:
        if not batch.isEmpty():
            write(batch, batch_id, *args)
    return guarded
