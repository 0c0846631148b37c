"""Raw ingest: every captured message lands in an append-only table, unparsed.

The stream keeps the message's broker coordinates and stamps each micro-batch with its
processing time, so nothing about a message is lost and any later parse can be re-run.
Writes go through ``foreachBatch`` into a table partitioned by ``batch_id``; a retried
batch replaces only its own partition, which makes the at-least-once callback exactly-once
in the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.sinks.tables import (RAW_COLUMNS, checkpoint_is_new, console_sink, ensure_namespace,
                                  ensure_table, overwrite_partition)


def raw_rows(stream: DataFrame) -> DataFrame:
    """Messages as raw-table rows: value and key as text (bytes unchanged), coordinates
    copied, and ``event_time`` the micro-batch's processing time (one value per batch)."""
    return stream.select(
        F.col("value").cast("string").alias("json_value"),
        F.current_timestamp().alias("event_time"),
        F.col("key").cast("string").alias("key"),
        "topic", "partition", "offset")


def prepare_raw_table(spark: SparkSession, table: str, location: str, checkpoint: str,
                      table_format: str = "parquet") -> None:
    """Create the namespace and the raw table up front, and refuse a new checkpoint on a
    table that already has rows (a fresh checkpoint restarts batch ids at 0 and would
    overwrite earlier batches)."""
    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    ensure_table(spark, table, RAW_COLUMNS, location, fmt=table_format)
    if checkpoint_is_new(spark, checkpoint) and not spark.table(table).isEmpty():
        raise RuntimeError(f"table {table} already has rows; resume it with its own checkpoint")


def land_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write one micro-batch into its own partition; an empty batch writes nothing."""
    if batch.isEmpty():
        return
    overwrite_partition(batch, table, "batch_id", batch_id)


def ingest_raw(stream: DataFrame, table: str, location: str, checkpoint: str,
               trigger: dict | None = None,
               writer: Callable[[DataFrame, int, str], None] = land_batch,
               table_format: str = "parquet") -> StreamingQuery:
    """Start the raw ingest of a message stream into ``table``.

    ``trigger`` is passed to ``writeStream.trigger`` (the default trigger when omitted;
    ``{"availableNow": True}`` drains what is there and stops).
    """
    spark = stream.sparkSession
    prepare_raw_table(spark, table, location, checkpoint, table_format)
    w = (raw_rows(stream).writeStream.outputMode("append")
         .foreachBatch(lambda df, bid: writer(df, bid, table))
         .option("checkpointLocation", checkpoint))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def live_ingest(spark: SparkSession, topic: str, table: str, location: str, checkpoint: str,
                source_format: str = "kafka", options: dict | None = None,
                table_format: str = "parquet") -> StreamingQuery:
    """Subscribe to one topic and append its messages to a named table until stopped.

    ``source_format`` is ``kafka`` or a file format whose files have the Kafka columns
    (``options["path"]`` names their folder).  Database and table are created if absent.
    """
    options = dict(options or {})
    if source_format == "kafka":
        stream = spark.readStream.format("kafka").options(
            **{"subscribe": topic, "startingOffsets": "earliest"} | options).load()
    else:
        path = options.pop("path")
        schema = spark.read.format(source_format).load(path).schema
        stream = spark.readStream.format(source_format).schema(schema).options(**options).load(path)
    return ingest_raw(stream.where(F.col("topic") == topic), table, location, checkpoint, table_format=table_format)


def fan_out_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Feed one micro-batch to the console and to the raw table, reading it once.

    The batch is persisted for the two sinks and released afterwards; an error in either
    sink propagates and stops the query.
    """
    batch.persist()
    try:
        if batch.isEmpty():
            return
        console_sink(batch.select("json_value", "event_time"))
        overwrite_partition(batch, table, "batch_id", batch_id)
    finally:
        batch.unpersist()


def batch_sizes(spark: SparkSession, table: str) -> DataFrame:
    """Rows landed per micro-batch."""
    return spark.table(table).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def progress_since(spark: SparkSession, table: str, after_batch) -> dict:
    """Micro-batches that landed rows after ``after_batch`` (None: all) and their rows."""
    sizes = batch_sizes(spark, table)
    if after_batch is not None:
        sizes = sizes.where(F.col("batch_id") > F.lit(after_batch))
    row = sizes.agg(F.count(F.lit(1)).alias("b"), F.sum("rows").alias("r")).first()
    return {"batches": int(row["b"]), "rows": int(row["r"] or 0)}


def drain(stream: DataFrame, table: str, location: str, checkpoint: str,
          writer: Callable[[DataFrame, int, str], None] = land_batch) -> dict:
    """Run the raw ingest until everything available has landed, then stop; restarting on
    the same checkpoint resumes after the last committed batch.  Returns this run's
    progress: the micro-batches that landed rows and how many rows they landed."""
    spark = stream.sparkSession
    prepare_raw_table(spark, table, location, checkpoint)
    before = spark.table(table).agg(F.max("batch_id")).first()[0]
    query = ingest_raw(stream, table, location, checkpoint, trigger={"availableNow": True}, writer=writer)
    query.awaitTermination()
    return progress_since(spark, table, before)


def read_raw(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select("json_value", "key", "topic", "partition", "offset", "batch_id",
                                     "event_time")


def resume_ingest(stream: DataFrame, table: str, location: str, checkpoint: str) -> dict:
    """Restart the raw ingest on its checkpoint after a stop (or a pause of the source) and
    catch up: batches committed before the stop are not re-run, the one in flight is re-run
    and replaces its own partition, and new messages land in later batches.  Returns this
    run's progress (micro-batches and rows landed)."""
    return drain(stream, table, location, checkpoint)
