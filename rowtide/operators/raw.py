"""The raw consumer's projections: message value to text, and the processing-time stamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.messages import utf8_text

COORDINATES = ("key", "topic", "partition", "offset")


def decode_value(df: DataFrame, keep_metadata: bool = False) -> DataFrame:
    """``CAST(value AS STRING) AS json_value``, bytes unchanged and null kept.  Without
    ``keep_metadata`` every other column is dropped; with it the key (as text) and the
    broker coordinates are kept, so a tombstone keeps its identity."""
    cols = [utf8_text("value").alias("json_value")]
    if keep_metadata:
        cols += [utf8_text("key").alias("key"), "topic", "partition", "offset"]
    return df.select(*cols)


def stamp_ingest_time(df: DataFrame, clock: datetime | None = None, column: str = "event_time") -> DataFrame:
    """Add the processing time: ``clock`` when given, else the current time.  Either way it
    is one value for the whole batch (in a stream, the micro-batch's start)."""
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn(column, stamp)
