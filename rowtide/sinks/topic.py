"""Publishing keyed change messages as topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC_RECORD = ("key", "value", "topic", "partition")


def publish_changes(records: DataFrame, fmt: str = "parquet", path: str | None = None,
                    options: dict | None = None) -> None:
    """Write records with ``key``, ``value`` (text or bytes), ``topic`` and optionally
    ``partition``, ``offset`` and ``headers``.

    With ``fmt="kafka"`` the records go to the brokers in ``options``; otherwise they are
    written as Parquet files with the Kafka columns (key and value as bytes), partitioned by
    topic partition, which a file stream source or a batch reader can replay.
    """
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic"]
    extra = [c for c in ("partition", "offset", "headers") if c in records.columns]
    out = records.select(*cols, *extra)
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
        return
    w = out.write.format(fmt).options(**(options or {})).mode("errorifexists")
    if "partition" in extra:
        w = w.partitionBy("partition")
    w.save(path)
