"""Change-stream sources: captured topics read as a stream or as a bounded batch.

With the Kafka connector on the classpath, ``format="kafka"`` reads a live topic.  Topics
that were exported as files (Parquet with the Kafka source's columns) are read with the
same columns, so every job downstream is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The columns Spark's Kafka source returns.
TOPIC_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT")


def table_path(data_dir: str, name: str) -> str:
    """A path pattern for the stored table ``name`` that a file stream source accepts whether
    the table is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_change_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                       options: dict | None = None, schema: str = TOPIC_SCHEMA) -> DataFrame:
    """Subscribe to a change topic from its earliest offset.

    For ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``;
    rate limits (``maxOffsetsPerTrigger`` for Kafka, ``maxFilesPerTrigger`` for files) are
    passed through.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(path)


def read_topic(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read a whole topic once as a bounded batch, earliest to latest offset."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).options(**opts).load(path)
