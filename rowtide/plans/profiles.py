"""Jobs that describe tables and topics: activity over time, and columns that can serve as key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.messages import KEY_ONLY_ROW, utc_day
from rowtide.operators import envelope, row_keys, summaries
from rowtide.session import work_dir
from rowtide.sources.tables import read_table, spread

KEYLESS_TABLES = ("account_snapshots", "account_requests", "connector_status", "member_reads")


def weekly_topic_activity(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Messages, distinct keys and tail capture lag of each topic over the seven days that end with each day.

    Messages are read once, into one summary of bounded size per topic and UTC day below ``folder``; all
    figures come from those.  Distinct keys are within 5%, and the lag within 2% in rank.
    """
    folder = folder or work_dir(spark, "topic_days")
    parsed = envelope.parse_topic(spread(read_table(spark, data_dir, "topic_records")), KEY_ONLY_ROW)
    lag = F.when(F.col("shape").isin("envelope", "wrapped"), F.unix_millis("timestamp") - F.col("source_ts_ms"))
    rows = parsed.select("topic", utc_day(F.col("timestamp")).alias("day"), "key", lag.alias("lag_ms"))
    summaries.summarise_days(rows, "topic", "day", "key", "lag_ms").write.parquet(folder)
    return summaries.rolling(spark.read.parquet(folder), "topic").withColumnRenamed("value", "p95_lag_ms")


def find_row_keys(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = KEYLESS_TABLES, width: int = 3) -> DataFrame:
    """The minimal sets of up to three columns that identify the rows of tables without a declared key."""
    found = [(name, ",".join(key)) for name in tables for key in row_keys.row_keys(read_table(spark, data_dir, name), width)]
    return spark.createDataFrame(found, "table_name string, key_columns string")
