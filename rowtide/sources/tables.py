"""Reading the stored tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``data_dir/name.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: A split of a compressed table holds several times its size in text, so each is dealt out to this many tasks.
TASKS_PER_SPLIT = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has task slots.

    Parsing JSON is CPU-bound; a table stored as a few large row groups would otherwise be
    parsed by a few tasks.  The number of tasks follows the number of splits, so that one task's share
    does not grow with the table.  Inputs that already have enough splits (any large table) are
    returned unchanged, so this never adds a shuffle at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < slots:
        return df.repartition(max(slots, splits * TASKS_PER_SPLIT))
    return df


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """``SELECT *`` over a catalog table."""
    return spark.table(table)
