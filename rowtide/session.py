"""Session construction and the shared work folder used for lineage cuts and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = "local[*]", app: str = "rowtide", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI.

    With ``master=None`` the master comes from the launcher (``spark-submit``).
    """
    b = SparkSession.builder.appName(app)
    if master is not None:
        b = b.master(master)
    b = (
        b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a local-mode
    session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="rowtide-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rowtide/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, so that all that is built on it
    starts from its rows and does not work them out again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_warehouse(builder: SparkSession.Builder, path: str, catalogs: dict | None = None,
                   filesystem: dict | None = None) -> SparkSession.Builder:
    """Point table names at a warehouse folder (for example on an object store).

    ``catalogs`` maps catalog names to their settings (``{"local": {"type": "hadoop",
    ...}}`` becomes ``spark.sql.catalog.local.type``); ``filesystem`` holds Hadoop filesystem
    settings such as an endpoint, given without the ``spark.hadoop.`` prefix.  Credentials
    come from the caller, never from this code.
    """
    b = builder.config("spark.sql.warehouse.dir", path)
    for name, conf in (catalogs or {}).items():
        for k, v in conf.items():
            key = f"spark.sql.catalog.{name}" if k == "impl" else f"spark.sql.catalog.{name}.{k}"
            b = b.config(key, v)
    for k, v in (filesystem or {}).items():
        b = b.config(f"spark.hadoop.{k}", v)
    return b
