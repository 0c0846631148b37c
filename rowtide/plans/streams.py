"""Streaming jobs: each reads a stored table as a stream, drains it with an
``availableNow`` trigger into tables under the shared checkpoint folder, and returns what
the sink holds afterwards.

On a cluster point the sources at live topics (``read_change_stream(fmt="kafka")``) and use
the default or a processing-time trigger instead; the sinks and state handling are the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.messages import USERS_ROW
from rowtide.operators import capture, envelope
from rowtide.session import work_dir
from rowtide.sinks.tables import ensure_namespace, ensure_table, overwrite_partition
from rowtide.sources.tables import spread
from rowtide.sources.topic import read_change_stream, table_path
from rowtide.streaming import ingest, mirror, reports

DRAIN = {"availableNow": True}
MEMBER_COLUMNS = ("lsn BIGINT, tx_id BIGINT, op STRING, id BIGINT, name STRING, email STRING, tier STRING, "
                  "ts_ms BIGINT, received_at TIMESTAMP")
MEMBER_STATE = "id BIGINT, lsn BIGINT, op STRING, name STRING, email STRING, tier STRING, ts_ms BIGINT"
MEMBER_READS = "low_lsn BIGINT, id BIGINT, name STRING, email STRING, tier STRING"
TYPED_USER_COLUMNS = ("partition INT, offset BIGINT, shape STRING, op STRING, id BIGINT, lsn BIGINT, "
                      "tx_id BIGINT, ts_ms BIGINT, commit_time TIMESTAMP, before_name STRING, "
                      "before_email STRING, name STRING, email STRING, batch_id BIGINT")
QUARANTINE_COLUMNS = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, batch_id BIGINT"


class Scratch:
    """A fresh folder and catalog namespace for one run of a streaming job."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.db = f"rowtide_{name}_{uuid.uuid4().hex[:8]}"
        ensure_namespace(spark, self.db, f"{self.root}/db")

    def table(self, name: str) -> str:
        return f"{self.db}.{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _topic_stream(spark: SparkSession, data_dir: str, topic: str | None = None,
                  options: dict | None = None) -> DataFrame:
    s = read_change_stream(spark, table_path(data_dir, "topic_records"), options=options)
    return s.where(F.col("topic") == topic) if topic else s


def _member_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    return read_change_stream(spark, table_path(data_dir, "member_changes"), options=options,
                              schema=MEMBER_COLUMNS)


# ---------------------------------------------------------------- raw ingest

def ingest_topic_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Stream every captured message into the append-only raw table and return the table."""
    s = Scratch(spark, "raw_ingest")
    table = s.table("raw_events")
    q = ingest.ingest_raw(_topic_stream(spark, data_dir, options=options), table, s.path("raw_events"),
                          s.path("checkpoint"), trigger=DRAIN)
    q.awaitTermination()
    return ingest.read_raw(spark, table)


def fan_out_topic_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Feed the message stream to the console and to the raw table from one read of each
    micro-batch; return the raw table."""
    s = Scratch(spark, "fan_out")
    table = s.table("raw_events")
    q = ingest.ingest_raw(_topic_stream(spark, data_dir, options=options), table, s.path("raw_events"),
                          s.path("checkpoint"), trigger=DRAIN, writer=ingest.fan_out_batch)
    q.awaitTermination()
    return ingest.read_raw(spark, table)


# ---------------------------------------------------------------- typed landing

def land_user_changes_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Stream the users topic into a typed change table, malformed messages into a
    quarantine table with their raw key and value; return the typed table."""
    s = Scratch(spark, "typed_users")
    typed, quarantine = s.table("user_changes"), s.table("quarantine")
    ensure_table(spark, typed, TYPED_USER_COLUMNS, s.path("user_changes"))
    ensure_table(spark, quarantine, QUARANTINE_COLUMNS, s.path("quarantine"))

    def write(batch: DataFrame, bid: int) -> None:
        parsed = envelope.without_parsed_text(envelope.parse_topic(spread(batch), USERS_ROW)).persist()
        try:
            if parsed.isEmpty():
                return
            overwrite_partition(envelope.typed_changes(parsed, ["id", "name", "email"]), typed, "batch_id", bid)
            overwrite_partition(parsed.where(F.col("shape") == "invalid").select(
                "topic", "partition", "offset", "key", "value"), quarantine, "batch_id", bid)
        finally:
            parsed.unpersist()

    q = (_topic_stream(spark, data_dir, "appdb.public.users", options).writeStream.foreachBatch(write)
         .option("checkpointLocation", s.path("checkpoint")).trigger(**DRAIN).start())
    q.awaitTermination()
    return spark.table(typed).drop("batch_id")


# ---------------------------------------------------------------- mirrors

def mirror_members_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Keep the latest state of every member in the streaming state store (deletes kept as
    markers) and publish updated keys into a stored mirror; return its live rows."""
    s = Scratch(spark, "member_mirror")
    stored = mirror.change_mirror(spark, s.table("mirror"), MEMBER_STATE, s.path("mirror"))
    latest = mirror.latest_per_key_stream(_member_stream(spark, data_dir, options))
    mirror.mirror_stream(latest, stored, s.path("checkpoint"), DRAIN).awaitTermination()
    return mirror.live_rows(stored.read()).select("id", "name", "email", "tier", "lsn", "ts_ms")


def mirror_members_per_batch(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Merge each streamed micro-batch of member changes into a stored mirror table,
    safely on retry; return its live rows."""
    s = Scratch(spark, "member_merge")
    stored = mirror.change_mirror(spark, s.table("mirror"), MEMBER_STATE, s.path("mirror"))
    mirror.mirror_merge_per_batch(_member_stream(spark, data_dir, options), stored, s.path("checkpoint"),
                                  DRAIN).awaitTermination()
    return mirror.live_rows(stored.read()).select("id", "name", "email", "tier", "lsn", "ts_ms")


CHUNKED_SNAPSHOT_SQL = """
WITH e AS (SELECT id, name, email, tier, low_lsn AS lsn, 'r' AS op FROM member_reads UNION
           SELECT id, name, email, tier, lsn, op FROM member_changes WHERE lsn > (SELECT min(low_lsn) FROM member_reads))
SELECT id, l.name, l.email, l.tier, l.lsn
FROM (SELECT id, max({'lsn': lsn, 'op': op, 'name': name, 'email': email, 'tier': tier}) AS l FROM e GROUP BY id)
WHERE l.op <> 'd'
"""


def mirror_members_from_chunks_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Build the members mirror from a snapshot read in chunks while the table goes on changing.

    Only changes after the first chunk's position are used, as a capture that starts with the
    snapshot sees them; reads and changes stream into one mirror.  Returns its live rows.
    """
    s = Scratch(spark, "chunked_snapshot")
    path = table_path(data_dir, "member_reads")
    start = spark.read.schema(MEMBER_READS).parquet(path).agg(F.min("low_lsn")).first()[0]
    reads = capture.chunk_reads_as_changes(read_change_stream(spark, path, options=options, schema=MEMBER_READS))
    changes = _member_stream(spark, data_dir, options)
    if start is not None:
        changes = changes.where(F.col("lsn") > start)
    columns = ["id", "lsn", "op", "name", "email", "tier", "ts_ms"]
    both = reads.withColumn("ts_ms", F.lit(None).cast("bigint")).select(*columns).unionByName(changes.select(*columns))
    stored = mirror.change_mirror(spark, s.table("mirror"), MEMBER_STATE, s.path("mirror"))
    mirror.mirror_merge_per_batch(both, stored, s.path("checkpoint"), DRAIN).awaitTermination()
    return mirror.live_rows(stored.read()).select("id", "name", "email", "tier", "lsn")


TIER_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM d)
SELECT tier, count(*) AS members FROM r WHERE rn = 1 AND op IN ('r', 'c', 'u') GROUP BY tier
"""


def member_tier_totals_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Keep the number of live members per tier up to date as changes stream in."""
    s = Scratch(spark, "tier_totals")
    totals = mirror.group_totals(spark, s.table("totals"), s.path("totals"), "tier")
    mirror.keep_totals(mirror.group_moves(_member_stream(spark, data_dir, options), "tier"), totals,
                       s.path("checkpoint"), DRAIN).awaitTermination()
    return totals.read().where("n > 0").select("tier", F.col("n").alias("members"))


def mirror_users_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Keep a live mirror of the users table from the message stream, whatever the message
    shape; malformed messages are set aside.  Returns the live rows."""
    s = Scratch(spark, "user_mirror")
    quarantine = s.table("quarantine")
    stored = mirror.message_mirror(spark, s.table("mirror"), "STRUCT<id: BIGINT, name: STRING, email: STRING>",
                                   s.path("mirror"))
    ensure_table(spark, quarantine, QUARANTINE_COLUMNS, s.path("quarantine"))

    def write(batch: DataFrame, bid: int) -> None:
        mirror.merge_messages(envelope.parse_topic(spread(batch), USERS_ROW), bid, stored, quarantine)

    q = (_topic_stream(spark, data_dir, "appdb.public.users", options).writeStream.foreachBatch(write)
         .option("checkpointLocation", s.path("checkpoint")).trigger(**DRAIN).start())
    q.awaitTermination()
    return envelope.current_from_messages(stored.rows(), ["id", "name", "email"])


# ---------------------------------------------------------------- stateful reports

def dedupe_members_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Emit each member change once, dropping redelivered copies across micro-batches."""
    s = Scratch(spark, "member_dedupe")
    table = s.table("changes")
    ensure_table(spark, table, MEMBER_COLUMNS + ", batch_id BIGINT", s.path("changes"))
    q = reports.append_batches(reports.dedupe_stream(_member_stream(spark, data_dir, options)), table,
                               s.path("checkpoint"), trigger=DRAIN)
    q.awaitTermination()
    return spark.table(table).drop("batch_id")


CHANGES_WINDOWED_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(ts_ms * 1000)) AS window_start, op, count(*) AS changes
FROM (SELECT DISTINCT lsn, id, op, ts_ms FROM member_changes) GROUP BY ALL
"""


def member_changes_windowed_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Distinct member changes per op in hourly windows of commit time, counted
    continuously; late arrivals count in their own window."""
    s = Scratch(spark, "member_windows")
    counts = reports.windowed_counts(_member_stream(spark, data_dir, options), F.timestamp_millis(F.col("ts_ms")))
    q = reports.overwrite_each_batch(counts, s.path("counts"), s.path("checkpoint"), trigger=DRAIN)
    q.awaitTermination()
    return spark.read.parquet(s.path("counts"))


STATUS_COLUMNS = ("check_id BIGINT, connector STRING, task_id INT, checked_at TIMESTAMP, state STRING, "
                  "worker STRING, trace STRING")


CONNECTOR_ALERTS_SQL = """
WITH p AS (SELECT connector, task_id, checked_at, arg_min(state, check_id) AS state, arg_min(trace, check_id) AS trace
           FROM connector_status GROUP BY ALL),
q AS (SELECT *, lag(state) OVER (PARTITION BY connector, task_id ORDER BY checked_at) AS prev FROM p)
SELECT connector, task_id, checked_at AS failed_at, split_part(trace, chr(10), 1) AS trace_head
FROM q WHERE state = 'FAILED' AND (prev IS NULL OR prev <> 'FAILED')
"""


def connector_alerts_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Alert each time a connector task is first seen failed after not being failed."""
    s = Scratch(spark, "connector_alerts")
    alerts = s.table("alerts")
    ensure_table(spark, alerts, reports.ALERT_COLUMNS, s.path("alerts"))
    stream = read_change_stream(spark, table_path(data_dir, "connector_status"), options=options,
                                schema=STATUS_COLUMNS)
    last_poll = reports.last_polls(spark, s.table("last_poll"), s.path("last_poll"))
    q = reports.failure_alerts(stream, last_poll, alerts, s.path("checkpoint"), trigger=DRAIN)
    q.awaitTermination()
    return spark.table(alerts).drop("batch_id")
