"""Jobs over the typed change log of the members table (``member_changes``).

``member_changes`` holds one row per change: ``lsn`` (log position), ``tx_id``, ``op`` in
``r c u d``, the key ``id``, the new values ``name``, ``email``, ``tier`` (null for a
delete), the commit time ``ts_ms`` in epoch milliseconds and the arrival time
``received_at``.  Rows with equal ``(lsn, id)`` are redelivered copies.

Each job has a DuckDB statement beside it (``*_SQL``) that states the same result in plain
SQL over the same table; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.stats import lower_median_distinct
from rowtide.operators import audit, history, moves, publish
from rowtide.operators.sequence import number_rows
from rowtide.session import work_dir
from rowtide.sinks.topic import publish_changes
from rowtide.sources.topic import read_topic
from rowtide.sources.tables import read_table

VALUE_COLS = ("name", "email", "tier")
STATE_COLS = ("id", "name", "email", "tier", "lsn", "ts_ms")
CHANGE_COLS = ("lsn", "tx_id", "op", "id", "name", "email", "tier", "ts_ms", "received_at")

# 2025-03-17 00:00:00 UTC and 2025-03-10 00:00:00 UTC in epoch milliseconds: the default
# cut for point-in-time and incremental jobs, and the start of the reporting week.
SPLIT_MS = 1742169600000
WEEK_START_MS = 1741564800000

SOURCE_DB, SOURCE_SCHEMA, SOURCE_TABLE = "billingdb", "public", "members"


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_changes")


# ---------------------------------------------------------------- state and history

CURRENT_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM d)
SELECT id, name, email, tier, lsn, ts_ms FROM r WHERE rn = 1 AND op IN ('r', 'c', 'u')
"""


def current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members table as it is now, rebuilt from its change log alone."""
    return history.current_state(_changes(spark, data_dir)).select(*STATE_COLS)


STATE_AS_OF_TIME_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM member_changes WHERE ts_ms <= {SPLIT_MS}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM d)
SELECT id, name, email, tier, lsn, ts_ms FROM r WHERE rn = 1 AND op IN ('r', 'c', 'u')
"""


def members_as_of_time(spark: SparkSession, data_dir: str, at_ms: int = SPLIT_MS) -> DataFrame:
    """The members table as it stood at a past commit time (inclusive), however late a
    change was received."""
    ch = _changes(spark, data_dir)
    return history.state_as_of(ch, F.col("ts_ms") <= F.lit(at_ms)).select(*STATE_COLS)


STATE_AS_OF_LSN_SQL = """
WITH l AS (SELECT DISTINCT lsn FROM member_changes),
k AS (SELECT lsn AS at FROM (SELECT lsn, row_number() OVER (ORDER BY lsn) AS i,
       count(*) OVER () AS n FROM l) WHERE i = (n - 1) // 2 + 1),
d AS (SELECT DISTINCT m.* FROM member_changes m, k WHERE m.lsn <= k.at),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM d)
SELECT id, name, email, tier, lsn FROM r WHERE rn = 1 AND op IN ('r', 'c', 'u')
"""


def members_as_of_lsn(spark: SparkSession, data_dir: str, at: int | None = None) -> DataFrame:
    """The members table as it stood at a log position, inclusive.

    Without ``at`` the position is the lower median of the distinct log positions, found
    with a distributed selection rather than a sort of the whole log.
    """
    ch = _changes(spark, data_dir)
    if at is None:
        at = lower_median_distinct(ch, "lsn")
    return history.state_as_of(ch, F.col("lsn") <= F.lit(at)).select(
        "id", "name", "email", "tier", "lsn")


ROW_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
n AS (SELECT *, lead(lsn) OVER w AS nl, lead(ts_ms) OVER w AS nt FROM d
      WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT id, name, email, tier, lsn AS valid_from_lsn, make_timestamp(ts_ms * 1000) AS valid_from,
       nl AS valid_to_lsn, make_timestamp(nt * 1000) AS valid_to, nl IS NULL AS is_current
FROM n WHERE op IN ('r', 'c', 'u')
"""


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every member with its validity interval (type-2 history)."""
    return history.row_history(_changes(spark, data_dir))


def merge_member_history(spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS) -> DataFrame:
    """Keep a stored member history current by merging a new batch into it.

    The history of the changes committed before ``split_ms`` is written first; the later
    changes then arrive as one batch and are merged into the stored table, which is written
    as its next version and returned.
    """
    ch = _changes(spark, data_dir)
    root = work_dir(spark, "member_history")
    initial = history.change_intervals(ch.where(F.col("ts_ms") < split_ms))
    initial.write.mode("errorifexists").parquet(f"{root}/v0")
    stored = spark.read.parquet(f"{root}/v0")
    batch = ch.where(F.col("ts_ms") >= split_ms)
    merged = history.merge_history(stored, batch)
    merged.write.mode("errorifexists").parquet(f"{root}/v1")
    return history.versions(spark.read.parquet(f"{root}/v1"))


APPLY_CHANGE_BATCH_SQL = CURRENT_STATE_SQL


def apply_member_batch(spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS) -> DataFrame:
    """Apply a batch of later changes to a previously materialised member state.

    The stored state keeps one row per id, deletes as markers; the batch may be in any
    order and hold repeats.  The new state is stored beside the old one, markers included;
    its live rows are returned.
    """
    ch = _changes(spark, data_dir)
    root = work_dir(spark, "member_state")
    history.state_markers(ch.where(F.col("ts_ms") <= split_ms)).write.parquet(f"{root}/v0")
    state = spark.read.parquet(f"{root}/v0")
    batch = ch.where(F.col("ts_ms") > split_ms)
    history.apply_changes(state, batch).write.parquet(f"{root}/v1")
    return spark.read.parquet(f"{root}/v1").where(F.col("op").isin("r", "c", "u")).select(*STATE_COLS)


DEDUPE_SQL = "SELECT DISTINCT * FROM member_changes"


def dedupe_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change: redelivered copies are removed, distinct equal-valued changes stay."""
    return history.distinct_changes(_changes(spark, data_dir)).select(*CHANGE_COLS)


SHORTENED_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM member_changes),
k AS (SELECT max(lsn) AS cut FROM d WHERE ts_ms < {SPLIT_MS}),
b AS (SELECT d.* FROM d, k WHERE lsn <= cut QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1)
SELECT * REPLACE ('r' AS op) FROM b WHERE op <> 'd'
UNION ALL SELECT d.* FROM d, k WHERE cut IS NULL OR lsn > cut
"""


def shorten_member_log(spark: SparkSession, data_dir: str, before_ms: int = SPLIT_MS) -> DataFrame:
    """Cut the members log to a retention period: changes committed before it shrink to one read event per
    live member, and no later answer changes.  The shorter log is stored as a new table."""
    ch = _changes(spark, data_dir)
    cut = ch.where(F.col("ts_ms") < before_ms).agg(F.max("lsn")).first()[0]
    out = work_dir(spark, "member_log")
    short = history.distinct_changes(ch) if cut is None else history.shorten_log(ch, cut)
    short.select(*CHANGE_COLS).write.parquet(out)
    stored = spark.read.parquet(out)
    print(f"{ch.count()} rows before, {stored.count()} after")
    return stored


FIELD_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
v AS (SELECT id, lsn, tx_id, op, ts_ms, f.field, CASE WHEN op <> 'd' THEN f.value END AS new_value
      FROM d, unnest([{'field': 'name', 'value': name}, {'field': 'email', 'value': email},
                      {'field': 'tier', 'value': tier}]) AS t(f)),
p AS (SELECT *, lag(new_value) OVER (PARTITION BY id, field ORDER BY lsn) AS old_value FROM v)
SELECT id, lsn, field, tx_id, op, old_value, new_value, make_timestamp(ts_ms * 1000) AS changed_at
FROM p WHERE old_value IS DISTINCT FROM new_value
"""


def member_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a member that changed, with its old and new value, when and in which transaction."""
    return history.field_changes(_changes(spark, data_dir), VALUE_COLS).select(
        "id", "lsn", "field", "tx_id", "op", "old_value", "new_value", F.timestamp_millis("ts_ms").alias("changed_at"))


# ---------------------------------------------------------------- reports

CHANGES_BY_OPERATION_SQL = """
SELECT op, count(*) AS changes FROM (SELECT DISTINCT lsn, id, op FROM member_changes) GROUP BY op
"""


def member_changes_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member changes per operation."""
    return audit.changes_by_operation(_changes(spark, data_dir))


NOOP_UPDATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
p AS (SELECT *, lag(op) OVER w AS pop, lag(name) OVER w AS pn, lag(email) OVER w AS pe,
      lag(tier) OVER w AS pt FROM d WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT lsn, id FROM p WHERE op = 'u' AND pop IN ('r', 'c', 'u')
  AND name IS NOT DISTINCT FROM pn AND email IS NOT DISTINCT FROM pe AND tier IS NOT DISTINCT FROM pt
"""


def member_noop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that changed nothing compared with the member's previous state."""
    return audit.noop_updates(_changes(spark, data_dir))


ORPHAN_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
p AS (SELECT *, lag(op) OVER w AS pop, row_number() OVER w AS i FROM d
      WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT lsn, id, op, CASE WHEN i = 1 THEN 'no_prior_row' ELSE 'after_delete' END AS reason
FROM p WHERE op IN ('u', 'd') AND (i = 1 OR pop = 'd')
"""


def member_orphan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes for members that had no live row at that point."""
    return audit.orphan_changes(_changes(spark, data_dir))


RESURRECTED_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
f AS (SELECT id, count(*) AS deletes, min(lsn) AS fd FROM d WHERE op = 'd' GROUP BY id)
SELECT f.id, f.deletes, count(*) AS recreations
FROM d JOIN f ON d.id = f.id WHERE d.op IN ('c', 'r') AND d.lsn > f.fd
GROUP BY f.id, f.deletes
"""


def member_resurrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members deleted and later created again."""
    return audit.resurrected_keys(_changes(spark, data_dir))


LATE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
o AS (SELECT a.lsn, a.id, a.received_at, max(b.lsn) AS overtaken_by
      FROM d a JOIN d b ON a.id = b.id AND b.received_at < a.received_at
      GROUP BY a.lsn, a.id, a.received_at)
SELECT * FROM o WHERE overtaken_by > lsn
"""


def member_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived after a newer change of the same member."""
    return audit.late_changes(_changes(spark, data_dir))


TRANSACTION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes)
SELECT tx_id, count(*) AS changes, count(DISTINCT id) AS ids, min(lsn) AS first_lsn,
       max(lsn) AS last_lsn, make_timestamp(min(ts_ms) * 1000) AS first_commit,
       make_timestamp(max(ts_ms) * 1000) AS last_commit
FROM d GROUP BY tx_id
"""


def member_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per source transaction of the members log."""
    return audit.transaction_summary(_changes(spark, data_dir))


KEYS_CHANGED_BETWEEN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM member_changes
           WHERE ts_ms >= {WEEK_START_MS} AND ts_ms < {SPLIT_MS})
SELECT id, count(*) AS changes, max(lsn) AS last_lsn, arg_max(op, lsn) AS last_op
FROM d GROUP BY id
"""


def members_changed_between(spark: SparkSession, data_dir: str, start_ms: int = WEEK_START_MS,
                            end_ms: int = SPLIT_MS) -> DataFrame:
    """Members changed within ``[start_ms, end_ms)``, with how often and how each ended."""
    return audit.keys_changed_between(_changes(spark, data_dir), start_ms, end_ms)


LIVE_ROW_COUNT_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
h AS (SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 HOUR, make_timestamp(min(ts_ms) * 1000)),
        time_bucket(INTERVAL 1 HOUR, make_timestamp(max(ts_ms) * 1000)), INTERVAL 1 HOUR)) AS hour_start
      FROM d),
s AS (SELECT h.hour_start, d.id, arg_max(d.op, d.lsn) AS op FROM h JOIN d
      ON d.ts_ms < epoch_ms(h.hour_start + INTERVAL 1 HOUR) GROUP BY h.hour_start, d.id)
SELECT h.hour_start, count(s.id) FILTER (WHERE s.op IN ('r', 'c', 'u')) AS live_rows
FROM h LEFT JOIN s ON h.hour_start = s.hour_start GROUP BY h.hour_start
"""


def live_members_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of live members at the end of every hour of the log, gaps included."""
    return audit.live_rows_by_hour(_changes(spark, data_dir))


TIER_MOVES_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
n AS (SELECT unnest(generate_series(min(ts_ms) // 86400000, max(ts_ms) // 86400000)) AS n FROM d),
s AS (SELECT n, id, arg_max({'op': op, 'tier': tier}, lsn) FILTER (WHERE ts_ms < n * 86400000) AS a,
             arg_max({'op': op, 'tier': tier}, lsn) AS b
      FROM n JOIN d ON ts_ms < (n + 1) * 86400000 GROUP BY n, id),
t AS (SELECT DATE '1970-01-01' + n::INT AS day, coalesce(a.op <> 'd', false) AS was_member,
             CASE WHEN a.op <> 'd' THEN a.tier END AS from_tier, b.op <> 'd' AS is_member,
             CASE WHEN b.op <> 'd' THEN b.tier END AS to_tier FROM s)
SELECT *, count(*) AS ids FROM t WHERE was_member OR is_member GROUP BY ALL
"""


def member_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How members moved between tiers, joined and left on each UTC day, those who stayed included."""
    return moves.daily_moves(_changes(spark, data_dir), "tier")


# ---------------------------------------------------------------- publishing

def _members_source() -> F.Column:
    return publish.source_block(SOURCE_DB, SOURCE_SCHEMA, SOURCE_TABLE,
                                lsn=F.col("lsn"), tx_id=F.col("tx_id"))


def _member_envelope() -> F.Column:
    after = F.when(F.col("op") != "d", publish.row_object(["id", *VALUE_COLS]))
    before = F.when(F.col("op") == "d", publish.null_row(["id"], [(c, "string") for c in VALUE_COLS]))
    return publish.encode_envelope(before, after, _members_source(), F.col("op"), F.col("ts_ms"))


def member_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member change as the bare JSON envelope a capture connector publishes."""
    ch = history.distinct_changes(_changes(spark, data_dir))
    return ch.select("lsn", "id", _member_envelope().alias("value"))


ROUTE_CHANGES_SQL = f"""
SELECT DISTINCT lsn, id, '{{"id":' || id || '}}' AS msg_key,
       '{SOURCE_DB}.{SOURCE_SCHEMA}.{SOURCE_TABLE}' AS topic FROM member_changes
"""


def member_routes(spark: SparkSession, data_dir: str, prefix: str = SOURCE_DB) -> DataFrame:
    """Each member change with its message key and destination topic."""
    ch = history.distinct_changes(_changes(spark, data_dir))
    return publish.route_changes(ch, prefix, SOURCE_SCHEMA, SOURCE_TABLE).select("lsn", "id", "msg_key", "topic")


ADD_TOMBSTONES_SQL = """
WITH d AS (SELECT DISTINCT lsn, id, op FROM member_changes)
SELECT lsn, id, false AS is_tombstone, op FROM d
UNION ALL SELECT lsn, id, true AS is_tombstone, NULL AS op FROM d WHERE op = 'd'
"""


def member_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members log with a tombstone after every delete, as log compaction expects."""
    ch = history.distinct_changes(_changes(spark, data_dir))
    return publish.add_tombstones(ch.select("lsn", "id", "op")).select(
        "lsn", "id", "is_tombstone", "op")


def publish_member_messages(spark: SparkSession, data_dir: str, partitions: int = 3) -> DataFrame:
    """Publish the members log as keyed topic records and read them back.

    Values are envelopes, each delete is followed by a tombstone, all records of a key share
    one partition, and offsets number each partition's records gaplessly in log order, so a
    key's records keep their lsn order.
    """
    ch = history.distinct_changes(_changes(spark, data_dir))
    topic = f"{SOURCE_DB}.{SOURCE_SCHEMA}.{SOURCE_TABLE}"
    recs = ch.select("lsn", "id", "op", *VALUE_COLS, "ts_ms", "tx_id").withColumn(
        "value", _member_envelope())
    recs = publish.add_tombstones(recs).withColumn(
        "value", F.when(F.col("is_tombstone"), F.lit(None).cast("string")).otherwise(F.col("value")))
    recs = recs.select(
        F.lit(topic).alias("topic"),
        publish.partition_for(F.col("id").cast("string"), partitions).alias("partition"),
        publish.message_key(["id"]).alias("key"), "value", "lsn", "id", "is_tombstone")
    numbered = number_rows(recs, ["lsn", "id", "is_tombstone"], out="offset", start=0,
                           group="partition")
    out = work_dir(spark, "member_topic")
    publish_changes(numbered.select("key", "value", "topic", "partition", "offset"), path=out)
    back = read_topic(spark, out)
    return back.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- hand-over

SNAPSHOT_HANDOVER_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_changes),
l AS (SELECT DISTINCT lsn FROM d),
k AS (SELECT lsn AS at FROM (SELECT lsn, row_number() OVER (ORDER BY lsn) AS i,
       count(*) OVER () AS n FROM l) WHERE i = (n - 1) // 2 + 1),
s AS (SELECT d.*, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM d, k WHERE lsn <= k.at)
SELECT 'snapshot' AS phase, lsn, tx_id, 'r' AS op, id, name, email, tier, ts_ms, received_at
FROM s WHERE rn = 1 AND op <> 'd'
UNION ALL
SELECT 'stream' AS phase, lsn, tx_id, op, id, name, email, tier, ts_ms, received_at FROM d, k WHERE lsn > k.at
"""


def snapshot_then_stream(spark: SparkSession, data_dir: str, at: int | None = None) -> DataFrame:
    """Start from the members table at a log position and continue with exactly the later
    changes: the events a new consumer needs, with no gap or overlap.  Applying them gives the
    same table as the whole log.  Without ``at`` the position is the lower median one."""
    ch = _changes(spark, data_dir)
    if at is None:
        at = lower_median_distinct(ch, "lsn")
    return history.snapshot_handover(ch, at).select("phase", *CHANGE_COLS)
