"""Jobs over captured topic records (``topic_records``) and the landed contacts topic.

``topic_records`` has the columns a Kafka source returns: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``.  Topics are
``appdb.public.users``, ``appdb.public.teams`` and ``appdb.audit.sessions``; values are mostly
bare change envelopes, with wrapped and flat stretches, tombstones, redelivered copies,
late messages and malformed text.  Filters on ``topic`` are applied before parsing so they
reach the Parquet scan.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.messages import (CONTACTS_ROW, KEY_ONLY_ROW, SESSIONS_ROW, TEAMS_ROW,
                                        USERS_ROW, floor_hour, floor_hour_millis, utc_day,
                                        utf8_text)
from rowtide.operators import envelope, landed, raw
from rowtide.operators.keyed import KeyedOrder, hot_keys
from rowtide.session import work_dir
from rowtide.sources.tables import read_table, spread

USERS = "appdb.public.users"
TEAMS = "appdb.public.teams"
SESSIONS = "appdb.audit.sessions"
MSG = ("topic", "partition", "offset")

# The processing time stamped on a batch when the caller supplies the clock:
# 2025-04-01 12:00:00 UTC.
DEFAULT_CLOCK = datetime(2025, 4, 1, 12, 0, 0, tzinfo=timezone.utc)


def _records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "topic_records")
    return spread(df.where(F.col("topic") == topic) if topic else df)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.parse_topic(_records(spark, data_dir, USERS), USERS_ROW)


# Every message of ``topic_records`` with its shape label, stated in DuckDB SQL (a common
# table expression to prefix with WITH); the plain-SQL statements below build on it.
LABELLED_CTE = """
t AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) END AS txt FROM topic_records),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                     THEN txt::JSON END AS js FROM t),
labelled AS (SELECT *, CASE
   WHEN value IS NULL THEN 'tombstone'
   WHEN js IS NULL THEN 'invalid'
   WHEN js->>'$.op' IN ('c', 'u', 'd', 'r') AND (CASE WHEN js->>'$.op' = 'd' THEN json_type(js, '$.before.id')
        ELSE json_type(js, '$.after.id') END) IN ('BIGINT', 'UBIGINT') THEN 'envelope'
   WHEN json_type(js, '$.payload') = 'OBJECT' AND js->>'$.payload.op' IN ('c', 'u', 'd', 'r')
        AND (CASE WHEN js->>'$.payload.op' = 'd' THEN json_type(js, '$.payload.before.id')
        ELSE json_type(js, '$.payload.after.id') END) IN ('BIGINT', 'UBIGINT') THEN 'wrapped'
   WHEN json_type(js, '$.id') IN ('BIGINT', 'UBIGINT') THEN 'flat'
   ELSE 'invalid' END AS label FROM j),
msgs AS (SELECT *, CASE label WHEN 'envelope' THEN js WHEN 'wrapped' THEN js->'$.payload' END AS e
         FROM labelled)
"""



def _sql_int(doc: str, path: str) -> str:
    """DuckDB: the JSON whole number at ``path`` as BIGINT, null for any other JSON type."""
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN ({doc}->>'{path}')::BIGINT END")


# Typed change rows of every message of the users topic, in DuckDB SQL (continues the
# common table expressions above with ``users``).
USERS_CTE = LABELLED_CTE.rstrip() + f""",
users AS (SELECT partition, "offset", label AS shape,
       CASE WHEN label = 'flat' THEN 'u' ELSE e->>'$.op' END AS op,
       CASE label WHEN 'tombstone' THEN {_sql_int("TRY(decode(key)::JSON)", "$.id")}
                  WHEN 'flat' THEN {_sql_int("js", "$.id")}
                  ELSE CASE WHEN e->>'$.op' = 'd' THEN {_sql_int("e", "$.before.id")}
                            ELSE {_sql_int("e", "$.after.id")} END END AS id,
       {_sql_int("e", "$.source.lsn")} AS lsn, {_sql_int("e", "$.source.txId")} AS tx_id,
       {_sql_int("e", "$.ts_ms")} AS ts_ms,
       make_timestamp({_sql_int("e", "$.source.ts_ms")} * 1000) AS commit_time,
       e->>'$.before.name' AS before_name, e->>'$.before.email' AS before_email,
       CASE WHEN label = 'flat' THEN js->>'$.name' ELSE e->>'$.after.name' END AS name,
       CASE WHEN label = 'flat' THEN js->>'$.email' ELSE e->>'$.after.email' END AS email
FROM msgs WHERE topic = 'appdb.public.users' AND label <> 'invalid')
"""

# ---------------------------------------------------------------- raw views


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic as a bounded batch table, key and value as text, nothing dropped."""
    r = _records(spark, data_dir)
    return r.select(*MSG, "timestamp", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message value as JSON text, every other column dropped."""
    return raw.decode_value(read_table(spark, data_dir, "topic_records"))


def stamp_ingest_time(spark: SparkSession, data_dir: str, clock: datetime | None = DEFAULT_CLOCK) -> DataFrame:
    """Decoded messages with a processing-time column, one value for the whole batch.

    ``event_time`` is when the batch was processed, not when the change happened.  With no
    clock the current time is used (one value per query).
    """
    r = read_table(spark, data_dir, "topic_records")
    return raw.stamp_ingest_time(r.select(*MSG, utf8_text("value").alias("json_value")), clock)


# ---------------------------------------------------------------- shapes and typed changes

CLASSIFY_SQL = "WITH " + LABELLED_CTE + 'SELECT topic, partition, "offset", label FROM labelled'


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every message envelope, wrapped, flat, tombstone or invalid."""
    p = envelope.parse_topic(_records(spark, data_dir), KEY_ONLY_ROW)
    return p.select(*MSG, F.col("shape").alias("label"))


PARSE_USER_CHANGES_SQL = "WITH " + USERS_CTE + "SELECT * FROM users"


def parse_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users topic as typed change rows, whatever the message shape."""
    return envelope.typed_changes(_users(spark, data_dir), ["id", "name", "email"])


QUARANTINE_SQL = "WITH " + LABELLED_CTE + 'SELECT topic, partition, "offset", key, value FROM labelled WHERE label = \'invalid\''


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside malformed messages with their raw bytes in a quarantine table and pass every
    other message on, unchanged, to a table of kept messages; returns the quarantine."""
    kept, bad = envelope.split_invalid(_records(spark, data_dir), KEY_ONLY_ROW)
    out = work_dir(spark, "quarantine")
    bad.select(*MSG, "key", "value").write.mode("errorifexists").parquet(f"{out}/quarantine")
    kept.write.mode("errorifexists").parquet(f"{out}/kept")
    return spark.read.parquet(f"{out}/quarantine")


UNWRAP_SQL = "WITH " + USERS_CTE + """
SELECT partition, "offset", id, name, email, shape = 'tombstone' AS is_tombstone FROM users
WHERE NOT (shape IN ('envelope', 'wrapped') AND op = 'd')
"""


def unwrap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each users change replaced by its new row; deletes dropped, tombstones kept."""
    u = envelope.unwrap_new_state(_users(spark, data_dir), ["id", "name", "email"])
    return u.select("partition", "offset", "id", "name", "email", "is_tombstone")


INCLUDE_TABLES = ("public.users", "audit.sessions")
INCLUDE_TABLES_SQL = "WITH " + LABELLED_CTE + """
SELECT topic, partition, "offset" FROM msgs WHERE label <> 'invalid' AND
  CASE WHEN label IN ('envelope', 'wrapped') THEN concat_ws('.', e->>'$.source.schema', e->>'$.source.table')
       ELSE regexp_extract(topic, '([^.]*[.][^.]*)$', 1) END IN ('public.users', 'audit.sessions')
"""


def include_listed_tables(spark: SparkSession, data_dir: str, names=INCLUDE_TABLES) -> DataFrame:
    """Only the messages of the listed source tables."""
    p = envelope.parse_topic(_records(spark, data_dir), KEY_ONLY_ROW)
    return envelope.include_tables(p, list(names)).select(*MSG)


def _row_keys(text: F.Column, shape: F.Column) -> F.Column:
    """Field names of the message's row object (after, payload.after, or the flat row)."""
    return (F.when(shape == "envelope", F.json_object_keys(F.get_json_object(text, "$.after")))
            .when(shape == "wrapped", F.json_object_keys(F.get_json_object(text, "$.payload.after")))
            .when(shape == "flat", F.json_object_keys(text)))


EVOLVE_SCHEMA_SQL = "WITH " + LABELLED_CTE + f""",
r AS (SELECT partition, "offset", CASE WHEN label = 'flat' THEN js WHEN label = 'envelope' THEN js->'$.after'
             ELSE js->'$.payload.after' END AS row
      FROM msgs WHERE topic = 'appdb.public.users'
       AND (label = 'flat' OR (label IN ('envelope', 'wrapped') AND e->>'$.op' IN ('c', 'u', 'r'))))
SELECT partition, "offset", {_sql_int("row", "$.id")} AS id, row->>'$.name' AS name, row->>'$.email' AS email,
       coalesce(list_contains(json_keys(row), 'email'), false) AS has_email FROM r
"""


def evolve_users_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users rows written before and after ``email`` was added, read as one table in the
    widest shape; ``has_email`` tells whether the field was present (even as null)."""
    p = _users(spark, data_dir)
    rows = p.where((F.col("shape") == "flat") | (F.col("shape").isin("envelope", "wrapped")
                                                  & F.col("op").isin("c", "u", "r")))
    keys = _row_keys(utf8_text("value"), F.col("shape"))
    return rows.select("partition", "offset", F.col("after.id").alias("id"), F.col("after.name").alias("name"),
                       F.col("after.email").alias("email"),
                       F.coalesce(F.array_contains(keys, "email"), F.lit(False)).alias("has_email"))


SCHEMA_DRIFT_SQL = "WITH " + LABELLED_CTE + """,
r AS (SELECT topic, timestamp, CASE WHEN label = 'flat' THEN js ELSE e->'$.after' END AS row
      FROM msgs WHERE label = 'flat' OR (label IN ('envelope', 'wrapped') AND json_type(e, '$.after') = 'OBJECT'))
SELECT topic, array_to_string(list_sort(json_keys(row)), ',') AS fields, count(*) AS messages,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM r GROUP BY ALL
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row shape per topic with how often and when it was seen."""
    r = _records(spark, data_dir)
    p = envelope.parse_topic(r, KEY_ONLY_ROW)
    rows = p.where((F.col("shape") == "flat") | (F.col("shape").isin("envelope", "wrapped")
                                                  & F.col("after").isNotNull()))
    fields = F.array_join(F.array_sort(_row_keys(utf8_text("value"), F.col("shape"))), ",")
    return rows.groupBy("topic", fields.alias("fields")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


# ---------------------------------------------------------------- validation reports

TOMBSTONE_PAIRING_SQL = "WITH " + LABELLED_CTE + """,
k AS (SELECT topic, partition, "offset", key, label = 'tombstone' AS tomb,
             label IN ('envelope', 'wrapped') AND e->>'$.op' = 'd' AS del FROM msgs WHERE label <> 'invalid'),
n AS (SELECT *, lead(tomb) OVER w AS next_tomb, lag(del) OVER w AS prev_del FROM k
      WINDOW w AS (PARTITION BY topic, partition, key ORDER BY "offset"))
SELECT topic, partition, "offset", CASE WHEN del AND NOT coalesce(next_tomb, false) THEN 'delete_without_tombstone'
       ELSE 'tombstone_without_delete' END AS issue
FROM n WHERE (del AND NOT coalesce(next_tomb, false)) OR (tomb AND NOT coalesce(prev_del, false))
"""


def tombstone_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes not followed by their tombstone, and tombstones not following a delete."""
    p = envelope.valid(envelope.parse_topic(_records(spark, data_dir), KEY_ONLY_ROW))
    is_delete = F.col("shape").isin("envelope", "wrapped") & (F.col("op") == "d")
    p = p.select(*MSG, "key", is_delete.alias("_del"), (F.col("shape") == "tombstone").alias("_tomb"))
    msg_key = ["topic", "partition", "key"]
    raw_keys = read_table(spark, data_dir, "topic_records").select(*msg_key)
    ko = KeyedOrder(p, msg_key, ["offset"], hot=hot_keys(raw_keys, msg_key))
    p = ko.neighbours(ko.df, ["_del", "_tomb"])
    issue = (F.when(F.col("_del") & ~F.coalesce(F.col("_next._tomb"), F.lit(False)), F.lit("delete_without_tombstone"))
             .when(F.col("_tomb") & ~F.coalesce(F.col("_prev._del"), F.lit(False)), F.lit("tombstone_without_delete")))
    return p.select(*MSG, issue.alias("issue")).where(F.col("issue").isNotNull())


LATE_MESSAGES_SQL = "WITH " + USERS_CTE + """,
m AS (SELECT *, max(lsn) OVER (PARTITION BY id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS max_earlier_lsn FROM users WHERE shape IN ('envelope', 'wrapped') AND lsn IS NOT NULL)
SELECT partition, "offset", id, lsn, max_earlier_lsn FROM m WHERE max_earlier_lsn > lsn
"""


def late_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users changes that arrived after a newer change of the same key (offset order
    disagrees with log order)."""
    p = _users(spark, data_dir).where(F.col("shape").isin("envelope", "wrapped") & F.col("lsn").isNotNull())
    p = p.select("partition", "offset", "id", "lsn")
    ko = KeyedOrder(p, ["id"], ["offset"], hot=_hot_users(spark, data_dir))
    p = ko.running_max_before(ko.df, "lsn", "max_earlier_lsn")
    return p.where(F.col("max_earlier_lsn") > F.col("lsn")).select(
        "partition", "offset", "id", "lsn", "max_earlier_lsn")


DUPLICATES_SQL = """
SELECT topic, partition, min("offset") AS first_offset, count(*) AS copies, decode(key) AS key
FROM topic_records WHERE value IS NOT NULL GROUP BY topic, partition, key, value HAVING count(*) > 1
"""


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once at different offsets with equal key and value."""
    r = read_table(spark, data_dir, "topic_records").where(F.col("value").isNotNull())
    # Grouped by digest, a task holds 32 bytes for a message and not its text.
    g = r.groupBy("topic", "partition", "key", F.unhex(F.sha2("value", 256)).alias("_digest")).agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("topic", "partition", "first_offset", "copies",
                                               utf8_text("key").alias("key"))


HOT_KEYS_SQL = """
WITH c AS (SELECT topic, decode(key) AS key, count(*) AS messages FROM topic_records
           WHERE key IS NOT NULL GROUP BY topic, key)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key)::INTEGER AS rank,
       key, messages FROM c QUALIFY rank <= 10
"""


def hot_keys_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most messages in each topic.

    Counts are a partial aggregate; the per-topic ``row_number() <= k`` filter lets Spark
    keep only each partition's top ``k`` per topic before the final ranking shuffle.
    """
    c = _records(spark, data_dir).where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("messages")).withColumn("key", utf8_text("key"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key"))
    return c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "topic", F.col("rank").cast("int").alias("rank"), "key", "messages")


COMPACT_SQL = """
SELECT topic, partition, "offset", key, value FROM topic_records WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) = 1 AND value IS NOT NULL
"""


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic after key compaction: the newest message per key, keys whose newest
    message is a tombstone removed."""
    r = _records(spark, data_dir).where(F.col("key").isNotNull())
    last = r.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "value")).alias("_l"))
    return last.where(F.col("_l.value").isNotNull()).select(
        "topic", "partition", F.col("_l.offset").alias("offset"), "key", F.col("_l.value").alias("value"))


# ---------------------------------------------------------------- metrics

def _changes_all(spark: SparkSession, data_dir: str) -> DataFrame:
    p = envelope.parse_topic(_records(spark, data_dir), KEY_ONLY_ROW)
    return p.where(F.col("shape").isin("envelope", "wrapped"))


CHANGES_PER_TABLE_HOURLY_SQL = "WITH " + LABELLED_CTE + f""",
c AS (SELECT DISTINCT ON (topic, key, {_sql_int("e", "$.source.lsn")}) topic,
             concat_ws('.', e->>'$.source.schema', e->>'$.source.table') AS table_name,
             make_timestamp({_sql_int("e", "$.source.ts_ms")} // 3600000 * 3600000000) AS hour, e->>'$.op' AS op
      FROM msgs WHERE label IN ('envelope', 'wrapped'))
SELECT table_name, hour, op, count(*) AS changes FROM c GROUP BY ALL
"""


def changes_per_table_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct captured changes per source table, op and commit hour; copies count once."""
    ch = _changes_all(spark, data_dir).dropDuplicates(["topic", "key", "lsn"])
    return ch.groupBy(
        F.concat_ws(".", "source_schema", "source_table").alias("table_name"),
        floor_hour_millis(F.col("source_ts_ms")).alias("hour"), "op",
    ).agg(F.count(F.lit(1)).alias("changes"))


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = _changes_all(spark, data_dir).where(F.col("source_ts_ms").isNotNull())
    return ch.withColumn("lag_ms", F.unix_millis(F.col("timestamp")) - F.col("source_ts_ms"))


CAPTURE_LAG_STATS_SQL = "WITH " + LABELLED_CTE + f""",
l AS (SELECT topic, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour,
             epoch_us(timestamp) // 1000 - {_sql_int("e", "$.source.ts_ms")} AS lag_ms
      FROM msgs WHERE label IN ('envelope', 'wrapped') AND {_sql_int("e", "$.source.ts_ms")} IS NOT NULL)
SELECT topic, hour, count(*) AS messages, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       avg(lag_ms) AS avg_lag_ms FROM l GROUP BY ALL
"""


def capture_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lag (broker arrival minus source commit) per topic and hour."""
    return _lags(spark, data_dir).groupBy("topic", floor_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").alias("avg_lag_ms"))


def capture_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and tail capture lag per topic from a mergeable quantile sketch.

    ``percentile_approx`` returns an actual lag value whose rank is within ``n/accuracy`` of
    the exact one, with bounded memory and a partial aggregate per task.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return _lags(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "topic", "messages", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p95_lag_ms"),
        F.col("_q")[2].alias("p99_lag_ms"))


def approx_keys_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per topic and UTC day (HyperLogLog++, ~1% standard error)."""
    r = _records(spark, data_dir).where(F.col("key").isNotNull())
    return r.groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("estimated_keys"))


def approx_hot_keys(spark: SparkSession, data_dir: str, share: float = 0.045) -> DataFrame:
    """Keys carrying a large share of each topic's messages, in one bounded-memory pass.

    A frequent-items sketch per topic (``approx_top_k``) gives estimates within about
    ``3.5 n / tracked`` of the true counts; keys whose estimate is at least ``share`` of the
    topic's messages are reported.  The number of counters and of keys asked for follow from
    ``share``: the error stays below a hundredth of it, and no more keys than asked for can
    reach it.  With the default every key with 5% of the messages is found and none under 4%.
    """
    tracked, k = max(8192, math.ceil(350 / share)), math.ceil(1.1 / share) + 1
    r = _records(spark, data_dir).where(F.col("key").isNotNull()).select("topic", utf8_text("key").alias("key"))
    agg = r.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(key, {k}, {tracked})").alias("_top"))
    items = agg.select("topic", "n", F.explode("_top").alias("_i"))
    return items.where(F.col("_i.count") >= F.col("n") * F.lit(share)).select(
        "topic", F.col("_i.item").alias("key"), F.col("_i.count").cast("bigint").alias("est_messages"))


# ---------------------------------------------------------------- state from the topic

def _hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, "topic_records").where(F.col("topic") == USERS)
    return envelope.hot_message_keys(users)


CURRENT_STATE_FROM_TOPIC_SQL = "WITH " + USERS_CTE + """,
f AS (SELECT *, coalesce(lsn, last_value(lsn IGNORE NULLS) OVER (PARTITION BY id ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS eff_lsn FROM users),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(eff_lsn, -9223372036854775808) DESC,
             "offset" DESC) = 1)
SELECT id, name, email, eff_lsn AS lsn FROM l
WHERE shape = 'flat' OR (shape IN ('envelope', 'wrapped') AND op IN ('c', 'u', 'r'))
"""


def current_rows(spark: SparkSession, data_dir: str, topic: str, row_ddl: str) -> DataFrame:
    """The current rows of the table behind ``topic``, whose columns ``row_ddl`` names."""
    keys = read_table(spark, data_dir, "topic_records").where(F.col("topic") == topic)
    cols = [field.split()[0] for field in row_ddl.split(",")]
    return envelope.current_from_messages(envelope.parse_topic(_records(spark, data_dir, topic), row_ddl), cols,
                                          hot=envelope.hot_message_keys(keys))


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current users table rebuilt end to end from the captured messages."""
    return current_rows(spark, data_dir, USERS, USERS_ROW)


CURRENT_TEAM_OWNERS_SQL = "WITH " + LABELLED_CTE + f""",
m AS (SELECT topic, "offset", label,
             CASE WHEN label = 'flat' THEN 'u' ELSE e->>'$.op' END AS op,
             CASE label WHEN 'tombstone' THEN {_sql_int("TRY(decode(key)::JSON)", "$.id")}
                        WHEN 'flat' THEN {_sql_int("js", "$.id")}
                        ELSE CASE WHEN e->>'$.op' = 'd' THEN {_sql_int("e", "$.before.id")}
                                  ELSE {_sql_int("e", "$.after.id")} END END AS id,
             {_sql_int("e", "$.source.lsn")} AS lsn,
             CASE WHEN label = 'flat' THEN js ELSE e->'$.after' END AS row
      FROM msgs WHERE label <> 'invalid' AND topic IN ('appdb.public.users', 'appdb.public.teams')),
f AS (SELECT *, coalesce(lsn, last_value(lsn IGNORE NULLS) OVER (PARTITION BY topic, id ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS eff FROM m),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY
             coalesce(eff, -9223372036854775808) DESC, "offset" DESC) = 1),
cur AS (SELECT * FROM l WHERE label = 'flat' OR (label IN ('envelope', 'wrapped') AND op IN ('c', 'u', 'r')))
SELECT t.id AS team_id, t.row->>'$.name' AS team_name, {_sql_int("t.row", "$.owner_id")} AS owner_id,
       u.row->>'$.name' AS owner_name
FROM cur t LEFT JOIN cur u ON u.topic = 'appdb.public.users' AND u.id = {_sql_int("t.row", "$.owner_id")}
WHERE t.topic = 'appdb.public.teams'
"""


def current_team_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current team with its owner's current name: a join of two mirrored tables."""
    teams = current_rows(spark, data_dir, TEAMS, TEAMS_ROW)
    users = current_users(spark, data_dir).select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    return teams.join(users, "owner_id", "left").select(
        F.col("id").alias("team_id"), F.col("name").alias("team_name"), "owner_id", "owner_name")


# Users messages with their effective log position and order key, in DuckDB SQL.
_USERS_ORDERED = USERS_CTE.rstrip() + """,
uf AS (SELECT *, coalesce(lsn, last_value(lsn IGNORE NULLS) OVER (PARTITION BY id ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS eff FROM users),
uo AS (SELECT *, coalesce(eff, -9223372036854775808) AS o1,
              shape = 'flat' OR (shape IN ('envelope', 'wrapped') AND op IN ('c', 'u', 'r')) AS live FROM uf)
"""

SESSIONS_AS_OF_SQL = "WITH " + _USERS_ORDERED.rstrip() + f""",
s AS (SELECT {_sql_int("e", "$.after.id")} AS session_id, {_sql_int("e", "$.after.user_id")} AS user_id,
             {_sql_int("e", "$.source.lsn")} AS lsn
      FROM msgs WHERE topic = 'appdb.audit.sessions' AND label IN ('envelope', 'wrapped')
       AND e->>'$.op' IN ('c', 'r')
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY lsn NULLS FIRST, user_id NULLS FIRST) = 1),
m AS (SELECT s.session_id, arg_max(struct_pack(live := u.live, name := u.name),
                                    struct_pack(a := u.o1, b := u."offset")) AS last_msg
      FROM s LEFT JOIN uo u ON u.id = s.user_id AND u.o1 <= s.lsn GROUP BY s.session_id)
SELECT s.session_id, s.user_id, s.lsn, CASE WHEN m.last_msg.live THEN m.last_msg.name END AS user_name
FROM s JOIN m USING (session_id)
"""

RESTORE_BEFORE_SQL = "WITH " + _USERS_ORDERED.rstrip() + """,
nt AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY o1, "offset") AS pos FROM uo WHERE shape <> 'tombstone'),
p AS (SELECT t.partition, t."offset", max(b.pos) AS bpos FROM nt t JOIN nt b
        ON b.id = t.id AND b.pos < t.pos AND b.lsn IS DISTINCT FROM t.lsn
      WHERE t.shape IN ('envelope', 'wrapped') AND t.op IN ('u', 'd') GROUP BY t.partition, t."offset")
SELECT t.partition, t."offset", t.id, t.op,
       CASE WHEN b.op <> 'd' THEN b.name ELSE t.before_name END AS before_name,
       CASE WHEN b.op <> 'd' THEN b.email ELSE t.before_email END AS before_email,
       coalesce(b.op <> 'd', false) AS restored
FROM nt t LEFT JOIN p ON p.partition = t.partition AND p."offset" = t."offset"
LEFT JOIN nt b ON b.id = t.id AND b.pos = p.bpos
WHERE t.shape IN ('envelope', 'wrapped') AND t.op IN ('u', 'd')
"""


def sessions_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured session with its user's name as it stood at the session's log position."""
    s = envelope.parse_topic(_records(spark, data_dir, SESSIONS), SESSIONS_ROW)
    s = s.where(F.col("shape").isin("envelope", "wrapped") & F.col("op").isin("c", "r"))
    first = s.groupBy(F.col("after.id").alias("session_id")).agg(
        F.min(F.struct(F.col("lsn"), F.col("after.user_id").alias("user_id"))).alias("_f")).select(
        "session_id", F.col("_f.user_id").alias("user_id"), F.col("_f.lsn").alias("lsn"))
    j = envelope.as_of_join(first, "user_id", "lsn", _users(spark, data_dir), "name", hot=_hot_users(spark, data_dir))
    return j.select("session_id", "user_id", "lsn", F.col("name_at").alias("user_name"))


def restore_user_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users updates and deletes with their full previous row restored from history."""
    changes = _users(spark, data_dir).select("partition", "offset", "shape", "op", "id", "lsn", "before", "after")
    r = envelope.restore_before(changes, ["id", "name", "email"], hot=_hot_users(spark, data_dir))
    return r.select("partition", "offset", "id", "op", "before_name", "before_email", "restored")


# The same labels over the landed text, one row per message from its first landing.
LANDED_LABELLED_CTE = """
fl AS (SELECT * FROM landed_events QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset"
       ORDER BY batch_id, event_time, key NULLS FIRST, json_value NULLS FIRST) = 1),
t AS (SELECT * REPLACE (json_value AS value), json_value AS txt FROM (SELECT *, NULL AS value FROM fl)),
""" + LABELLED_CTE[LABELLED_CTE.index("j AS"):]

CURRENT_CONTACTS_SQL = "WITH " + LANDED_LABELLED_CTE.rstrip() + f""",
m AS (SELECT "offset", label, CASE WHEN label = 'flat' THEN 'u' ELSE e->>'$.op' END AS op,
             CASE label WHEN 'tombstone' THEN {_sql_int("TRY(key::JSON)", "$.id")}
                        WHEN 'flat' THEN {_sql_int("js", "$.id")}
                        ELSE CASE WHEN e->>'$.op' = 'd' THEN {_sql_int("e", "$.before.id")}
                                  ELSE {_sql_int("e", "$.after.id")} END END AS id,
             {_sql_int("e", "$.source.lsn")} AS lsn,
             CASE WHEN label = 'flat' THEN js ELSE e->'$.after' END AS row
      FROM msgs WHERE label <> 'invalid'),
f AS (SELECT *, coalesce(lsn, last_value(lsn IGNORE NULLS) OVER (PARTITION BY id ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS eff FROM m),
l AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY
             coalesce(eff, -9223372036854775808) DESC, "offset" DESC) = 1)
SELECT id, row->>'$.full_name' AS full_name, row->>'$.phone' AS phone, row->>'$.city' AS city, eff AS lsn
FROM l WHERE label = 'flat' OR (label IN ('envelope', 'wrapped') AND op IN ('c', 'u', 'r'))
"""


def current_contacts_from_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contacts table, rebuilt from the raw landed JSON text.

    Landed copies are collapsed to one row per message first; then the same per-key
    ordering as for a topic applies.
    """
    events = read_table(spark, data_dir, "landed_events")
    p = envelope.parse_landed(landed.first_landings(spread(events)), CONTACTS_ROW)
    return envelope.current_from_messages(p, ["id", "full_name", "phone", "city"], hot=envelope.hot_message_keys(events))
