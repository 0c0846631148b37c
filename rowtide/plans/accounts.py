"""Jobs over the accounts table: snapshot capture, bulk mutations and staged requests.

``account_snapshots`` holds weekly full exports (``snap_id``, ``taken_at``, then the row
``id, name, email, plan, balance_cents, updated_at``); ``account_requests`` holds staged
insert, update and delete requests in daily batches.  Each job has a DuckDB statement
beside it (``*_SQL``) where the result can be stated in plain SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import capture, checksums, mutations, publish
from rowtide.operators.sequence import number_rows
from rowtide.session import work_dir
from rowtide.sinks.topic import publish_changes
from rowtide.sources.topic import read_topic
from rowtide.sources import jdbc
from rowtide.sources.tables import read_table

ROW_COLS = ("id", "name", "email", "plan", "balance_cents", "updated_at")
COMPARE = ("name", "email", "plan", "balance_cents", "updated_at")
SOURCE_DB, SOURCE_SCHEMA, SOURCE_TABLE = "billingdb", "public", "accounts"
ORDER = ("requested_at", "request_id")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_snapshots")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_requests")


def _snapshot(spark: SparkSession, data_dir: str, snap_id: int) -> DataFrame:
    return _snapshots(spark, data_dir).where(F.col("snap_id") == snap_id).select(*ROW_COLS)


# ---------------------------------------------------------------- capture from snapshots

DIFF_SNAPSHOTS_SQL = """
WITH o AS (SELECT * FROM account_snapshots WHERE snap_id = 3),
n AS (SELECT * FROM account_snapshots WHERE snap_id = 4)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN n.id IS NULL THEN o.name ELSE n.name END AS name,
       CASE WHEN n.id IS NULL THEN o.email ELSE n.email END AS email,
       CASE WHEN n.id IS NULL THEN o.plan ELSE n.plan END AS plan,
       CASE WHEN n.id IS NULL THEN o.balance_cents ELSE n.balance_cents END AS balance_cents,
       CASE WHEN n.id IS NULL THEN o.updated_at ELSE n.updated_at END AS updated_at
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
   OR o.email IS DISTINCT FROM n.email OR o.plan IS DISTINCT FROM n.plan
   OR o.balance_cents IS DISTINCT FROM n.balance_cents OR o.updated_at IS DISTINCT FROM n.updated_at
"""


def diff_account_snapshots(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4) -> DataFrame:
    """Net inserts, updates and deletes between two exports of the accounts table."""
    d = capture.diff_snapshots(_snapshot(spark, data_dir, old), _snapshot(spark, data_dir, new),
                               ["id"], COMPARE)
    return capture.flatten_diff(d, ["id"], COMPARE)


def diff_accounts_by_checksums(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4, span: int = 256
                               ) -> DataFrame:
    """The same changes between two exports, found through checksums of ranges of ``span`` ids, so that
    rows of unchanged ranges are never joined."""
    out = work_dir(spark, "account_checksums")
    exports = [_snapshot(spark, data_dir, n) for n in (old, new)]
    trees = [checksums.checksum_tree(rows, "id", COMPARE, span, f"{out}/{n}") for n, rows in zip(("old", "new"), exports)]
    return capture.flatten_diff(checksums.diff_by_checksums(*exports, "id", COMPARE, span, *trees), ["id"], COMPARE)


DIFF_CONSECUTIVE_SQL = """
WITH s AS (SELECT DISTINCT snap_id FROM account_snapshots),
p AS (SELECT snap_id, lead(snap_id) OVER (ORDER BY snap_id) AS to_snap FROM s),
o AS (SELECT p.to_snap, a.* FROM account_snapshots a JOIN p USING (snap_id) WHERE p.to_snap IS NOT NULL),
n AS (SELECT a.snap_id AS to_snap, a.* FROM account_snapshots a WHERE snap_id IN (SELECT to_snap FROM p))
SELECT coalesce(n.to_snap, o.to_snap) AS to_snap, coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op
FROM o FULL OUTER JOIN n ON o.to_snap = n.to_snap AND o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
   OR o.email IS DISTINCT FROM n.email OR o.plan IS DISTINCT FROM n.plan
   OR o.balance_cents IS DISTINCT FROM n.balance_cents OR o.updated_at IS DISTINCT FROM n.updated_at
"""


def diff_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change events between every export of the accounts table and the next."""
    d = capture.diff_consecutive(_snapshots(spark, data_dir), "snap_id", ["id"], COMPARE)
    return d.select(F.col("to_snap").cast("int").alias("to_snap"), "id", "op")


APPLY_SNAPSHOT_DIFF_SQL = """
SELECT id, name, email, plan, balance_cents, updated_at FROM account_snapshots WHERE snap_id = 4
"""


def replicate_by_diff(spark: SparkSession, data_dir: str, old: int = 3, new: int = 4) -> DataFrame:
    """Maintain a replica: apply the changes captured between two exports to the older one.

    Deleted and updated keys are removed with an anti join and the new images of inserted
    and updated keys are appended, so the replica equals the newer export.
    """
    base = _snapshot(spark, data_dir, old)
    d = capture.flatten_diff(
        capture.diff_snapshots(base, _snapshot(spark, data_dir, new), ["id"], COMPARE), ["id"], COMPARE)
    kept = base.join(d.select("id"), "id", "left_anti")
    return kept.unionByName(d.where(F.col("op").isin("c", "u")).select(*ROW_COLS))


INITIAL_SNAPSHOT_EVENTS_SQL = """
SELECT id, 'r' AS op, 0::BIGINT AS seq, name, email, plan, balance_cents, updated_at
FROM account_snapshots WHERE snap_id = 1
"""


def initial_account_events(spark: SparkSession, data_dir: str, seq: int = 0) -> DataFrame:
    """Every row of the first export as a read event at a position before all live changes."""
    return capture.snapshot_events(_snapshot(spark, data_dir, 1), seq, list(ROW_COLS))


EXPORT_HANDOVER_SQL = """
WITH t AS (SELECT snap_id, min(taken_at) AS taken_at, lead(snap_id) OVER (ORDER BY snap_id) AS later
           FROM account_snapshots GROUP BY snap_id),
o AS (SELECT t.later AS snap_id, a.* EXCLUDE (snap_id) FROM account_snapshots a JOIN t USING (snap_id)
      WHERE t.later IS NOT NULL),
n AS (SELECT * FROM account_snapshots WHERE snap_id > (SELECT min(snap_id) FROM t)),
e AS (SELECT 'snapshot' AS phase, snap_id, 'r' AS op, id, name, email, plan, balance_cents, updated_at
      FROM account_snapshots WHERE snap_id = (SELECT min(snap_id) FROM t)
      UNION ALL
      SELECT 'stream' AS phase, coalesce(n.snap_id, o.snap_id) AS snap_id,
             CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op, coalesce(n.id, o.id) AS id,
             CASE WHEN n.id IS NULL THEN o.name ELSE n.name END AS name,
             CASE WHEN n.id IS NULL THEN o.email ELSE n.email END AS email,
             CASE WHEN n.id IS NULL THEN o.plan ELSE n.plan END AS plan,
             CASE WHEN n.id IS NULL THEN o.balance_cents ELSE n.balance_cents END AS balance_cents,
             CASE WHEN n.id IS NULL THEN o.updated_at ELSE n.updated_at END AS updated_at
      FROM o FULL OUTER JOIN n ON o.snap_id = n.snap_id AND o.id = n.id
      WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
         OR o.email IS DISTINCT FROM n.email OR o.plan IS DISTINCT FROM n.plan
         OR o.balance_cents IS DISTINCT FROM n.balance_cents OR o.updated_at IS DISTINCT FROM n.updated_at)
SELECT e.*, epoch_ms(t.taken_at) AS ts_ms FROM e JOIN t USING (snap_id)
"""


def export_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the first export of the accounts table and continue with the changes that each
    later one shows (``snap_id``, taken at ``ts_ms``).  Applying them gives the last export."""
    snaps = _snapshots(spark, data_dir)
    taken = snaps.groupBy("snap_id").agg(F.unix_millis(F.min("taken_at")).alias("ts_ms"))
    first = snaps.join(snaps.agg(F.min("snap_id").alias("snap_id")), "snap_id").select(
        F.lit("snapshot").alias("phase"), "snap_id", F.lit("r").alias("op"), *ROW_COLS)
    diffs = capture.flatten_diff(capture.diff_consecutive(snaps, "snap_id", ["id"], COMPARE), ["id"], COMPARE, ["to_snap"])
    later = diffs.withColumnRenamed("to_snap", "snap_id").withColumn("phase", F.lit("stream"))
    return first.unionByName(later).join(taken, "snap_id").select("phase", "snap_id", "op", *ROW_COLS, "ts_ms")


def _row_json(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}.{c}") for c in ("id", "name", "email", "plan", "balance_cents")],
                    F.unix_micros(F.col(f"{prefix}.updated_at")).alias("updated_at"))


def capture_account_changes(spark: SparkSession, data_dir: str, partitions: int = 1) -> DataFrame:
    """Capture the accounts table from its exports and publish keyed change envelopes.

    The first export gives read events; every later export gives the diff against its
    predecessor.  Envelopes carry the old and new row (``updated_at`` in epoch
    microseconds), the op, the export time as ``ts_ms`` and the source block.  They are
    written as topic-shaped records to ``billingdb.public.accounts`` (the export number in a
    record header) and read back.
    """
    snaps = _snapshots(spark, data_dir)
    taken = snaps.groupBy("snap_id").agg(F.min("taken_at").alias("taken_at"))
    first = snaps.agg(F.min("snap_id").alias("snap_id"))
    initial = snaps.join(first, "snap_id").select(
        F.col("snap_id").alias("to_snap"), "id", F.lit("r").alias("op"),
        F.lit(None).cast("struct<id:bigint,name:string,email:string,plan:string,balance_cents:bigint,"
                         "updated_at:timestamp>").alias("before"),
        F.struct(*ROW_COLS).alias("after"))
    diffs = capture.diff_consecutive(snaps, "snap_id", ["id"], COMPARE).select(
        "to_snap", "id", "op", "before", "after")
    events = initial.unionByName(diffs).join(
        taken.withColumnRenamed("snap_id", "to_snap"), "to_snap")
    before = F.when(F.col("before").isNotNull(), _row_json("before"))
    after = F.when(F.col("after").isNotNull(), _row_json("after"))
    value = publish.encode_envelope(before, after, publish.source_block(SOURCE_DB, SOURCE_SCHEMA, SOURCE_TABLE),
                                    F.col("op"), F.unix_millis(F.col("taken_at")), transaction=False)
    topic = f"{SOURCE_DB}.{SOURCE_SCHEMA}.{SOURCE_TABLE}"
    key = publish.message_key(["id"])
    recs = events.select(
        "to_snap", "id", key.cast("binary").alias("key"), value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"), publish.partition_for(key, partitions).alias("partition"),
        F.array(F.struct(F.lit("snapshot").alias("key"),
                         F.col("to_snap").cast("string").cast("binary").alias("value"))).alias("headers"))
    recs = number_rows(recs, ["to_snap", "id"], out="offset", start=0, group="partition")
    out = work_dir(spark, "accounts_topic")
    publish_changes(recs.drop("to_snap", "id"), path=out)
    back = read_topic(spark, out)
    return back.select(
        F.col("headers")[0]["value"].cast("string").cast("int").alias("to_snap"),
        F.from_json(F.col("key").cast("string"), "id BIGINT")["id"].alias("id"),
        F.get_json_object(F.col("value").cast("string"), "$.op").alias("op"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- mutations

CONSTRAINT_VIOLATIONS_SQL = """
WITH dup AS (SELECT batch_no, id FROM account_requests
             WHERE action IN ('insert', 'update') AND id IS NOT NULL
             GROUP BY batch_no, id HAVING count(*) > 1)
SELECT request_id, 'key_null' AS rule FROM account_requests
  WHERE action IN ('update', 'delete') AND id IS NULL
UNION ALL SELECT r.request_id, 'key_repeated' FROM account_requests r JOIN dup USING (batch_no, id)
  WHERE r.action IN ('insert', 'update')
UNION ALL SELECT request_id, 'name_null' FROM account_requests
  WHERE action IN ('insert', 'update') AND name IS NULL
UNION ALL SELECT request_id, 'name_too_long' FROM account_requests
  WHERE action IN ('insert', 'update') AND length(name) > 100
"""


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged request that breaks the accounts key, NOT NULL or length rules."""
    return mutations.constraint_violations(_requests(spark, data_dir))


INSERT_SERIAL_SQL = """
WITH l AS (SELECT greatest((SELECT max(id) FROM account_snapshots),
                           coalesce((SELECT max(id) FROM account_requests), 0)) AS last_id)
SELECT request_id, l.last_id + row_number() OVER (ORDER BY requested_at, request_id) AS id,
       name, email, plan
FROM account_requests, l WHERE action = 'insert' AND id IS NULL
"""


def _last_account_id(spark: SparkSession, data_dir: str) -> int:
    return mutations.max_key((_snapshots(spark, data_dir), "id"), (_requests(spark, data_dir), "id"))


def insert_staged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged accounts without an id under fresh serial ids after the last id ever used."""
    reqs = _requests(spark, data_dir).where((F.col("action") == "insert") & F.col("id").isNull())
    new = mutations.insert_rows(reqs.select("request_id", "id", "name", "email", "plan", *ORDER),
                                "id", _last_account_id(spark, data_dir), list(ORDER))
    return new.select("request_id", "id", "name", "email", "plan")


UPDATE_ROWS_SQL = """
WITH u AS (SELECT id, arg_max(struct_pack(name := name, email := email, plan := plan),
                              struct_pack(t := requested_at, r := request_id)) AS v
           FROM account_requests WHERE action = 'update' AND id IS NOT NULL GROUP BY id),
t AS (SELECT * FROM account_snapshots WHERE snap_id = 4)
SELECT t.id, CASE WHEN u.id IS NULL THEN t.name ELSE u.v.name END AS name,
       CASE WHEN u.id IS NULL THEN t.email ELSE u.v.email END AS email,
       CASE WHEN u.id IS NULL THEN t.plan ELSE u.v.plan END AS plan,
       t.balance_cents, t.updated_at
FROM t LEFT JOIN u ON t.id = u.id
"""


def update_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite account columns by key from staged updates; the latest update wins.  The
    ``u`` change of every updated row is written beside the checkpoint folder."""
    reqs = _requests(spark, data_dir).where((F.col("action") == "update") & F.col("id").isNotNull())
    new, changes = mutations.update_rows(_snapshot(spark, data_dir, 4), reqs, ["id"],
                                         ["name", "email", "plan"], list(ORDER))
    changes.write.mode("errorifexists").parquet(work_dir(spark, "account_updates"))
    return new


def account_update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``u`` change emitted for each account row the staged updates changed."""
    reqs = _requests(spark, data_dir).where((F.col("action") == "update") & F.col("id").isNotNull())
    _, changes = mutations.update_rows(_snapshot(spark, data_dir, 4), reqs, ["id"],
                                       ["name", "email", "plan"], list(ORDER))
    return changes


DELETE_ROWS_SQL = """
SELECT id, name, email, plan, balance_cents, updated_at FROM account_snapshots
WHERE snap_id = 4 AND id NOT IN (SELECT id FROM account_requests WHERE action = 'delete' AND id IS NOT NULL)
"""


def delete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts table after the staged deletes, with unknown or repeated keys ignored.
    The ``d`` change of every removed row is written beside the checkpoint folder."""
    keys = _requests(spark, data_dir).where(F.col("action") == "delete")
    survivors, removed = mutations.delete_rows(_snapshot(spark, data_dir, 4), keys, ["id"])
    removed.write.mode("errorifexists").parquet(work_dir(spark, "account_deletes"))
    return survivors


def account_delete_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``d`` change emitted for each account row the staged deletes removed."""
    keys = _requests(spark, data_dir).where(F.col("action") == "delete")
    _, removed = mutations.delete_rows(_snapshot(spark, data_dir, 4), keys, ["id"])
    return removed


MATCH_KEYS_SQL = """
SELECT id, name, email, plan, balance_cents, updated_at FROM account_snapshots
WHERE snap_id = 4 AND id IN (SELECT id FROM account_requests WHERE id IS NOT NULL)
"""


def requested_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts whose keys appear in any staged request."""
    keys = _requests(spark, data_dir).where(F.col("id").isNotNull())
    return mutations.match_keys(_snapshot(spark, data_dir, 4), keys, ["id"])


SAMPLE_KEYS_SQL = """
SELECT id, row_number() OVER (ORDER BY md5('7:' || id::VARCHAR), id)::INTEGER AS rank
FROM account_snapshots WHERE snap_id = 4
QUALIFY rank <= 100
"""


def sample_account_keys(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 7) -> DataFrame:
    """A repeatable sample of ``min(k, n)`` account keys without replacement."""
    return mutations.sample_keys(_snapshot(spark, data_dir, 4), "id", k, seed)


UNION_KEYS_SQL = """
SELECT id, count(*) AS copies FROM account_requests
WHERE action IN ('update', 'delete') AND id IS NOT NULL GROUP BY id
"""


def _ids(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    return _requests(spark, data_dir).where((F.col("action") == action) & F.col("id").isNotNull()).select("id")


def union_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update keys and delete keys concatenated, duplicates kept, counted per key."""
    return mutations.union_keys(_ids(spark, data_dir, "update"), _ids(spark, data_dir, "delete"), "id")


REMAINING_KEYS_SQL = """
WITH a AS (SELECT id, count(*) AS n FROM account_requests WHERE action = 'update' AND id IS NOT NULL GROUP BY id),
b AS (SELECT id, count(*) AS n FROM account_requests WHERE action = 'delete' AND id IS NOT NULL GROUP BY id)
SELECT a.id, a.n - coalesce(b.n, 0) AS copies FROM a LEFT JOIN b USING (id) WHERE a.n > coalesce(b.n, 0)
"""


def remaining_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update keys with one occurrence removed per delete of the same key."""
    return mutations.remaining_keys(_ids(spark, data_dir, "update"), _ids(spark, data_dir, "delete"), "id")


MERGE_REQUESTS_SQL = f"""
WITH snap AS (SELECT id, name, email, plan, balance_cents, updated_at FROM account_snapshots WHERE snap_id = 4),
ok AS (SELECT * FROM account_requests WHERE request_id NOT IN (SELECT request_id FROM ({CONSTRAINT_VIOLATIONS_SQL}))),
last_id AS (SELECT greatest((SELECT max(id) FROM account_snapshots),
                            coalesce((SELECT max(id) FROM account_requests), 0)) AS v),
fresh AS (SELECT request_id, (SELECT v FROM last_id) + row_number() OVER (ORDER BY requested_at, request_id) AS nid
          FROM ok WHERE action = 'insert' AND id IS NULL),
ev AS (SELECT o.request_id, o.action, coalesce(o.id, f.nid) AS id, o.name, o.email, o.plan, o.requested_at
       FROM ok o LEFT JOIN fresh f USING (request_id) WHERE o.id IS NOT NULL OR f.nid IS NOT NULL),
marked AS (SELECT ev.*, s.id IS NOT NULL AS init_live,
                  last_value(CASE ev.action WHEN 'insert' THEN 1 WHEN 'delete' THEN 0 END IGNORE NULLS) OVER (
                      PARTITION BY ev.id ORDER BY ev.requested_at, ev.request_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_marker
           FROM ev LEFT JOIN snap s ON s.id = ev.id),
done AS (SELECT * FROM marked WHERE (action = 'insert' AND NOT coalesce(prev_marker = 1, init_live))
                                 OR (action IN ('update', 'delete') AND coalesce(prev_marker = 1, init_live))),
fin AS (SELECT id, arg_max(struct_pack(action := action, name := name, email := email, plan := plan, at := requested_at),
                           struct_pack(a := requested_at, b := request_id)) AS l,
               bool_or(action = 'insert') AS inserted
        FROM done GROUP BY id)
SELECT coalesce(s.id, fin.id) AS id,
       CASE WHEN fin.id IS NULL THEN s.name ELSE fin.l.name END AS name,
       CASE WHEN fin.id IS NULL THEN s.email ELSE fin.l.email END AS email,
       CASE WHEN fin.id IS NULL THEN s.plan ELSE fin.l.plan END AS plan,
       CASE WHEN fin.inserted THEN 0 ELSE s.balance_cents END AS balance_cents,
       CASE WHEN fin.id IS NULL THEN s.updated_at ELSE fin.l.at END AS updated_at
FROM snap s FULL OUTER JOIN fin ON s.id = fin.id
WHERE fin.id IS NULL OR fin.l.action <> 'delete'
"""


def merge_account_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all valid staged requests to the latest export in request order and write the
    new accounts table, its applied changes and the quarantined requests.

    Requests breaking a constraint are refused with their rule, as is an insert of a live
    key.  Returns the new table as read back from storage.
    """
    reqs = _requests(spark, data_dir)
    rejected = mutations.constraint_violations(reqs)
    out = work_dir(spark, "accounts_merge")
    new, changes, refused = mutations.merge_requests(
        _snapshot(spark, data_dir, 4), reqs, rejected, _last_account_id(spark, data_dir),
        defaults={"balance_cents": 0}, stage=f"{out}/decisions")
    refused.write.mode("errorifexists").parquet(f"{out}/quarantine")
    changes.write.mode("errorifexists").parquet(f"{out}/changes")
    new.write.mode("errorifexists").parquet(f"{out}/accounts")
    return spark.read.parquet(f"{out}/accounts")


ACCOUNTS_TABLE = """"id" BIGINT NOT NULL PRIMARY KEY, "name" VARCHAR(100) NOT NULL, "email" CLOB,
"plan" CLOB, "balance_cents" BIGINT NOT NULL, "updated_at" TIMESTAMP NOT NULL"""


def read_accounts_from_database(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Load the latest export into a relational table that only this process sees, then read
    it back split on ``id`` into ``partitions`` parallel key ranges."""
    url = f"jdbc:derby:memory:accounts_{uuid.uuid4().hex[:12]};create=true"
    table = "accounts"
    jdbc.load_table(_snapshot(spark, data_dir, 4).select(*ROW_COLS), url, table, ACCOUNTS_TABLE)
    return jdbc.read_source_table(spark, url, table, split_by="id", num_partitions=partitions).select(*ROW_COLS)
