"""Member change-log jobs against their plain-SQL statements, on clean and dirty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.plans import members as m
from tests.conftest import assert_matches_sql, sf_dir, spark_rows

CASES = [
    (m.current_members, m.CURRENT_STATE_SQL),
    (m.members_as_of_time, m.STATE_AS_OF_TIME_SQL),
    (m.members_as_of_lsn, m.STATE_AS_OF_LSN_SQL),
    (m.member_history, m.ROW_HISTORY_SQL),
    (m.merge_member_history, m.ROW_HISTORY_SQL),
    (m.apply_member_batch, m.APPLY_CHANGE_BATCH_SQL),
    (m.dedupe_member_changes, m.DEDUPE_SQL),
    (m.member_changes_by_op, m.CHANGES_BY_OPERATION_SQL),
    (m.member_noop_updates, m.NOOP_UPDATES_SQL),
    (m.member_orphan_changes, m.ORPHAN_CHANGES_SQL),
    (m.member_resurrections, m.RESURRECTED_KEYS_SQL),
    (m.member_late_changes, m.LATE_CHANGES_SQL),
    (m.member_transactions, m.TRANSACTION_SUMMARY_SQL),
    (m.members_changed_between, m.KEYS_CHANGED_BETWEEN_SQL),
    (m.live_members_by_hour, m.LIVE_ROW_COUNT_BY_HOUR_SQL),
    (m.member_routes, m.ROUTE_CHANGES_SQL),
    (m.member_tombstones, m.ADD_TOMBSTONES_SQL),
    (m.snapshot_then_stream, m.SNAPSHOT_HANDOVER_SQL),
    (m.member_tier_moves, m.TIER_MOVES_DAILY_SQL),
    (m.shorten_member_log, m.SHORTENED_LOG_SQL),
    (m.member_field_audit, m.FIELD_AUDIT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, data):
    d = sf_dir(data)
    assert_matches_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_handover_replays_to_current_state(spark, data):
    from rowtide.operators import history
    d = sf_dir(data)
    events = m.snapshot_then_stream(spark, d)
    assert events.groupBy("lsn", "id").count().where("count > 1").count() == 0
    replayed = history.current_state(events).select(*m.STATE_COLS)
    assert_matches_sql(replayed, m.CURRENT_STATE_SQL, d)


def test_a_shorter_log_gives_the_same_answers(spark):
    from rowtide.operators import history
    ch = spark.read.parquet(f"{sf_dir('sf0.001')}/member_changes.parquet")
    positions = sorted(r.lsn for r in ch.select("lsn").distinct().collect())
    cut = positions[len(positions) // 2]
    short = history.shorten_log(ch, cut)
    assert short.count() < ch.count()
    for at in (cut, positions[len(positions) * 3 // 4], positions[-1]):
        states = [spark_rows(history.state_as_of(log, F.col("lsn") <= at).drop("op")) for log in (short, ch)]
        assert states[0] == states[1]
    again = history.shorten_log(short, cut)
    assert spark_rows(again) == spark_rows(short.select(again.columns))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_envelopes_round_trip(spark, data):
    import json
    d = sf_dir(data)
    changes = {(r.lsn, r.id): r for r in m.dedupe_member_changes(spark, d).collect()}
    got = m.member_envelopes(spark, d).collect()
    assert len(got) == len(changes)
    for r in got:
        env, c = json.loads(r.value), changes[(r.lsn, r.id)]
        assert set(env) == {"before", "after", "source", "op", "ts_ms", "transaction"}
        assert env["transaction"] is None and env["op"] == c.op and env["ts_ms"] == c.ts_ms
        assert env["source"] == {"db": "billingdb", "schema": "public", "table": "members", "lsn": c.lsn,
                                 "txId": c.tx_id}
        if c.op == "d":
            assert env["after"] is None
            assert env["before"] == {"id": c.id, "name": None, "email": None, "tier": None}
        else:
            assert env["before"] is None
            assert env["after"] == {"id": c.id, "name": c.name, "email": c.email, "tier": c.tier}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_published_topic_keeps_key_order(spark, data):
    import json
    from collections import defaultdict
    d = sf_dir(data)
    recs = m.publish_member_messages(spark, d).collect()
    changes = m.dedupe_member_changes(spark, d).collect()
    assert len(recs) == len(changes) + sum(1 for c in changes if c.op == "d")
    by_part = defaultdict(list)
    parts_of_key = defaultdict(set)
    for r in recs:
        assert r.topic == "billingdb.public.members"
        by_part[r.partition].append(r)
        parts_of_key[r.key].add(r.partition)
    assert len(by_part) <= 3 and all(len(p) == 1 for p in parts_of_key.values())
    for rows in by_part.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == list(range(len(rows)))
        last = {}
        for r in rows:
            k = json.loads(r.key)["id"]
            if r.value is None:
                assert last[k] == "d"
                last[k] = "tomb"
                continue
            env = json.loads(r.value)
            assert last.get(k) != "d", "a delete must be followed directly by its tombstone"
            lsn = env["source"]["lsn"]
            assert lsn >= last.get((k, "lsn"), lsn)
            last[k], last[(k, "lsn")] = env["op"], lsn
