"""Account snapshot capture and bulk mutation jobs against their plain-SQL statements."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from rowtide.plans import accounts as a
from tests.conftest import assert_matches_sql, duck, sf_dir

CASES = [
    (a.diff_account_snapshots, a.DIFF_SNAPSHOTS_SQL),
    (a.diff_all_snapshots, a.DIFF_CONSECUTIVE_SQL),
    (a.replicate_by_diff, a.APPLY_SNAPSHOT_DIFF_SQL),
    (a.initial_account_events, a.INITIAL_SNAPSHOT_EVENTS_SQL),
    (a.request_violations, a.CONSTRAINT_VIOLATIONS_SQL),
    (a.insert_staged_accounts, a.INSERT_SERIAL_SQL),
    (a.update_accounts, a.UPDATE_ROWS_SQL),
    (a.delete_accounts, a.DELETE_ROWS_SQL),
    (a.requested_accounts, a.MATCH_KEYS_SQL),
    (a.sample_account_keys, a.SAMPLE_KEYS_SQL),
    (a.union_request_keys, a.UNION_KEYS_SQL),
    (a.remaining_request_keys, a.REMAINING_KEYS_SQL),
    (a.read_accounts_from_database, a.APPLY_SNAPSHOT_DIFF_SQL),
    (a.merge_account_requests, a.MERGE_REQUESTS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, data):
    d = sf_dir(data)
    assert_matches_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_captured_envelopes_round_trip(spark, data):
    d = sf_dir(data)
    got = a.capture_account_changes(spark, d).collect()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    taken, rows = {}, {}
    for r in spark.read.parquet(f"{d}/account_snapshots.parquet").collect():
        at = r.taken_at.replace(tzinfo=timezone.utc)
        taken[r.snap_id] = (at - epoch) // timedelta(milliseconds=1)
        upd = r.updated_at.replace(tzinfo=timezone.utc)
        rows[(r.snap_id, r.id)] = {"id": r.id, "name": r.name, "email": r.email, "plan": r.plan,
                                   "balance_cents": r.balance_cents,
                                   "updated_at": (upd - epoch) // timedelta(microseconds=1)}
    diffs = {(r.to_snap, r.id): r.op for r in a.diff_all_snapshots(spark, d).collect()}
    first = {r.id for r in a.initial_account_events(spark, d).collect()}
    assert len(got) == len(diffs) + len(first)
    for r in got:
        env = json.loads(r.value)
        assert set(env) == {"before", "after", "source", "op", "ts_ms"}
        assert json.loads(r.msg_key) == {"id": r.id}
        if r.to_snap == 1:
            assert r.op == "r" and env["before"] is None and r.id in first
        else:
            assert diffs[(r.to_snap, r.id)] == r.op == env["op"]
        row = env["after"] if r.op != "d" else env["before"]
        assert row["id"] == r.id and set(row) == {"id", "name", "email", "plan", "balance_cents", "updated_at"}
        assert env["source"] == {"db": "billingdb", "schema": "public", "table": "accounts"}
        assert env["ts_ms"] == taken[r.to_snap]
        if r.op != "d":
            assert env["after"] == rows[(r.to_snap, r.id)]
        if r.op in ("u", "d"):
            assert env["before"] == rows[(r.to_snap - 1, r.id)]


def _replay_requests(con):
    """Apply the staged requests one at a time, as sequential DML would."""
    table = {r[0]: list(r[1:]) for r in con.sql(
        "SELECT id, name, email, plan, balance_cents, updated_at FROM account_snapshots WHERE snap_id = 4").fetchall()}
    bad = {r[0] for r in con.sql(a.CONSTRAINT_VIOLATIONS_SQL).fetchall()}
    last = con.sql("SELECT greatest((SELECT max(id) FROM account_snapshots), "
                   "coalesce((SELECT max(id) FROM account_requests), 0))").fetchall()[0][0]
    reqs = con.sql("SELECT request_id, action, id, name, email, plan, requested_at FROM account_requests "
                   "ORDER BY requested_at, request_id").fetchall()
    for rid, action, key, name, email, plan, at in reqs:
        if rid in bad:
            continue
        if action == "insert":
            if key is None:
                last += 1
                key = last
            if key in table:
                continue
            table[key] = [name, email, plan, 0, at]
        elif action == "update" and key in table:
            table[key][:3] = [name, email, plan]
            table[key][4] = at
        elif action == "delete":
            table.pop(key, None)
    return table


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_merge_matches_sequential_replay(spark, data):
    d = sf_dir(data)
    want = _replay_requests(duck(d))
    got = {r.id: r for r in a.merge_account_requests(spark, d).collect()}
    assert set(got) == set(want)
    for k, (name, email, plan, bal, at) in want.items():
        r = got[k]
        assert (r.name, r.email, r.plan, r.balance_cents) == (name, email, plan, bal)
        assert r.updated_at.replace(tzinfo=None) == at.astimezone(timezone.utc).replace(tzinfo=None)
