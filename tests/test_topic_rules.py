"""Topic jobs checked against plain-Python replays of the message rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from rowtide.plans import topics as t
from tests import brute
from tests.conftest import sf_dir

DATA = ["sf0.001", "odd"]
USERS = ["id", "name", "email"]


def _records(spark, d, topic=None):
    rows = [r.asDict() for r in spark.read.parquet(f"{d}/topic_records.parquet").collect()]
    return [r for r in rows if topic is None or r["topic"] == topic]


def _users(spark, d):
    return brute.parse(_records(spark, d, t.USERS), USERS)


@pytest.mark.parametrize("data", DATA)
def test_parse_user_changes(spark, data):
    d = sf_dir(data)
    want = {}
    for m in _users(spark, d):
        if m["shape"] == "invalid":
            continue
        want[(m["partition"], m["offset"])] = (
            m["shape"], m["op"], m["id"], m["lsn"], m["tx_id"], m["ts_ms"],
            m["before"]["name"], m["before"]["email"], m["after"]["name"], m["after"]["email"])
    got = {(r.partition, r.offset): (r.shape, r.op, r.id, r.lsn, r.tx_id, r.ts_ms, r.before_name,
                                     r.before_email, r.name, r.email)
           for r in t.parse_user_changes(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_current_users(spark, data):
    d = sf_dir(data)
    want = brute.current(_users(spark, d), USERS)
    got = {r.id: (r.name, r.email, r.lsn) for r in t.current_users(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_current_team_owners(spark, data):
    d = sf_dir(data)
    users = brute.current(_users(spark, d), USERS)
    teams = brute.current(brute.parse(_records(spark, d, t.TEAMS), ["id", "name", "owner_id"]),
                          ["id", "name", "owner_id"])
    want = {k: (v[0], v[1], users[v[1]][0] if v[1] in users else None) for k, v in teams.items()}
    got = {r.team_id: (r.team_name, r.owner_id, r.owner_name) for r in t.current_team_owners(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_unwrap_users(spark, data):
    d = sf_dir(data)
    want = {}
    for m in _users(spark, d):
        if m["shape"] == "invalid" or (m["shape"] in ("envelope", "wrapped") and m["op"] == "d"):
            continue
        tomb = m["shape"] == "tombstone"
        want[(m["partition"], m["offset"])] = (m["id"], m["after"]["name"], m["after"]["email"], tomb)
    got = {(r.partition, r.offset): (r.id, r.name, r.email, r.is_tombstone) for r in t.unwrap_users(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_include_tables(spark, data):
    d = sf_dir(data)
    want = set()
    for m in brute.parse(_records(spark, d), ["id"]):
        if m["shape"] == "invalid":
            continue
        if m["shape"] in ("envelope", "wrapped"):
            name = f"{m['schema']}.{m['table']}" if m["schema"] is not None or m["table"] is not None else None
            if m["schema"] is None or m["table"] is None:
                name = ".".join(x for x in (m["schema"], m["table"]) if x is not None)
        else:
            name = ".".join(m["topic"].split(".")[-2:])
        if name in t.INCLUDE_TABLES:
            want.add((m["topic"], m["partition"], m["offset"]))
    got = {tuple(r) for r in t.include_listed_tables(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_evolve_and_drift(spark, data):
    d = sf_dir(data)
    want = {}
    for m in _users(spark, d):
        if m["shape"] == "flat" or (m["shape"] in ("envelope", "wrapped") and m["op"] in ("c", "u", "r")):
            raw = m["raw_after"] if isinstance(m["raw_after"], dict) else {}
            want[(m["partition"], m["offset"])] = (m["after"]["id"], m["after"]["name"], m["after"]["email"],
                                                   "email" in raw)
    got = {(r.partition, r.offset): (r.id, r.name, r.email, r.has_email)
           for r in t.evolve_users_schema(spark, d).collect()}
    assert got == want

    drift = defaultdict(list)
    for m in brute.parse(_records(spark, d), ["id"]):
        if m["shape"] == "flat" or (m["shape"] in ("envelope", "wrapped") and isinstance(m["raw_after"], dict)):
            drift[(m["topic"], ",".join(sorted(m["raw_after"])))].append(m["timestamp"])
    want_d = {k: (len(v), min(v), max(v)) for k, v in drift.items()}
    got_d = {(r.topic, r.fields): (r.messages, r.first_seen, r.last_seen) for r in t.schema_drift(spark, d).collect()}
    assert got_d == want_d


@pytest.mark.parametrize("data", DATA)
def test_tombstone_pairing(spark, data):
    d = sf_dir(data)
    groups = defaultdict(list)
    for m in brute.parse(_records(spark, d), ["id"]):
        if m["shape"] != "invalid":
            groups[(m["topic"], m["partition"], m["key"])].append(m)
    want = {}
    for ms in groups.values():
        ms.sort(key=lambda m: m["offset"])
        for i, m in enumerate(ms):
            is_del = m["shape"] in ("envelope", "wrapped") and m["op"] == "d"
            if is_del and (i + 1 == len(ms) or ms[i + 1]["shape"] != "tombstone"):
                want[(m["topic"], m["partition"], m["offset"])] = "delete_without_tombstone"
            prev_del = i > 0 and ms[i - 1]["shape"] in ("envelope", "wrapped") and ms[i - 1]["op"] == "d"
            if m["shape"] == "tombstone" and not prev_del:
                want[(m["topic"], m["partition"], m["offset"])] = "tombstone_without_delete"
    got = {(r.topic, r.partition, r.offset): r.issue for r in t.tombstone_pairing(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_late_user_messages(spark, data):
    d = sf_dir(data)
    groups = defaultdict(list)
    for m in _users(spark, d):
        if m["shape"] in ("envelope", "wrapped") and m["lsn"] is not None:
            groups[m["id"]].append(m)
    want = {}
    for ms in groups.values():
        ms.sort(key=lambda m: m["offset"])
        best = None
        for m in ms:
            if best is not None and best > m["lsn"]:
                want[(m["partition"], m["offset"])] = (m["id"], m["lsn"], best)
            best = m["lsn"] if best is None else max(best, m["lsn"])
    got = {(r.partition, r.offset): (r.id, r.lsn, r.max_earlier_lsn) for r in t.late_user_messages(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_restore_before_images(spark, data):
    d = sf_dir(data)
    want = {}
    for ms in brute.ordered_by_key(_users(spark, d)).values():
        seq = [m for m in ms if m["shape"] != "tombstone"]
        for i, m in enumerate(seq):
            if m["shape"] not in ("envelope", "wrapped") or m["op"] not in ("u", "d"):
                continue
            prev = next((p for p in reversed(seq[:i]) if p["lsn"] != m["lsn"]), None)
            if prev is not None and prev["op"] != "d":
                want[(m["partition"], m["offset"])] = (m["id"], m["op"], prev["after"]["name"],
                                                       prev["after"]["email"], True)
            else:
                want[(m["partition"], m["offset"])] = (m["id"], m["op"], m["before"]["name"],
                                                       m["before"]["email"], False)
    got = {(r.partition, r.offset): (r.id, r.op, r.before_name, r.before_email, r.restored)
           for r in t.restore_user_before_images(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_sessions_with_user_as_of(spark, data):
    d = sf_dir(data)
    users = brute.ordered_by_key(_users(spark, d))
    sessions = {}
    for m in brute.parse(_records(spark, d, t.SESSIONS), ["id", "user_id"]):
        if m["shape"] in ("envelope", "wrapped") and m["op"] in ("c", "r"):
            sid = m["after"]["id"]
            cand = (m["lsn"] if m["lsn"] is not None else -(2 ** 63), m["after"]["user_id"], m["lsn"])
            if sid not in sessions or cand[0] < sessions[sid][0]:
                sessions[sid] = cand
    want = {}
    for sid, (_, uid, lsn) in sessions.items():
        name = None
        if lsn is not None:
            for m in users.get(uid, []):
                eff = m["eff_lsn"] if m["eff_lsn"] is not None else -(2 ** 63)
                if eff <= lsn:
                    name = m["after"]["name"] if brute.live(m) else None
        want[sid] = (uid, lsn, name)
    got = {r.session_id: (r.user_id, r.lsn, r.user_name) for r in t.sessions_with_user_as_of(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_current_contacts_from_landed(spark, data):
    d = sf_dir(data)
    rows = [r.asDict() for r in spark.read.parquet(f"{d}/landed_events.parquet").collect()]
    first = {}
    for r in sorted(rows, key=lambda r: (r["batch_id"], r["event_time"], r["key"] is not None, r["key"] or "",
                                         r["json_value"] is not None, r["json_value"] or "")):
        first.setdefault((r["topic"], r["partition"], r["offset"]), r)
    fields = ["id", "full_name", "phone", "city"]
    msgs = brute.parse(list(first.values()), fields, key_field="key", value_field="json_value")
    want = brute.current(msgs, fields)
    got = {r.id: (r.full_name, r.phone, r.city, r.lsn) for r in t.current_contacts_from_landed(spark, d).collect()}
    assert got == want


def _lags(spark, d):
    out = defaultdict(list)
    for m in brute.parse(_records(spark, d), ["id"]):
        if m["shape"] in ("envelope", "wrapped") and m["source_ts_ms"] is not None:
            ts = m["timestamp"]
            out[m["topic"]].append((ts, int(round(ts.timestamp() * 1_000_000)) // 1000 - m["source_ts_ms"]))
    return out


@pytest.mark.parametrize("data", DATA)
def test_capture_lag_stats_and_quantiles(spark, data):
    d = sf_dir(data)
    lags = _lags(spark, d)
    hourly = defaultdict(list)
    for topic, xs in lags.items():
        for ts, lag in xs:
            hourly[(topic, ts.replace(minute=0, second=0, microsecond=0, tzinfo=None))].append(lag)
    got = {(r.topic, r.hour): (r.messages, r.min_lag_ms, r.max_lag_ms, r.avg_lag_ms)
           for r in t.capture_lag_stats(spark, d).collect()}
    assert set(got) == set(hourly)
    for k, xs in hourly.items():
        n, lo, hi, avg = got[k]
        assert (n, lo, hi) == (len(xs), min(xs), max(xs)) and math.isclose(avg, sum(xs) / len(xs))
    for r in t.capture_lag_quantiles(spark, d).collect():
        xs = sorted(x for _, x in lags[r.topic])
        n = len(xs)
        assert r.messages == n and r.p50_lag_ms <= r.p95_lag_ms <= r.p99_lag_ms
        for q, v in ((0.5, r.p50_lag_ms), (0.95, r.p95_lag_ms), (0.99, r.p99_lag_ms)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= n / 100


@pytest.mark.parametrize("data", DATA)
def test_changes_per_table_hourly(spark, data):
    d = sf_dir(data)
    seen = {}
    for m in brute.parse(_records(spark, d), ["id"]):
        if m["shape"] in ("envelope", "wrapped"):
            seen.setdefault((m["topic"], bytes(m["key"]) if m["key"] is not None else None, m["lsn"]), m)
    want = Counter()
    for m in seen.values():
        hour = None if m["source_ts_ms"] is None else m["source_ts_ms"] // 3_600_000 * 3600
        want[(f"{m['schema']}.{m['table']}", hour, m["op"])] += 1
    epoch = datetime(1970, 1, 1)
    got = {(r.table_name, None if r.hour is None else int((r.hour.replace(tzinfo=None) - epoch).total_seconds()),
            r.op): r.changes for r in t.changes_per_table_hourly(spark, d).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("data", DATA)
def test_approximate_key_metrics(spark, data):
    d = sf_dir(data)
    recs = [r for r in _records(spark, d) if r["key"] is not None]
    per_topic = defaultdict(Counter)
    per_day = defaultdict(set)
    for r in recs:
        per_topic[r["topic"]][bytes(r["key"])] += 1
        per_day[(r["topic"], r["timestamp"].date())].add(bytes(r["key"]))
    for r in t.approx_keys_per_day(spark, d).collect():
        exact = len(per_day[(r.topic, r.day)])
        assert abs(r.estimated_keys - exact) <= 0.05 * exact
    assert {(r.topic, r.day) for r in t.approx_keys_per_day(spark, d).collect()} == set(per_day)
    got = {(r.topic, r.key): r.est_messages for r in t.approx_hot_keys(spark, d).collect()}
    for topic, counts in per_topic.items():
        n = sum(counts.values())
        for k, c in counts.items():
            key = (topic, k.decode("utf-8", "replace"))
            if c >= 0.05 * n:
                assert key in got
            if c < 0.04 * n:
                assert key not in got
            if key in got:
                assert abs(got[key] - c) <= n / 200


@pytest.mark.parametrize("data", DATA)
def test_quarantine_and_kept_partition_all_messages(spark, data):
    from rowtide.functions.messages import KEY_ONLY_ROW
    from rowtide.operators import envelope
    d = sf_dir(data)
    records = spark.read.parquet(f"{d}/topic_records.parquet")
    kept, bad = envelope.split_invalid(records, KEY_ONLY_ROW)
    msg = ["topic", "partition", "offset"]
    assert kept.count() + bad.count() == records.count()
    assert kept.select(*msg).intersect(bad.select(*msg)).count() == 0
    assert kept.unionByName(bad).exceptAll(records).count() == 0
    want_bad = {(m["topic"], m["partition"], m["offset"]) for m in brute.parse(_records(spark, d), ["id"])
                if m["shape"] == "invalid"}
    assert {tuple(r) for r in bad.select(*msg).collect()} == want_bad
