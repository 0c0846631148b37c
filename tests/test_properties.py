"""Properties over generated change logs and tables (made-up rows)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.functions.messages import USERS_ROW
from rowtide.operators import capture, envelope, history, publish

LOG_SCHEMA = "lsn bigint, op string, id bigint, name string, ts_ms bigint"
names = st.one_of(st.none(), st.text(max_size=8))
changes = st.lists(st.tuples(st.sampled_from(["r", "c", "u", "d"]), st.integers(1, 6), names),
                   min_size=1, max_size=30)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _log(spark, rows):
    data = [(i + 1, op, k, None if op == "d" else name, 1000 * (i + 1)) for i, (op, k, name) in enumerate(rows)]
    return spark.createDataFrame(data, LOG_SCHEMA)


def _state(df):
    return sorted((r.id, r.name, r.lsn) for r in df.collect())


@SETTINGS
@given(rows=changes, cut=st.integers(0, 30), seed=st.integers(0, 99))
def test_state_ignores_order_and_repeats_and_any_split(spark, rows, cut, seed):
    log = _log(spark, rows)
    cols = ("name", "ts_ms")
    want = _state(history.current_state(log, cols=cols))
    noisy = log.unionByName(log.sample(0.5, seed)).orderBy(F.rand(seed))
    assert _state(history.current_state(noisy, cols=cols)) == want
    state = history.state_markers(log.where(F.col("lsn") <= cut), cols=cols)
    merged = history.apply_changes(state, noisy.where(F.col("lsn") > cut), cols=cols)
    assert _state(merged.where(F.col("op").isin("r", "c", "u"))) == want
    versions = history.row_history(log, cols=("name",))
    assert sorted((r.id, r.name, r.valid_from_lsn) for r in versions.where("is_current").collect()) == want


tables = st.dictionaries(st.integers(1, 8), names, max_size=8)


@SETTINGS
@given(old=tables, new=tables)
def test_applying_a_diff_gives_the_new_table(spark, old, new):
    schema = "id bigint, name string"
    a = spark.createDataFrame(sorted(old.items()), schema)
    b = spark.createDataFrame(sorted(new.items()), schema)
    diff = capture.flatten_diff(capture.diff_snapshots(a, b, ["id"], ["name"]), ["id"], ["name"])
    applied = a.join(diff.select("id"), "id", "left_anti").unionByName(
        diff.where(F.col("op") != "d").select("id", "name"))
    assert sorted(map(tuple, applied.collect())) == sorted(new.items())
    assert {r.id for r in diff.collect()} == {k for k in set(old) | set(new) if old.get(k, 0) != new.get(k, 0)
                                                or (k in old) != (k in new)}


@SETTINGS
@given(rows=changes)
def test_encoded_changes_parse_back(spark, rows):
    log = _log(spark, rows)
    after = F.when(F.col("op") != "d", publish.row_object(["id", "name"]))
    before = F.when(F.col("op") == "d", publish.null_row(["id"], [("name", "string")]))
    enc = log.select("lsn", publish.message_key(["id"]).alias("key"), publish.encode_envelope(
        before, after, publish.source_block("db", "public", "users", F.col("lsn")), F.col("op"),
        F.col("ts_ms")).alias("value"))
    back = envelope.parse_messages(enc, USERS_ROW, F.col("value"), F.col("key"))
    got = {r.lsn: (r.shape, r.op, r.id, None if r.after is None else r.after.name, r.ts_ms) for r in back.collect()}
    want = {i + 1: ("envelope", op, k, None if op == "d" else name, 1000 * (i + 1))
            for i, (op, k, name) in enumerate(rows)}
    assert got == want
    assert all(json.loads(r.value)["source"]["lsn"] == r.lsn for r in enc.collect())
