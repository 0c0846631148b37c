"""The replica of all included tables, and merging a table's small files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rowtide.operators import history
from rowtide.plans import replica
from rowtide.sinks import compact
from tests import brute
from tests.conftest import assert_matches_sql, sf_dir

FIELDS = {"appdb.public.users": ["id", "name", "email"], "appdb.public.teams": ["id", "name", "owner_id"],
          "appdb.audit.sessions": ["id", "user_id", "user_agent", "started_at"]}


def test_replica_holds_every_included_table(spark):
    data = sf_dir("sf0.001")
    got = {}
    for r in replica.replicate_tables(spark, data).collect():
        assert (r.source_table, r.id) not in got
        got[r.source_table, r.id] = json.loads(r.row)
    records = [r.asDict() for r in spark.read.parquet(f"{data}/topic_records.parquet").collect()]
    for table, fields in FIELDS.items():
        want = brute.current(brute.parse([r for r in records if r["topic"] == table], fields), fields)
        rows = {i: tuple(row[f] for f in fields[1:]) for (name, i), row in got.items() if name == table}
        assert rows == {i: values[:-1] for i, values in want.items()} and rows
    exports = spark.read.parquet(f"{data}/account_snapshots.parquet")
    last = exports.where(F.col("snap_id") == exports.agg(F.max("snap_id")).first()[0]).withColumn(
        "updated_at", F.unix_micros("updated_at")).drop("snap_id", "taken_at")
    assert {i: row for (name, i), row in got.items() if name == "billingdb.public.accounts"} == {
        r.id: r.asDict() for r in last.collect()}
    assert {name for name, _ in got} == FIELDS.keys() | {
        "crmdb.public.contacts", "billingdb.public.members", "billingdb.public.accounts"}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_handover_of_both_tables(spark, data):
    d = sf_dir(data)
    events = replica.hand_over_tables(spark, d).cache()
    assert_matches_sql(events, replica.HANDOVER_SQL, d)
    log = spark.read.parquet(f"{d}/member_changes.parquet")
    at = events.where("phase = 'stream' and lsn is not null").agg(F.min("lsn")).first()[0] - 1
    members = events.where("phase = 'snapshot' and source_table = 'billingdb.public.members'")
    assert {(r.id, r.lsn) for r in members.collect()} == {
        (r.id, r.lsn) for r in history.current_state(log.where(F.col("lsn") <= at)).collect()}
    table = {}
    for r in events.where("source_table = 'billingdb.public.accounts'").orderBy("snap_id").collect():
        table[r.id] = None if r.op == "d" else (r.name, r.email, r.plan, r.balance_cents, r.updated_at)
    exports = spark.read.parquet(f"{d}/account_snapshots.parquet")
    last = exports.where(F.col("snap_id") == exports.agg(F.max("snap_id")).first()[0])
    assert {i: row for i, row in table.items() if row} == {
        r.id: (r.name, r.email, r.plan, r.balance_cents, r.updated_at) for r in last.collect()}


def test_compaction_keeps_every_row(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "")], "id bigint, text string")
    for _ in range(5):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/small")
    spark.sql(f"CREATE TABLE small_files (id BIGINT, text STRING) USING parquet LOCATION '{tmp_path}/small'")
    try:
        want = sorted(map(repr, spark.table("small_files").collect()))

        run = type(spark).sql

        def stopped(session, text):
            if text.startswith("ALTER"):
                raise OSError("stopped after the new files, before the table points to them")
            return run(session, text)

        with monkeypatch.context() as m:
            m.setattr(type(spark), "sql", stopped)
            with pytest.raises(OSError):
                compact.compact_table(spark, "small_files")
        assert compact.data_files(spark.table("small_files"))[0] == 5
        assert sorted(map(repr, spark.table("small_files").collect())) == want
        sizes = compact.compact_table(spark, "small_files")
        assert (sizes["before"][0], sizes["after"][0]) == (5, 1)
        assert sorted(map(repr, spark.table("small_files").collect())) == want and len(want) == 20
        assert compact.compact_table(spark, "small_files")["after"] == sizes["after"]
    finally:
        spark.sql("DROP TABLE small_files")
