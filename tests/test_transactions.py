"""Delivery in whole source transactions: against SQL, and change by change on a made-up log."""

from __future__ import annotations

from datetime import datetime

import pytest

from rowtide.operators import transactions as operators
from rowtide.plans import transactions as t
from rowtide.plans.streams import DRAIN, Scratch
from rowtide.streaming.transactions import WholeTransactions
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (t.release_whole_transactions, t.WHOLE_TRANSACTIONS_SQL),
    (t.pending_transactions, t.PENDING_TRANSACTIONS_SQL),
    (t.deliver_transactions_stream, t.DELIVERED_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, data):
    assert_matches_sql(job(spark, sf_dir(data)), sql, sf_dir(data))


# A made-up log: transaction 1 has two changes, transaction 2 one, and transaction 3 never ends.
CHANGE = "source string, id bigint, change string, db_name string, tx_id bigint, lsn bigint, op string, arrived_at timestamp"
MARKER = "tx_id bigint, db_name string, status string, event_count bigint, ts_ms bigint, received_at timestamp"


def change(tx, lsn, minute):
    return ("t", lsn, str(lsn), "db", tx, lsn, "u", datetime(2025, 3, 3, 10 + minute // 60, minute % 60))


def end(tx, count, minute):
    return (tx, "db", "END", count, 0, datetime(2025, 3, 3, 10 + minute // 60, minute % 60))


def test_a_missing_change_holds_back_its_transaction(spark):
    markers = spark.createDataFrame([end(1, 2, 5), end(1, 2, 6), end(2, 1, 70), end(4, 1, 1)], MARKER)
    rows = [change(1, 11, 1), change(2, 12, 2), change(3, 13, 3), change(None, 14, 61)]
    released = lambda rows: {r.lsn: (r.released_at.hour if r.released_at else None, r.pending) for r in
                             operators.release_whole(spark.createDataFrame(rows, CHANGE), markers, t.TX).collect()}
    early = released(rows)
    assert early == {11: (None, operators.CHANGES_MISSING), 12: (12, None), 13: (None, operators.NO_END), 14: (12, None)}
    assert released([*rows, change(1, 15, 130)]) == early | {11: (13, None), 15: (13, None)}
    status = operators.transaction_status(spark.createDataFrame(rows, CHANGE).where("tx_id > 0"), markers, t.TX)
    assert {r.tx_id: r.pending for r in status.collect()}[4] == operators.CHANGES_MISSING


def test_the_stream_remembers_counts_between_runs(spark, tmp_path):
    s = Scratch(spark, "whole")
    delivery = WholeTransactions(spark, s.db, s.path("tables"), t.CHANGE_COLUMNS, {"db_name": "STRING", "tx_id": "BIGINT"})
    changes, markers = str(tmp_path / "changes"), str(tmp_path / "markers")

    def run(new_changes, new_markers):
        spark.createDataFrame(new_changes, CHANGE).coalesce(1).write.mode("append").parquet(changes)
        spark.createDataFrame(new_markers, MARKER).coalesce(1).write.mode("append").parquet(markers)
        stream = lambda path, schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
        delivery.land(stream(changes, CHANGE), s.path("landing"), DRAIN).awaitTermination()
        delivery.release(stream(markers, MARKER), s.path("release"), DRAIN, {"maxFilesPerTrigger": 1}).awaitTermination()
        return (sorted(r.lsn for r in spark.table(delivery.delivered).collect()),
                sorted(r.lsn for r in delivery.waiting().collect()))

    assert run([change(1, 11, 1), change(2, 12, 2), change(3, 13, 3)], [end(1, 2, 5)]) == ([], [11, 12, 13])
    # A redelivered copy does not stand in for the missing change.
    assert run([change(1, 11, 8), change(None, 20, 9)], [end(2, 1, 8)]) == ([12], [11, 11, 13])
    assert run([change(1, 15, 130), change(2, 12, 131)], [end(1, 2, 131)]) == ([11, 12, 15], [13])
    assert [r.lsn for r in delivery.outside(t.CHANGE_KEY).collect()] == [20]
