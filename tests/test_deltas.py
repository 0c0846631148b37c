"""State kept as appended deltas: what a batch writes, retries, late changes and compaction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.functions.messages import USERS_ROW
from rowtide.operators import envelope
from rowtide.plans.streams import DRAIN, MEMBER_STATE, Scratch
from rowtide.plans.topics import CURRENT_STATE_FROM_TOPIC_SQL
from rowtide.streaming import mirror
from tests.conftest import assert_matches_sql, sf_dir

LOG = "id bigint, lsn bigint, op string, name string, email string, tier string, ts_ms bigint"


def row(i, lsn, op="u", tier="a"):
    return (i, lsn, op, "n", None, tier, lsn)


def test_a_batch_writes_its_own_keys_only(spark):
    s = Scratch(spark, "deltas")
    stored = mirror.change_mirror(spark, s.table("m"), MEMBER_STATE, s.path("m"), compact_every=3)
    batches = [[row(i, i) for i in range(1000)], [row(5, 2000), row(5, 2001), row(5, 2001), row(7, 2002, "d")],
               [row(7, 1500), row(5, 1600)], [row(9, 2003)]]
    for n, rows in enumerate(batches):
        for _ in range(2):  # every batch runs again, as after a failure
            stored.write(spark.createDataFrame(rows, LOG), n)
    sizes = {r.batch_id: r["count"] for r in spark.table(stored.deltas).groupBy("batch_id").count().collect()}
    assert sizes == {0: 1000, 1: 2, 2: 2, 3: 1}
    assert [r.batch_id for r in spark.table(stored.merged).select("batch_id").distinct().collect()] == [2]
    assert stored.rows().count() == 1001, "reads the merged rows and the delta after them"
    now = {r.id: (r.lsn, r.op) for r in stored.read().collect()}
    assert len(now) == 1000 and now[5] == (2001, "u") and now[7] == (2002, "d") and now[9] == (2003, "u")
    assert {r.id: r.lsn for r in stored.read(before=1).collect()}[5] == 5


def test_totals_after_a_batch_that_failed_and_ran_again(spark, tmp_path):
    batches = [[row(1, 1), row(2, 2), row(3, 3, tier=None)], [row(1, 5, tier="b"), row(2, 6, "d"), row(1, 5, tier="b")],
               [row(1, 4), row(4, 7, tier="b")], [row(4, 7, tier="b"), row(2, 1)]]
    wanted = [{"a": 2, None: 1}, {"b": 1, None: 1}, {"b": 2, None: 1}, {"b": 2, None: 1}]
    s = Scratch(spark, "totals")
    totals, source = mirror.group_totals(spark, s.table("t"), s.path("t"), "tier", compact_every=2), str(tmp_path / "log")

    def run():
        stream = spark.readStream.schema(LOG).parquet(source)
        mirror.keep_totals(mirror.group_moves(stream, "tier"), totals, s.path("checkpoint"), DRAIN).awaitTermination()

    write = totals.write
    for rows, want in zip(batches, wanted):
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(source)

        def failing(batch, batch_id):
            write(batch, batch_id)
            raise OSError("lost after the write")

        totals.write = failing
        with pytest.raises(Exception, match="lost after the write"):
            run()
        totals.write = write
        run()
        assert {r.tier: r.n for r in totals.read().collect() if r.n} == want


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_messages_merged_batch_by_batch(spark, data):
    """Every third batch is merged into one; flat rows still find the position they borrow."""
    s = Scratch(spark, "messages")
    stored = mirror.message_mirror(spark, s.table("m"), "STRUCT<id: BIGINT, name: STRING, email: STRING>", s.path("m"),
                                   compact_every=3)
    users = spark.read.parquet(f"{sf_dir(data)}/topic_records.parquet").where("topic = 'appdb.public.users'")
    parts = 7
    last = users.agg(F.max("offset")).first()[0] + 1
    for n in range(parts):
        part = users.where(F.floor(F.col("offset") * parts / last) == n)
        mirror.merge_messages(envelope.parse_topic(part, USERS_ROW), n, stored)
    assert_matches_sql(envelope.current_from_messages(stored.rows(), ["id", "name", "email"]),
                       CURRENT_STATE_FROM_TOPIC_SQL, sf_dir(data))
