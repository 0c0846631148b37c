"""The per-key ordered jobs give the same answers when every key with more than a handful
of rows is split into ranges, as a hot key is at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.operators import envelope
from rowtide.operators.keyed import BUCKET_ROWS_CONF, KeyedOrder
from rowtide.plans import members as m
from tests import test_topic_rules as rules
from tests.conftest import assert_matches_sql, sf_dir


@pytest.fixture()
def tiny_ranges(spark):
    spark.conf.set(BUCKET_ROWS_CONF, "7")
    yield
    spark.conf.unset(BUCKET_ROWS_CONF)


def test_keys_are_split(spark, tiny_ranges):
    ch = spark.read.parquet(f"{sf_dir('odd')}/member_changes.parquet")
    ko = KeyedOrder(ch, ["id"], ["lsn"])
    assert ko.split
    assert ko.df.where("_b > 0").count() > 0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (m.member_history, m.ROW_HISTORY_SQL),
    (m.merge_member_history, m.ROW_HISTORY_SQL),
    (m.member_noop_updates, m.NOOP_UPDATES_SQL),
    (m.member_orphan_changes, m.ORPHAN_CHANGES_SQL),
    (m.member_late_changes, m.LATE_CHANGES_SQL),
], ids=["history", "merge_history", "noop", "orphans", "late"])
def test_member_jobs_split(spark, tiny_ranges, job, sql, data):
    d = sf_dir(data)
    assert_matches_sql(job(spark, d), sql, d)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("check", [
    rules.test_current_users, rules.test_restore_before_images, rules.test_sessions_with_user_as_of,
    rules.test_late_user_messages, rules.test_tombstone_pairing, rules.test_current_contacts_from_landed,
], ids=lambda f: f.__name__[5:])
def test_topic_jobs_split(spark, tiny_ranges, check, data):
    check(spark, data)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_merge_requests_split(spark, tiny_ranges, data):
    from tests import test_accounts
    test_accounts.test_merge_matches_sequential_replay(spark, data)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_connector_jobs_split(spark, tiny_ranges, data):
    from rowtide.plans import connectors as c
    d = sf_dir(data)
    assert_matches_sql(c.connector_downtime(spark, d), c.DOWNTIME_SQL, d)
    assert_matches_sql(c.connector_transitions(spark, d), c.STATE_CHANGES_SQL, d)


def test_scans_match_plain_windows_on_a_very_hot_key(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rnd = random.Random(5)
    # made-up rows: key 1 holds most of them, with unevenly spread positions
    positions = rnd.sample(range(10**9), 3000)
    rows = [(1, p, rnd.choice([None, rnd.randrange(100)])) for p in positions[:2400]]
    rows += [(k, p, rnd.choice([None, rnd.randrange(100)])) for k, p in zip(range(2, 600), positions[2400:])]
    rows += [(1, p, 5) for p in range(10**9, 10**9 + 200)]
    df = spark.createDataFrame(rows, "k bigint, pos bigint, x bigint")
    ko = KeyedOrder(df, ["k"], ["pos"], bucket_rows=7)
    assert ko.split and ko.df.where("k = 1").select("_b").distinct().count() > 64
    got = ko.neighbours(ko.df, ["pos", "x"])
    got = ko.running_last(got, "x", "last_x")
    got = ko.running_max_before(got, "x", "max_before")
    got = ko.running_sum(got, "x", "sum_x")
    w = Window.partitionBy("k").orderBy("pos")
    want = (df.withColumn("_prev", F.lag(F.struct("pos", "x")).over(w))
            .withColumn("_next", F.lead(F.struct("pos", "x")).over(w))
            .withColumn("last_x", F.last("x", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("max_before", F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("sum_x", F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    cols = ["k", "pos", "x", "_prev", "_next", "last_x", "max_before", "sum_x"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_user_mirror_split(spark, tiny_ranges, data):
    from rowtide.plans import streams, topics
    d = sf_dir(data)
    assert_matches_sql(streams.mirror_users_stream(spark, d), topics.CURRENT_STATE_FROM_TOPIC_SQL, d)


def test_split_keys_read_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(v: int) -> int:
        seen.add(1)
        return v

    rows = spark.range(400).select(F.lit(1).alias("k"), F.udf(count, "bigint")("id").alias("n"))
    hot = spark.createDataFrame([(1, 400)], "k int, _n bigint")
    order = KeyedOrder(rows, ["k"], ["n"], bucket_rows=50, hot=hot)
    out = order.running_last(order.neighbours(order.df, ["n"]), "n", "last")
    assert out.where("n = last AND (n = 0 OR _prev.n = n - 1)").count() == 400
    assert seen.value == 400


def test_hot_message_keys_are_counted_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(key: str) -> str:
        seen.add(1)
        return key

    rows = spark.range(40).select(F.udf(count)(F.lit('{"id":1}')).alias("key"))
    hot = envelope.hot_message_keys(rows, bucket_rows=10)
    for _ in range(2):
        order = KeyedOrder(spark.range(40).select(F.lit(1).alias("id"), F.col("id").alias("n")), ["id"], ["n"],
                           bucket_rows=10, hot=hot)
        assert order.split
    assert seen.value == 40


def test_split_order_counts_its_keys_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(n: int) -> int:
        seen.add(1)
        return n

    hot = spark.range(1).select(F.lit(1).alias("k"), F.udf(count, "bigint")(F.lit(400)).alias("_n"))
    order = KeyedOrder(spark.range(400).select(F.lit(1).alias("k"), F.col("id").alias("n")), ["k"], ["n"],
                       bucket_rows=50, hot=hot)
    assert order.running_last(order.df, "n", "last").where("n = last").count() == 400
    assert seen.value == 1
