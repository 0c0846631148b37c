"""What one task, or the program that prints, has to hold does not follow the size of a table."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rowtide.functions.messages import USERS_ROW
from rowtide.operators import envelope, keyed
from rowtide.operators.keyed import BUCKET_ROWS_CONF
from rowtide.plans import topics
from rowtide.sinks import tables
from rowtide.sources.tables import spread
from rowtide.streaming import recovery
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_console_prints_blocks_of_lines(spark, monkeypatch):
    printed = []
    monkeypatch.setattr(tables, "print", printed.append, raising=False)
    tables.console_sink(spark.range(20_000, numPartitions=1).select("id", F.lit(None).cast("int").alias("n")))
    assert len(printed) < 10
    assert "\n".join(printed).split("\n") == ["id | n", *(f"{i} | NULL" for i in range(20_000))]


@pytest.mark.parametrize("job", [
    topics.restore_user_before_images,
    topics.sessions_with_user_as_of,
    topics.current_users,
    topics.late_user_messages,
    topics.current_team_owners,
    lambda spark, data: topics.current_rows(spark, data, topics.TEAMS, "id BIGINT, name STRING, owner_id BIGINT"),
])
def test_split_keys_do_not_read_the_topic_again(spark, job):
    spark.conf.set(BUCKET_ROWS_CONF, "7")
    try:
        files = job(spark, sf_dir("sf0.001")).inputFiles()
    finally:
        spark.conf.unset(BUCKET_ROWS_CONF)
    assert files and not any("topic_records" in f for f in files)


def test_stored_messages_keep_only_malformed_text(spark):
    """The malformed text is made up for the test."""
    rows = spark.createDataFrame([(b"k", b'{"id":1}'), (b"x", b"{")], "key binary, value binary")
    kept = envelope.without_parsed_text(envelope.parse_topic(rows, USERS_ROW)).select("shape", "key", "value").collect()
    assert {r.shape: (r.key, r.value) for r in kept} == {"flat": (None, None), "invalid": (b"x", b"{")}


def test_more_splits_are_spread_over_more_tasks(spark):
    slots = spark.sparkContext.defaultParallelism
    assert spread(spark.range(100, numPartitions=slots - 1)).rdd.getNumPartitions() > 2 * slots


def test_duplicates_are_not_grouped_by_their_text(spark):
    text = plan(topics.duplicate_messages(spark, sf_dir("sf0.001")))
    assert "sha2(value" in text


def test_landed_runs_are_not_broadcast(spark):
    landed = spark.createDataFrame([("t", 0, o) for o in (1, 2, 5)], "topic string, partition int, offset bigint")
    messages = spark.createDataFrame([("t", 0, o) for o in range(7)], "topic string, partition int, offset bigint")
    rest = recovery.not_landed(messages, recovery.landed_runs(landed))
    assert "SortMergeJoin" in plan(rest)
    assert sorted(r.offset for r in rest.collect()) == [0, 3, 4, 6]


def test_compaction_is_spread_over_more_tasks_than_slots(spark, tmp_path):
    records = spark.read.parquet(f"{sf_dir('sf0.001')}/topic_records.parquet")
    records.repartition(3).write.parquet(str(tmp_path / "topic_records.parquet"))
    tasks = max(int(n) for n in re.findall(r"RoundRobinPartitioning\((\d+)\)", plan(topics.compact_topic(spark, str(tmp_path)))))
    assert tasks > 2 * spark.sparkContext.defaultParallelism


def test_keys_of_landed_messages_are_counted_before_parsing(spark, tmp_path, monkeypatch):
    """The contact is made up for the test."""
    monkeypatch.setattr(keyed, "hot_keys", None)  # counts parsed messages
    spark.createDataFrame(
        [("t", 0, 1, 0, '{"id":7}', '{"id":7,"full_name":"A B"}')],
        "topic string, partition int, offset bigint, batch_id bigint, key string, json_value string",
    ).withColumn("event_time", F.current_timestamp()).write.parquet(str(tmp_path / "landed_events.parquet"))
    assert [(r.id, r.full_name) for r in topics.current_contacts_from_landed(spark, str(tmp_path)).collect()] == [(7, "A B")]
