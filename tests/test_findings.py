"""Late changes, strict parsing, complete printouts and the live ingest of a named table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowtide.__main__ import main
from rowtide.functions.messages import USERS_ROW, parse_messages
from rowtide.functions.stats import kth_smallest
from rowtide.operators import history
from rowtide.plans import topics, transactions
from rowtide.sinks import tables
from rowtide.streaming import ingest

LOG = "lsn bigint, id bigint, op string, name string, email string, tier string, ts_ms bigint"


@pytest.mark.parametrize("text, label", [
    ('{"id":1}', "flat"), (' {"id":1}\n', "flat"), ('{"id":1} xyz', "invalid"), ("{'id':1}", "invalid"),
    ('{"id":1,"x":NaN}', "invalid"), ('{"after":{"id":1},"op":"c"}]', "invalid"), ('{"after":{"id":1},"op":"c"}', "envelope"),
    ('{"id":1},"x":{"id":2}', "invalid"), ('{"id":1},{"id":2}', "invalid"), ("[1]", "invalid"), ("", "invalid")])
def test_only_whole_json_objects_are_valid(spark, text, label):
    """The malformed texts are made up for the test."""
    df = spark.createDataFrame([(text,)], "value string")
    assert parse_messages(df, USERS_ROW, F.col("value")).first().shape == label


def test_late_change_does_not_revive_a_deleted_row(spark):
    changes = [(5, 1, "d", None, None, None, 50), (3, 1, "c", "a", None, None, 30), (7, 2, "c", "b", None, None, 70),
               (2, 2, "c", "z", None, None, 20), (4, 2, "d", None, None, None, 40)]
    whole = history.row_history(spark.createDataFrame(changes, LOG)).collect()
    for cut in range(1, 5):
        first, rest = (spark.createDataFrame(c, LOG) for c in (changes[:cut], changes[cut:]))
        merged = history.merge_history(history.change_intervals(first), rest)
        assert sorted(history.versions(merged).collect()) == sorted(whole)


def test_equal_values_end_the_selection(spark):
    assert kth_smallest(spark.range(400).select(F.lit(3).alias("v")), "v", 200, max_collect=50) == 3


def test_smaller_share_finds_more_hot_keys(spark, tmp_path):
    rows = [("t", f'{{"id":{i % 80}}}'.encode()) for i in range(4000)]
    spark.createDataFrame(rows, "topic string, key binary").write.parquet(str(tmp_path / "topic_records.parquet"))
    assert topics.approx_hot_keys(spark, str(tmp_path), share=0.01).count() == 80


def test_console_prints_every_row(spark, capsys):
    tables.console_sink(spark.range(57).select(F.concat(F.lit("row-"), F.col("id")).alias("v")))
    assert capsys.readouterr().out.count("row-") == 57


@pytest.mark.parametrize("sink", ["console_sink", "overwrite_partition"])
def test_a_failing_sink_fails_the_batch(spark, monkeypatch, sink):
    def broken(*args):
        raise OSError("sink is gone")
    monkeypatch.setattr(ingest, "console_sink", lambda df: None)
    monkeypatch.setattr(ingest, "overwrite_partition", lambda *a: None)
    monkeypatch.setattr(ingest, sink, broken)
    with pytest.raises(OSError):
        ingest.fan_out_batch(spark.createDataFrame([("a", 1)], "json_value string, event_time int"), 0, "t")


def test_every_valid_message_is_delivered(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = transactions.release_whole_transactions(spark, data).where("source like 'appdb.%'")
    labels = topics.classify_messages(spark, data)
    flat = labels.where("label in ('flat', 'tombstone')").count()
    assert flat and out.where("lsn is null").count() == flat


def test_live_ingest_and_inspect_commands(spark, tmp_path, capsys):
    rows = [(b"k", b'{"id":1}', "a", 0, i) for i in range(3)] + [(None, None, "b", 0, 9)]
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint").write.parquet(src)
    main(["ingest", "a", "live_test_raw", "--location", str(tmp_path / "t"), "--checkpoint", str(tmp_path / "c"),
          "--source-format", "parquet", "--option", f"path={src}", "--drain"])
    main(["inspect", "live_test_raw"])
    assert "live_test_raw: 3 rows" in capsys.readouterr().out
