"""Streaming jobs drain their source and end equal to the batch answer, also when the input
arrives over several micro-batches with late and repeated changes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.plans import members, streams, topics
from tests.conftest import assert_matches_sql, sf_dir


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (streams.mirror_members_stream, members.CURRENT_STATE_SQL),
    (streams.mirror_members_per_batch, members.CURRENT_STATE_SQL),
    (streams.dedupe_members_stream, members.DEDUPE_SQL),
    (streams.member_changes_windowed_stream, streams.CHANGES_WINDOWED_SQL),
    (streams.connector_alerts_stream, streams.CONNECTOR_ALERTS_SQL),
    (streams.member_tier_totals_stream, streams.TIER_TOTALS_SQL),
    (streams.land_user_changes_stream, topics.PARSE_USER_CHANGES_SQL),
    (streams.mirror_users_stream, topics.CURRENT_STATE_FROM_TOPIC_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_matches_batch(spark, job, sql, data):
    d = sf_dir(data)
    assert_matches_sql(job(spark, d), sql, d)


def _arrivals(spark, data, table, order, parts, tmp_path):
    """Write a table as several files in arrival order, one micro-batch each."""
    d = sf_dir(data)
    df = spark.read.parquet(f"{d}/{table}.parquet")
    rank = F.ntile(parts).over(Window.orderBy(*order))
    out = str(tmp_path / "data")
    target = f"{out}/{table}.parquet"
    ranked = df.withColumn("_part", rank)
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)
    for other in os.listdir(d):
        if other.endswith(".parquet") and other != f"{table}.parquet":
            os.symlink(f"{d}/{other}", f"{out}/{other}")
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_member_streams_over_many_batches(spark, data, tmp_path):
    d = _arrivals(spark, data, "member_changes", ["received_at", "lsn", "id"], 5, tmp_path)
    opts = {"maxFilesPerTrigger": 1}
    assert_matches_sql(streams.mirror_members_stream(spark, d, opts), members.CURRENT_STATE_SQL, sf_dir(data))
    assert_matches_sql(streams.mirror_members_per_batch(spark, d, opts), members.CURRENT_STATE_SQL, sf_dir(data))
    assert_matches_sql(streams.dedupe_members_stream(spark, d, opts), members.DEDUPE_SQL, sf_dir(data))
    assert_matches_sql(streams.member_changes_windowed_stream(spark, d, opts), streams.CHANGES_WINDOWED_SQL,
                       sf_dir(data))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_topic_streams_over_many_batches(spark, data, tmp_path):
    d = _arrivals(spark, data, "topic_records", ["offset", "partition", "topic"], 4, tmp_path)
    opts = {"maxFilesPerTrigger": 1}
    assert_matches_sql(streams.mirror_users_stream(spark, d, opts), topics.CURRENT_STATE_FROM_TOPIC_SQL, sf_dir(data))
    raw = streams.ingest_topic_stream(spark, d, opts)
    assert raw.select("batch_id").distinct().count() == 4
    assert raw.count() == raw.select("topic", "partition", "offset").distinct().count()
    assert raw.count() == spark.read.parquet(f"{sf_dir(data)}/topic_records.parquet").count()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_alerts_over_many_batches(spark, data, tmp_path):
    d = _arrivals(spark, data, "connector_status", ["checked_at", "check_id"], 4, tmp_path)
    assert_matches_sql(streams.connector_alerts_stream(spark, d, {"maxFilesPerTrigger": 1}),
                       streams.CONNECTOR_ALERTS_SQL, sf_dir(data))


def test_new_checkpoint_on_filled_table_is_refused(spark, tmp_path):
    from rowtide.sources.topic import read_change_stream, table_path
    from rowtide.streaming import ingest
    d = sf_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS rowtide_refusal")
    table, loc = "rowtide_refusal.raw", str(tmp_path / "raw")
    stream = read_change_stream(spark, table_path(d, "topic_records"))
    first = ingest.drain(stream, table, loc, str(tmp_path / "ck1"))
    assert first["rows"] == spark.read.parquet(f"{d}/topic_records.parquet").count()
    again = ingest.drain(stream, table, loc, str(tmp_path / "ck1"))
    assert again == {"batches": 0, "rows": 0}
    with pytest.raises(RuntimeError, match="already has rows"):
        ingest.drain(stream, table, loc, str(tmp_path / "ck2"))
