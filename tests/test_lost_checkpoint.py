"""The raw ingest started again on its table after its checkpoint was lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.plans.streams import DRAIN, Scratch
from rowtide.streaming import ingest, recovery
from tests.conftest import sf_dir

RAW = "topic string, partition int, offset bigint"


def test_runs_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(recovery, "SPAN", 10)
    rows = [("a", 0, o) for o in [3, 4, 4, 5, 8, 9, 10, 11, 12, 25]] + [("a", 1, 7), ("b", 0, 0)]
    runs = recovery.landed_runs(spark.createDataFrame(rows, RAW))
    assert sorted((r.topic, r.partition, r.first, r.last) for r in runs.collect()) == [
        ("a", 0, 3, 5), ("a", 0, 8, 9), ("a", 0, 10, 12), ("a", 0, 25, 25), ("a", 1, 7, 7), ("b", 0, 0, 0)]
    every = [(t, p, o) for t in "ab" for p in (0, 1) for o in range(30)]
    left = recovery.not_landed(spark.createDataFrame(every, RAW), runs)
    assert {tuple(r) for r in left.collect()} == set(every) - set(rows) and left.columns == ["topic", "partition", "offset"]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_message_lands_once(spark, data):
    s = Scratch(spark, "lost")
    table, source = s.table("raw"), s.path("source")
    records = spark.read.parquet(f"{sf_dir(data)}/topic_records.parquet")
    total = records.count()
    kept = records.where("offset % 7 <> 3 and hash(offset) % 3 <> 0 and partition <> 2")
    kept.write.parquet(s.path("first"))
    schema = records.schema
    ingest.drain(spark.readStream.schema(schema).parquet(s.path("first")), table, s.path("raw"), s.path("checkpoint"))
    before = {tuple(r) for r in spark.table(table).select("topic", "partition", "offset", "batch_id").collect()}

    records.where("offset < 60").write.parquet(source)

    def recover(checkpoint):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        recovery.recover_ingest(stream, table, s.path(checkpoint), DRAIN).awaitTermination()
        spark.catalog.refreshTable(table)
        return spark.table(table)

    recover("second")
    records.where("offset >= 60").repartition(2).write.mode("append").parquet(source)
    rows = recover("second")  # a restart goes on where it was
    assert rows.count() == total == rows.select("topic", "partition", "offset").distinct().count()
    after = {tuple(r) for r in rows.select("topic", "partition", "offset", "batch_id").collect()}
    assert before <= after and min(b for *_, b in after - before) > max(b for *_, b in before)
    counts = recovery.recovered_counts(spark, table, s.path("second")).agg(F.sum("missing"), F.sum("new")).first()
    assert sum(counts) == total - len(before) and counts[0] > 0 and counts[1] > 0
    assert recover("third").count() == total, "recovering once more adds no row"
