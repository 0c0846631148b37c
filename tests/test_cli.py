"""The command-line runner lists every ready-made job and writes a job's result."""

from __future__ import annotations

from rowtide.__main__ import jobs, main
from rowtide.plans import topics
from tests.conftest import sf_dir


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "current_members:" in out and "ingest_topic_stream:" in out
    assert len(jobs()) >= 80


def test_writes_result(spark, tmp_path):
    out = tmp_path / "members"
    main(["current_members", sf_dir("sf0.001"), str(out)])
    assert spark.read.parquet(str(out)).count() > 0


def test_appends_to_a_named_table(spark):
    for _ in range(2):
        main(["changes_per_table_hourly", sf_dir("sf0.001"), "--append", "appended_reports.hourly"])
    once = topics.changes_per_table_hourly(spark, sf_dir("sf0.001"))
    twice = spark.table("appended_reports.hourly")
    assert twice.count() == 2 * once.count() > 0 and twice.columns == once.columns
    assert twice.exceptAll(once).exceptAll(once).count() == 0
    spark.sql("DROP DATABASE appended_reports CASCADE")
