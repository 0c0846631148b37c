"""A snapshot read in chunks beside the live log."""

from __future__ import annotations

import itertools

import pytest

from rowtide.operators import capture, history
from rowtide.plans import members, streams
from tests.conftest import assert_matches_sql, sf_dir, spark_rows


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data):
    assert_matches_sql(streams.mirror_members_from_chunks_stream(spark, sf_dir(data)), streams.CHUNKED_SNAPSHOT_SQL,
                       sf_dir(data))


def test_equals_the_state_rebuilt_from_the_whole_log(spark):
    d, columns = sf_dir("sf0.01"), ["id", "name", "email", "tier"]
    rebuilt = members.current_members(spark, d).select(*columns)
    assert spark_rows(streams.mirror_members_from_chunks_stream(spark, d).select(*columns)) == spark_rows(rebuilt)


def test_every_moment_of_a_read_gives_the_same_table(spark):
    """A made-up log of three rows, and a chunk between positions 3 and 7 that saw it at any of them."""
    log = [(1, 2, "c", "a"), (2, 3, "c", "b"), (1, 4, "u", "a2"), (2, 5, "d", None), (3, 6, "c", "c"), (2, 7, "c", "b2"),
           (3, 9, "d", None)]
    changes = spark.createDataFrame([r for r in log if r[1] > 3], "id bigint, lsn bigint, op string, name string")
    for seen in range(3, 8):
        state = {}
        for i, _, op, name in itertools.takewhile(lambda r: r[1] <= seen, log):
            state.pop(i, None) if op == "d" else state.update({i: name})
        reads = spark.createDataFrame([(3, i, n) for i, n in state.items()], "low_lsn bigint, id bigint, name string")
        events = capture.chunk_reads_as_changes(reads).unionByName(changes)
        now = history.current_state(events, cols=["name"]).collect()
        assert {r.id: r.name for r in now} == {1: "a2", 2: "b2"}, seen
