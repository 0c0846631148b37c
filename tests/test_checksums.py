"""Diff through range checksums: the same changes, and no row of an unchanged range in the join."""

from __future__ import annotations

import random

import pytest

from rowtide.operators import checksums
from rowtide.operators.capture import diff_snapshots
from rowtide.plans import accounts
from tests.conftest import assert_matches_sql, sf_dir, spark_rows

ROW = "id bigint, a string, b string"


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data):
    assert_matches_sql(accounts.diff_accounts_by_checksums(spark, sf_dir(data), span=16), accounts.DIFF_SNAPSHOTS_SQL,
                       sf_dir(data))


def trees(spark, old, new, span, path):
    frames = [spark.createDataFrame(rows, ROW) for rows in (old, new)]
    return frames, [checksums.checksum_tree(f, "id", ["a", "b"], span, f"{path}/{i}") for i, f in enumerate(frames)]


def test_only_differing_ranges_are_joined(spark, tmp_path):
    rng = random.Random(2)
    old = [(i, rng.choice(["x", "y", None]), "b") for i in range(-3000, 9000)]
    new = [r for r in old if r[0] != 17] + [(9500, "n", "b")]
    at = next(i for i, r in enumerate(new) if r[0] == 4000)
    new[at] = (4000, "changed", "b")
    frames, both = trees(spark, old, new, 10, tmp_path)
    assert len(both[0]) == 2
    ranges = checksums.differing_ranges(*both)
    assert sorted(r.node for r in ranges.collect()) == [1, 400, 950]
    assert [checksums.rows_in(f, ranges, "id", 10).count() for f in frames] == [20, 20]
    got = checksums.diff_by_checksums(*frames, "id", ["a", "b"], 10, *both)
    assert spark_rows(got) == spark_rows(diff_snapshots(*frames, ["id"], ["a", "b"])) and got.count() == 3


def test_swapped_values_nulls_and_empty_versions(spark, tmp_path):
    old = [(1, "x", None), (2, None, "x"), (None, "n", "n")]
    new = [(1, None, "x"), (2, "x", None), (None, "n", "n")]
    _, both = trees(spark, old, new, 10, tmp_path / "a")
    assert [r.node for r in checksums.differing_ranges(*both).collect()] == [0]
    _, same = trees(spark, old, old[::-1], 10, tmp_path / "b")
    assert checksums.differing_ranges(*same).count() == 0
    frames, one = trees(spark, [], old[:2], 1, tmp_path / "c")
    assert checksums.diff_by_checksums(*frames, "id", ["a", "b"], 1, *one).count() == 2
