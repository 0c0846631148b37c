"""Joins of two histories against a comparison of all pairs, on random periods of any length."""

from __future__ import annotations

import random

import pytest

from rowtide.operators import overlap
from rowtide.plans import ownership, topics
from tests.conftest import assert_matches_sql, sf_dir, spark_rows


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_owner_history_matches_sql(spark, data):
    assert_matches_sql(ownership.team_owner_history(spark, sf_dir(data)), ownership.TEAM_OWNER_HISTORY_SQL, sf_dir(data))


def test_runs_that_last_are_the_current_owners(spark):
    d, columns = sf_dir("sf0.01"), ["team_id", "team_name", "owner_id", "owner_name"]
    lasting = ownership.team_owner_history(spark, d).where("to_lsn is null").select(*columns)
    assert spark_rows(lasting) == spark_rows(topics.current_team_owners(spark, d).select(*columns))


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(4)

    def periods(n):
        out = []
        for i in range(n):
            start = rng.choice([rng.randint(-50, 50), rng.randint(-2**40, 2**40), -2**63, 1023, 1024])
            size = rng.choice([1, rng.randint(1, 3000), rng.randint(1, 2**45), None])
            out.append((rng.choice([1, 1, 1, 2, None]), i, start, None if size is None else start + size))
        return out

    a, b = periods(150), periods(150)
    left = spark.createDataFrame(a, "k int, a int, from_lsn bigint, to_lsn bigint")
    right = spark.createDataFrame(b, "k int, b int, from_lsn bigint, to_lsn bigint")
    end = lambda t: 2**63 if t is None else t
    want = sorted((k, i, j, max(s, u), None if min(end(t), end(v)) == 2**63 else min(end(t), end(v)))
                  for k, i, s, t in a for m, j, u, v in b
                  if k is not None and k == m and max(s, u) < min(end(t), end(v)))
    got = overlap.overlap_join(left, right, ["k"]).select("k", "a", "b", "from_lsn", "to_lsn").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3]) and want
    assert overlap._binned(left, "from_lsn", "to_lsn").count() <= 12 * len(a)
