"""Daily summaries against exact figures, and key search against every set of columns."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rowtide.operators import row_keys, summaries
from rowtide.plans import profiles
from rowtide.plans.topics import LABELLED_CTE, _sql_int
from tests.conftest import duck, sf_dir

EXACT_WEEKS = "WITH " + LABELLED_CTE.rstrip() + f""",
l AS (SELECT topic, timestamp::DATE AS day, key, CASE WHEN e IS NOT NULL THEN
             epoch_us(timestamp) // 1000 - {_sql_int("e", "$.source.ts_ms")} END AS lag FROM msgs),
d AS (SELECT DISTINCT topic, day FROM l)
SELECT d.topic, d.day, count(*), count(DISTINCT key), list_sort(list(lag) FILTER (WHERE lag IS NOT NULL))
FROM d JOIN l ON l.topic = d.topic AND l.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
"""


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_weeks_from_daily_summaries(spark, data, tmp_path):
    folder = str(tmp_path / "days")
    got = {(r.topic, r.day): r for r in profiles.weekly_topic_activity(spark, sf_dir(data), folder).collect()}
    exact = duck(sf_dir(data)).sql(EXACT_WEEKS).fetchall()
    assert len(got) == len(exact) > 20
    for topic, day, messages, keys, lags in exact:
        r = got[topic, day]
        assert r.messages == messages and abs(r.estimated_keys - keys) <= 0.05 * keys
        if not lags:
            assert r.p95_lag_ms is None
            continue
        ranks = [i for i, lag in enumerate(lags, 1) if lag == r.p95_lag_ms]
        assert ranks and min(abs(i - -(-95 * len(lags) // 100)) for i in ranks) <= max(1, len(lags) / 50)
    first, last = min(d for _, d in got), max(d for _, d in got)
    period = summaries.between(spark.read.parquet(folder), "topic", str(first), str(last))
    total = spark.read.parquet(f"{sf_dir(data)}/topic_records.parquet").count()
    assert period.agg(F.sum("messages")).first()[0] == total


def every_key(rows, columns, width):
    found = []
    for size in range(1, width + 1):
        for s in combinations(sorted(columns), size):
            values = [tuple(r[c] for c in s) for r in rows]
            if not any(set(k) <= set(s) for k in found) and len(set(values)) == len(rows) and not any(
                    v is None for t in values for v in t):
                found.append(s)
    return found


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_keys_equal_a_full_search(spark, data):
    got = {(r.table_name, r.key_columns) for r in profiles.find_row_keys(spark, sf_dir(data)).collect()}
    want = set()
    for name in profiles.KEYLESS_TABLES:
        table = spark.read.parquet(f"{sf_dir(data)}/{name}.parquet")
        want |= {(name, ",".join(k)) for k in every_key(table.collect(), table.columns, 3)}
    assert got == want and (want or data == "odd")


def test_keys_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, 1, "a", None), (1, 2, "a", 1), (2, 1, "a", 2), (2, 2, "A", 3)], "`x.y` int, b int, c string, d int")
    assert row_keys.row_keys(rows) == [("b", "x.y")]
    assert row_keys.row_keys(rows.union(rows)) == [] and row_keys.row_keys(rows.where("false")) == []
