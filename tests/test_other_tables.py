"""The generic operators on keyed tables other than the capture tables: a change log derived
from an event stream (a user's row is their latest event type; an error deletes it) and a
pair of customer table versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.operators import audit, capture, history
from tests.conftest import sf_dir

EVENT_LOG_SQL = """
WITH e AS (
  SELECT *, lag(event_type) OVER (PARTITION BY user_id ORDER BY event_id) AS prev FROM events
), changes AS (
  SELECT event_id AS lsn, user_id AS id, ts,
         CASE WHEN event_type = 'error' THEN 'd'
              WHEN prev IS NULL OR prev = 'error' THEN 'c'
              ELSE 'u' END AS op,
         CASE WHEN event_type <> 'error' THEN event_type END AS name
  FROM e
  WHERE event_type <> 'error' OR coalesce(prev, 'error') <> 'error'
)
SELECT lsn, id, op, name, unix_millis(CAST(ts AS TIMESTAMP)) AS ts_ms FROM changes
"""

# Published counts for this derivation: changes, c, u, d, no-op updates, current rows, rows
# at 2024-01-15 00:00:00 and versions.
EXPECTED = {"sf0.001": (957, 170, 629, 158, 162, 12, 12, 799),
            "sf0.01": (9566, 1700, 6286, 1580, 1587, 120, 118, 7986)}


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
def test_event_derived_log(spark, data):
    spark.read.parquet(f"{sf_dir(data)}/events.parquet").createOrReplaceTempView("events")
    log = spark.sql(EVENT_LOG_SQL)
    n, c, u, d, noop, current, at_mid, versions = EXPECTED[data]
    assert log.count() == n
    assert {r.op: r.changes for r in audit.changes_by_operation(log).collect()} == {"c": c, "u": u, "d": d}
    assert audit.noop_updates(log, cols=("name",)).count() == noop
    assert history.current_state(log, cols=("name", "ts_ms")).count() == current
    mid = F.col("ts_ms") <= F.lit(1705276800000)
    assert history.state_as_of(log, mid, cols=("name", "ts_ms")).count() == at_mid
    assert history.row_history(log, cols=("name",)).count() == versions


def test_customer_snapshot_pair(spark):
    spark.read.parquet(f"{sf_dir('sf0.01')}/customer.parquet").createOrReplaceTempView("customer")
    old = spark.sql("SELECT c_custkey AS id, c_name AS name FROM customer WHERE c_custkey % 10 <> 0")
    new = spark.sql("SELECT c_custkey AS id, CASE WHEN c_custkey % 3 = 0 THEN upper(c_name) ELSE c_name END AS name "
                    "FROM customer WHERE c_custkey % 7 <> 0")
    ops = {r.op: r["count"] for r in capture.diff_snapshots(old, new, ["id"], ["name"]).groupBy("op").count().collect()}
    assert ops == {"c": 128, "u": 386, "d": 193}
