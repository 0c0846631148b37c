"""Jobs over the polled status of capture connectors (``connector_status``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import connectors
from rowtide.sources.tables import read_table


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connector_status")


DOWNTIME_SQL = """
WITH p AS (SELECT connector, checked_at, max((state <> 'RUNNING')::INT) AS down,
           list_sort(list_distinct(list(state) FILTER (WHERE state <> 'RUNNING'))) AS states
           FROM connector_status GROUP BY connector, checked_at),
q AS (SELECT *, lag(down, 1, 0) OVER w AS pd, lead(checked_at) OVER w AS nxt FROM p
      WINDOW w AS (PARTITION BY connector ORDER BY checked_at)),
r AS (SELECT *, sum((down = 1 AND pd = 0)::INT) OVER (PARTITION BY connector ORDER BY checked_at) AS run FROM q)
SELECT connector, min(checked_at) AS down_from, arg_max(nxt, checked_at) AS up_at, count(*) AS polls,
       array_to_string(list_sort(list_distinct(flatten(list(states)))), ',') AS states
FROM r WHERE down = 1 GROUP BY connector, run
"""


def connector_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals in which each connector was not fully running."""
    return connectors.downtime_intervals(_status(spark, data_dir))


STATE_CHANGES_SQL = """
WITH p AS (SELECT connector, task_id, checked_at, arg_min(state, check_id) AS state FROM connector_status
           GROUP BY ALL),
q AS (SELECT *, lag(state) OVER (PARTITION BY connector, task_id ORDER BY checked_at) AS prev FROM p)
SELECT connector, task_id, checked_at AS changed_at, prev AS from_state, state AS to_state
FROM q WHERE prev IS NOT NULL AND prev <> state
"""


def connector_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state transition of every connector task."""
    return connectors.state_changes(_status(spark, data_dir))


FAILED_TRACES_SQL = """
SELECT split_part(trace, chr(10), 1) AS trace_head, count(DISTINCT connector) AS connectors,
       count(*) AS polls, min(checked_at) AS first_seen, max(checked_at) AS last_seen
FROM connector_status WHERE state = 'FAILED' AND trace IS NOT NULL GROUP BY 1
"""


def connector_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector failures grouped by the first line of their trace."""
    return connectors.failure_traces(_status(spark, data_dir))
