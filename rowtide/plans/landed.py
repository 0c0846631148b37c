"""Jobs over the raw landed table (``landed_events``): row count and preview,
versions, first landings and batch audits.

``landed_events`` has one row per landed message: ``json_value`` (the value as text),
``event_time`` (the micro-batch's processing time), ``key``, ``topic``, ``partition``,
``offset`` and ``batch_id``.  Retried batches and a restart without a checkpoint leave
copies, which these jobs either count (the raw view) or collapse (the message view).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import landed
from rowtide.sources.tables import read_table, scan_table


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_events")


COUNT_SQL = "SELECT count(*) AS n FROM landed_events"


def count_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many change events have landed: every row, nulls and copies included."""
    return landed.count_rows(_landed(spark, data_dir))


PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY batch_id NULLS FIRST, topic NULLS FIRST, partition NULLS FIRST,
       "offset" NULLS FIRST, event_time NULLS FIRST, json_value NULLS FIRST, key NULLS FIRST)::INTEGER AS pos,
       json_value, event_time, key, topic, partition, "offset", batch_id
FROM landed_events QUALIFY pos <= 100
"""


def preview_landed(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` untruncated rows of the landed table in a repeatable order."""
    return landed.preview(_landed(spark, data_dir), n)


INSPECT_SQL = """
SELECT count(*) AS row_count, max(batch_id) AS latest_batch_id, count(DISTINCT batch_id) AS batches
FROM landed_events
"""


def inspect_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, latest batch and batch count of one version of the table, printing a
    preview of that same version."""
    return landed.inspect(_landed(spark, data_dir))


TABLE_AT_BATCH = 10080
TABLE_AT_BATCH_SQL = f"SELECT * FROM landed_events WHERE batch_id <= {TABLE_AT_BATCH}"


def landed_at_batch(spark: SparkSession, data_dir: str, batch_id: int = TABLE_AT_BATCH) -> DataFrame:
    """The landed table as it stood after micro-batch ``batch_id``."""
    return landed.table_at_version(_landed(spark, data_dir), batch_id).select(
        "json_value", "event_time", "key", "topic", "partition", "offset", "batch_id")


TABLE_VERSIONS_SQL = """
SELECT batch_id, count(*) AS rows_added,
       sum(count(*)) OVER (ORDER BY batch_id)::BIGINT AS total_rows, min(event_time) AS committed_at
FROM landed_events GROUP BY batch_id
"""


def landed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per micro-batch with rows added and the running total."""
    return landed.table_versions(_landed(spark, data_dir))


DEDUPE_LANDED_SQL = """
SELECT topic, partition, "offset", key, json_value, batch_id, event_time FROM landed_events
QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY batch_id, event_time,
                           key NULLS FIRST, json_value NULLS FIRST) = 1
"""


def dedupe_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed message once, from its first landing."""
    return landed.first_landings(_landed(spark, data_dir))


BATCH_AUDIT_SQL = """
WITH m AS (SELECT batch_id, topic, partition, "offset", count(*) AS n FROM landed_events
           GROUP BY ALL),
f AS (SELECT topic, partition, "offset", min(batch_id) AS fb FROM m GROUP BY ALL)
SELECT batch_id, sum(n)::BIGINT AS rows, count(*) AS messages, (sum(n) - count(*))::BIGINT AS repeats,
       count(*) FILTER (WHERE batch_id > fb) AS replayed
FROM m JOIN f USING (topic, partition, "offset") GROUP BY batch_id
"""


def audit_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: repeated rows and messages an earlier batch had already landed."""
    return landed.batch_audit(_landed(spark, data_dir))


def preview_table(spark: SparkSession, table: str, n: int = 100) -> int:
    """Print up to ``n`` untruncated rows of a landed table, by its name, and return its row count."""
    rows = scan_table(spark, table)
    landed.preview(rows, n).show(n, truncate=False)
    total = landed.count_rows(rows).first()[0]
    print(f"{table}: {total} rows")
    return total
