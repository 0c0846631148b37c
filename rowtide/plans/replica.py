"""The whole replica: every source table that the capture configuration includes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.messages import SESSIONS_ROW, TEAMS_ROW, USERS_ROW
from rowtide.plans import accounts, members, topics
from rowtide.session import work_dir
from rowtide.sources.tables import read_table


def _latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts of the newest export; ``updated_at`` in epoch microseconds, as captured tables hold times."""
    exports = read_table(spark, data_dir, "account_snapshots")
    newest = exports.agg(F.max("snap_id")).first()[0]
    return exports.where(F.col("snap_id") == newest).select(
        "id", "name", "email", "plan", "balance_cents", F.unix_micros("updated_at").alias("updated_at"))


#: How the current rows of each source table are found: by topic, raw landed text, typed log or export.
CURRENT_ROWS = {
    topics.USERS: lambda spark, data_dir: topics.current_rows(spark, data_dir, topics.USERS, USERS_ROW).drop("lsn"),
    topics.TEAMS: lambda spark, data_dir: topics.current_rows(spark, data_dir, topics.TEAMS, TEAMS_ROW).drop("lsn"),
    topics.SESSIONS: lambda spark, data_dir: topics.current_rows(
        spark, data_dir, topics.SESSIONS, SESSIONS_ROW).drop("lsn"),
    "crmdb.public.contacts": lambda spark, data_dir: topics.current_contacts_from_landed(spark, data_dir).drop("lsn"),
    "billingdb.public.members": lambda spark, data_dir: members.current_members(spark, data_dir).drop("lsn", "ts_ms"),
    "billingdb.public.accounts": _latest_accounts,
}


def replicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed table for each included source table and return all their rows.

    ``row`` is the current row as a JSON object with every column, nulls included.  Listed
    tables that are not included, or that no data arrives for, give no rows.
    """
    listed = read_table(spark, data_dir, "capture_tables").where("included").select(
        F.concat_ws(".", "db_name", "schema_name", "table_name")).distinct()
    included = {name for name, in listed.collect()}
    folder = work_dir(spark, "replica")
    parts = [spark.createDataFrame([], "source_table string, id bigint, row string")]
    for name in sorted(included & CURRENT_ROWS.keys()):
        CURRENT_ROWS[name](spark, data_dir).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        parts.append(rows.select(F.lit(name).alias("source_table"), "id",
                                 F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row")))
    return reduce(DataFrame.unionByName, parts)


HANDOVER_SQL = f"""
SELECT 'billingdb.public.members' AS source_table, * FROM ({members.SNAPSHOT_HANDOVER_SQL})
UNION ALL BY NAME
SELECT 'billingdb.public.accounts' AS source_table, * FROM ({accounts.EXPORT_HANDOVER_SQL})
"""


def hand_over_tables(spark: SparkSession, data_dir: str, at: int | None = None) -> DataFrame:
    """Everything a new consumer of the members and accounts tables needs: the rows of each at
    one point, then its later changes.  Members go by log position (``at``, ``lsn``), accounts by
    export (``snap_id``); columns that only the other table has are null."""
    rows = members.snapshot_then_stream(spark, data_dir, at).withColumn("source_table", F.lit("billingdb.public.members"))
    exports = accounts.export_then_changes(spark, data_dir).withColumn(
        "source_table", F.lit("billingdb.public.accounts"))
    return rows.unionByName(exports, allowMissingColumns=True).select(
        "source_table", "phase", "snap_id", "lsn", "tx_id", "op", "id", "name", "email", "tier", "plan", "balance_cents",
        "updated_at", "ts_ms", "received_at")
