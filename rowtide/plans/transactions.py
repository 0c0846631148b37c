"""Jobs that deliver changes in whole source transactions.

They cover the members log and all captured topics.  ``transaction_markers`` says how many
changes each transaction published; a transaction may span the tables of one database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.messages import KEY_ONLY_ROW
from rowtide.operators import envelope, transactions
from rowtide.plans import topics
from rowtide.plans.streams import DRAIN, MEMBER_COLUMNS, Scratch
from rowtide.sources.tables import read_table, spread
from rowtide.sources.topic import read_change_stream, table_path
from rowtide.streaming.transactions import WholeTransactions

MEMBERS_TABLE = "billingdb.public.members"
TX = ("db_name", "tx_id")
CHANGE_KEY = ("source", "id", "change")
CHANGE_COLUMNS = ("source STRING, id BIGINT, change STRING, db_name STRING, tx_id BIGINT, lsn BIGINT, op STRING, "
                  "arrived_at TIMESTAMP")
MARKER_COLUMNS = ("tx_id BIGINT, db_name STRING, status STRING, event_count BIGINT, ts_ms BIGINT, "
                  "received_at TIMESTAMP")


def _member_parts(changes: DataFrame) -> DataFrame:
    return changes.select(
        F.lit(MEMBERS_TABLE).alias("source"), "id", F.col("lsn").cast("string").alias("change"),
        F.lit("billingdb").alias("db_name"), F.when(F.col("op") != "r", F.col("tx_id")).alias("tx_id"), "lsn", "op",
        F.col("received_at").alias("arrived_at"))


def _topic_parts(records: DataFrame) -> DataFrame:
    parsed = envelope.valid(envelope.parse_topic(records, KEY_ONLY_ROW))
    place = F.concat_ws(":", "topic", "partition", "offset")
    return parsed.select(
        F.col("topic").alias("source"), "id", F.coalesce(F.col("lsn").cast("string"), place).alias("change"),
        F.substring_index("topic", ".", 1).alias("db_name"),
        F.when(F.col("op") != "r", F.col("tx_id")).alias("tx_id"), "lsn",
        F.when(F.col("shape") == "tombstone", "d").otherwise(F.col("op")).alias("op"),
        F.col("timestamp").alias("arrived_at"))


def _all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _member_parts(read_table(spark, data_dir, "member_changes")).unionByName(
        _topic_parts(spread(read_table(spark, data_dir, "topic_records"))))
    return transactions.distinct_arrivals(both, CHANGE_KEY)


# Every distinct change of the members log and the topics with its transaction, if any (``c``), and
# every transaction with its counts (``s``), in DuckDB SQL.
PARTS_CTE = topics.LABELLED_CTE.rstrip() + f""",
tc AS (SELECT topic AS source, split_part(topic, '.', 1) AS db_name, timestamp AS arrived_at,
              topic || ':' || partition || ':' || "offset" AS place,
              CASE label WHEN 'tombstone' THEN 'd' WHEN 'flat' THEN 'u' ELSE e->>'$.op' END AS op,
              (CASE WHEN label = 'tombstone' THEN decode(key)::JSON->>'$.id' WHEN label = 'flat' THEN js->>'$.id'
                    WHEN e->>'$.op' = 'd' THEN e->>'$.before.id' ELSE e->>'$.after.id' END)::BIGINT AS id,
              {topics._sql_int("e", "$.source.lsn")} AS lsn, {topics._sql_int("e", "$.source.txId")} AS tx
       FROM msgs WHERE label <> 'invalid'),
p AS (SELECT source, db_name, id, coalesce(lsn::VARCHAR, place) AS change, lsn, op, tx, arrived_at FROM tc
      UNION ALL SELECT '{MEMBERS_TABLE}', 'billingdb', id, lsn::VARCHAR, lsn, op, tx_id, received_at FROM member_changes),
c AS (SELECT source, db_name, id, change, min(lsn) AS lsn, arg_min(op, arrived_at) AS op,
             CASE WHEN arg_min(op, arrived_at) <> 'r' THEN arg_min(tx, arrived_at) END AS tx_id,
             min(arrived_at) AS arrived_at FROM p GROUP BY ALL),
n AS (SELECT db_name, tx_id, count(*) AS arrived, max(arrived_at) AS last FROM c WHERE tx_id IS NOT NULL GROUP BY ALL),
m AS (SELECT db_name, tx_id, max(event_count) AS announced, min(received_at) AS ended FROM transaction_markers
      WHERE status = 'END' GROUP BY ALL),
s AS (SELECT db_name, tx_id, coalesce(arrived, 0) AS arrived, announced,
             CASE WHEN arrived >= announced THEN greatest(last, ended) END AS complete_at,
             CASE WHEN announced IS NULL THEN '{transactions.NO_END}' WHEN coalesce(arrived, 0) < announced
                  THEN '{transactions.CHANGES_MISSING}' END AS pending
      FROM n FULL JOIN m USING (db_name, tx_id))
"""

WHOLE_TRANSACTIONS_SQL = "WITH " + PARTS_CTE + """
SELECT source, tx_id, lsn, id, op, arrived_at, pending,
       make_timestamp((epoch_us(CASE WHEN tx_id IS NULL THEN arrived_at ELSE complete_at END) // 3600000000 + 1)
                      * 3600000000) AS released_at
FROM c LEFT JOIN s USING (db_name, tx_id)
"""


def release_whole_transactions(spark: SparkSession, data_dir: str, every_seconds: int = 3600) -> DataFrame:
    """Deliver changes in hourly rounds of arrival time, never a part of a source transaction.

    A transaction is released in the first round after all the changes that its end marker
    announces, and the marker, have arrived.  Until then ``released_at`` is null and ``pending``
    says what is missing.  Snapshot reads, flat rows and tombstones belong to no transaction and
    leave in the round after they arrive.  One row per distinct change.
    """
    markers = read_table(spark, data_dir, "transaction_markers")
    return transactions.release_whole(_all_changes(spark, data_dir), markers, TX, every_seconds).select(
        "source", "released_at", "pending", "tx_id", "lsn", "id", "op", "arrived_at")


PENDING_TRANSACTIONS_SQL = "WITH " + PARTS_CTE + """
SELECT db_name, tx_id, arrived, announced, pending FROM s WHERE pending IS NOT NULL
"""


def pending_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions that cannot be delivered yet: how many of their changes arrived, how many
    were announced, and what is missing."""
    changes = _all_changes(spark, data_dir).where("tx_id is not null")
    status = transactions.transaction_status(changes, read_table(spark, data_dir, "transaction_markers"), TX)
    return status.where("pending is not null").drop("complete_at")


DELIVERED_SQL = "WITH " + PARTS_CTE + """
SELECT source, tx_id, lsn, id, op FROM c LEFT JOIN s USING (db_name, tx_id)
WHERE tx_id IS NULL OR complete_at IS NOT NULL
"""


def deliver_transactions_stream(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    """Deliver the streamed changes in whole source transactions, whatever arrives first.

    Returns what has been delivered once the streams are drained; the rest waits in the landed table.
    """
    s = Scratch(spark, "transactions")
    delivery = WholeTransactions(spark, s.db, s.path("tables"), CHANGE_COLUMNS, {"db_name": "STRING", "tx_id": "BIGINT"})
    stream = lambda name, columns: read_change_stream(spark, table_path(data_dir, name), options=options, schema=columns)
    members = _member_parts(stream("member_changes", MEMBER_COLUMNS))
    records = _topic_parts(read_change_stream(spark, table_path(data_dir, "topic_records"), options=options))
    delivery.land(members.unionByName(records), s.path("landing"), DRAIN).awaitTermination()
    delivery.release(stream("transaction_markers", MARKER_COLUMNS), s.path("release"), DRAIN, options).awaitTermination()
    return spark.table(delivery.delivered).drop("batch_id").unionByName(delivery.outside(CHANGE_KEY)).select(
        "source", "tx_id", "lsn", "id", "op")
