"""Source transactions put together again from their changes and their end markers.

A connector publishes a marker when a transaction ends, with the number of changes that it sent
for it.  Changes and markers travel on different topics, so either may come first, late or not
at all; only the count tells that a transaction is whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_END = "no end marker"
CHANGES_MISSING = "changes missing"


def end_markers(markers: DataFrame, tx: Sequence[str]) -> DataFrame:
    """One row per ended transaction: the announced number of changes and when that was first known."""
    return markers.where(F.col("status") == "END").groupBy(*tx).agg(
        F.max("event_count").alias("announced"), F.min("received_at").alias("ended_at"))


def distinct_arrivals(changes: DataFrame, keys: Sequence[str], arrival: str = "arrived_at") -> DataFrame:
    """Each change once, from its first arrival."""
    rest = [c for c in changes.columns if c not in (*keys, arrival)]
    return changes.groupBy(*keys).agg(F.min(F.struct(arrival, *rest)).alias("_first")).select(*keys, "_first.*")


def transaction_status(changes: DataFrame, markers: DataFrame, tx: Sequence[str], arrival: str = "arrived_at"
                       ) -> DataFrame:
    """Every transaction with its arrived and announced changes.

    ``complete_at`` is the arrival of the last part that was missing, null while one still is;
    ``pending`` then says what.  ``changes`` must be distinct.  Transactions of which only the end
    marker arrived are listed too.
    """
    seen = changes.groupBy(*tx).agg(F.count(F.lit(1)).alias("arrived"), F.max(arrival).alias("_last"))
    both = seen.join(end_markers(markers, tx), list(tx), "full_outer").withColumn(
        "arrived", F.coalesce("arrived", F.lit(0)))
    whole = F.col("arrived") >= F.col("announced")
    return both.select(*tx, "arrived", "announced", F.when(whole, F.greatest("_last", "ended_at")).alias("complete_at"),
                       F.when(F.col("announced").isNull(), NO_END).when(~whole, CHANGES_MISSING).alias("pending"))


def next_round(moment: Column, every_seconds: int) -> Column:
    """The first delivery after ``moment`` when one starts every ``every_seconds``."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(moment) / every_seconds) + 1) * every_seconds)


def release_whole(changes: DataFrame, markers: DataFrame, tx: Sequence[str], every_seconds: int = 3600,
                  arrival: str = "arrived_at") -> DataFrame:
    """Add ``released_at``, the delivery round in which a change's whole transaction is there, and
    ``pending``, the reason why there is none yet.

    ``changes`` must be distinct.  Those whose last ``tx`` column is null belong to no transaction and
    leave with the round after their own arrival.
    """
    alone = F.col(tx[-1]).isNull()
    status = transaction_status(changes.where(~alone), markers, tx, arrival).select(*tx, "complete_at", "pending")
    grouped = changes.where(~alone).join(status, list(tx))
    single = changes.where(alone).withColumn("complete_at", F.col(arrival)).withColumn(
        "pending", F.lit(None).cast("string"))
    return grouped.unionByName(single).withColumn("released_at", next_round(F.col("complete_at"), every_seconds)).drop(
        "complete_at")
