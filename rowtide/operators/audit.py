"""Validation reports over a typed change log: no-op updates, orphans, resurrections,
late arrivals, transaction summaries and per-operation counts.

Each report dedupes redelivered copies first (equal keys and seq) and then works per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.messages import LIVE_OPS, floor_hour_millis, millis_to_timestamp
from rowtide.operators.history import distinct_changes
from rowtide.operators.keyed import KeyedOrder, hot_keys


def _eq_all(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def changes_by_operation(changes: DataFrame, keys=("id",), seq=("lsn",)) -> DataFrame:
    """Distinct changes per op."""
    return distinct_changes(changes, keys, seq).groupBy("op").agg(F.count(F.lit(1)).alias("changes"))


def noop_updates(changes: DataFrame, keys=("id",), seq="lsn",
                 cols: Sequence[str] = ("name", "email", "tier")) -> DataFrame:
    """Updates whose values equal the key's previous live change exactly (null equals null)."""
    ch = distinct_changes(changes, keys, [seq])
    # Hot keys are counted on the key column of the raw log (copies included): one
    # column read and a partial aggregate, instead of a second pass over the deduped log.
    ko = KeyedOrder(ch, keys, [seq], hot=hot_keys(changes.select(*keys), list(keys)))
    ch = ko.neighbours(ko.df, ["op", *cols], prev="_prev", nxt=None)
    same = _eq_all([F.col(c) for c in cols], [F.col(f"_prev.{c}") for c in cols])
    return ch.where(
        (F.col("op") == "u") & F.col("_prev.op").isin(*LIVE_OPS) & same
    ).select(seq, *keys)


def orphan_changes(changes: DataFrame, keys=("id",), seq="lsn") -> DataFrame:
    """Updates and deletes of keys with no live row at that point, with the reason."""
    ch = distinct_changes(changes, keys, [seq])
    # Hot keys are counted on the key column of the raw log (copies included): one
    # column read and a partial aggregate, instead of a second pass over the deduped log.
    ko = KeyedOrder(ch, keys, [seq], hot=hot_keys(changes.select(*keys), list(keys)))
    ch = ko.neighbours(ko.df, ["op"], prev="_prev", nxt=None)
    reason = (F.when(F.col("_prev").isNull(), F.lit("no_prior_row"))
              .when(F.col("_prev.op") == "d", F.lit("after_delete")))
    return (ch.where(F.col("op").isin("u", "d")).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select(seq, *keys, "op", "reason"))


def resurrected_keys(changes: DataFrame, keys=("id",), seq="lsn") -> DataFrame:
    """Keys created again (c or r) after a delete, with their delete and re-creation counts.

    Two aggregations and a join on the key instead of a per-key window, so a hot key is
    pre-aggregated on the map side rather than sorted in one task.
    """
    ch = distinct_changes(changes, keys, [seq])
    dels = ch.where(F.col("op") == "d").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deletes"), F.min(seq).alias("_first_d"))
    again = (ch.where(F.col("op").isin("c", "r")).join(dels, list(keys))
             .where(F.col(seq) > F.col("_first_d"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("recreations")))
    return again.join(dels, list(keys)).select(*keys, "deletes", "recreations")


def late_changes(changes: DataFrame, keys=("id",), seq="lsn", arrival="received_at") -> DataFrame:
    """Changes that arrived after a newer change of the same key (arrival order disagrees
    with log order), with the greatest seq among the key's changes received strictly earlier."""
    ch = distinct_changes(changes, keys, [seq])
    # One row per key and arrival instant first (a partial aggregate), so "strictly
    # earlier" is simply "an earlier row" and ties in arrival time never count.
    per = ch.groupBy(*keys, arrival).agg(F.max(seq).alias("_m"))
    ko = KeyedOrder(per, keys, [arrival], hot=hot_keys(changes.select(*keys), list(keys)))
    earlier = ko.running_max_before(ko.df, "_m", "overtaken_by").select(*keys, arrival, "overtaken_by")
    ch = ch.join(earlier, [*keys, arrival])
    return ch.where(F.col("overtaken_by") > F.col(seq)).select(seq, *keys, arrival, "overtaken_by")


def transaction_summary(changes: DataFrame, keys=("id",), seq="lsn", tx="tx_id",
                        ts_ms="ts_ms") -> DataFrame:
    """Per source transaction: size, keys touched, log range and commit-time range."""
    ch = distinct_changes(changes, keys, [seq])
    return ch.groupBy(tx).agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct(*keys).alias("ids"),
        F.min(seq).alias("first_lsn"), F.max(seq).alias("last_lsn"),
        millis_to_timestamp(F.min(ts_ms)).alias("first_commit"),
        millis_to_timestamp(F.max(ts_ms)).alias("last_commit"),
    )


def keys_changed_between(changes: DataFrame, start_ms: int, end_ms: int, keys=("id",),
                         seq="lsn", ts_ms="ts_ms") -> DataFrame:
    """Keys with changes committed in ``[start_ms, end_ms)``: count, last seq and its op."""
    ch = distinct_changes(changes.where((F.col(ts_ms) >= start_ms) & (F.col(ts_ms) < end_ms)),
                          keys, [seq])
    return ch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("changes"),
        F.max(F.struct(F.col(seq), F.col("op"))).alias("_last"),
    ).select(*keys, "changes", F.col("_last.lsn").alias("last_lsn"), F.col("_last.op").alias("last_op"))


def live_rows_by_hour(changes: DataFrame, keys=("id",), seq="lsn", ts_ms="ts_ms") -> DataFrame:
    """The number of live keys at the end of every UTC hour, gaps included.

    Changes are first reduced to one decider per key and hour (a partial aggregate), then a
    per-key running maximum over those hours gives the liveness transitions; their deltas
    are summed per hour and accumulated over the (small) calendar of hours.
    """
    hour = floor_hour_millis(F.col(ts_ms))
    per_hour = changes.groupBy(*keys, hour.alias("hour")).agg(
        F.max(F.struct(F.col(seq), F.col("op").isin(*LIVE_OPS).alias("live"))).alias("_d"))
    w = Window.partitionBy(*keys).orderBy("hour")
    running = per_hour.withColumn(
        "_dec", F.max("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    running = running.withColumn("_live", F.col("_dec.live").cast("int")).withColumn(
        "_delta", F.col("_live") - F.coalesce(F.lag("_live").over(w), F.lit(0)))
    deltas = running.groupBy("hour").agg(F.sum("_delta").alias("delta"))
    bounds = changes.agg(F.min(ts_ms).alias("lo"), F.max(ts_ms).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence(
        floor_hour_millis(F.col("lo")), floor_hour_millis(F.col("hi")),
        F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    joined = calendar.join(deltas, calendar.hour_start == deltas.hour, "left")
    total = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "hour_start",
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(total).cast("bigint").alias("live_rows"))
