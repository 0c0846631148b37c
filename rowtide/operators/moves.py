"""Movements between groups, day by day, from a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.messages import LIVE_OPS

DAY_MS = 86_400_000


def daily_moves(changes: DataFrame, group: str, key: str = "id", seq: str = "lsn", op: str = "op",
                ts_ms: str = "ts_ms") -> DataFrame:
    """How many keys went from which group to which between the start and the end of each UTC day.

    Returns ``day``, ``was_member``, ``from_<group>``, ``is_member``, ``to_<group>`` and ``ids``.
    Keys without a change that day are counted from running totals per group, so the work
    follows the number of changes and not keys times days.
    """
    source, target = f"from_{group}", f"to_{group}"
    live = F.col(op).isin(*LIVE_OPS)
    state = F.struct(F.col(seq).alias("seq"), live.alias("live"), F.when(live, F.col(group)).alias("group"))
    per_day = changes.groupBy(key, F.date_from_unix_date(F.floor(F.col(ts_ms) / DAY_MS).cast("int")).alias("day")).agg(
        F.max(state).alias("_own"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    changed = per_day.withColumn("_before", F.max("_own").over(earlier)).withColumn("_after", F.greatest("_before", "_own"))
    counts = changed.groupBy(
        "day", F.coalesce("_before.live", F.lit(False)).alias("was_member"), F.col("_before.group").alias(source),
        F.col("_after.live").alias("is_member"), F.col("_after.group").alias(target)).agg(F.count(F.lit(1)).alias("ids"))

    step = lambda name, net, left: F.struct(F.col(name).alias("group"), net.alias("net"), left.alias("left"))
    ids, none = F.col("ids"), F.lit(0).cast("bigint")
    steps = counts.select("day", F.explode(F.array_compact(F.array(
        F.when(F.col("is_member"), step(target, ids, none)), F.when(F.col("was_member"), step(source, -ids, ids))))
    ).alias("s")).groupBy("s.group", "day").agg(F.sum("s.net").alias("net"), F.sum("s.left").alias("left"))
    last = F.lit(changes.agg(F.floor(F.max(ts_ms) / DAY_MS).cast("int")).first()[0]).cast("int")
    days = Window.partitionBy("group").orderBy("day")
    steps = steps.select("*", F.sum("net").over(days).alias("end"), F.coalesce(
        F.date_sub(F.lead("day").over(days), 1), F.date_from_unix_date(last)).alias("until"))
    unchanged = steps.select("*", F.explode(F.sequence("day", "until")).alias("at")).select(
        F.col("at").alias("day"), F.lit(True).alias("was_member"), F.col("group").alias(source),
        F.lit(True).alias("is_member"), F.col("group").alias(target),
        F.when(F.col("at") == F.col("day"), F.col("end") - F.col("net") - F.col("left")).otherwise(F.col("end")).alias("ids"))
    columns = ["day", "was_member", source, "is_member", target]
    return counts.where("was_member or is_member").unionByName(unchanged.where("ids > 0")).groupBy(*columns).agg(
        F.sum("ids").alias("ids"))
