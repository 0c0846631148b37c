"""Small daily summaries that answer questions about any period without reading old messages again.

A summary holds an exact count and two sketches of bounded size, one for distinct keys and one for
quantiles.  Sketches of several days merge into that of the period, in which a key seen on several days
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** 14 registers: distinct keys within about 2.5% at three standard errors.
KEY_BITS = 14
#: Quantiles within about 0.5% in rank.
LAG_SIZE = 800


def summarise_days(messages: DataFrame, group: str, day: str, key: str, value: str) -> DataFrame:
    """One summary per ``group`` and ``day``: ``messages``, the distinct non-null ``key`` values and the
    distribution of the non-null ``value`` (bigint)."""
    return messages.groupBy(group, day).agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(key, KEY_BITS).alias("keys"),
        F.count(value).alias("values"), F.kll_sketch_agg_bigint(value, LAG_SIZE).alias("distribution"))


def merge_summaries(summaries: DataFrame, by: list[str]) -> DataFrame:
    """The summary of all days in each group of ``by``."""
    return summaries.groupBy(*by).agg(
        F.sum("messages").alias("messages"), F.hll_union_agg("keys").alias("keys"), F.sum("values").alias("values"),
        F.kll_merge_agg_bigint("distribution", LAG_SIZE).alias("distribution"))


def figures(summaries: DataFrame, by: list[str], rank: float = 0.95) -> DataFrame:
    """``messages``, ``estimated_keys`` and the value at ``rank`` (null without values) of each summary."""
    value = F.when(F.col("values") > 0, F.kll_sketch_get_quantile_bigint("distribution", F.lit(rank).cast("double")))
    return summaries.select(*by, "messages", F.hll_sketch_estimate("keys").cast("double").alias("estimated_keys"),
                            value.alias("value"))


def between(summaries: DataFrame, group: str, first: str, last: str, day: str = "day") -> DataFrame:
    """The figures per ``group`` for the days from ``first`` to ``last`` (ISO dates, inclusive)."""
    period = summaries.where(F.col(day).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return figures(merge_summaries(period, [group]), [group])


def rolling(summaries: DataFrame, group: str, days: int = 7, day: str = "day") -> DataFrame:
    """The figures of the ``days`` days that end with each day that has a summary."""
    ends = F.explode(F.sequence(day, F.date_add(day, days - 1)))
    spread = summaries.withColumn("_end", ends).drop(day).withColumnRenamed("_end", day)
    wanted = spread.join(summaries.select(group, day), [group, day], "left_semi")
    return figures(merge_summaries(wanted, [group, day]), [group, day])
