"""Joining two histories where their periods of validity overlap.

A period runs from a position up to, not including, another; null means no end.  Periods of one key
meet through equal bins.  Bins come in a few widths: each period lies in at most two bins of its own
width and of every wider one, and a pair is matched at the wider of its two widths.  So a period
without an end costs a few rows and not one per bin that it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.envelope import LOWEST_LSN
from rowtide.operators.keyed import KeyedOrder

#: The widths of bins, as powers of two; the last one has two bins for all 64-bit numbers.
WIDTHS = (10, 20, 30, 40, 50, 63)
HIGHEST = 2 ** 63 - 1


def _binned(periods: DataFrame, start: str, end: str) -> DataFrame:
    """A row for each width from the period's own on, and each bin there: ``_level``, ``_bin``, with ``_own``
    (its own level) and ``_first`` (its first bin at that level)."""
    last = F.coalesce(F.col(end) - 1, F.lit(HIGHEST))
    bin_of = lambda at, level: F.shiftright(at, WIDTHS[level])
    own = F.lit(len(WIDTHS) - 1)
    for level in range(len(WIDTHS) - 2, -1, -1):
        own = F.when(bin_of(last, level) - bin_of(F.col(start), level) <= 1, level).otherwise(own)
    levels = F.array(*(F.struct(F.lit(n).alias("_level"), bin_of(F.col(start), n).alias("_first"),
                                bin_of(last, n).alias("_last")) for n in range(len(WIDTHS))))
    wide = periods.withColumn("_own", own).withColumn("_at", F.explode(levels)).where("_at._level >= _own")
    return wide.select(*periods.columns, "_own", "_at._level", "_at._first",
                       F.explode(F.sequence("_at._first", "_at._last")).alias("_bin"))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], start: str = "from_lsn", end: str = "to_lsn"
                 ) -> DataFrame:
    """Every pair of periods with equal ``keys`` that overlap, with the period they share.

    Both sides have ``start`` and ``end`` (bigint, start not null, end null or above it); their other columns must
    have different names.  Null keys match nothing.
    """
    a = _binned(left, start, end)
    b = _binned(right, start, end)
    for name in (start, end, "_own", "_first"):
        b = b.withColumnRenamed(name, f"_r{name}")
    both = a.join(b, [*keys, "_level", "_bin"])
    # Each pair once: at the wider of its widths, in the first bin that both are in.
    once = (F.col("_level") == F.greatest("_own", "_r_own")) & (F.col("_bin") == F.greatest("_first", "_r_first"))
    begins, ends = F.greatest(start, f"_r{start}"), F.least(end, f"_r{end}")
    shared = both.where(once & (ends.isNull() | (begins < ends)))
    rest = lambda df: [c for c in df.columns if c not in (*keys, start, end)]
    return shared.select(*keys, *rest(left), *rest(right), begins.alias(start), ends.alias(end))


def merge_runs(periods: DataFrame, key: str, cols: Sequence[str], start: str = "from_lsn", end: str = "to_lsn"
               ) -> DataFrame:
    """Join periods of a key that follow each other without a gap and agree in all ``cols``."""
    order = KeyedOrder(periods, [key], [start])
    rows = order.neighbours(order.df, [end, *cols], nxt=None)
    same = F.col(f"_prev.{end}").eqNullSafe(F.col(start))
    for c in cols:
        same &= F.col(f"_prev.{c}").eqNullSafe(F.col(c))
    rows = rows.withColumn("_start", F.when(F.col("_prev").isNull() | ~same, F.col(start)))
    runs = order.running_last(rows, "_start", "_run").groupBy(key, F.col("_run").alias(start), *cols)
    last = F.max(F.coalesce(F.col(end), F.lit(HIGHEST)))
    return runs.agg(F.nullif(last, F.lit(HIGHEST)).alias(end))


def message_periods(placed: DataFrame, live: Column, row_cols: Sequence[str], key: str = "id",
                    hot: DataFrame | None = None) -> DataFrame:
    """The periods between the messages of each key, from messages with ``eff_lsn``: ``live`` and the row's columns.

    Of messages at one position the last offset counts.  The time before a key's first message is a period
    too, without a live row, so the periods of a key cover every position.
    """
    at = F.coalesce("eff_lsn", F.lit(LOWEST_LSN)).alias("from_lsn")
    state = F.struct("offset", live.alias("live"), *(F.col(f"after.{c}").alias(c) for c in row_cols))
    last = placed.groupBy(key, at).agg(F.max(state).alias("_s"))
    order = KeyedOrder(last, [key], ["from_lsn"], hot=hot)
    rows = order.neighbours(order.df, ["from_lsn"])
    own = F.struct("from_lsn", F.col("_next.from_lsn").alias("to_lsn"), F.coalesce("_s.live", F.lit(False)).alias("live"),
                   *(F.col(f"_s.{c}").alias(c) for c in row_cols))
    nothing = (F.lit(None).cast(last.schema["_s"].dataType[c].dataType).alias(c) for c in row_cols)
    before = F.struct(F.lit(LOWEST_LSN).alias("from_lsn"), F.col("from_lsn").alias("to_lsn"), F.lit(False).alias("live"), *nothing)
    first = F.col("_prev").isNull() & (F.col("from_lsn") > LOWEST_LSN)
    return rows.select(key, F.inline(F.when(first, F.array(before, own)).otherwise(F.array(own))))
