"""Per-key ordered scans (previous/next row, running carries) that stay balanced when one
key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in one task.
Here keys with more than ``bucket_rows`` rows are split into ranges of their first ordering
column: up to 64 coarse ranges cut at ``percentile_approx`` points, each cut again into
equal-width sub-ranges of about ``bucket_rows`` rows.  Each range is scanned as its own
window partition, and the rows at range edges are stitched to their neighbours through a
small summary with one row per range.  The ranges and summaries read the rows several times, so
these are stored first.  Keys below the threshold keep a single range, so the plan is the plain
window plus one counting aggregate.

The threshold comes from the session setting ``rowtide.keyed.bucketRows`` (default one
million rows per range).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import stored

BUCKET_ROWS_CONF = "rowtide.keyed.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
COARSE_RANGES = 64
SUB_BASE = 10 ** 12


def _as_number(df: DataFrame, name: str) -> Column:
    """The ordering column as a number whose order agrees with the column's: timestamps as
    epoch microseconds, dates as epoch days, strings by nothing finer than their cut points."""
    t = df.schema[name].dataType.typeName()
    c = F.col(name)
    if t in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c.cast("timestamp"))
    if t == "date":
        return F.unix_date(c).cast("bigint")
    if t in ("byte", "short", "integer", "long"):
        return c.cast("bigint")
    if t in ("float", "double") or t.startswith("decimal"):
        return F.floor(c).cast("bigint")
    raise TypeError(f"cannot split ranges on a {t} column; order by a numeric or time column first")


def rows_per_range(spark) -> int:
    return int(spark.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS)))


def hot_keys(df: DataFrame, keys: Sequence[str], bucket_rows: int | None = None) -> DataFrame:
    """Keys with more than ``bucket_rows`` rows and their counts (``_n``): a partial
    aggregate whose result has at most rows / ``bucket_rows`` rows."""
    bucket_rows = bucket_rows or rows_per_range(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > bucket_rows)


def known(hot: DataFrame) -> DataFrame:
    """The hot keys found now, at most rows / ``bucket_rows`` of them, so that no later use counts the rows again."""
    return hot.sparkSession.createDataFrame(hot.collect(), hot.schema)


class KeyedOrder:
    """The rows of ``df`` ordered per key by the columns ``order`` (a total order within a
    key), split into balanced ranges for hot keys.  Use ``.df`` as the input of the scans.

    ``hot`` may pass in hot keys found earlier on the same rows (or on a cheaper column that
    names the same keys, such as the message key); an incomplete list only costs balance,
    never correctness.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket_rows: int | None = None, hot: DataFrame | None = None):
        self.keys = list(keys)
        self.order = list(order)
        bucket_rows = bucket_rows or rows_per_range(df.sparkSession)
        if hot is None:
            hot = hot_keys(df, self.keys, bucket_rows)
        found = hot.collect()
        self.split = bool(found)
        if not self.split:
            self.df = df.withColumn("_b", F.lit(0)).withColumn("_hot", F.lit(False))
            return
        top = max(row["_n"] for row in found)
        df, hot = stored(df, "ordered"), df.sparkSession.createDataFrame(found, hot.schema)
        first = self.order[0]
        value = _as_number(df, first)
        coarse = min(COARSE_RANGES, math.ceil(top / bucket_rows))
        pct = [i / coarse for i in range(1, coarse)]
        counts = hot.groupBy(*self.keys).agg(F.max("_n").alias("_n"))
        hot_rows = df.join(F.broadcast(counts), self.keys).select(*self.keys, value.alias("_v"), "_n")
        # A key gets about one coarse range per bucket_rows rows (at most COARSE_RANGES): every
        # step-th cut is kept, so all cuts together number at most twice rows / bucket_rows.
        step = F.ceil(F.lit(coarse) / F.least(F.lit(coarse), F.ceil(F.col("_n") / F.lit(bucket_rows))))
        cuts = (hot_rows.groupBy(*self.keys)
                .agg(F.percentile_approx("_v", pct, 10_000).alias("_all"), F.max("_n").alias("_n"))
                .select(*self.keys, F.array_sort(F.array_distinct(F.filter(
                    "_all", lambda c, i: (i + 1) % step == 0))).alias("_cuts")))
        coarse_of = F.size(F.filter(F.col("_cuts"), lambda c: c <= F.col("_v")))
        # Per hot key and coarse range: value span and row count, at most COARSE_RANGES rows
        # per hot key.  Each coarse range is cut again into equal-width sub-ranges of about
        # bucket_rows rows, which costs one division per row instead of a search.
        spans = (hot_rows.join(F.broadcast(cuts), self.keys).withColumn("_c", coarse_of)
                 .groupBy(*self.keys, "_c").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                                F.count(F.lit(1)).alias("_cn"))
                 .withColumn("_subs", F.greatest(F.lit(1), F.ceil(F.col("_cn") / F.lit(bucket_rows)))))
        j = (df.withColumn("_v", value).join(F.broadcast(cuts), self.keys, "left")
             .withColumn("_c", F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(coarse_of))
             .join(F.broadcast(spans), [*self.keys, "_c"], "left"))
        # in floating point: positions may span the whole 64-bit range (e.g. a lowest marker)
        lo = F.col("_lo").cast("double")
        width = F.col("_hi").cast("double") - lo + F.lit(1.0)
        sub = F.floor((F.col("_v").cast("double") - lo) / width * F.col("_subs"))
        sub = F.least(F.coalesce(sub, F.lit(0)), F.col("_subs") - 1)
        self.df = (j.withColumn("_b", F.when(F.col("_cuts").isNull(), F.lit(0).cast("bigint"))
                                .otherwise(F.col("_c").cast("bigint") * F.lit(SUB_BASE) + sub.cast("bigint")))
                   .withColumn("_hot", F.col("_cuts").isNotNull())
                   .drop("_cuts", "_v", "_c", "_lo", "_hi", "_cn", "_subs"))

    def window(self) -> Window:
        return Window.partitionBy(*self.keys, "_b").orderBy(*self.order)

    def _ranges(self) -> Window:
        return Window.partitionBy(*self.keys).orderBy("_b")

    def _stitch(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        return df.join(summary, [*self.keys, "_b"], "left")  # broadcast only if Spark finds it small

    def neighbours(self, df: DataFrame, fields: Sequence[str | Column], prev: str | None = "_prev",
                   nxt: str | None = "_next") -> DataFrame:
        """Add the previous and/or next row of the key (a struct of ``fields``), null at the
        key's first or last row."""
        rec = F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields])
        w = self.window()
        out = df
        if prev:
            out = out.withColumn(prev, F.lag(rec).over(w))
        if nxt:
            out = out.withColumn(nxt, F.lead(rec).over(w))
        if not self.split:
            return out
        ordered = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(self.order)], rec.alias("r"))
        summ = df.where("_hot").groupBy(*self.keys, "_b").agg(
            F.min(ordered).alias("_first"), F.max(ordered).alias("_last"))
        summ = summ.select(*self.keys, "_b", F.lag("_last").over(self._ranges())["r"].alias("_sp"),
                           F.lead("_first").over(self._ranges())["r"].alias("_sn"))
        out = self._stitch(out, summ)
        if prev:
            out = out.withColumn(prev, F.coalesce(F.col(prev), F.col("_sp")))
        if nxt:
            out = out.withColumn(nxt, F.coalesce(F.col(nxt), F.col("_sn")))
        return out.drop("_sp", "_sn")

    def running_last(self, df: DataFrame, field: str, out: str, inclusive: bool = True) -> DataFrame:
        """Add the last non-null ``field`` of the key up to each row, the row itself
        included unless ``inclusive`` is false."""
        w = self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        res = df.withColumn(out, F.last(field, ignorenulls=True).over(w))
        if not self.split:
            return res
        ordered = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(self.order)], F.col(field).alias("v"))
        per = df.where("_hot").groupBy(*self.keys, "_b").agg(
            F.max(F.when(F.col(field).isNotNull(), ordered))["v"].alias("_bl"))
        summ = per.select(*self.keys, "_b", F.last("_bl", ignorenulls=True).over(
            self._ranges().rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
        res = self._stitch(res, summ)
        return res.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")

    def running_max_before(self, df: DataFrame, field: str, out: str) -> DataFrame:
        """Add the greatest ``field`` among the key's strictly earlier rows."""
        w = self.window().rowsBetween(Window.unboundedPreceding, -1)
        res = df.withColumn(out, F.max(field).over(w))
        if not self.split:
            return res
        summ = df.where("_hot").groupBy(*self.keys, "_b").agg(F.max(field).alias("_bm"))
        summ = summ.select(*self.keys, "_b", F.max("_bm").over(
            self._ranges().rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
        res = self._stitch(res, summ)
        return res.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_carry")

    def running_sum(self, df: DataFrame, field: str, out: str) -> DataFrame:
        """Add the sum of ``field`` over the key's rows up to and including each row."""
        w = self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        res = df.withColumn(out, F.sum(field).over(w))
        if not self.split:
            return res
        summ = df.where("_hot").groupBy(*self.keys, "_b").agg(F.sum(field).alias("_bs"))
        summ = summ.select(*self.keys, "_b", F.sum("_bs").over(
            self._ranges().rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
        res = self._stitch(res, summ)
        total = (F.when(F.col(out).isNull(), F.col("_carry")).when(F.col("_carry").isNull(), F.col(out))
                 .otherwise(F.col(out) + F.col("_carry")))
        return res.withColumn(out, total).drop("_carry")
