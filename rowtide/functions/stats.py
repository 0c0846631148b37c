"""Exact order statistics without a global sort or a full collect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import checkpoint_root


def kth_smallest(df: DataFrame, col: str, k: int, accuracy: int = 10_000,
                 max_collect: int = 100_000):
    """The value of rank ``k`` (0-based) among the non-null values of ``col``.

    Repeatedly brackets the target rank with ``percentile_approx`` (rank error at most
    ``1/accuracy``), keeping only the values inside the bracket, until few enough remain to
    sort on the driver.  Each round is one distributed aggregate and shrinks the candidates
    by about ``accuracy/4``; only the final bracket (at most ``max_collect`` values) is
    collected.
    """
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    lo = hi = None
    offset = 0
    eps = 2.0 / accuracy
    while True:
        if lo is not None and lo == hi:
            return lo
        sub = vals
        if lo is not None:
            sub = vals.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        n = sub.count()
        if n == 0:
            return None
        rank = k - offset
        if n <= max_collect:
            rows = sub.orderBy("v").collect()
            return rows[rank]["v"]
        q = rank / n
        b = sub.agg(F.percentile_approx("v", [max(q - eps, 0.0), min(q + eps, 1.0)], accuracy)
                    .alias("b")).first()["b"]
        below = sub.where(F.col("v") < F.lit(b[0])).count()
        offset += below
        lo, hi = b[0], b[1]


def lower_median_distinct(df: DataFrame, col: str):
    """The lower median of the distinct non-null values of ``col``."""
    checkpoint_root(df.sparkSession)
    # The distinct values are written once to the shared checkpoint folder, so the rounds of
    # the selection below read them instead of recomputing the distinct shuffle each time.
    d = df.select(col).where(F.col(col).isNotNull()).distinct().checkpoint(eager=True)
    n = d.count()
    if n == 0:
        return None
    return kth_smallest(d, col, (n - 1) // 2)
