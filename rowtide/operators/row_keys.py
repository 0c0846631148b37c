"""Finding the columns that identify the rows of a table without a declared key."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The standard error of the estimates, and how far below the row count one must lie to rule a set out.
ERROR, MARGIN = 0.02, 0.12


def row_keys(rows: DataFrame, width: int = 3) -> list[tuple[str, ...]]:
    """Every minimal set of up to ``width`` columns without nulls in which no two rows agree.

    Sets are searched by size.  Those that contain a key found before are left out; one pass
    over the table estimates the distinct values of all others of a size, and only those that come near the
    number of rows are checked exactly, until the first repeated value.  An empty table has no key.
    """
    counted = rows.agg(F.count(F.lit(1)), *(F.count(F.col(f"`{c}`")) for c in rows.columns)).first()
    n = counted[0]
    whole = sorted(c for c, filled in zip(rows.columns, counted[1:]) if filled == n)
    found: list[tuple[str, ...]] = []
    for size in range(1, width + 1) if n else ():
        open_sets = [s for s in combinations(whole, size) if not any(set(k) <= set(s) for k in found)]
        if not open_sets:
            continue
        distinct = rows.agg(*(F.approx_count_distinct(F.xxhash64(*(F.col(f"`{c}`") for c in s)), ERROR) for s in open_sets))
        near = [s for s, estimate in zip(open_sets, distinct.first()) if estimate >= (1 - MARGIN) * n]
        found += [s for s in near if rows.groupBy(*(F.col(f"`{c}`") for c in s)).count().where("count > 1").isEmpty()]
    return found
