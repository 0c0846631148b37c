"""Current-state, point-in-time and history queries over a change log.

A change log has one row per change: key columns, ordering columns (``seq``, a log position
such as ``lsn``), an ``op`` in ``r c u d`` and the row's new values.  Exact repeats (two
rows with equal keys and seq) are redelivered copies and count once.  All operators here are
per-key and never need a global order; ordered scans go through ``KeyedOrder`` so that a
key holding a large share of the log is split into balanced ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.messages import LIVE_OPS, millis_to_timestamp
from rowtide.operators.keyed import KeyedOrder, hot_keys


def distinct_changes(changes: DataFrame, keys: Sequence[str] = ("id",),
                     seq: Sequence[str] = ("lsn",)) -> DataFrame:
    """One row per change: redelivered copies (equal keys and seq) are dropped."""
    return changes.dropDuplicates([*keys, *seq])


def latest_change(changes: DataFrame, keys: Sequence[str], seq: Sequence[str],
                  cols: Sequence[str]) -> DataFrame:
    """Per key, the change with the greatest ``seq`` and its ``cols``.

    An aggregate with a partial (map-side) step, so a hot key is reduced to one row per
    input partition before the shuffle.  Copies tie on ``seq`` and carry equal values.
    """
    rest = [c for c in cols if c not in seq and c not in keys]
    rec = F.struct(*[F.col(c) for c in seq], *[F.col(c) for c in rest])
    return (
        changes.groupBy(*keys).agg(F.max(rec).alias("_last"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_last.{c}").alias(c) for c in [*seq, *rest]])
    )


def current_state(changes: DataFrame, keys: Sequence[str] = ("id",), seq: Sequence[str] = ("lsn",),
                  cols: Sequence[str] = ("name", "email", "tier", "ts_ms"), op: str = "op") -> DataFrame:
    """The live rows: per key the latest change decides, and a delete leaves no row.

    The latest change is picked first and deletes are dropped second, so a key whose last
    change is a delete never comes back through an older update.
    """
    latest = latest_change(changes, keys, seq, [op, *cols])
    return latest.where(F.col(op).isin(*LIVE_OPS))


def state_markers(changes: DataFrame, keys: Sequence[str] = ("id",), seq: Sequence[str] = ("lsn",),
                  cols: Sequence[str] = ("name", "email", "tier", "ts_ms"), op: str = "op") -> DataFrame:
    """Per key the deciding change, deletes kept as markers.

    This is the form to store between incremental runs: a kept delete marker stops an older
    change that arrives late from reviving the row.
    """
    return latest_change(changes, keys, seq, [op, *cols])


def apply_changes(state: DataFrame, batch: DataFrame, keys: Sequence[str] = ("id",),
                  seq: Sequence[str] = ("lsn",),
                  cols: Sequence[str] = ("name", "email", "tier", "ts_ms"), op: str = "op") -> DataFrame:
    """Merge a batch of changes into a stored state with delete markers.

    Returns the new state, markers included; filter ``op`` to live ops for the table.  Per
    key the change with the greatest seq across state and batch decides, so the batch may be
    in any order, repeat rows, or hold changes older than the stored ones.
    """
    wanted = [*keys, *seq, op, *[c for c in cols if c not in seq and c not in keys]]
    both = state.select(*wanted).unionByName(batch.select(*wanted))
    return state_markers(both, keys, seq, cols, op)


def state_as_of(changes: DataFrame, cut: Column, keys: Sequence[str] = ("id",),
                seq: Sequence[str] = ("lsn",),
                cols: Sequence[str] = ("name", "email", "tier", "ts_ms"), op: str = "op") -> DataFrame:
    """The table as it stood at a cut, given as a predicate such as ``lsn <= at``.

    The predicate is applied before the shuffle, so it reaches the Parquet scan.
    """
    return current_state(changes.where(cut), keys, seq, cols, op)


def change_intervals(changes: DataFrame, keys: Sequence[str] = ("id",), seq: str = "lsn",
                     cols: Sequence[str] = ("name", "email", "tier"), op: str = "op",
                     ts_ms: str = "ts_ms") -> DataFrame:
    """Every distinct change with the position and time of the key's next one.

    This is the form of a history to store: it keeps the deletes, also those that closed no
    version, so an older change that arrives later is still closed by them.
    """
    ch = distinct_changes(changes, keys, [seq])
    # Hot keys are counted on the key column of the raw log (copies included): one
    # column read and a partial aggregate, instead of a second pass over the deduped log.
    ko = KeyedOrder(ch, keys, [seq], hot=hot_keys(changes.select(*keys), list(keys)))
    nxt = ko.neighbours(ko.df, [F.col(seq).alias("l"), F.col(ts_ms).alias("t")], prev=None, nxt="_next")
    return nxt.select(*keys, seq, op, *cols, ts_ms, F.col("_next.l").alias("next_seq"),
                      F.col("_next.t").alias("next_ts_ms"))


def versions(intervals: DataFrame, keys: Sequence[str] = ("id",), seq: str = "lsn",
             cols: Sequence[str] = ("name", "email", "tier"), op: str = "op", ts_ms: str = "ts_ms") -> DataFrame:
    """The row versions of a stored history: its live changes with their validity interval."""
    return intervals.where(F.col(op).isin(*LIVE_OPS)).select(
        *keys, *cols, F.col(seq).alias("valid_from_lsn"), millis_to_timestamp(F.col(ts_ms)).alias("valid_from"),
        F.col("next_seq").alias("valid_to_lsn"), millis_to_timestamp(F.col("next_ts_ms")).alias("valid_to"),
        F.col("next_seq").isNull().alias("is_current"))


def row_history(changes: DataFrame, keys: Sequence[str] = ("id",), seq: str = "lsn",
                cols: Sequence[str] = ("name", "email", "tier"), op: str = "op",
                ts_ms: str = "ts_ms") -> DataFrame:
    """Every version of every row with its validity interval (type-2 history).

    Each live change (r, c, u) opens a version, including updates that change nothing; the
    key's next change of any op closes it.  A delete closes a version and opens none.
    Columns: keys, cols, valid_from_lsn, valid_from, valid_to_lsn, valid_to, is_current.
    """
    return versions(change_intervals(changes, keys, seq, cols, op, ts_ms), keys, seq, cols, op, ts_ms)


def merge_history(intervals: DataFrame, batch: DataFrame, keys: Sequence[str] = ("id",), seq: str = "lsn",
                  cols: Sequence[str] = ("name", "email", "tier"), op: str = "op", ts_ms: str = "ts_ms") -> DataFrame:
    """Merge a batch of changes into a stored history (see ``change_intervals``).

    Keys the batch does not touch keep their stored rows; those of touched keys are ordered
    again together with the batch.  The changes may arrive in any order and repeat: the
    result is the history of the whole log.
    """
    touched = batch.select(*keys).distinct()
    wanted = [*keys, seq, op, *cols, ts_ms]
    kept = intervals.join(touched, list(keys), "left_anti").select(intervals.columns)
    again = intervals.join(touched, list(keys), "left_semi").select(*wanted).unionByName(batch.select(*wanted))
    return kept.unionByName(change_intervals(again, keys, seq, cols, op, ts_ms))


def snapshot_handover(changes: DataFrame, at: int, keys: Sequence[str] = ("id",), seq: str = "lsn",
                      op: str = "op") -> DataFrame:
    """The table as it stood at position ``at`` as read events, then every later change.

    The position alone decides, not the arrival, so a change that reaches the log while the
    table is read is in the snapshot or follows it, never both.  Read events keep the position of
    the row's last change.  Adds ``phase`` (``snapshot`` or ``stream``).
    """
    cols = [c for c in changes.columns if c not in (*keys, seq, op)]
    rows = state_as_of(changes, F.col(seq) <= F.lit(at), keys, [seq], cols, op)
    later = distinct_changes(changes.where(F.col(seq) > F.lit(at)), keys, [seq])
    return rows.withColumn(op, F.lit("r")).withColumn("phase", F.lit("snapshot")).unionByName(
        later.withColumn("phase", F.lit("stream")))


def shorten_log(changes: DataFrame, cut: int, keys: Sequence[str] = ("id",), seq: str = "lsn", op: str = "op"
                ) -> DataFrame:
    """The log from position ``cut`` on: later changes as they are, and before them one read event for each row
    that was live at ``cut``, with the values and position of its last change.

    State at any position from ``cut`` on is the same as from the whole log.
    """
    rest = [c for c in changes.columns if c not in (*keys, seq, op)]
    baseline = state_as_of(changes, F.col(seq) <= F.lit(cut), keys, [seq], rest, op).withColumn(op, F.lit("r"))
    return baseline.select(*changes.columns).unionByName(
        distinct_changes(changes.where(F.col(seq) > F.lit(cut)), keys, [seq]))


def field_changes(changes: DataFrame, fields: Sequence[str], key: str = "id", seq: str = "lsn", op: str = "op",
                  keep: Sequence[str] = ("tx_id", "ts_ms")) -> DataFrame:
    """One row per change and field (text) whose value it changed: ``field``, ``old_value`` and ``new_value``.

    Before a key's first change and after a delete all its fields are null.  Null equals null.
    """
    ch = distinct_changes(changes, [key], [seq])
    for f in fields:
        ch = ch.withColumn(f, F.when(F.col(op) != "d", F.col(f)))
    order = KeyedOrder(ch, [key], [seq], hot=hot_keys(changes.select(key), [key]))
    rows = order.neighbours(order.df, list(fields), nxt=None)
    each = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"_prev.{f}").alias("old_value"), F.col(f).alias("new_value"))
                     for f in fields))
    return rows.select(key, seq, op, *keep, F.inline(each)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def evolve_schema(*versions: DataFrame) -> DataFrame:
    """Read tables written before and after columns were added as one table: columns are
    matched by name and a column missing from older rows is null there."""
    out = versions[0]
    for v in versions[1:]:
        out = out.unionByName(v, allowMissingColumns=True)
    return out
