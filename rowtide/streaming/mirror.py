"""Mirrors: the latest state of every row, kept current as changes stream in.

A stored mirror is a ``Deltas`` table: each micro-batch appends the deciding change of every key it
touches, and reading picks the latest one per key.  Deletes stay as markers with their log
position, so an older change that arrives late never revives a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from rowtide.functions.messages import LIVE_OPS
from rowtide.operators import envelope, history
from rowtide.sinks.deltas import Deltas
from rowtide.sinks.tables import overwrite_partition


def _start(stream: DataFrame, mode: str, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


# ---------------------------------------------------------------- typed change logs

def change_mirror(spark: SparkSession, table: str, columns: str, location: str, keys: Sequence[str] = ("id",),
                  seq: Sequence[str] = ("lsn",), cols: Sequence[str] = ("name", "email", "tier", "ts_ms"),
                  compact_every: int = 50) -> Deltas:
    """A mirror of a typed change log; reading gives the deciding change of each key."""
    return Deltas(spark, table, columns, location, lambda rows: history.state_markers(rows, keys, seq, cols),
                  compact_every)


def mirror_merge_per_batch(stream: DataFrame, mirror: Deltas, checkpoint: str, trigger: dict | None = None
                           ) -> StreamingQuery:
    """Merge each micro-batch of a change stream into a stored mirror."""
    return _start(stream, "append", mirror.write, checkpoint, trigger)


def latest_per_key_stream(stream: DataFrame, keys: Sequence[str] = ("id",), seq: Sequence[str] = ("lsn",),
                          cols: Sequence[str] = ("name", "email", "tier", "ts_ms"), op: str = "op") -> DataFrame:
    """Streaming form of the current state: per key the change with the greatest seq seen so
    far, deletes included, held in the streaming state store.  Emit it in update mode."""
    return history.state_markers(stream, keys, seq, cols, op)


def mirror_stream(latest: DataFrame, mirror: Deltas, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the keys that each micro-batch updated (see ``latest_per_key_stream``) into a stored mirror."""
    return _start(latest, "update", mirror.write, checkpoint, trigger)


def live_rows(mirror: DataFrame, op: str = "op") -> DataFrame:
    return mirror.where(F.col(op).isin(*LIVE_OPS))


# ---------------------------------------------------------------- running totals

def group_moves(stream: DataFrame, group: str, key: str = "id", seq: str = "lsn", op: str = "op") -> DataFrame:
    """How each micro-batch changes the number of live rows per ``group``: rows of the group, ``n`` = +1 or -1.

    The state store holds one small row per key, its latest position and group, so late and
    repeated changes move nothing.  ``group`` is a string column, ``key`` and ``seq`` are bigint.
    """
    def move(_, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = state.get if state.exists else (None, False, None)
        newest = old
        for part in parts:
            for at, kind, value in zip(part[seq].tolist(), part[op], part[group]):
                if newest[0] is None or at > newest[0]:
                    newest = (at, kind in LIVE_OPS, value if kind in LIVE_OPS and isinstance(value, str) else None)
        state.update(newest)
        if old[1:] != newest[1:]:
            moves = [(old[2], -1)] * old[1] + [(newest[2], 1)] * newest[1]
            yield pd.DataFrame(moves, columns=[group, "n"]).astype({group: object, "n": "int64"})

    return stream.select(key, seq, op, group).groupBy(key).applyInPandasWithState(
        move, f"`{group}` string, n bigint", "seq bigint, live boolean, grp string", "update", "NoTimeout")


def group_totals(spark: SparkSession, table: str, location: str, group: str, compact_every: int = 50) -> Deltas:
    """Totals per group as the sum of what each micro-batch changed."""
    return Deltas(spark, table, f"{group} STRING, n BIGINT", location,
                  lambda rows: rows.groupBy(group).agg(F.sum("n").alias("n")), compact_every)


def keep_totals(moves: DataFrame, totals: Deltas, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the moves of each micro-batch (see ``group_moves``) to the stored totals; a retry counts nothing twice."""
    return _start(moves, "update", totals.write, checkpoint, trigger)


# ---------------------------------------------------------------- raw messages of any shape

def message_mirror(spark: SparkSession, table: str, row_struct: str, location: str, compact_every: int = 50) -> Deltas:
    """A mirror of a table whose changes come as messages of any shape, with the few messages
    per key that decide its row.  Micro-batches must follow each other in offset order, as a
    topic is read."""
    return Deltas(spark, table, f"id BIGINT, offset BIGINT, shape STRING, op STRING, lsn BIGINT, after {row_struct}",
                  location, envelope.deciding_messages, compact_every)


def merge_messages(parsed: DataFrame, batch_id: int, mirror: Deltas, quarantine: str | None = None) -> None:
    """Merge one micro-batch of parsed messages into a message mirror; invalid ones go to
    ``quarantine`` (raw key and value) when given."""
    parsed = envelope.without_parsed_text(parsed).persist()
    try:
        if quarantine:
            overwrite_partition(parsed.where(F.col("shape") == "invalid"), quarantine, "batch_id", batch_id)
        mirror.write(envelope.valid(parsed), batch_id)
    finally:
        parsed.unpersist()
