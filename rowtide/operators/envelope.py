"""Operators over captured messages: classification, typed change rows, new-row
extraction, table filters, per-key ordering and state rebuilt from a topic.

Messages of one key live in one topic partition, so per-key order is offset order.  A
change envelope carries its own log position (``source.lsn``); flat rows and tombstones do
not, and borrow the position of the nearest earlier message of their key that has one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.messages import LIVE_OPS, key_id, parse_messages, utf8_text
from rowtide.operators.keyed import KeyedOrder, hot_keys, known, rows_per_range

# Sorts below every real log position: the place of a message with no known position.
LOWEST_LSN = -(2 ** 63)


def parse_topic(records: DataFrame, row_ddl: str) -> DataFrame:
    """Typed change columns for raw topic records (``key``/``value`` bytes)."""
    return parse_messages(records, row_ddl, utf8_text("value"), utf8_text("key"))


def parse_landed(landed: DataFrame, row_ddl: str) -> DataFrame:
    """Typed change columns for landed rows (``key``/``json_value`` text)."""
    return parse_messages(landed, row_ddl, F.col("json_value"), F.col("key"))


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("shape") != "invalid")


def without_parsed_text(parsed: DataFrame) -> DataFrame:
    """The raw key and value kept for invalid messages only; the others are typed columns by now."""
    bad = F.col("shape") == "invalid"
    return parsed.withColumns({c: F.when(bad, F.col(c)) for c in ("key", "value")})


def split_invalid(records: DataFrame, row_ddl: str) -> tuple[DataFrame, DataFrame]:
    """Split raw topic records into the ones to keep (unchanged, tombstones included) and
    the malformed ones to quarantine (raw key and value bytes).  Every record is in exactly
    one of the two."""
    labelled = parse_topic(records, row_ddl).select(*records.columns, "shape")
    kept = labelled.where(F.col("shape") != "invalid").drop("shape")
    bad = labelled.where(F.col("shape") == "invalid").drop("shape")
    return kept, bad


def table_of(parsed: DataFrame) -> Column:
    """The source table ``schema.table`` of a message: from the envelope's source block, or
    the last two dot-separated parts of the topic for flat rows and tombstones."""
    from_topic = F.regexp_extract(F.col("topic"), r"([^.]*\.[^.]*)$", 1)
    return F.when(F.col("shape").isin("envelope", "wrapped"),
                  F.concat_ws(".", F.col("source_schema"), F.col("source_table"))).otherwise(from_topic)


def include_tables(parsed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Messages of the listed source tables (exact, case-sensitive names)."""
    return valid(parsed).where(table_of(parsed).isin(*names))


def unwrap_new_state(parsed: DataFrame, row_cols: Sequence[str], deletes: str = "drop",
                     drop_tombstones: bool = False) -> DataFrame:
    """Replace each change with its new row, like a new-record-state transform.

    ``deletes="drop"`` removes delete events; ``"flag"`` keeps them as rows marked with
    ``is_delete``.  Tombstones are kept (``is_tombstone``) unless ``drop_tombstones``.
    """
    v = valid(parsed)
    if deletes == "drop":
        v = v.where(~(F.col("shape").isin("envelope", "wrapped") & (F.col("op") == "d")))
    if drop_tombstones:
        v = v.where(F.col("shape") != "tombstone")
    out = v.select(
        *[c for c in v.columns if c not in ("before", "after")],
        *[F.col(f"after.{c}").alias(c) for c in row_cols if c != "id"],
        (F.col("shape") == "tombstone").alias("is_tombstone"))
    if deletes == "flag":
        out = out.withColumn("is_delete", F.col("op") == "d")
    return out


def with_effective_lsn(parsed: DataFrame, key: str = "id", hot: DataFrame | None = None) -> DataFrame:
    """Add ``eff_lsn``: a message's own log position, or for a flat row or tombstone the
    position of the nearest earlier-offset message of the same key that has one (null when
    none, which sorts lowest)."""
    ko = KeyedOrder(parsed, [key], ["offset"], hot=hot)
    out = ko.running_last(ko.df, "lsn", "_carried")
    return out.withColumn("eff_lsn", F.coalesce(F.col("lsn"), F.col("_carried"))).drop("_carried", "_b", "_hot")


def _ordering_columns(parsed: DataFrame, key: str) -> DataFrame:
    """The valid messages with what their order and the rows they leave depend on, without the raw text."""
    return valid(parsed).select(key, "offset", "shape", "op", "lsn", "after")


def _order_key() -> list[Column]:
    return [F.coalesce(F.col("eff_lsn"), F.lit(LOWEST_LSN)).alias("_o1"), F.col("offset").alias("_o2")]


def is_live_message() -> Column:
    return (F.col("shape") == "flat") | (F.col("shape").isin("envelope", "wrapped") & F.col("op").isin(*LIVE_OPS))


def current_from_messages(parsed: DataFrame, row_cols: Sequence[str], key: str = "id",
                          hot: DataFrame | None = None) -> DataFrame:
    """Rebuild the current table from messages of any shape, order of arrival or redelivery.

    Messages are ordered per key by effective log position, then offset; the last one
    decides: a live op or a flat row leaves its row, a delete or tombstone leaves none.
    Returns the key, the row's columns and ``lsn`` (the effective position).
    """
    v = with_effective_lsn(_ordering_columns(parsed, key), key, hot)
    rec = F.struct(*_order_key(), is_live_message().alias("_live"), F.col("eff_lsn"),
                   *[F.col(f"after.{c}").alias(c) for c in row_cols if c != key])
    last = v.groupBy(key).agg(F.max(rec).alias("_l"))
    return last.where(F.col("_l._live")).select(
        key, *[F.col(f"_l.{c}").alias(c) for c in row_cols if c != key], F.col("_l.eff_lsn").alias("lsn"))


def deciding_messages(parsed: DataFrame, key: str = "id") -> DataFrame:
    """The at most three messages per key that still matter once later ones have arrived.

    These are the one that decides so far, the latest one (its log position is what a later flat row or
    tombstone borrows), and the latest one that has no position yet and may get one from earlier
    messages.  Positions that were borrowed are kept as ``lsn``, so the rest of the topic is not
    needed to order these messages again.
    """
    v = with_effective_lsn(parsed.select(key, "offset", "shape", "op", "lsn", "after"), key)
    rec = lambda *order: F.max(F.struct(*order, F.struct(
        "offset", "shape", "op", F.col("eff_lsn").alias("lsn"), "after").alias("_m")))["_m"]
    placed = F.col("eff_lsn").isNotNull()
    most = v.groupBy(key, placed.alias("_placed")).agg(
        F.array_distinct(F.array(rec("eff_lsn", "offset"), rec("offset"))).alias("_few"))
    return most.select(key, F.inline("_few"))


def as_of_join(probes: DataFrame, probe_key: str, probe_pos: str, parsed: DataFrame,
               value: str, key: str = "id", hot: DataFrame | None = None) -> DataFrame:
    """For each probe ``(probe_key, probe_pos)``, the keyed row's ``value`` as it stood at
    that log position: set by the key's last message with effective position at most
    ``probe_pos``; null when that message removes the row or there is none.

    Point-in-time join without a range join: probes and messages are unioned, sorted per
    key by position (messages before probes at equal positions) and a running
    ``last(..., ignorenulls)`` carries the state forward onto each probe.
    """
    v = with_effective_lsn(_ordering_columns(parsed, key), key, hot)
    events = v.select(
        F.col(key).alias("_k"), F.coalesce(F.col("eff_lsn"), F.lit(LOWEST_LSN)).alias("_p"),
        F.lit(0).alias("_kind"), F.col("offset").alias("_off"),
        F.struct(is_live_message().alias("live"), F.col(f"after.{value}").alias("v")).alias("_state"))
    pr = probes.select(
        F.col(probe_key).alias("_k"), F.col(probe_pos).alias("_p"), F.lit(1).alias("_kind"),
        F.lit(0).cast("bigint").alias("_off"),
        F.lit(None).cast("struct<live:boolean,v:string>").alias("_state"), *probes.columns)
    allrows = events.unionByName(pr, allowMissingColumns=True)
    ko_hot = None
    if hot is not None:
        probe_heat = hot_keys(probes.select(F.col(probe_key).alias("_k")), ["_k"])
        ko_hot = (hot.select(F.col(key).alias("_k"), "_n").unionByName(probe_heat)
                  .groupBy("_k").agg(F.sum("_n").alias("_n")))
    ko = KeyedOrder(allrows, ["_k"], ["_p", "_kind", "_off"], hot=ko_hot)
    carried = ko.running_last(ko.df, "_state", "_s")
    return carried.where(F.col("_kind") == 1).select(
        *probes.columns, F.when(F.col("_s.live"), F.col("_s.v")).alias(f"{value}_at"))


def restore_before(parsed: DataFrame, row_cols: Sequence[str], key: str = "id",
                   hot: DataFrame | None = None) -> DataFrame:
    """Fill in the full previous row of updates and deletes from the key's history.

    Messages are ordered per key by effective position, then offset; tombstones are left out.
    The previous change of a message is the nearest earlier one with a different log
    position (redelivered copies share one).  Runs of equal positions are found with a lag,
    and the row just before a run is carried over the whole run.  Returns envelope and
    wrapped updates and deletes with ``before_<col>`` and ``restored``.
    """
    v = with_effective_lsn(valid(parsed).where(F.col("shape") != "tombstone"), key, hot)
    v = v.select("*", *_order_key())
    ko = KeyedOrder(v, [key], ["_o1", "_o2"], hot=hot)
    v = ko.neighbours(ko.df, [F.col("lsn"), F.col("op"), F.col("shape"),
                              *[F.col(f"after.{c}").alias(c) for c in row_cols]], prev="_prev", nxt=None)
    start = F.col("_prev").isNull() | ~F.col("_prev.lsn").eqNullSafe(F.col("lsn"))
    v = v.withColumn("_start_prev", F.when(start, F.col("_prev")))
    v = ko.running_last(v, "_start_prev", "_base")
    restored = F.col("_base").isNotNull() & (F.col("_base.op") != "d")
    out = v.where(F.col("shape").isin("envelope", "wrapped") & F.col("op").isin("u", "d"))
    return out.select(
        "*", *[F.when(restored, F.col(f"_base.{c}")).otherwise(F.col(f"before.{c}")).alias(f"before_{c}")
               for c in row_cols if c != key],
        restored.alias("restored"))


def typed_changes(parsed: DataFrame, row_cols: Sequence[str], key: str = "id") -> DataFrame:
    """Valid messages as flat typed change rows: coordinates, shape, op, key, log position,
    transaction, timestamps, and ``before_<col>`` / ``<col>`` for the row's other columns."""
    v = valid(parsed)
    other = [c for c in row_cols if c != key]
    return v.select(
        "partition", "offset", "shape", "op", key, "lsn", "tx_id", "ts_ms",
        F.timestamp_millis(F.col("source_ts_ms")).alias("commit_time"),
        *[F.col(f"before.{c}").alias(f"before_{c}") for c in other],
        *[F.col(f"after.{c}").alias(c) for c in other])


def hot_message_keys(records: DataFrame, field: str = "id", bucket_rows: int | None = None) -> DataFrame:
    """Hot keys of a topic counted on the raw message key (no value parsing), named by the
    key's integer field: a cheap stand-in for counting parsed ids.  They are counted once, in this call."""
    counts = records.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))  # each distinct key is parsed once
    ids = counts.groupBy(key_id(F.col("key").cast("string"), field).alias(field)).agg(F.sum("_n").alias("_n"))
    return known(ids.where(F.col("_n") > (bucket_rows or rows_per_range(records.sparkSession))))
