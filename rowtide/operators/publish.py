"""Producing change messages: envelopes, message keys, topic names and tombstones.

These do in bulk what a capture connector and its JSON converter do one row at a time, so a
change DataFrame -- from a typed log, a snapshot diff or a bulk mutation -- can be published
as topic-shaped records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON options that write a null field as null instead of omitting it.
EXPLICIT_NULLS = {"ignoreNullFields": "false"}


def row_object(cols: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def null_row(keys: Sequence[str], cols: Sequence[tuple[str, str]]) -> Column:
    """A row holding only its keys, other fields null (a delete's key-only before image)."""
    return F.struct(*[F.col(k) for k in keys], *[F.lit(None).cast(t).alias(n) for n, t in cols])


def encode_envelope(before: Column, after: Column, source: Column, op: Column,
                    ts_ms: Column, transaction: bool = True) -> Column:
    """The bare JSON change envelope, every field present and nulls written as null.
    ``transaction`` adds the (null) transaction block a log-based connector writes."""
    fields = [before.alias("before"), after.alias("after"), source.alias("source"), op.alias("op"),
              ts_ms.alias("ts_ms")]
    if transaction:
        fields.append(F.lit(None).cast("string").alias("transaction"))
    return F.to_json(F.struct(*fields), EXPLICIT_NULLS)


def source_block(db: str, schema: str, table: str, lsn: Column | None = None,
                 tx_id: Column | None = None) -> Column:
    fields = [F.lit(db).alias("db"), F.lit(schema).alias("schema"), F.lit(table).alias("table")]
    if lsn is not None:
        fields.append(lsn.alias("lsn"))
    if tx_id is not None:
        fields.append(tx_id.alias("txId"))
    return F.struct(*fields)


def message_key(keys: Sequence[str]) -> Column:
    """The JSON message key, e.g. ``{"id":42}``: every change of a row shares it."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def topic_name(prefix: str, schema: str, table: str) -> Column:
    return F.concat_ws(".", F.lit(prefix), F.lit(schema), F.lit(table))


def add_tombstones(records: DataFrame, op: str = "op") -> DataFrame:
    """Follow each delete with a tombstone for the same key.

    Adds ``is_tombstone``; a tombstone copies the delete's columns except that ``op`` (and
    any column listed as a value) is null.  The row count becomes changes plus deletes.
    """
    flags = F.when(F.col(op) == "d", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    out = records.withColumn("is_tombstone", F.explode(flags))
    return out.withColumn(op, F.when(F.col("is_tombstone"), F.lit(None).cast("string")).otherwise(F.col(op)))


def partition_for(key: Column, partitions: int) -> Column:
    """The topic partition of a message key: every record of one key lands in one partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def route_changes(changes: DataFrame, prefix: str, schema: str, table: str,
                  keys: Sequence[str] = ("id",)) -> DataFrame:
    """Add ``msg_key`` (the JSON key every change of a row shares) and ``topic``
    (``prefix.schema.table``)."""
    return changes.withColumn("msg_key", message_key(keys)).withColumn("topic", topic_name(prefix, schema, table))
