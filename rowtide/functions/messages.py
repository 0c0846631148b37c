"""Column expressions over captured change messages.

A captured message is a key and a value, both bytes (or text once landed). The value is
normally a JSON change envelope ``{"before", "after", "source", "op", "ts_ms", "transaction"}``,
but a topic can also carry the same envelope wrapped as ``{"schema": ..., "payload": ...}``,
the bare new row ("flat", when the connector flattens records), a tombstone (a null value
that tells log compaction to drop the key) or malformed text.  Everything here is a
built-in Spark expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row shapes of the captured source tables, as DDL.  ``id`` is the primary key of each.
USERS_ROW = "id BIGINT, name STRING, email STRING"
TEAMS_ROW = "id BIGINT, name STRING, owner_id BIGINT"
SESSIONS_ROW = "id BIGINT, user_id BIGINT, user_agent STRING, started_at BIGINT"
CONTACTS_ROW = "id BIGINT, full_name STRING, phone STRING, city STRING"
KEY_ONLY_ROW = "id BIGINT"

# The fields of the envelope's ``source`` block that the queries use.
SOURCE_DDL = (
    "STRUCT<db: STRING, schema: STRING, table: STRING, txId: BIGINT, lsn: BIGINT, "
    "ts_ms: BIGINT, snapshot: STRING>"
)

OPS = ("c", "u", "d", "r")
LIVE_OPS = ("c", "u", "r")

LABELS = ("envelope", "wrapped", "flat", "tombstone", "invalid")


def _row_struct(row_ddl: str) -> str:
    fields = [f.strip().split(None, 1) for f in row_ddl.split(",")]
    return "STRUCT<" + ", ".join(f"{n}: {t}" for n, t in fields) + ">"


def envelope_schema(row_ddl: str) -> str:
    """DDL for one ``from_json`` pass that reads every message shape at once.

    The bare envelope fields sit at the top level, the wrapped envelope under ``payload``,
    and the row's own fields also at the top level for flat messages.
    """
    row = _row_struct(row_ddl)
    env = f"before {row}, after {row}, source {SOURCE_DDL}, op STRING, ts_ms BIGINT"
    payload = (
        f"payload STRUCT<before: {row}, after: {row}, source: {SOURCE_DDL}, "
        f"op: STRING, ts_ms: BIGINT>"
    )
    top = ", ".join(
        f.strip() for f in row_ddl.split(",") if f.strip().split()[0] not in
        ("before", "after", "source", "op", "ts_ms", "payload")
    )
    return f"{env}, {payload}, {top}"


def utf8_text(col: Column | str) -> Column:
    """Bytes taken as UTF-8 text unchanged (invalid sequences pass through); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def strict_objects(df: DataFrame, text: Column, ddl: str) -> DataFrame:
    """Add ``_t``, the text, and ``_p``, the text parsed as one JSON object, null if it is anything else.

    Spark's parser stops after the first value, so text followed by more would pass.  Here the
    text is parsed between a name and a closing field, which must be found too, and must also
    be the only element of an array, which text that closes the wrapper itself is not.

    Each step runs inside a one-row generator, so the text is parsed once however often the parsed
    fields are used: filters on them stop above it, and the optimizer cannot push them down as many
    separate partial re-parses of the text.
    """
    wrapped = F.from_json(
        F.concat(F.lit('{"w":'), text, F.lit(',"e":1}')), f"w STRUCT<{_colons(ddl)}>, e INT",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    single = F.json_array_length(F.concat(F.lit("["), F.col("_t"), F.lit("]"))) == 1
    once = df.select("*", F.inline(F.array(F.struct(text.alias("_t"), wrapped.alias("_w")))))
    whole = F.when((F.col("_w.e") == 1) & single, F.col("_w.w"))
    return once.select("*", F.inline(F.array(F.struct(whole.alias("_p"))))).drop("_w")


def _colons(ddl: str) -> str:
    """Top-level ``name TYPE`` fields as the ``name: TYPE`` fields of a struct."""
    out, depth, start = [], 0, 0
    for i, c in enumerate(ddl + ","):
        depth += (c == "<") - (c == ">")
        if c == "," and not depth:
            name, kind = ddl[start:i].split(None, 1)
            out.append(f"{name}: {kind}")
            start = i + 1
    return ", ".join(out)


def key_id(key_text: Column, field: str = "id") -> Column:
    """The integer key field of a JSON message key such as ``{"id":42}``."""
    return F.from_json(key_text, f"{field} BIGINT")[field]


def _envelope_ok(op: Column, before: Column, after: Column) -> Column:
    needed = F.when(op == F.lit("d"), before["id"]).otherwise(after["id"])
    return op.isin(*OPS) & needed.isNotNull()


def message_label(text: Column, parsed: Column) -> Column:
    """Label a message by the first matching rule.

    1. a null value is a ``tombstone``;
    2. text that is not UTF-8 or not a JSON object is ``invalid``;
    3. a known op whose needed row (``before`` for d, else ``after``) has an integer id
       is an ``envelope``;
    4. the same under a top-level ``payload`` object is ``wrapped``;
    5. a top-level integer ``id`` is ``flat``;
    6. anything else is ``invalid``.
    """
    # Text that is not one JSON object (empty, truncated, an array, the literal null) parses
    # to a struct of nulls and so fails rules 3 to 5 below; no second parse is needed.
    valid_text = F.call_function("is_valid_utf8", text)
    p = parsed["payload"]
    return (
        F.when(text.isNull(), F.lit("tombstone"))
        .when(~valid_text, F.lit("invalid"))
        .when(_envelope_ok(parsed["op"], parsed["before"], parsed["after"]), F.lit("envelope"))
        .when(_envelope_ok(p["op"], p["before"], p["after"]), F.lit("wrapped"))
        .when(parsed["id"].isNotNull(), F.lit("flat"))
        .otherwise(F.lit("invalid"))
    )


def parse_messages(df, row_ddl: str, value_text: Column, key_text: Column | None = None):
    """Add the normalised change columns of each message.

    Adds ``shape`` (the label), ``op``, ``id``, ``before``, ``after`` (structs of the row
    shape), ``lsn``, ``tx_id``, ``ts_ms``, ``source_ts_ms``, ``source_schema`` and
    ``source_table``.  Envelope fields are read from ``payload`` when wrapped; a flat message
    becomes an upsert (op ``u``) of its top-level row; a tombstone takes its id from the key.
    """
    row_fields = [f.strip().split()[0] for f in row_ddl.split(",")]
    out = strict_objects(df, value_text, envelope_schema(row_ddl))
    out = out.withColumn("shape", message_label(F.col("_t"), F.col("_p"))).drop("_t")
    p = F.col("_p")
    env = F.col("shape") == F.lit("envelope")
    wrp = F.col("shape") == F.lit("wrapped")

    def pick(field: str) -> Column:
        return F.when(env, p[field]).when(wrp, p["payload"][field])

    flat_row = F.struct(*[p[f].alias(f) for f in row_fields])
    out = out.select(
        "*",
        F.when(F.col("shape") == "flat", F.lit("u")).otherwise(pick("op")).alias("op"),
        pick("before").alias("before"),
        F.when(F.col("shape") == "flat", flat_row).otherwise(pick("after")).alias("after"),
        pick("source").alias("_src"),
        pick("ts_ms").alias("ts_ms"),
    )
    tomb_id = key_id(key_text) if key_text is not None else F.lit(None).cast("bigint")
    out = out.withColumn(
        "id",
        F.when(F.col("shape") == "tombstone", tomb_id)
        .when(F.col("op") == "d", F.col("before.id"))
        .otherwise(F.col("after.id")),
    )
    return (
        out.withColumn("lsn", F.col("_src.lsn"))
        .withColumn("tx_id", F.col("_src.txId"))
        .withColumn("source_ts_ms", F.col("_src.ts_ms"))
        .withColumn("source_schema", F.col("_src.schema"))
        .withColumn("source_table", F.col("_src.table"))
        .drop("_p", "_src")
    )


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp (instant), independent of the session time zone."""
    return F.timestamp_millis(ms)


def floor_hour(ts: Column) -> Column:
    """Start of the whole UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def floor_hour_millis(ms: Column) -> Column:
    return F.timestamp_seconds(F.floor(ms / 3_600_000) * 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def first_line(text: Column) -> Column:
    """Text up to, not including, its first line break; the whole text when there is none."""
    return F.substring_index(text, "\n", 1)
