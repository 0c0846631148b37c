"""Set-based table mutations: insert with serial ids, update and delete by key, key
matching, constraint checks, merging staged requests, key sampling and key-list arithmetic.

Row-at-a-time DML (``INSERT ... RETURNING id``, ``UPDATE ... WHERE id = %s``) becomes joins
and aggregates over whole batches.  Each mutation returns the new table; the ones that
publish their effect also return the change rows they caused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.keyed import KeyedOrder, hot_keys
from rowtide.operators.sequence import number_rows


def max_key(*frames_and_cols: tuple[DataFrame, str]):
    """The greatest key used anywhere (one small aggregate per frame), so fresh ids never
    reuse a deleted one."""
    best = None
    for df, c in frames_and_cols:
        v = df.agg(F.max(c).alias("m")).first()["m"]
        if v is not None and (best is None or v > best):
            best = v
    return best if best is not None else 0


def insert_rows(rows: DataFrame, key: str, last_id: int, order_by: Sequence[str]) -> DataFrame:
    """Give ``rows`` fresh serial ids ``last_id + 1, + 2, ...`` in ``order_by`` order."""
    numbered = number_rows(rows.drop(key), order_by, out="_n", start=1)
    return numbered.withColumn(key, F.lit(last_id) + F.col("_n")).drop("_n")


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """Per key, the row that is last in ``order`` (a partial aggregate, skew-safe)."""
    rec = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])
    return rows.groupBy(*keys).agg(F.max(rec).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def update_rows(table: DataFrame, updates: DataFrame, keys: Sequence[str], set_cols: Sequence[str],
                order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``set_cols`` by key; the last update of a key in ``order`` wins.

    A null in the update overwrites (this is why ``coalesce`` is not used).  Keys absent
    from the table change nothing.  Returns the new table and one ``u`` change per updated
    row.
    """
    win = latest_per_key(updates, keys, order, list(set_cols)).withColumn("_hit", F.lit(True))
    j = table.join(win.select(*keys, "_hit", *[F.col(c).alias(f"_new_{c}") for c in set_cols]),
                   list(keys), "left")
    cols = []
    for c in table.columns:
        if c in set_cols:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    new = j.select(*cols, F.coalesce(F.col("_hit"), F.lit(False)).alias("_hit"))
    changes = new.where("_hit").drop("_hit").withColumn("op", F.lit("u"))
    return new.drop("_hit"), changes


def delete_rows(table: DataFrame, key_df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Delete rows whose keys appear in ``key_df``; repeats and unknown keys do nothing.
    Returns the survivors and one ``d`` change per removed row."""
    k = key_df.select(*keys).dropna(how="any", subset=list(keys))
    survivors = table.join(k, list(keys), "left_anti")
    removed = table.join(k, list(keys), "left_semi").withColumn("op", F.lit("d"))
    return survivors, removed


def match_keys(table: DataFrame, key_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose keys appear in ``key_df``, each once (a semi join)."""
    return table.join(key_df.select(*keys), list(keys), "left_semi")


def sample_keys(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Exactly ``min(k, n)`` distinct keys without replacement, repeatable for a seed.

    Keys are ranked by the MD5 digest of ``"<seed>:<key>"`` (ties by key); the top ``k`` are
    selected with a per-partition top-k and a final merge, never a global sort.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    ranked = df.select(key).distinct().withColumn("_h", digest).orderBy("_h", key).limit(k)
    w = Window.orderBy("_h", key)
    return ranked.select(key, F.row_number().over(w).alias("rank"))


def union_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Concatenate two key multisets; one row per key with its number of copies."""
    return a.select(key).unionByName(b.select(key)).groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"))


def remaining_keys(a: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """Remove one occurrence from ``a`` per occurrence in ``removed`` (multiset difference).

    Equivalent to ``a.exceptAll(removed)`` followed by a count per key, computed as one
    aggregate of +1/-1 weights instead of replicating rows.
    """
    w = a.select(key, F.lit(1).alias("_w")).unionByName(removed.select(key, F.lit(-1).alias("_w")))
    agg = w.groupBy(key).agg(F.sum("_w").alias("copies"), F.max("_w").alias("_in_a"))
    return agg.where((F.col("_in_a") == 1) & (F.col("copies") > 0)).select(
        key, F.col("copies").cast("bigint").alias("copies"))


def constraint_violations(requests: DataFrame, key: str = "id", name: str = "name",
                          max_length: int = 100, action: str = "action", group: str = "batch_no",
                          request_id: str = "request_id") -> DataFrame:
    """One row per staged request and broken rule of the target's key, NOT NULL and length
    constraints.

    ``key_null``: an update or delete without a key.  ``key_repeated``: an insert or update
    whose key occurs in more than one insert or update of its batch (found with an
    aggregate and a join, not a per-key window).  ``name_null`` and ``name_too_long``
    (counted in code points) for inserts and updates.
    """
    writes = F.col(action).isin("insert", "update")
    dup = (requests.where(writes & F.col(key).isNotNull())
           .groupBy(group, key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select(group, key, F.lit(True).alias("_dup")))
    r = requests.join(dup, [group, key], "left")
    rules = F.array(
        F.when(F.col(action).isin("update", "delete") & F.col(key).isNull(), F.lit("key_null")),
        F.when(writes & F.col("_dup"), F.lit("key_repeated")),
        F.when(writes & F.col(name).isNull(), F.lit("name_null")),
        F.when(writes & (F.char_length(F.col(name)) > max_length), F.lit("name_too_long")),
    )
    return (r.select(request_id, F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule")))


def merge_requests(table: DataFrame, requests: DataFrame, rejected: DataFrame, last_id: int,
                   key: str = "id", set_cols: Sequence[str] = ("name", "email", "plan"),
                   order: Sequence[str] = ("requested_at", "request_id"),
                   defaults: dict | None = None, stamp: str = "updated_at",
                   action: str = "action", request_id: str = "request_id", stage: str | None = None):
    """Apply staged insert, update and delete requests in order, as a sequence of DML
    statements would, but for all keys at once.

    ``rejected`` lists request ids to refuse (with a ``rule``).  Inserts without a key get
    ``last_id`` plus their rank; an insert of a live key is refused (``key_exists``); an
    update or delete of a key that is not live does nothing.  Per key the liveness before
    each request follows from the last insert or delete before it, which a running
    ``last(..., ignorenulls)`` gives without replaying the sequence.  Returns the new table,
    the applied changes (``c``, ``u``, ``d``) and the refused requests with their reason.
    ``stage`` names a folder where the per-request decisions are written once and shared by
    the three results.
    """
    defaults = defaults or {}
    ok = requests.join(rejected.select(request_id).distinct(), request_id, "left_anti")
    fresh = ok.where((F.col(action) == "insert") & F.col(key).isNull())
    fresh = insert_rows(fresh, key, last_id, list(order))
    keyed = ok.where(F.col(key).isNotNull()).unionByName(fresh.select(*ok.columns))

    start = table.select(key, F.lit(True).alias("_init"))
    ev = keyed.join(start, key, "left")
    marker = F.when(F.col(action) == "insert", F.lit(True)).when(F.col(action) == "delete", F.lit(False))
    ko = KeyedOrder(ev.withColumn("_m", marker), [key], list(order), hot=hot_keys(requests.select(key), [key]))
    ev = ko.running_last(ko.df, "_m", "_prev", inclusive=False).drop("_b", "_hot")
    live_before = F.coalesce(F.col("_prev"), F.col("_init"), F.lit(False))
    applied = (((F.col(action) == "insert") & ~live_before)
               | (F.col(action).isin("update", "delete") & live_before))
    ev = ev.withColumn("_applied", applied).withColumn("_live_before", live_before)
    if stage is not None:
        # Every request's decision is written once; the table, the changes and the refusals
        # below are all read from it instead of recomputing the ordered scan three times.
        ev.write.mode("errorifexists").parquet(stage)
        ev = ev.sparkSession.read.parquet(stage)

    done = ev.where("_applied")
    changes = done.select(
        request_id, key, F.when(F.col(action) == "insert", F.lit("c"))
        .when(F.col(action) == "update", F.lit("u")).otherwise(F.lit("d")).alias("op"),
        *set_cols, *[c for c in order if c != request_id])
    refused = ev.where((F.col(action) == "insert") & F.col("_live_before")).select(
        request_id, F.lit("key_exists").alias("rule"))
    refused = refused.unionByName(rejected.select(request_id, "rule"))

    rec = F.struct(*[F.col(c) for c in order], F.col(action).alias("_act"),
                   *[F.col(c) for c in set_cols])
    last = done.groupBy(key).agg(
        F.max(rec).alias("_last"),
        F.max((F.col(action) == "insert").cast("int")).alias("_ins"))
    j = table.join(last, key, "full_outer")
    has = F.col("_last").isNotNull()
    live = F.when(has, F.col("_last._act") != "delete").otherwise(F.lit(True))
    out_cols = []
    for c in table.columns:
        if c == key:
            out_cols.append(F.col(key))
        elif c in set_cols:
            out_cols.append(F.when(has, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp:
            out_cols.append(F.when(has, F.col(f"_last.{order[0]}")).otherwise(F.col(c)).alias(c))
        elif c in defaults:
            out_cols.append(F.when(F.col("_ins") == 1, F.lit(defaults[c])).otherwise(F.col(c))
                            .cast(table.schema[c].dataType).alias(c))
        else:
            out_cols.append(F.col(c))
    new = j.where(live).select(*out_cols)
    return new, changes, refused
