"""Small hand-built scenarios: a full create-update-delete cycle of one table, every message
shape, and the small building blocks.  All rows here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rowtide.functions.messages import USERS_ROW
from rowtide.operators import audit, capture, envelope, history, mutations, publish, raw
from rowtide.session import with_warehouse
from rowtide.sinks.tables import skip_empty
from rowtide.sources.tables import scan_table

# Five transactions against a users table: insert 5, update 5 (change 8 keeps its row as it
# was), delete 2, insert 3, update 6 (ids 1 and 8 end with the same name).
SCENARIO = [
    (1, 1, "c", 1, "Tove Arnesen"), (2, 1, "c", 2, "Imre Bakos"), (3, 1, "c", 3, "Yuki Fukuda"),
    (4, 1, "c", 4, "Nils Hedlund"), (5, 1, "c", 5, "Oona Virtanen"), (6, 2, "u", 1, "Sanjay Kulkarni"),
    (7, 2, "u", 2, "Freya Whitlock"), (8, 2, "u", 3, "Yuki Fukuda"), (9, 2, "u", 4, "Bram Jansen"),
    (10, 2, "u", 5, "Halima Odhiambo"), (11, 3, "d", 4, None), (12, 3, "d", 2, None),
    (13, 4, "c", 6, "Piotr Zawada"), (14, 4, "c", 7, "Greta Lindqvist"), (15, 4, "c", 8, "Emeka Nwosu"),
    (16, 5, "u", 1, "Aroha Ngata"), (17, 5, "u", 3, "Dmitri Orlov"), (18, 5, "u", 5, "Leila Haddad"),
    (19, 5, "u", 6, "Kofi Mensah"), (20, 5, "u", 7, "Wen Zhao"), (21, 5, "u", 8, "Aroha Ngata"),
]


@pytest.fixture()
def log(spark):
    rows = [(lsn, tx, op, i, name, 1_000 * lsn) for lsn, tx, op, i, name in SCENARIO]
    return spark.createDataFrame(rows, "lsn bigint, tx_id bigint, op string, id bigint, name string, ts_ms bigint")


def _state(df):
    return {r.id: r.name for r in df.collect()}


def test_scenario_state_and_history(spark, log):
    cols = ("name", "ts_ms")
    assert _state(history.current_state(log, cols=cols)) == {
        1: "Aroha Ngata", 3: "Dmitri Orlov", 5: "Leila Haddad", 6: "Kofi Mensah", 7: "Wen Zhao",
        8: "Aroha Ngata"}
    assert _state(history.state_as_of(log, F.col("lsn") <= 12, cols=cols)) == {
        1: "Sanjay Kulkarni", 3: "Yuki Fukuda", 5: "Halima Odhiambo"}
    h = history.row_history(log, cols=("name",))
    assert h.count() == 19 and h.where("is_current").count() == 6
    ops = {r.op: r.changes for r in audit.changes_by_operation(log).collect()}
    assert ops == {"c": 8, "u": 11, "d": 2}
    noop = {(r.lsn, r.id) for r in audit.noop_updates(log, cols=("name",)).collect()}
    assert noop == {(8, 3)}


def test_scenario_repeats_and_shuffles_do_not_change_state(spark, log):
    noisy = log.unionByName(log.where("lsn % 3 = 0")).orderBy(F.rand(7))
    assert _state(history.current_state(noisy, cols=("name", "ts_ms"))) == _state(
        history.current_state(log, cols=("name", "ts_ms")))


def test_scenario_any_split_applies_to_the_same_state(spark, log):
    cols = ("name", "ts_ms")
    whole = _state(history.current_state(log, cols=cols))
    for cut in (0, 5, 11, 12, 20, 21):
        state = history.state_markers(log.where(F.col("lsn") <= cut), cols=cols)
        new = history.apply_changes(state, log.where(F.col("lsn") > cut), cols=cols)
        assert _state(new.where(F.col("op").isin("r", "c", "u"))) == whole
    # an old update arriving after the delete must not revive the row
    late = spark.createDataFrame([(9, 2, "u", 4, "Bram Jansen", 9000)], log.schema)
    state = history.state_markers(log, cols=cols)
    assert 4 not in _state(history.apply_changes(state, late, cols=cols).where(F.col("op") != "d"))


def test_scenario_snapshot_diff(spark, log):
    cols = ("name", "ts_ms")
    at = lambda n: history.state_as_of(log, F.col("lsn") <= n, cols=cols).select("id", "name")
    d = {r.id: r.op for r in capture.diff_snapshots(at(5), at(10), ["id"], ["name"]).collect()}
    assert sorted(d.values()) == ["u", "u", "u", "u"]
    d = [r.op for r in capture.diff_snapshots(at(5), at(21), ["id"], ["name"]).collect()]
    assert sorted(d) == ["c", "c", "c", "d", "d", "u", "u", "u"]
    old, new = at(5), at(21)
    diff = capture.flatten_diff(capture.diff_snapshots(old, new, ["id"], ["name"]), ["id"], ["name"])
    applied = old.join(diff.select("id"), "id", "left_anti").unionByName(
        diff.where(F.col("op") != "d").select("id", "name"))
    assert _state(applied) == _state(new)


# Every message shape a topic may carry, with the label each must get (made-up values).
SHAPES = [
    (b'{"before":null,"after":{"id":1,"name":"Tove \xc3\x85rnesen"},"op":"c","ts_ms":1000}', "envelope"),
    (b'{"before":null,"after":{"id":1,"name":"Rhys Pritchard"},"op":"u","ts_ms":2000}', "envelope"),
    (b'{"before":{"id":1},"after":null,"op":"d","ts_ms":3000}', "envelope"),
    (b'{"after":{"id":2,"name":"Rhys Pritchard","city":"Lima"},"op":"r"}', "envelope"),
    (b'{"schema":{},"payload":{"after":{"id":3,"name":"Mina Sato"},"op":"c"}}', "wrapped"),
    (b'{"id":4,"name":"Jonas Weber"}', "flat"),
    (None, "tombstone"),
    (b"", "invalid"),
    (b"null", "invalid"),
    (b'{"op":', "invalid"),
    (b"[1,2,3]", "invalid"),
    (b'\xff\xfe{"op":"c"}', "invalid"),
    (b'{"after":{"id":"x","name":"Rhys Pritchard"},"op":"c"}', "invalid"),
    (b'{"after":{"id":5,"name":"Rhys Pritchard"},"op":"z"}', "invalid"),
    (b'{"after":{"id":5},"op":"C"}', "invalid"),
]


@pytest.fixture()
def messages(spark):
    rows = [(b'{"id":9}', v, "db.public.users", 0, i) for i, (v, _) in enumerate(SHAPES)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def test_every_shape_gets_its_label(spark, messages):
    got = {r.offset: r.shape for r in envelope.parse_topic(messages, USERS_ROW).collect()}
    assert got == {i: label for i, (_, label) in enumerate(SHAPES)}


def test_parsed_fields_of_each_shape(spark, messages):
    rows = {r.offset: r for r in envelope.parse_topic(messages, USERS_ROW).collect()}
    assert rows[0].after.name == "Tove Årnesen" and rows[0].op == "c" and rows[0].id == 1
    assert rows[2].id == 1 and rows[2].op == "d" and rows[2].after is None
    assert rows[4].op == "c" and rows[4].id == 3
    assert rows[5].op == "u" and rows[5].id == 4 and rows[5].after.name == "Jonas Weber"
    assert rows[6].op is None and rows[6].id == 9
    unwrapped = {r.offset for r in envelope.unwrap_new_state(envelope.parse_topic(messages, USERS_ROW),
                                                             ["id", "name", "email"]).collect()}
    assert unwrapped == {0, 1, 3, 4, 5, 6}


def test_encoded_change_parses_back(spark):
    rows = [(1, "u", 7, "Zoë Ng", None, 5000), (2, "d", 7, None, None, 6000)]
    ch = spark.createDataFrame(rows, "lsn bigint, op string, id bigint, name string, email string, ts_ms bigint")
    after = F.when(F.col("op") != "d", publish.row_object(["id", "name", "email"]))
    before = F.when(F.col("op") == "d", publish.null_row(["id"], [("name", "string"), ("email", "string")]))
    env = ch.select(publish.encode_envelope(before, after, publish.source_block("db", "public", "users",
                                                                                F.col("lsn")),
                                            F.col("op"), F.col("ts_ms")).alias("value"),
                    publish.message_key(["id"]).alias("key"))
    back = envelope.parse_messages(env, USERS_ROW, F.col("value"), F.col("key")).collect()
    assert [(r.op, r.id, r.lsn, r.after.name if r.after else None) for r in back] == [
        ("u", 7, 1, "Zoë Ng"), ("d", 7, 2, None)]
    assert json.loads(env.first().value)["after"] == {"id": 7, "name": "Zoë Ng", "email": None}


def test_mutations_on_small_table(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    upd = spark.createDataFrame([(2, None, 1), (2, "B", 2), (9, "x", 3)], "id bigint, name string, at int")
    new, changes = mutations.update_rows(table, upd, ["id"], ["name"], ["at"])
    assert _state(new) == {1: "a", 2: "B", 3: "c"} and changes.count() == 1
    keys = spark.createDataFrame([(1,), (1,), (None,), (7,)], "id bigint")
    survivors, removed = mutations.delete_rows(table, keys, ["id"])
    assert _state(survivors) == {2: "b", 3: "c"} and removed.count() == 1
    staged = spark.createDataFrame([(None, "n1", 2), (None, "n2", 1)], "id bigint, name string, at int")
    ins = {r.name: r.id for r in mutations.insert_rows(staged, "id", 10, ["at"]).collect()}
    assert ins == {"n2": 11, "n1": 12}
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id bigint")
    b = spark.createDataFrame([(1,), (3,), (3,), (4,)], "id bigint")
    assert {r.id: r.copies for r in mutations.remaining_keys(a, b, "id").collect()} == {1: 1, 2: 1}
    assert {r.id: r.copies for r in mutations.union_keys(a, b, "id").collect()} == {1: 3, 2: 1, 3: 3, 4: 1}
    sample = mutations.sample_keys(a, "id", 2, 7).collect()
    assert len(sample) == 2 and [r.rank for r in sample] == [1, 2]
    assert mutations.sample_keys(a, "id", 10, 7).count() == 3


def test_small_building_blocks(spark, messages, tmp_path):
    decoded = raw.decode_value(messages, keep_metadata=True)
    assert decoded.columns == ["json_value", "key", "topic", "partition", "offset"]
    assert decoded.where("json_value IS NULL").count() == 1
    clock = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
    stamped = raw.stamp_ingest_time(decoded, clock).select("event_time").distinct().collect()
    assert len(stamped) == 1
    assert raw.stamp_ingest_time(decoded).select("event_time").distinct().count() == 1
    old = spark.createDataFrame([(1, "a")], "id bigint, name string")
    new = spark.createDataFrame([(2, "b", "x@y")], "id bigint, name string, email string")
    both = history.evolve_schema(old, new)
    assert both.columns == ["id", "name", "email"] and both.where("email IS NULL").count() == 1
    seen = []
    guarded = skip_empty(lambda df, bid: seen.append(bid))
    guarded(old.limit(0), 0)
    guarded(old, 1)
    assert seen == [1]


def test_tables_are_read_through_a_named_catalog(spark, tmp_path):
    """The catalog is Spark's own one for databases, over a database that only this process sees."""
    url = "jdbc:derby:memory:catalog_test;create=true"
    spark.createDataFrame([(1, "a"), (2, None)], "id int, name string").write.jdbc(url, "people")
    catalog = {"impl": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog", "url": url,
               "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    session = with_warehouse(type(spark).builder, str(tmp_path), {"people_db": catalog},
                             {"fs.s3a.path.style.access": "true"}).getOrCreate()
    assert scan_table(session, "people_db.APP.PEOPLE").count() == 2
    assert session.conf.get("spark.hadoop.fs.s3a.path.style.access") == "true"


def test_kth_smallest_by_bracketing(spark):
    import random
    from rowtide.functions.stats import kth_smallest
    rnd = random.Random(3)
    values = [rnd.randrange(-10**12, 10**12) for _ in range(5000)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "x bigint").repartition(6)
    ordered = sorted(v for v in values if v is not None)
    for k in (0, 1, 2499, 2500, 4998, 4999):
        assert kth_smallest(df, "x", k, accuracy=100, max_collect=50) == ordered[k]
