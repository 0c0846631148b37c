"""Field discovery against SQL, and on made-up rows with mixed and clashing fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtide.operators import discovery
from rowtide.plans.discovery import TOPIC_TABLES_SQL, discover_topic_tables
from tests.conftest import assert_matches_sql, sf_dir


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_topics_become_typed_tables(spark, data, tmp_path):
    folder = str(tmp_path / "out")
    found = discover_topic_tables(spark, sf_dir(data), folder)
    assert_matches_sql(found, TOPIC_TABLES_SQL, sf_dir(data))
    users = spark.read.parquet(f"{folder}/tables/appdb.public.users")
    assert dict(users.dtypes) == {"partition": "int", "offset": "bigint", "id": "bigint", "name": "string",
                                  "email": "string"}
    counts = {r.field: r.filled for r in found.where("topic = 'appdb.public.users'").collect()}
    assert {c: users.where(F.col(c).isNotNull()).count() for c in counts} == counts


def test_types_of_mixed_fields(spark):
    texts = ['{"a": 1, "b": 1, "c": true, "d": "x", "e": null, "n": {"k": [1]}, "Offset": 7}',
             '{"a": 2, "b": 1.5, "c": false, "d": 3, "e": null, "A": "upper"}',
             '{"a": null, "b": 12345678901234567890, "d": null, "it\'s": 1}', '{}']
    parsed = spark.createDataFrame([("t", i, t, "flat") for i, t in enumerate(texts)],
                                   "topic string, offset int, value string, shape string")
    rows = discovery.variant_rows(parsed, F.col("value"))
    got = {r.field: tuple(r)[2:] for r in discovery.field_catalogue(rows).collect() if r.field is not None}
    assert got == {"a": ("bigint", 2, 1, 1), "b": ("double", 3, 0, 1), "c": ("boolean", 2, 0, 2),
                   "d": ("string", 2, 1, 1), "e": ("string", 0, 2, 2), "n": ("string", 1, 0, 3),
                   "A": ("string", 1, 0, 3), "it's": ("bigint", 1, 0, 3), "Offset": ("bigint", 1, 0, 3)}
    fields = sorted((f, k[0]) for f, k in got.items())
    table = rows.orderBy("offset").select("offset", *discovery.typed_columns(fields, ["offset"])).collect()
    assert table[0].asDict() == {"offset": 0, "A": None, "Offset_2": 7, "a_2": 1, "b": 1.0, "c": True, "d": "x", "e": None,
                                 "it's": None, "n": '{"k":[1]}'}
    assert table[1].d == "3" and table[1].A == "upper" and table[2]["it's"] == 1
