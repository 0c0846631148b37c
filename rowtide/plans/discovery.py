"""Jobs that type captured topics without being told their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.messages import KEY_ONLY_ROW, utf8_text
from rowtide.operators import discovery, envelope
from rowtide.plans.topics import LABELLED_CTE
from rowtide.session import work_dir
from rowtide.sources.tables import read_table, spread

TOPIC_TABLES_SQL = "WITH " + LABELLED_CTE.rstrip() + """,
r AS (SELECT topic, CASE WHEN label = 'flat' THEN js ELSE e->'$.after' END AS row
      FROM msgs WHERE label = 'flat' OR (label IN ('envelope', 'wrapped') AND json_type(e, '$.after') = 'OBJECT')),
f AS (SELECT topic, row, unnest(json_keys(row)) AS field FROM r),
k AS (SELECT topic, field, json_type(row, '$."' || field || '"') AS kind FROM f),
n AS (SELECT topic, count(*) AS total FROM r GROUP BY topic)
SELECT topic, field, CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) FILTER (WHERE kind <> 'NULL') THEN 'bigint'
                          WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) FILTER (WHERE kind <> 'NULL') THEN 'double'
                          WHEN bool_and(kind = 'BOOLEAN') FILTER (WHERE kind <> 'NULL') THEN 'boolean'
                          ELSE 'string' END AS column_type,
       count(*) FILTER (WHERE kind <> 'NULL') AS filled, count(*) FILTER (WHERE kind = 'NULL') AS nulls,
       any_value(total) - count(*) AS missing
FROM k JOIN n USING (topic) GROUP BY topic, field
"""


def discover_topic_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Turn every captured topic into a typed table, with fields and types found in its messages.

    Writes ``folder``/<topic> with the message's partition and offset and a column per field, and
    returns the catalogue of fields.  Redelivered copies are rows too.
    """
    folder = folder or work_dir(spark, "topic_tables")
    parsed = envelope.parse_topic(spread(read_table(spark, data_dir, "topic_records")), KEY_ONLY_ROW)
    rows = discovery.variant_rows(parsed, utf8_text("value")).select("topic", "partition", "offset", "row")
    rows.write.partitionBy("topic").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    discovery.field_catalogue(rows).write.parquet(f"{folder}/catalogue")
    catalogue = spark.read.parquet(f"{folder}/catalogue")
    tables: dict[str, list[tuple[str, str]]] = {}
    for topic, field, kind in catalogue.orderBy("topic", "field").select("topic", "field", "column_type").collect():
        tables.setdefault(topic, []).append((field, kind))
    place = ["partition", "offset"]
    for topic, fields in tables.items():
        rows.where(F.col("topic") == topic).select(*place, *discovery.typed_columns(fields, place)).write.parquet(
            f"{folder}/tables/{topic}")
    return catalogue
