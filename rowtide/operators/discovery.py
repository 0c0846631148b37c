"""Tables typed from their messages alone: which fields there are, and of which type.

Rows are kept as ``VARIANT``, Spark's binary JSON, so each field still has the type it was sent
with.  A field gets the narrowest column that holds all its values, and text if they are mixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def variant_rows(parsed: DataFrame, text: Column) -> DataFrame:
    """Add ``row``, the new row of each parsed message as a variant, and drop messages without one."""
    value = F.try_parse_json(text)
    part = lambda path: F.try_variant_get(value, path, "variant")
    row = (F.when(F.col("shape") == "flat", value).when(F.col("shape") == "envelope", part("$.after"))
           .when(F.col("shape") == "wrapped", part("$.payload.after")))
    return parsed.withColumn("row", row).where(F.schema_of_variant("row").startswith("OBJECT"))


def field_catalogue(rows: DataFrame, table: str = "topic", row: str = "row") -> DataFrame:
    """Every field of each table's rows: ``column_type`` and how many rows fill it, hold null or lack it.

    The type is judged by the non-null values: bigint for whole numbers of 64 bits, double for
    other numbers, boolean, or string for text, nested and mixed values, and where there are none.
    """
    fields = rows.select(table, row).lateralJoin(rows.sparkSession.tvf.variant_explode(F.col(row).outer()))
    kind = F.schema_of_variant("value")
    seen = fields.select(table, F.col("key").alias("field"), F.when(~F.is_variant_null("value"), kind).alias("kind"))
    number = F.col("kind").isin("BIGINT", "DOUBLE", "FLOAT") | F.col("kind").startswith("DECIMAL")
    found = seen.groupBy(table, "field").agg(
        F.count("kind").alias("filled"), F.count(F.when(F.col("kind").isNull(), 1)).alias("nulls"),
        F.bool_and(F.col("kind") == "BIGINT").alias("_whole"), F.bool_and(number).alias("_number"),
        F.bool_and(F.col("kind") == "BOOLEAN").alias("_boolean"))
    kinds = (F.when(F.col("_whole"), "bigint").when(F.col("_number"), "double").when(F.col("_boolean"), "boolean")
             .otherwise("string"))
    totals = rows.groupBy(table).agg(F.count(F.lit(1)).alias("_rows"))
    return found.join(totals, table).select(table, "field", kinds.alias("column_type"), "filled", "nulls",
                                            (F.col("_rows") - F.col("filled") - F.col("nulls")).alias("missing"))


def typed_columns(fields: list[tuple[str, str]], taken: list[str], row: str = "row") -> list[Column]:
    """A column for each (field, type).  Names that differ in case only, or are ``taken``, get a number.

    In a string column text stays as it is and other values keep their JSON text.
    """
    used, out = {t.lower() for t in taken}, []
    for field, kind in fields:
        name, n = field, 2
        while name.lower() in used:
            name, n = f"{field}_{n}", n + 1
        used.add(name.lower())
        quote = '"' if "'" in field else "'"
        out.append(F.try_variant_get(row, f"$[{quote}{field}{quote}]", kind).alias(name))
    return out
