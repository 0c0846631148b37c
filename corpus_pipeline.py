"""A training corpus from raw documents: language, quality, near-duplicates, packing.

``run(spark, data_dir)`` applies the stages to ``data_dir/documents.parquet``.  Each stage takes
the documents that the one before it kept; all but the last return them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import language, packing, quality, simhash
from rowtide.llm.jobs import tokenizer_file
from rowtide.llm.tables import stored
from rowtide.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of which at least half is in one language known from the labelled ones.

    Null texts and texts without a letter go.
    """
    found = language.identify(F.col("text"), language.fit(docs))
    return docs.where(found["score"] >= 0.5)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the rules learnt from ``labels`` score at 0.3 or more."""
    stats = quality.statistics(F.col("text"))
    docs = stored(docs.select(F.struct(*docs.columns).alias("doc"), *(c.alias(name) for name, c in stats.items())),
                  "statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    known = docs.join(labels, F.col("doc.doc_id") == labels["doc_id"])
    model = quality.fit(known, list(stats), "quality")
    return docs.where(model.score({name: F.col(name) for name in stats}) >= 0.3).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, one with the smallest id.

    Rows are told apart by id and text, so different texts that share an id are each judged alone.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", key.alias("row_key"))
    groups = stored(simhash.near_duplicates(rows, "row_key").select("row_key", "component_id"), "groups")
    dropped = groups.where("row_key <> component_id").select("row_key").distinct()
    kept = rows.join(dropped, "row_key", "left_anti")
    repeated = groups.groupBy("row_key").count().where("count > 1").select("row_key")
    if repeated.isEmpty():
        return kept.select("doc.*")
    once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.join(repeated, "row_key", "left_anti").select("doc.*").union(once.select("doc.*"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of the kept documents, packed into sequences of 1,024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each written to the shared folder and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
