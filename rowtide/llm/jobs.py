"""Ready-made jobs over the tables ``data_dir/<table>.parquet``, each ``job(spark, data_dir)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (bpe, forest, language, licenses, merkle, packing, pagetext, quality, simhash, topk, unigram, warc,
                         whitening)
from rowtide.llm.blocks import finite
from rowtide.llm.tables import stored
from rowtide.session import work_dir
from rowtide.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def fold(id_col: str, folds: int) -> Column:
    """A repeatable fold from 0 for each id, from the CRC-32 of its decimal digits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their coverage and place."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: size, digest and kind of its record."""
    path = work_dir(spark, "warc")
    warc.write_pages(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return warc.read_archives(spark, path).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))


def most_similar_vectors(spark: SparkSession, data_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each ``every``-th vector with all others, in 1/1024 steps."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x, i: i).alias("terms"), steps.alias("weights"))
    return topk.top_k(rows.where(F.col("id") % every == 0), rows, k)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 1,024."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    found = language.identify(F.col("text"), language.fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labelled ones."""
    stats = quality.statistics(F.col("text"))
    docs = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", *(c.alias(name) for name, c in stats.items())), "statistics")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit(docs.where(~held_out).join(labels, "doc_id"), list(stats), "quality")
    score = model.score({name: F.col(name) for name in stats})
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", pagetext.extract(F.col("html")).alias("text")
                                                       ).withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest neighbours found for each ``every``-th vector."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = read_table(spark, data_dir, "embeddings").where(
        finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").alias("id"), vector.alias("vector"))
    return forest.nearest(rows.where(F.col("id") % every == 0), rows, k)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The unigram pieces of every document and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    ids = read_table(spark, data_dir, "documents").select(
        "doc_id", unigram.encode(F.col("text"), model, ranked=True).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").alias("n_ids"),
                      unigram.decode(F.col("ids"), model, ranked=True).alias("decoded"))


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """All vectors, in 1/1024 steps, on their leading principal components at unit variance."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    rows = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding"))).select(
        "vec_id", steps.alias("steps"))
    return whitening.whiten(rows, "vec_id", "steps", components).withColumn(
        "deviation", F.col("deviation").cast("bigint"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded by byte-pair merges and decoded again, as digests of the ids and the text."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip(F.col("text"), tokenizer).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle tree over all documents, with every row's proof checked.

    To show that changes are found, each document whose id's CRC-32 is a multiple of 5 is checked
    as if its text had been lower-cased since.
    """
    kept = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return merkle.manifest(read_table(spark, data_dir, "documents"), "doc_id", "source",
                           merkle.leaf(*kept, F.col("text")),
                           F.when(fold("doc_id", 5) == 0, merkle.leaf(*kept, lowered)))
