"""Streamed byte-pair encoding against the ``tokenizers`` library on the same files."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.llm import bpe, jobs

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
#: Made-up text that mixes scripts, white space, special tokens and long runs without a break.
ALPHABETS = ["ab", "etaoinshrdlu", "the in and er ", "=-*!'", "  \n\t\x1c\xa0", "0123½", "éßΣİñ中文한🙂́", "x",
             ["<|endoftext|>", "it's", "we'LL"]]


def reference(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", FILES)
def test_ids_and_text_equal_the_library(name):
    ours, theirs, rng = bpe.Tokenizer(jobs.tokenizer_file(name).decode()), reference(name), random.Random(7)
    texts = ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.choice([0, 1, 9, 60]))) for _ in range(2000)]
    texts += ["x" * 30_000, "ab" * 9_000, "".join(rng.choice("etaoinshrdlu") for _ in range(30_000))]
    for text, ids in zip(texts, ours.encode(texts)):
        want = theirs.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text[:80]
        decoder, step = bpe.Decoder(ours), rng.randint(1, 9)
        parts = [decoder.feed(want[i:i + step]) for i in range(0, len(want), step)]
        assert "".join(parts) + decoder.close() == theirs.decode(want, skip_special_tokens=False)


def test_no_later_symbol_changes_an_emitted_token():
    # Merges made so that a last "c" or "d" undoes everything before it: a chain right to left.
    merges = bpe.Merges([(1, 2, 10), (2, 1, 11), (10, 10, 12), (11, 11, 13), (12, 3, 14), (13, 4, 15)])
    rng = random.Random(3)
    for _ in range(300):
        symbols = [rng.choice([1, 1, 2, 2, 3, 4]) for _ in range(rng.randint(0, 200))]
        assert list(merges.stream(symbols)) == merges.apply(symbols)
    with pytest.raises(ValueError):
        bpe.Merges([(1, 2, 10), (3, 4, 10)])


def test_columns_on_odd_rows(spark):
    texts = [None, "", " \n", "word", "word", "x" * 100_000, "a<|endoftext|>b"]
    rows = spark.createDataFrame([(i, t, [7]) for i, t in enumerate(texts)], "id int, text string, ids array<int>")
    name = "byte_bpe_50k.json"
    model = jobs.tokenizer_file(name).decode()
    out = rows.select("id", "text", bpe.encode(F.col("text"), model).alias("found"))
    out = out.withColumn("back", bpe.decode(F.col("found"), model)).orderBy("id").collect()
    assert [r.back for r in out] == [t or "" for t in texts]
    assert out[6].found[1] == 50256 and out[0].found == []
    both = rows.select("id", bpe.round_trip(F.col("text"), model).alias("r")).orderBy("id").collect()
    assert [(r.r.ids, r.r.decoded) for r in both] == [(r.found, r.back) for r in out]
    assert rows.where("false").select(bpe.encode(F.col("text"), model)).count() == 0
    assert rows.select(bpe.decode(F.when(F.col("id") > 0, F.col("ids")), model).alias("t")).first().t == ""
