"""Language identification by mixture inference over character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 14


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter trigrams of ``text`` that occur, and how often.

    Letters are lower-cased and any other character counts as a word border.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[points]
    p = np.where(letter, points, 0).astype(np.uint32)
    codes = (p[:-2] * np.uint32(0x9E3779B1)) ^ (p[1:-1] * np.uint32(0x85EBCA6B)) ^ (p[2:] * np.uint32(0xC2B2AE35))
    codes = ((codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)
    counts = np.bincount(codes[letter[1:-1]], minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``probs[gram, language]``: how likely each language is to produce each trigram."""

    languages: tuple[str, ...]
    probs: np.ndarray


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the trigrams of every labelled document by language.

    Each task adds up its own rows and returns at most one count per language and trigram.
    Rows without text or label are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch[0], batch[1]):
                grams, n = trigram_counts(text.as_py())
                totals.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))[grams] += n
        for lang, n in totals.items():
            grams = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(n[grams])],
                ["lang", "gram", "n"])

    rows = (docs.select(F.col(text_col).alias("t"), F.col(lang_col).alias("l")).dropna()
            .mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .toPandas())
    languages = tuple(sorted(set(rows["lang"])))
    counts = np.full((BUCKETS, len(languages)), smoothing)
    counts[rows["gram"], np.searchsorted(languages, rows["lang"]) if languages else []] += rows["n"]
    return LanguageModel(languages, counts / counts.sum(0))


def mixture(probs: np.ndarray, counts: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Shares of the languages in a document, by expectation-maximisation.

    Starts from all languages and drops the one with the smallest share as long as that
    raises the log likelihood less ``penalty`` times the log of the trigram count for each
    language kept.
    """
    total, cost = counts.sum(), penalty * np.log1p(counts.sum())

    def fitted(kept: np.ndarray) -> tuple[np.ndarray, float]:
        p = probs[:, kept]
        share = np.full(len(kept), 1 / len(kept))
        if len(kept) > 1:
            for _ in range(steps):
                share = share * ((counts / (p @ share)) @ p) / total
        return share, counts @ np.log(p @ share) - cost * len(kept)

    kept = np.arange(probs.shape[1])
    share, value = fitted(kept)
    while len(kept) > 1:
        # Languages with next to no share cost a penalty each and explain nothing: drop them together.
        order = np.argsort(share)
        gone = max(1, int((share[order[:-1]] < 0.02).sum()))
        fewer = np.sort(np.delete(kept, order[:gone]))
        share2, value2 = fitted(fewer)
        if value2 <= value:
            break
        kept, share, value = fewer, share2, value2
    out = np.zeros(probs.shape[1])
    out[kept] = share
    return out


def identify(text: Column, model: LanguageModel, penalty: float = 3.0) -> Column:
    """``struct<lang, score, languages>`` of each text.

    ``lang`` has the largest share, ``score``, of the text's trigrams; ``languages`` lists
    every language selected.  Null, texts without a letter and an untrained model give
    ``und``, score 0 and no languages.
    """
    @F.arrow_udf("struct<lang: string, score: double, languages: array<string>>")
    def of(texts: pa.Array) -> pa.Array:
        lang, score, found = [], [], []
        for t in texts:
            grams, counts = trigram_counts(t.as_py() or "")
            if not len(grams) or not model.languages:
                lang.append(UNDETERMINED), score.append(0.0), found.append([])
                continue
            share = mixture(model.probs[grams], counts, penalty)
            best = int(share.argmax())
            lang.append(model.languages[best])
            score.append(min(1.0, float(share[best])))
            found.append([model.languages[i] for i in np.flatnonzero(share)])
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(found, pa.list_(pa.string()))],
            ["lang", "score", "languages"])

    return of(text)
