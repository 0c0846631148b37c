"""Byte-pair encoding as a stream: a token leaves as soon as nothing that follows can change it.

A merge list decides how far back a later symbol can reach.  ``Merges.lookahead`` is that
distance, so a word of any length is encoded in windows of constant size, with the ids that the
whole word would get.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import itertools
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.llm.pieces import ChunkEncoder
from rowtide.llm.tables import text_groups

#: The contractions that the tokenizers cut off as words of their own.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"

#: White space as the tokenizers see it: Python's own class also holds U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


@functools.cache
def category_class(first_letter: str, last: int = sys.maxunicode) -> str:
    """The characters up to ``last`` whose Unicode category starts with ``first_letter``, as the
    inside of a character class."""
    out, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code))[0] == first_letter
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            out.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(out)


@functools.cache
def word_pattern(spaced: bool, last: int) -> re.Pattern:
    """Words of texts whose characters are at most ``last``: contractions, letters, numbers and
    other signs.  With ``spaced`` a word keeps the blank before it and white space counts;
    without, white space is dropped and each digit stands alone."""
    letter, number = category_class("L", last), category_class("N", last)
    if spaced:
        return re.compile(rf"{CONTRACTIONS}| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+"
                          rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
    return re.compile(rf"{CONTRACTIONS}|[{letter}]+|[{number}]|[^{SPACE}{letter}{number}]+")


_BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")


def words(text: str, spaced: bool) -> list[str]:
    """``text`` cut into the words that are encoded each by itself."""
    last = 127 if text.isascii() else sys.maxunicode if _BEYOND_16_BITS.search(text) else 0xFFFF
    return word_pattern(spaced, last).findall(text)


class Merges:
    """A list of merges ``(left, right, merged)`` of symbol ids, the first one first.

    Every symbol that a merge uses must be made by at most one merge, an earlier one.
    """

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        self.rank: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        self.lookahead = 0
        start: dict[int, int] = {}  # the left part of each merged symbol
        size: dict[int, int] = {}
        reach: dict[int, int] = {}  # how far back a change gets if it ends by merging this left part
        for left, right, merged in merges:
            if merged in size or merged in reach:
                raise ValueError(f"symbol {merged} is used before the merge that makes it, or made twice")
            # A later symbol changes what is left of a border only by merging across it.  The border
            # then stands before the left part of that merge, which the next merge across it
            # must have at the start of its right part.
            before, part = reach.get(right, 0), right
            while part in start:
                part = start[part]
                before = max(before, reach.get(part, 0))
            back = before + size.get(left, 1)
            reach[left] = max(reach.get(left, 0), back)
            reach.setdefault(right, 0)
            self.lookahead = max(self.lookahead, back)
            start[merged], size[merged] = left, size.get(left, 1) + size.get(right, 1)
            self.rank[left, right] = len(self.made)
            self.made.append(merged)
        self.size = size

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """``symbols`` after all merges, the earliest merge first and from left to right."""
        return self._apply_long(symbols) if len(symbols) > 64 else self._apply_short(symbols)

    def _apply_short(self, symbols: Sequence[int]) -> list[int]:
        out, rank, none = list(symbols), self.rank.get, len(self.made)
        ranks = [rank(pair, none) for pair in zip(out, out[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            out[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((out[i - 1], out[i]), none)
            if i < len(ranks):
                ranks[i] = rank((out[i], out[i + 1]), none)
        return out

    def _apply_long(self, symbols: Sequence[int]) -> list[int]:
        """The same with a heap, in time that grows little more than the number of symbols."""
        out, n = list(symbols), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.rank
        todo = [(r, i) for i in range(n - 1) if (r := rank.get((out[i], out[i + 1]))) is not None]
        heapq.heapify(todo)
        while todo:
            r, i = heapq.heappop(todo)
            j = after[i]
            if j >= n or rank.get((out[i], out[j])) != r:
                continue
            out[i], out[j], after[i] = self.made[r], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := rank.get((out[i], out[after[i]]))) is not None:
                    heapq.heappush(todo, (r, i))
            if before[i] >= 0 and (r := rank.get((out[before[i]], out[i]))) is not None:
                heapq.heappush(todo, (r, before[i]))
        return [s for s in out if s >= 0]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The same for any number of symbols, holding at most four times ``lookahead`` of them."""
        held: list[int] = []
        window = 4 * self.lookahead + 1
        for symbol in symbols:
            held.append(symbol)
            if len(held) == window:
                done = 0
                for token in self.apply(held):
                    end = done + self.size.get(token, 1)
                    if end > window - self.lookahead:
                        break
                    yield token
                    done = end
                del held[:done]
        yield from self.apply(held)


class Tokenizer:
    """The encoder and decoder that a ``tokenizers`` file of a byte-level BPE model describes."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, vocab = spec["model"], spec["model"]["vocab"]
        steps = lambda part, key: part.get(key, [part]) if part else []
        self.normalizers = [s["type"] for s in steps(spec["normalizer"], "normalizers")]
        cutters = steps(spec["pre_tokenizer"], "pretokenizers")
        if model["type"] != "BPE" or cutters[-1]["type"] != "ByteLevel" or not {*self.normalizers} <= {
                "NFC", "Replace", "Lowercase"}:
            raise ValueError("only byte-level BPE with NFC, Replace and Lowercase is supported")
        self.spaced = cutters[-1]["use_regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                   ) if self.special else None
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = Merges((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)
        letters, suffix = byte_letters(), model.get("end_of_word_suffix") or ""
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        # Without a decoder the file's tokens are shown as they are, with a blank between them.
        self.between = b"" if spec["decoder"] else b" "
        byte_of = {c: b for b, c in enumerate(letters)}
        self.pieces = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.pieces[i] = bytes(map(byte_of.__getitem__, token)) if spec["decoder"] else token.encode()
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.encoder = ChunkEncoder(self.cut, self.encode_words, limit=300_000)

    def normalize(self, text: str) -> str:
        for step in self.normalizers:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step == "Lowercase":  # letter by letter, so a sigma at the end of a word is like any other
                text = text.replace("Σ", "σ").lower()
        return text  # white space is dropped with the cutting, whatever replaced it

    def cut(self, text: str) -> list[str]:
        """The words and special tokens of ``text``."""
        if not self.specials or not self.specials.search(text):
            return words(self.normalize(text), self.spaced)
        out = []
        for i, part in enumerate(self.specials.split(text)):
            out += [part] if i % 2 else words(self.normalize(part), self.spaced)
        return out

    def encode_words(self, chunks: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers."""
        out, inner, final = [], self.inner.__getitem__, self.final
        for chunk in chunks:
            if chunk in self.special:
                ids = [self.special[chunk]]
            else:
                data = chunk.encode("utf-8", "replace")
                symbols = itertools.chain(map(inner, data[:-1]), [final[data[-1]]])
                ids = self.merges.apply([*symbols]) if len(data) < 1000 else self.merges.stream(symbols)
            out.append(array("I", ids).tobytes())
        return out

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<i4") for ids in self.encoder(texts)]


class Decoder:
    """Text from token ids as they come; a character cut between tokens waits for its last byte.

    Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.pieces, self.between = tokenizer.pieces, tokenizer.between
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.started = False

    def feed(self, ids: Sequence[int]) -> str:
        data = self.between.join(map(self.pieces.__getitem__, ids))
        if self.started and len(ids):
            data = self.between + data
        self.started |= len(ids) > 0
        return self.state.decode(data)

    def close(self) -> str:
        return self.state.decode(b"", True)


@functools.cache
def load(tokenizer_json: str) -> Tokenizer:
    """The tokenizer of a file, kept by each Python worker between batches."""
    return Tokenizer(tokenizer_json)


def ids_of(texts: pa.Array, model: Tokenizer) -> pa.Array:
    ids = [found for group in text_groups(texts, 500_000) for found in model.encode(group)]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
    flat = np.concatenate(ids) if ids else np.array([], np.int32)
    return pa.LargeListArray.from_arrays(ends, flat).cast(pa.list_(pa.int32()))


def text_of(lists: pa.Array, model: Tokenizer, block: int = 65_536) -> pa.Array:
    out, ends, ids = [], [0, *np.cumsum(lists.value_lengths().fill_null(0)).tolist()], lists.flatten().to_numpy()
    for start, end in zip(ends, ends[1:]):
        decoder = Decoder(model)
        parts = [decoder.feed(ids[i:min(i + block, end)].tolist()) for i in range(start, end, block)]
        out.append("".join(parts) + decoder.close())
    return pa.array(out, pa.string())


def encode(text: Column, tokenizer_json: str) -> Column:
    """The token ids of ``text`` as an array of int, special tokens in the text included.

    A null text counts as empty and has no ids.  A word of any length is encoded whole, in
    windows of constant size.
    """
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        return ids_of(texts, load(tokenizer_json))

    return of(text)


def decode(ids: Column, tokenizer_json: str) -> Column:
    """The text of token ids, special tokens included; a null array counts as empty."""
    @F.arrow_udf("string")
    def of(lists: pa.Array) -> pa.Array:
        return text_of(lists, load(tokenizer_json))

    return of(ids)


def round_trip(text: Column, tokenizer_json: str) -> Column:
    """``ids`` and ``decoded``, as ``encode`` and then ``decode`` give them, in one pass over the text."""
    @F.arrow_udf("ids array<int>, decoded string")
    def of(texts: pa.Array) -> pa.Array:
        ids = ids_of(texts, load(tokenizer_json))
        return pa.StructArray.from_arrays([ids, text_of(ids, load(tokenizer_json))], ["ids", "decoded"])

    return of(text)
