"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizers`` file, kept by each Python worker between tasks.

    Its ids must rank the merges, as they do where ids were given out in the order of training;
    the ids are then those that ``tokenizers`` returns, at a fifth of the time.
    """
    spec = json.loads(tokenizer_json)
    model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    ids = [model["vocab"][m.replace(" ", "")] for m in merged]
    if ids != sorted(ids):
        raise ValueError("the ids of this tokenizer do not follow the order of its merges")
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()
             if all(c in byte_of for c in token) and (len(token) == 1 or i >= ids[0]) and token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


class BestFit:
    """Online best-fit into bins of ``size`` with at most ``open_bins`` open at a time.

    A bitset marks the amounts of free space for which a bin is open, so the tightest bin that
    still takes an item is one shift and one lowest-bit search away.  When a new bin would
    exceed the limit, the fullest open one closes first.
    """

    def __init__(self, size: int, open_bins: int):
        self.size, self.limit = size, open_bins
        self.free: list[list[int]] = [[] for _ in range(size + 1)]
        self.mask = self.open = self.made = 0

    def _take(self, free: int) -> int:
        bins = self.free[free]
        bin_id = bins.pop()
        if not bins:
            self.mask ^= 1 << free
        self.open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """The bin and offset of the next item, which is between 1 and ``size`` long."""
        fits = self.mask >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            bin_id = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.mask & -self.mask).bit_length() - 1)
            free, bin_id, self.made = self.size, self.made, self.made + 1
        if left := free - length:
            self.free[left].append(bin_id)
            self.mask |= 1 << left
            self.open += 1
        return bin_id, self.size - free


PIECES = ("piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, `offset` bigint")


def pack(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
         end_id: int = 2, open_bins: int = 16_384) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``size`` tokens.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` of the ids as little-endian unsigned 32-bit numbers,
    ``sequence_id`` and ``offset`` in the sequence.  Only documents longer than a sequence are
    cut; their first piece takes the remainder and the others fill a sequence each.  A null
    or empty text is the end id alone.  Special tokens written in a text become their ids.  Each task packs its own rows, a batch at a time with
    the longest pieces first, so nothing is shuffled and memory is bounded by ``open_bins``
    and one batch.
    """
    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, bins = byte_level_encoding(tokenizer_json), BestFit(size, open_bins)
        first = TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch[1]):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").tobytes() + end
                n = len(ids) // 4
                start, stop, piece = 0, n % size or size, 0
                while start < n:
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + size, piece + 1
            rows.sort(key=lambda r: -r[3])
            placed = [bins.place(r[3]) for r in rows]
            docs_, piece, start, length, crc = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([
                batch[0].take(pa.array(docs_, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                pa.array([first + b for b, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64()),
            ], [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(pack_rows, f"`{id_col}` {kind}, {PIECES}")
