"""Unigram (SentencePiece) encoding and decoding with a double-array trie."""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.llm.pieces import ChunkEncoder
from rowtide.llm.tables import text_groups

SPACE = "▁"
#: A piece of unknown text scores this much less than the least likely piece.
UNKNOWN_PENALTY = 10.0
_OTHER = r"\W\d_\u00b2\u00b3\u00b9\u00bc-\u00be\u2070-\u2189\u2460-\u24ff"
#: Runs of letters and of other characters (raised and enclosed digits among them), each with the markers before it.
#: Plain letters have an alternative of their own because they match faster.
_CHUNK = re.compile(f"{SPACE}*(?:[A-Za-z]+[^{_OTHER}]*|[^{_OTHER}]+|(?:(?!{SPACE})[{_OTHER}])+)|{SPACE}+")


@dataclass(frozen=True, eq=False)
class UnigramModel:
    """Pieces as a double-array trie over their UTF-8 bytes, with a log score for each id.

    From state ``s`` the byte ``c`` leads to ``base[s] + c + 1`` if ``check`` there is ``s``;
    ``piece`` holds the id that ends in a state, or -1.  ``splits`` tells that no piece reaches
    from one chunk into the next, so that chunks can be encoded on their own.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    texts: tuple[bytes, ...]
    byte_ids: np.ndarray
    splits: bool
    unknown: float


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``piece`` of the trie that holds ``words`` and their ids."""
    keys = sorted(words)
    size = 1024 + 2 * sum(map(len, keys))
    base, check, piece = (np.full(size + 512, -1, np.int32).tolist() for _ in range(3))
    # Single children fill the gaps from ``free``; branches are tried from ``roomy``, which moves past crowded parts.
    check[0], todo, free, roomy = 0, [(0, 0, len(keys), 0)], 1, 1
    while todo:
        state, lo, hi, depth = todo.pop()
        if lo < hi and len(keys[lo]) == depth:
            piece[state] = words[keys[lo]]
            lo += 1
        children = []
        while lo < hi:
            byte, start = keys[lo][depth], lo
            while lo < hi and keys[lo][depth] == byte:
                lo += 1
            children.append((byte + 1, start, lo))
        if not children:
            base[state] = 0
            continue
        while check[free] != -1:
            free += 1
        first = children[0][0]
        at = tried = max(0, (roomy if len(children) > 1 else max(free, first)) - first)
        while any(check[at + c] != -1 for c, _, _ in children):
            at += 1
        if at - tried > 32:
            roomy = at + first if len(children) > 1 else roomy
            free = free if len(children) > 1 else at + first
        base[state] = at
        for c, start, stop in children:
            check[at + c] = state
            todo.append((at + c, start, stop, depth + 1))
    end = max(i for i, c in enumerate(check) if c != -1) + 512
    return tuple(np.array(x[:end], np.int32) for x in (base, check, piece))


def load_model(proto: bytes, ranked: bool = False) -> UnigramModel:
    """The pieces and log scores of a serialized SentencePiece model.

    Models trained by merging store each piece's rank instead of a log score; with
    ``ranked`` their scores follow Zipf's law, the logarithm of one over the rank.
    """
    sp = sentencepiece.SentencePieceProcessor(model_proto=proto)
    ids = range(sp.get_piece_size())
    normal = {sp.id_to_piece(i).encode(): i for i in ids
              if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
    scores = np.array([sp.get_score(i) for i in ids], np.float32)
    if ranked:
        scores = -np.log(1 - np.minimum(scores, 0))
    byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
    texts = tuple(bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
                  else b" \xe2\x81\x87 " if sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids)
    return UnigramModel(*double_array(normal), scores, texts,
                        np.where([sp.is_byte(int(i)) for i in byte_ids], byte_ids, sp.unk_id()),
                        all(_CHUNK.fullmatch(p.decode()) for p in normal),
                        float(scores[list(normal.values())].min()) - UNKNOWN_PENALTY)


def viterbi(model: UnigramModel, chunks: list[str]) -> list[bytes]:
    """The ids of the likeliest segmentation of each chunk, as little-endian unsigned 32-bit numbers.

    All chunks advance together, one start position and one trie step at a time, so each
    numpy call serves every chunk that is still in the trie.  Characters that no piece covers
    become their bytes.
    """
    out: list = [None] * len(chunks)
    raw = [c.encode("utf-8", "replace") for c in chunks]
    order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
    start = 0
    while start < len(order):
        stop, room = start + 1, 4_000_000
        while stop < len(order) and (stop - start) * len(raw[order[stop]]) < room and (
                len(raw[order[stop]]) <= 2 * len(raw[order[start]]) + 8):
            stop += 1
        rows = order[start:stop]
        for i, ids in zip(rows, _viterbi_block(model, [raw[i] for i in rows])):
            out[i] = ids
        start = stop
    return out


def _viterbi_block(m: UnigramModel, raw: list[bytes]) -> list[bytes]:
    n, width = len(raw), max(map(len, raw))
    size = np.array([len(r) for r in raw])
    text = np.full((width + 1, n), -1, np.int16)
    flat = np.frombuffer(b"".join(raw), np.uint8)
    row = np.repeat(np.arange(n), size)
    text[np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size), row] = flat
    best = np.full((width + 1, n), -np.inf, np.float32)
    came = np.full((width + 1, n), -1, np.int32)     # where the best piece that ends here starts
    piece = np.full((width + 1, n), -1, np.int32)    # and its id, -1 for an unknown character
    best[0] = 0

    def offer(end: int, rows: np.ndarray, score: np.ndarray, start: int, ids) -> None:
        better = score > best[end, rows]
        rows = rows[better]
        best[end, rows], came[end, rows] = score[better], start
        piece[end, rows] = ids[better] if isinstance(ids, np.ndarray) else ids

    for s in range(width):
        live = np.flatnonzero((best[s] > -np.inf) & (text[s] >= 0))
        if not len(live):
            continue
        lead = text[s, live]
        chars = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        alone = np.zeros(n, bool)
        rows, state, end = live, np.zeros(len(live), np.int64), s
        span = np.zeros(n, np.int8)
        span[live] = chars
        while len(rows) and end < width:
            byte = text[end, rows]
            to = m.base[state] + byte + 1
            ok = (byte >= 0) & (m.check[to] == state)
            rows, state, end = rows[ok], to[ok], end + 1
            ids = m.piece[state]
            hit = ids >= 0
            if hit.any():
                found, ids = rows[hit], ids[hit]
                alone[found[span[found] == end - s]] = True
                offer(end, found, best[s, found] + m.scores[ids], s, ids)
        bare = ~alone[live]
        for length in np.unique(chars[bare]):
            rows = live[bare & (chars == length)]
            offer(s + int(length), rows, best[s, rows] + np.float32(m.unknown), s, -1)

    # All chunks are read backwards together; an unknown character gives the ids of its bytes.
    rows, end, found = np.arange(n), size, []
    while len(rows):
        start, ids = came[end, rows], piece[end, rows]
        found.append((rows[ids >= 0], ids[ids >= 0]))
        rest, last, first = (x[ids < 0] for x in (rows, end, start))
        while len(rest):
            last = last - 1
            found.append((rest, m.byte_ids[text[last, rest]]))
            rest, last, first = (x[last > first] for x in (rest, last, first))
        rows, end = rows[start > 0], start[start > 0]
    rows, ids = (np.concatenate(x[::-1]) for x in zip(*found))
    data = ids[np.argsort(rows, kind="stable")].astype("<u4").tobytes()
    ends = np.cumsum(np.bincount(rows, minlength=n) * 4).tolist()
    return [data[i:j] for i, j in zip([0, *ends], ends)]


@functools.cache
def _encoder(proto: bytes, ranked: bool) -> tuple[UnigramModel, ChunkEncoder]:
    model = load_model(proto, ranked)
    split = _CHUNK.findall if model.splits else lambda t: [t] if t else []
    return model, ChunkEncoder(split, lambda chunks: viterbi(model, chunks))


def encode_texts(proto: bytes, texts: list[str], ranked: bool = False) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers; an empty text has none."""
    return _encoder(proto, ranked)[1]([SPACE + t.replace(" ", SPACE) if t else "" for t in texts])


def decode_ids(proto: bytes, ids: np.ndarray, ranked: bool = False) -> str:
    """The text of ``ids``: byte pieces joined into characters, markers turned into spaces."""
    texts = _encoder(proto, ranked)[0].texts
    return b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode(text: Column, proto: bytes, ranked: bool = False) -> Column:
    """The ids of ``text`` as array<int>; null stays null and an empty text has no ids."""
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        parts = [p for group in text_groups(texts) for p in encode_texts(proto, group, ranked)]
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
        ids = pa.array(np.frombuffer(b"".join(parts), "<i4"))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids, mask=texts.is_null() if len(texts) else None)

    return of(text)


def decode(ids: Column, proto: bytes, ranked: bool = False) -> Column:
    """The text of an array<int> of ids; null stays null.  Inverse of ``encode`` for texts without U+2581."""
    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        return pa.array([None if r.values is None else decode_ids(proto, r.values.to_numpy(), ranked) for r in rows],
                        pa.string())

    return of(ids)
