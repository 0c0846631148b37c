"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import components
from rowtide.llm.tables import stored

_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes`` (0 if there are none)."""
    # Each of the eight shifts isolates one bit per byte, so 255 hashes add up without a carry.
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8 if len(hashes) else 0):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_text(text: str, words: int) -> int:
    """SimHash of the text's shingles of ``words`` words, as an unsigned 64-bit number."""
    w = text.encode("utf-8", "replace").lower().split()  # on bytes, both touch ASCII only
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    return majority_bits(np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64))


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of ``text`` as a bigint holding the 64 bits.

    A-Z are lower-cased and words split on ASCII white space.  Texts of fewer than ``words``
    words have one shingle, texts without words and null have fingerprint zero.
    """
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint_text(t.as_py() or "", words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of(text)


def spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (position, root) that connect what bit distances up to ``radius`` between ``a`` and ``b`` connect.

    Positions count through ``a`` and then ``b``.  However dense the matches are, there is at
    most one link per position.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p]
        return x

    owner = np.full(len(b), -1)
    for start in range(0, len(a), 64):
        rows, cols = np.nonzero(np.bitwise_count(a[start:start + 64, None] ^ b) <= radius)
        if not len(rows):
            continue
        # A column's first row owns it; later rows need one link to each owner, not to each column.
        fresh, first = np.unique(cols, return_index=True)
        new = owner[fresh] < 0
        owner[fresh[new]] = rows[first[new]] + start
        pairs = np.unique((rows + start) * len(a) + owner[cols])
        links = [divmod(int(p), len(a)) for p in pairs]
        links += [(int(c) + len(a), int(owner[c])) for c in fresh[new]]
        for x, y in links:
            x, y = root(x), root(y)
            parent[max(x, y)] = min(x, y)
    return [(x, r) for x in list(parent) if (r := root(x)) != x]


def _tiles(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append((batch[0].to_numpy(), batch[1].to_numpy()))
                n += len(batch[0])
            while n >= size or batch is None and n:
                prints, ones = (np.concatenate(x) for x in zip(*held))
                held, n = [(prints[size:], ones[size:])], max(0, n - size)
                yield pa.RecordBatch.from_pydict({
                    "low": pa.array([int(ones[:size].min())], pa.int32()),
                    "high": pa.array([int(ones[:size].max())], pa.int32()),
                    "prints": pa.array([prints[:size].astype("<i8").tobytes()], pa.binary())})
    return cut


def near_links(prints: DataFrame, radius: int, tile: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints within ``radius`` bits.

    The fingerprints are sorted by their number of set bits and cut into tiles.  Two
    fingerprints within the radius differ by at most that many set bits, so only tiles whose
    ranges come that close are compared, each pair with exclusive-or and bit counts.  Every
    pair of tiles returns a spanning forest of its matches, never all pairs of a group.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch[0], batch[1]):
                a, b = (np.frombuffer(x.as_buffer(), "<u8") for x in (left, right))
                both = np.concatenate([a, b]).view("<i8")
                links = np.array(spanning_links(a, b, radius), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(both[links[:, 0]]), pa.array(both[links[:, 1]])],
                                                 ["a", "b"])

    ordered = (prints.select("fp", F.bit_count("fp").alias("ones")).repartitionByRange("ones", "fp")
               .sortWithinPartitions("ones", "fp"))
    tiles = stored(ordered.mapInArrow(_tiles(tile), "low int, high int, prints binary")
                   .withColumn("id", F.monotonically_increasing_id()), "tiles")
    reach = tiles.select(F.col("id").alias("i"), F.explode(F.sequence(F.col("low") - radius, F.col("high") + radius))
                         .alias("ones"))
    near = reach.join(tiles.select(F.col("id").alias("j"), F.explode(F.sequence("low", "high")).alias("ones")), "ones")
    near = near.where("i <= j").select("i", "j").distinct()
    side = lambda key, name: tiles.select(F.col("id").alias(key), F.col("prints").alias(name))
    return near.join(side("i", "a"), "i").join(side("j", "b"), "j").select("a", "b").mapInArrow(
        compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    radius: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id reachable over links.  Rows without words share
    fingerprint zero and are linked like any others; rows that repeat an id each return
    their own row.  An empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fp")),
                  "fingerprints")
    first = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(first, radius), "a", "b")
    member = stored(first.join(roots, F.col("fp") == F.col("node"), "left")
                    .select("fp", "first", F.coalesce("root", "fp").alias("root")), "members")
    lowest = stored(member.groupBy("root").agg(F.min("first").alias("component_id")), "lowest")
    named = stored(member.join(lowest, "root").select("fp", "component_id"), "components")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
