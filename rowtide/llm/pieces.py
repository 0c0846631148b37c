"""Encoding texts chunk by chunk, with a memory of the chunks seen before."""

from __future__ import annotations

from collections.abc import Callable, Sequence

#: A chunk longer than this is encoded each time it occurs and never kept.
KEPT_CHARS = 64


class ChunkEncoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    ``split`` cuts a text into chunks that encode independently of each other, and ``encode``
    returns the ids of each of a list of distinct chunks in that form.  Natural text repeats its
    words, so most chunks come from memory, which holds at most ``limit`` of them.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]],
                 limit: int = 1_000_000):
        self.split, self.encode, self.limit, self.known = split, encode, limit, {}

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        chunks = [self.split(t) for t in texts]
        new = list(set().union(*chunks) - self.known.keys())
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = list(set().union(*chunks))
        self.known.update(zip(new, self.encode(new)))
        out = [b"".join(map(self.known.__getitem__, c)) for c in chunks]
        for c in new:
            if len(c) > KEPT_CHARS:
                del self.known[c]
        return out
