"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.blocks import best_rows, matrix, search_blocks


class Forest:
    """Random-projection trees over the rows of a matrix.

    Each inner node projects its rows on the line through two of them, drawn at random, and
    splits at the median.  Rows that no drawn line separates, such as copies, share a leaf.
    """

    def __init__(self, points: np.ndarray, trees: int, leaf: int, seed: int = 1):
        self.points, random = points, np.random.default_rng(seed)
        self.lines, self.splits, self.sides, self.roots = [], [], [], []
        self.leaves: list[np.ndarray] = []
        for _ in range(trees):
            self.roots.append(self._grow(np.arange(len(points)), leaf, random))
        self.lines = np.array(self.lines).reshape(-1, points.shape[1])
        self.splits = np.array(self.splits)

    def _grow(self, rows: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        """The node over ``rows``: a number from 0 for an inner node, below 0 for a leaf."""
        for _ in range(3 if len(rows) > leaf else 0):
            a, b = self.points[random.choice(rows, 2, replace=False)]
            length = np.linalg.norm(a - b)
            along = self.points[rows] @ ((a - b) / length) if length else np.zeros(len(rows))
            split = np.median(along)
            right = along > split
            if right.any():
                node = len(self.splits)
                self.lines.append((a - b) / length), self.splits.append(split), self.sides.append(None)
                self.sides[node] = (self._grow(rows[~right], leaf, random), self._grow(rows[right], leaf, random))
                return node
        self.leaves.append(rows)
        return -len(self.leaves)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """At least ``wanted`` rows (all, if fewer) from the leaves nearest to ``query`` in any tree.

        One priority queue holds the open branches of all trees by how far the query lies
        from the splits on the way there.
        """
        off = self.lines @ query - self.splits
        seen = np.zeros(len(self.points), bool)
        count, queue = 0, [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        while queue and count < wanted:
            far, node = heapq.heappop(queue)
            while node >= 0:
                left, right = self.sides[node]
                near, other = (right, left) if off[node] > 0 else (left, right)
                heapq.heappush(queue, (max(far, abs(off[node])), other))
                node = near
            rows = self.leaves[-node - 1]
            count += len(rows) - int(seen[rows].sum())
            seen[rows] = True
        return np.flatnonzero(seen)


def nearest(queries: DataFrame, rows: DataFrame, k: int = 10, trees: int = 24, leaf: int = 32,
            examined: float = 0.6) -> DataFrame:
    """Each query's ``k`` nearest rows found, by Euclidean distance, ties to the smaller id.

    ``queries`` and ``rows`` hold ``id`` and ``vector`` (arrays of one length).  Every row is
    indexed in the forest of its block.  A search gathers a share ``examined`` of the block
    (``k`` rows at least) and ranks those by their exact distance in double precision.  Every
    row but the query's own id is a candidate.
    """
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and block.num_rows:
            ids, points = block["id"].to_numpy(), matrix(block["vector"], np.float64)
            forest = Forest(points, trees, leaf)
            wanted = max(k + 1, int(examined * len(points)))
            for query_id, query in zip(asked["id"].to_pylist(), matrix(asked["vector"], np.float64)):
                near = forest.candidates(query, wanted)
                near = near[ids[near] != query_id]
                distance = np.sqrt(((points[near] - query) ** 2).sum(1))
                best = best_rows(-distance, ids[near], k)
                out.append((np.full(len(best), query_id), ids[near[best]], distance[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 3
        return pa.table([columns[0].astype(np.int64), columns[1].astype(np.int64), columns[2].astype(np.float64)],
                        ["query_id", "vec_id", "score"])

    return search_blocks(queries, rows, search, k, "double", smallest=True)
