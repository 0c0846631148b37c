"""Exact top-k search by inner product over sparse vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.blocks import best_rows, search_blocks


def _postings(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every entry."""
    terms, weights = (vectors[c].combine_chunks() for c in ("terms", "weights"))
    sizes = np.diff(terms.offsets.to_numpy())
    return (np.repeat(np.arange(len(terms)), sizes), terms.flatten().to_numpy(zero_copy_only=False),
            weights.flatten().to_numpy(zero_copy_only=False))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` rows with the highest inner product, ties to the smaller id.

    ``queries`` and ``rows`` hold ``id``, ``terms`` (array<int>) and ``weights``
    (array<bigint>, as many).  Every row but the query's own id is a candidate, also those
    that share no term with it (score 0).  Term at a time: each weight of a query is
    multiplied into its term's postings and added to a dense array with a score for every
    row of the block, from which the best are selected.  Rows that repeat an id are
    candidates each.  Scores are exact within the range of a bigint.
    """
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        ids, (row, term, weight) = block["id"].to_numpy(), _postings(block)
        order = np.argsort(term, kind="stable")
        row, weight = row[order], weight[order]
        known, starts = np.unique(term[order], return_index=True)
        postings = dict(zip(known.tolist(), zip(np.split(row, starts[1:]), np.split(weight, starts[1:]))))
        out = []
        asked_row, asked_term, asked_weight = _postings(asked)
        bounds = np.searchsorted(asked_row, np.arange(asked.num_rows + 1))
        for q, query_id in enumerate(asked["id"].to_pylist()):
            scores = np.zeros(len(ids), np.int64)
            for i in range(bounds[q], bounds[q + 1]):
                if (found := postings.get(int(asked_term[i]))) is not None:
                    scores[found[0]] += found[1] * asked_weight[i]
            others = np.flatnonzero(ids != query_id)
            best = others[best_rows(scores[others], ids[others], k)]
            out.append((np.full(len(best), query_id), ids[best], scores[best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return search_blocks(queries, rows, search, k, "bigint")
