"""Merkle proofs against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rowtide.llm import merkle


def h(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes, arity):
    """The root over (digest, members) nodes and each member's siblings on the way up."""
    paths = {m: [] for _, members in nodes for m in members}
    while len(nodes) > 1:
        runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for run in runs:
            for i, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
        nodes = [(h("".join(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0][0], paths


def expected(rows, arity, changed):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    own = {i: h(value(i) + value(t)) for i, _, t in rows}
    groups, paths, tops = {}, {}, []
    for i, g, _ in sorted(rows):
        groups.setdefault(g, []).append(i)
    for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        top, inner = tree([(own[i], [i]) for i in groups[g]], arity)
        paths |= inner
        tops.append((top, groups[g]))
    root, outer = tree(tops, arity)
    out = {}
    for top, members in tops:
        for i in members:
            path = paths[i] + outer[i]
            node = h(value(i) + value("changed")) if i in changed else own[i]
            for before, after in path:
                node = h(before + node + after)
            out[i] = (own[i], top, root, h("".join(b + a for b, a in path)), node, node == root)
    return out


@pytest.mark.parametrize("sizes", [[1], [2], [30, 1, 9, 3], [1] * 12, [100, 27, 28], [5, 82]])
def test_proofs_equal_one_tree(spark, sizes):
    names = [None, "", "b", "é", "a", "Z", *"cdefghij"]
    rows, changed = [], set()
    for name, size in zip(names, sizes):
        for _ in range(size):
            rows.append((len(rows) * 7 % 1009, name, None if len(rows) % 5 == 0 else f"text {len(rows)}"))
    changed = {i for i, *_ in rows if i % 3 == 1}
    df = spark.createDataFrame([(*r, "x") for r in rows], "id bigint, source string, text string, tree string")
    now = F.when(F.col("id") % 3 == 1, merkle.leaf(F.col("id"), F.lit("changed")))
    out = merkle.manifest(df, "id", "source", merkle.leaf(F.col("id"), F.col("text")), now, arity=3, height=2).collect()
    assert {r.id: tuple(r)[1:] for r in out} == expected(rows, 3, changed)
    assert len(out) == len(rows) and {r.id for r in out if not r.verified} == changed


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, None, None), (4, "s", "t"), (4, "s", "t"), (4, "s", "u" * 100_000)],
                               "id bigint, source string, text string")
    leaf = merkle.leaf(*(F.col(c) for c in df.columns))
    out = merkle.manifest(df, "id", "source", leaf).collect()
    assert len(out) == 4 and all(r.verified for r in out) and len({r.root for r in out}) == 1
    assert merkle.manifest(df.where("false"), "id", "source", leaf).count() == 0
