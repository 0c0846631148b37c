"""A Merkle tree over a table: one digest for all rows, and for each row the proof that it is in.

Rows are the leaves of one tree per group, and the roots of the groups are the leaves of a last
tree.  Trees are built upwards in blocks of whole subtrees, so a task never holds more than a
block.  On the way down each block is cogrouped with the few outer nodes between its top and the
root, and finishes the reduction, the proofs and the check of its own rows in one go.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import stored

NODES = "tree string, at bigint, size bigint, digest string"
PATHS = "tree string, at bigint, befores array<string>, afters array<string>, subroot string"


def digest(text: str) -> str:
    """SHA-256 in lower-case hex; digests inside ``text`` are hex text too."""
    return sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


class Shape:
    """Trees of ``arity``, handled in blocks of ``height`` levels."""

    def __init__(self, arity: int, height: int):
        self.arity, self.height, self.block = arity, height, arity ** height

    def steps(self, size: int) -> int:
        """Levels that a block of a tree of ``size`` nodes goes up: all, or until one node is left."""
        steps = 0
        while size > 1 and steps < self.height:
            size, steps = -(-size // self.arity), steps + 1
        return steps

    def levels(self, nodes: list[str], steps: int) -> list[list[str]]:
        """``nodes`` and the levels above, each node the digest of a run of ``arity`` (the last may be shorter)."""
        out = [nodes]
        for _ in range(steps):
            out.append([digest("".join(out[-1][i:i + self.arity])) for i in range(0, len(out[-1]), self.arity)])
        return out

    def siblings(self, level: list[str]) -> list[tuple[str, str]]:
        """What stands before and after each node in its run."""
        out = []
        for start in range(0, len(level), self.arity):
            run = level[start:start + self.arity]
            out += [("".join(run[:i]), "".join(run[i + 1:])) for i in range(len(run))]
        return out

    def paths(self, nodes: list[str], steps: int) -> list[list[tuple[str, str]]]:
        """For each node the siblings on its way to the top of the block, lowest level first."""
        levels = self.levels(nodes, steps)[:steps]
        siblings = [self.siblings(level) for level in levels]
        return [[s[i // self.arity ** up] for up, s in enumerate(siblings)] for i in range(len(nodes))]


def number(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the place of each row in its tree from 0 in ``order``, and ``size`` of the tree.

    The rows are sorted in ranges over all tasks and stored; one count for each range and tree
    gives a range its start.  ``tree`` must not be null.
    """
    ranges = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranges = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), "ranges").withColumn(
        "_range", F.shiftright("_row", 33))
    counts = ranges.groupBy("_range", tree).agg(F.count(F.lit(1)).alias("_count"), F.min("_row").alias("_first"))
    of_tree = Window.partitionBy(tree)
    earlier = of_tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", tree, F.sum("_count").over(of_tree).alias("size"),
                           (F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    return ranges.join(starts, ["_range", tree]).withColumn("at", F.col("_start") + F.col("_row")).drop(
        "_range", "_row", "_start")


def tops(nodes: DataFrame, shape: Shape) -> DataFrame:
    """The node at the top of each block, as nodes of the tree above."""
    def top(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        size = int(group["size"].iloc[0])
        digests = group.sort_values("at")["digest"].tolist()
        last, = shape.levels(digests, shape.steps(size))[-1]
        return pd.DataFrame([(*key, -(-size // shape.block), last)], columns=["tree", "at", "size", "digest"])

    return nodes.select("tree", F.floor(F.col("at") / shape.block).alias("block"), "at", "size", "digest").groupBy(
        "tree", "block").applyInPandas(top, NODES)


def build(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """``nodes`` and the block tops above them, stage by stage until each tree is down to its root."""
    stages = [nodes]
    while len(stages) == 1 or stages[-1].where("size > 1").take(1):
        stages.append(stored(tops(stages[-1], shape), "tops"))
    return stages


def descend(nodes: DataFrame, outer: DataFrame, shape: Shape, finish: Callable[[pd.DataFrame, list, pd.Series],
            pd.DataFrame], schema: str) -> DataFrame:
    """Cogroup each block of ``nodes`` with the path of its top and ``finish`` its rows with their whole paths."""
    def of_block(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        top = above.iloc[0]
        rest = list(zip(top["befores"], top["afters"]))
        inner = shape.paths(group["digest"].tolist(), shape.steps(int(group["size"].iloc[0])))
        return finish(group, [path + rest for path in inner], top)

    blocks = nodes.withColumn("block", F.floor(F.col("at") / shape.block))
    return blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "at")).applyInPandas(of_block, schema)


def _as_paths(group: pd.DataFrame, paths: list, top: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"tree": group["tree"], "at": group["at"], "befores": [[b for b, _ in p] for p in paths],
                         "afters": [[a for _, a in p] for p in paths], "subroot": top["subroot"]})


def all_paths(stages: list[DataFrame], outer: DataFrame, shape: Shape) -> DataFrame:
    """The paths of the nodes of ``stages[0]``, from those of the roots in ``stages[-1]``."""
    for nodes in reversed(stages[:-1]):
        outer = stored(descend(nodes, outer, shape, _as_paths, PATHS), "paths")
    return outer


def manifest(rows: DataFrame, id_col: str, group_col: str, digest_of: Column, found: Column | None = None,
             arity: int = 16, height: int = 3) -> DataFrame:
    """The Merkle tree over ``rows`` and the proof of each row.

    ``digest_of`` gives a row's leaf (see ``leaf``).  Leaves of a group rise by ``id_col`` (null
    first, equal ids by leaf); while there is more than one node, each run of ``arity`` becomes its
    digest.  The groups' roots, by group (null first, bytewise), are joined likewise.  ``found`` may
    give the leaf of a row as it is now, where it may have changed.

    Returns ``id_col``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof_sha256`` (of the
    siblings on the way to the root), ``folded_root`` (from the found leaf, else the leaf, and
    those siblings) and ``verified`` (whether that is the root).  Repeated rows are leaves of
    their own.  An empty table gives no rows.
    """
    shape = Shape(arity, height)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    hashed = stored(rows.select(F.col(id_col).alias("id"), tree.alias("tree"), digest_of.alias("digest"),
                                (F.lit(None).cast("string") if found is None else found).alias("found")), "leaves")
    leaves = number(hashed, "tree", ["id", "digest"])
    stages = build(leaves, shape)
    groups = stored(number(stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"),
                           "tree", ["group"]), "groups")
    last = build(groups.select("tree", "at", "size", "digest"), shape)
    out = (f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, leaf string, subroot string, root string, "
           "proof_sha256 string, folded_root string, verified boolean")
    root = last[-1].first()
    if root is None:
        return rows.sparkSession.createDataFrame([], out)
    root = root["digest"]
    nothing = F.array().cast("array<string>")
    above = last[-1].select("tree", "at", nothing.alias("befores"), nothing.alias("afters"),
                            F.lit(None).cast("string").alias("subroot"))
    outer = all_paths(last, above, shape).select("at", "befores", "afters").join(groups, "at").select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("at"), "befores", "afters",
        F.col("digest").alias("subroot"))

    def prove(group: pd.DataFrame, paths: list, top: pd.Series) -> pd.DataFrame:
        proofs, folded = [], []
        for own, now, path in zip(group["digest"], group["found"], paths):
            proofs.append(digest("".join(before + after for before, after in path)))
            node = now or own
            for before, after in path:
                node = digest(before + node + after)
            folded.append(node)
        return pd.DataFrame({id_col: group["id"], "leaf": group["digest"], "subroot": top["subroot"], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return descend(leaves, all_paths(stages[1:], outer, shape), shape, prove, out)
