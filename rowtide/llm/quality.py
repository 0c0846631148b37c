"""Text quality by a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[tuple[str, str, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text that tell prose from lists, repetition, shouting and symbols.

    A null text counts as empty; an empty one has zeros throughout.
    """
    t = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(t, r"\s+"), "")
    n = F.greatest(F.size(words), F.lit(1))
    per_word = lambda pattern: F.regexp_count(t, F.lit(pattern)) / n
    return {
        "log_words": F.log1p(F.size(words).cast("double")),
        "word_chars": F.length(t) / n,
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "symbols": per_word(r"[#$%&*!|<>{}=~^@_\\]"),
        "capitals": per_word(r"\p{Lu}"),
        "short_words": per_word(r"(?<!\S)\p{L}{1,3}(?!\S)"),
        "repeats": per_word(r"(?<!\S)(\S++)(?=\s+\1(?!\S))"),
        "digits": per_word(r"[0-9]"),
    }


@dataclass(frozen=True)
class RuleModel:
    """A logistic model over conjunctions of bounds such as ``symbols > 0.4 and log_words <= 5``."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, stats: dict[str, Column]) -> Column:
        """The probability of label 1 as a plain column expression."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, stats: dict[str, Column]) -> Column:
    out = F.lit(True)
    for name, op, bound in rule:
        out = out & (stats[name] <= bound if op == "<=" else stats[name] > bound)
    return out


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path from a root to an inner or leaf node of the trees in Spark's description of a forest."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent = len(m[1])
            path = [(i, c) for i, c in path if i < indent] + [(indent, (names[int(m[2])], m[3], float(m[4])))]
            tightest: dict[tuple[str, str], float] = {}
            for _, (name, op, bound) in path:
                pick = min if op == "<=" else max
                tightest[name, op] = pick(bound, tightest.get((name, op), bound))
            rules.add(tuple(sorted((name, op, bound) for (name, op), bound in tightest.items())))
        elif "Tree" in line:
            path = []
    return rules


def fit(rows: DataFrame, names: list[str], label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002,
        seed: int = 7) -> RuleModel:
    """Learn the rules and their weights from columns ``names`` and the 0/1 column ``label``.

    A forest of shallow trees proposes the rules; a logistic regression with an absolute
    (lasso) penalty then weighs them and leaves most at zero.  Rows without a label are
    ignored.  With fewer than two classes, or where no bound tells them apart, the model has
    no rules and returns the share of label 1 (0.5 without labelled rows).
    """
    rows = rows.select(*names, F.col(label).cast("double").alias("label")).where("label is not null")
    n, ones = rows.agg(F.count("label"), F.sum("label")).first()
    if not n or ones in (0, n):
        return RuleModel(0.0 if not n else 20.0 if ones else -20.0, ())
    vector = VectorAssembler(inputCols=names, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed).fit(
        vector.transform(rows).select("features", "label"))
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return RuleModel(math.log(ones / (n - ones)), ())
    stats = {name: F.col(name) for name in names}
    # Rows that the same rules hold for are one weighted row, which keeps the fit small however many there are.
    held = F.array_compact(F.array(*(F.when(_holds(r, stats), i) for i, r in enumerate(rules))))
    table = rows.groupBy(held.alias("held"), "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    flags = F.transform(F.sequence(F.lit(0), F.lit(len(rules) - 1)), lambda i: F.array_contains("held", i).cast("double"))
    table = table.select("label", "weight", array_to_vector(flags).alias("features")).coalesce(1).cache()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, weightCol="weight", maxIter=60).fit(table)
    table.unpersist()
    return RuleModel(float(fitted.intercept), tuple(
        (rule, float(w)) for rule, w in zip(rules, fitted.coefficients.toArray()) if w))
