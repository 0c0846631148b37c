"""Incremental whitening against one dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from rowtide.llm import whitening


def rows_like(kind, rng):
    x = np.floor(rng.normal(size=(400, 12)) * rng.uniform(1, 500, 12)).astype(np.int64) + 100_000
    if kind == "dependent":
        x[:, 3], x[:, 5] = x[:, 4], 7
    return {"few": x[:5], "equal": np.repeat(x[:1], 9, 0), "repeated": np.repeat(x[:3], 40, 0),
            "symmetric": np.eye(12, dtype=np.int64).repeat(3, 0), "one": x[:1]}.get(kind, x)


@pytest.mark.parametrize("kind", ["full", "dependent", "few", "equal", "repeated", "symmetric", "one"])
def test_merged_spectrum_is_the_scatter(kind):
    rng = np.random.default_rng(5)
    x = rows_like(kind, rng)
    found = whitening.Spectrum.empty(12)
    for part in np.array_split(x, 3):
        own = whitening.Spectrum.empty(12)
        for batch in np.array_split(part, 2):
            own = own.add(batch) if len(batch) else own
        found = found.merge(own) if own.n else found
    centred = x - x.mean(0)
    scatter = centred.T @ centred
    size = max(np.abs(scatter).max(), 1.0)
    assert found.n == len(x) and found.sums == tuple(x.sum(0).tolist())
    assert np.abs((found.vectors * found.values) @ found.vectors.T - scatter).max() < 1e-11 * size
    assert np.abs(found.vectors.T @ found.vectors - np.eye(12)).max() < 1e-12


def whiten(spark, lists, **options):
    rows = spark.createDataFrame([(i, v, 0.5) for i, v in lists], "id bigint, v array<bigint>, whitened double")
    return whitening.whiten(rows.repartition(5), "id", "v", **options)


def test_whitened_rows(spark):
    rng = np.random.default_rng(6)
    x = rows_like("full", rng)
    odd = [(900, None), (901, []), (902, [1, 2])]
    out = whiten(spark, [*enumerate(x.tolist()), *odd], components=4).toPandas()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = out.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert np.allclose(out.groupby("component").explained.first(), values[:-5:-1] / values.sum(), rtol=1e-9)
    assert out.identity_error.max() < 1e-9
    n, sums = len(x), x.sum(0).tolist()
    exact = {i: sum((n * a - s) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x.tolist())}
    assert all(exact[i] == d for i, d in zip(out.id, out.deviation))


def test_more_parts_than_are_merged_at_once(spark):
    x = rows_like("full", np.random.default_rng(8))
    rows = spark.createDataFrame([(v,) for v in x.tolist()], "v array<bigint>").repartition(20)
    found = whitening.spectrum(rows, "v", 12, fan_in=3)
    assert found.n == len(x) and np.allclose(found.values, np.linalg.eigvalsh(np.cov(x.T, bias=True) * len(x)))


def test_nothing_to_scale(spark):
    assert whiten(spark, [(1, None), (2, [])]).count() == 0
    assert whiten(spark, []).count() == 0
    assert whiten(spark, [(1, [5, 6]), (2, [5, 6])]).count() == 0
    line = whiten(spark, [(1, [0, 0]), (1, [0, 0]), (2, [3, 4])]).collect()
    assert {r.component for r in line} == {1} and len(line) == 3
