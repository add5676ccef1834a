"""Nearest neighbours and hard negatives against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest

import pyspark.sql.functions as F

from lakeprep.llm import hard_negatives, projection_forest, vectors
from lakeprep.llm.hard_negatives import hilbert_keys
from lakeprep.llm.projection_forest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score double, first string"


def _rows(n: int, seed: int = 0) -> list:
    """Vectors around a few centres, with copies, a scaled copy and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, 16))
    m = (centres[rng.integers(0, 12, n)] + 0.3 * rng.standard_normal((n, 16))).astype(np.float32)
    m[n // 2:n // 2 + 40] = m[0]  # a vector that many rows share
    m[7] = 2 * m[3]
    rows = [(3 * i, v.tolist(), int(rng.integers(0, 4)), None, "x") for i, v in enumerate(m)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [float("nan")], [1.0] * 15 + [None], [float("inf")] * 16, [1.0, 0.5]]
    return rows + [(10_000 + 50 * i, v, 1, None, None) for i, v in enumerate(odd)] + [(20_000, m[5].tolist(), None, None, None)]


def _matrix(rows: list, zero: bool) -> tuple:
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and (zero or any(r[1]))]
    return kept, np.array([[*r[1], *[0.0] * (16 - len(r[1]))] for r in kept], np.float32).astype(float)


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "CELL_ROWS", 64)
    rows = _rows(900)
    got = nearest_neighbours(spark.createDataFrame(rows + rows[:5], SCHEMA), F.col("vec_id") % 50 == 0, recall=1.0, leaf_rows=60).collect()
    kept, m = _matrix(rows, zero=False)
    ids = np.array([r[0] for r in kept])
    want = {}
    for i in np.flatnonzero(ids % 50 == 0):
        score = (m * m[i]).sum(axis=1) / np.linalg.norm(m, axis=1) / np.linalg.norm(m[i])
        want[ids[i]] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score.round(12))) if j != i][:5]
    found = {q: [] for q in want}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    hits = sum(len({a for a, _ in found[q]} & {a for a, _ in want[q]}) for q in want)
    assert hits >= 0.97 * sum(map(len, want.values()))
    exact = [q for q in want if [a for a, _ in found[q]] == [a for a, _ in want[q]]]
    assert len(exact) > 0.9 * len(want) and 0 in exact
    assert all(abs(a[1] - b[1]) < 1e-12 for q in exact for a, b in zip(found[q], want[q]))


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(50, [1.0, 0.0], 1, None, None), (1, [1.0, 0.0], 2, None, None), (2, [0.0, 2.0], 1, None, None)], SCHEMA)
    got = [tuple(r) for r in nearest_neighbours(few, F.col("vec_id") % 50 == 0).orderBy("rank").collect()]
    assert got == [(50, 1, 1, 1.0), (50, 2, 2, 0.0)]
    assert hard_negatives.hard_negatives(few, F.col("vec_id") % 50 == 0).count() == 0  # no negative scores so low
    for none in (few.limit(0), few.filter("vec_id = 50")):
        assert nearest_neighbours(none, F.col("vec_id") % 50 == 0).count() == 0
        assert hard_negatives.hard_negatives(none, F.col("vec_id") % 50 == 0).count() == 0


def test_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        keys = hilbert_keys(grid, bits)
        path = grid[np.argsort(keys)]
        assert sorted(keys.tolist()) == list(range(len(grid)))
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "PAGE_ZONES", 7)
    monkeypatch.setattr(vectors, "PAIRS", 500)
    rows = _rows(700, seed=1)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows + rows[:9], SCHEMA), F.col("vec_id") % 30 == 0,
                                        block_rows=block_rows).collect()
    kept, m = _matrix([r for r in rows if r[2] is not None], zero=True)
    ids, label, m = np.array([r[0] for r in kept]), np.array([r[2] for r in kept]), np.floor(256 * m).astype(int)
    want = []
    for i in np.flatnonzero(ids % 30 == 0):
        score = m @ m[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if j != i and label[j] == label[i]][:5]:
            hard = [j for j in order if label[j] != label[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            want += [(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(hard)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 100
