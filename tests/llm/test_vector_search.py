"""The search in groups of leaves against one that looks at leaf after leaf; all vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfstream.llm import vector_search
from shelfstream.llm.vector_search import DIRECTIONS, chi_square, kd_leaves


def leaf_after_leaf(ids, points, asked, k, confidence):
    """(query, found, score) for the rows numbered in ``asked``."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    length = np.sqrt((points * points).sum(axis=1))
    places = (points / length[:, None]) @ np.random.default_rng(1).standard_normal((points.shape[1], DIRECTIONS))
    order, cuts, low, high = kd_leaves(places)
    for q in asked:
        bound = (np.maximum(np.maximum(low - places[q], places[q] - high), 0) ** 2).sum(axis=1)
        best = []
        for leaf in np.argsort(bound):
            if len(best) == k and chi_square(bound[leaf] / max(2 + 2 * best[-1][0], 1e-12)) >= confidence:
                break
            rows = [i for i in order[cuts[leaf]:cuts[leaf + 1]] if ids[i] != ids[q]]
            score = (points[rows] * points[q]).sum(axis=1) / (length[rows] * length[q])
            best = sorted(best + list(zip(-score, ids[rows])))[:k]
        yield from ((ids[q], i, pytest.approx(-s, rel=1e-12)) for s, i in best)


def table(ids, points):
    return pa.table({"vec_id": ids, "embedding": pa.array(list(points), pa.list_(pa.float64()))})


@pytest.mark.parametrize("spread, confidence", [(3.0, 0.98), (0.3, 0.98), (0.02, 0.98), (0.3, 0.5)])
def test_same_neighbours_as_leaf_after_leaf(spread, confidence):
    rng = np.random.default_rng(7)
    points = rng.standard_normal((40, 24))[rng.integers(0, 40, 3000)] + spread * rng.standard_normal((3000, 24))
    points[:300] = points[300:600]  # equal vectors under other ids
    points[600:700] = points[700]
    ids = np.arange(3000)
    ids[1000:1100] = ids[1100:1200]  # repeated ids
    asked = np.arange(0, 3000, 40)
    found = vector_search._search(table(ids, points), table(ids[asked], points[asked]), 5, confidence)
    assert list(zip(*found.to_pydict().values())) == list(leaf_after_leaf(ids, points, asked, 5, confidence))


def test_few_rows():
    points = np.eye(3)
    found = vector_search._search(table([1, 1, 2], points), table([1], points[:1]), 5, 0.98)
    assert found.to_pydict() == {"query_id": [1], "vec_id": [2], "score": [0.0]}
    alone = vector_search._search(table([1, 1], points[:2]), table([1], points[:1]), 5, 0.98)
    assert alone.num_rows == 0


def test_many_leaves_take_few_steps(monkeypatch):
    """Vectors without any structure: nearly all of the 256 leaves are needed."""
    checks = []
    monkeypatch.setattr(vector_search, "chi_square", lambda x: checks.append(x) or chi_square(x))
    points = np.random.default_rng(3).standard_normal((9000, 32))
    vector_search._search(table(np.arange(9000), points), table([0], points[:1]), 5, 0.98)
    assert len(checks) < 50
