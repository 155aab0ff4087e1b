"""Clusters against a plain run of the same rounds in Python; the vectors are random."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shelfstream.llm.centroid_clusters import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds, width, scale=256, seed="2"):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, own) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    out = [(i, *reversed(nearest(v))) for i, v in kept]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    sums = [sum(d for _, c, d in out if c == n) for n in range(len(centroids))]
    return [(i, c, d, sums[c], sum(sums), names[c]) for i, c, d in out]


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("spread", [1.0, 5000.0])  # products of 32 and of 64 bits
def test_as_in_plain_python(spark, spread):
    rng = np.random.default_rng(3)
    rows = [(i, (spread * v).tolist()) for i, v in enumerate(rng.normal(size=(300, 6)).round(1))]
    rows += [rows[5]] * 40 + [(None, rows[7][1]), (400, None), (401, []), (402, [1.0] * 5), (403, [0.0] * 6), (403, [1.0] * 6),
                              (404, [float("nan")] + [0.0] * 5), (405, [float("inf")] + [0.0] * 5), (406, [None] + [0.0] * 5)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    found = cluster(df, k=7, rounds=3, width=6)
    assert ordered(found.collect()) == ordered(plain_clusters(rows, 7, 3, 6))


def test_odd_tables(spark):
    few = spark.createDataFrame([(1, [0.5, -0.001], "x"), (2, [0.5, -0.001], "x")], SCHEMA)
    assert ordered(cluster(few, width=2).collect()) == ordered(plain_clusters([(1, [0.5, -0.001]), (2, [0.5, -0.001])], 40, 5, 2))
    assert cluster(few.limit(0), width=2).count() == 0
    nameless = cluster(spark.createDataFrame([(None, [0.5, 1.0], "x")], SCHEMA), width=2).collect()
    assert [tuple(r) for r in nameless] == [(None,) * 6]
    with pytest.raises(ValueError):
        cluster(spark.createDataFrame([(1, [1e30, 1.0], "x")], SCHEMA), width=2)
