"""Recommendations: category scores, stock order and the global fill."""

from __future__ import annotations

import re

# Made-up products and requests for the tests.
PRODUCTS = [("p1", "часы A", "C1", 5), ("p2", "часы B", "C1", 9), ("p3", "ремень", "C2", 50),
            ("p4", "часы C", None, 100), ("p5", "лампа", "C3", 7), ("p6", "ремень X", "C2", 1)]


def test_dense_ids_are_exact_and_stable(spark):
    from shelfstream.operators.ids import dense_ids
    df = spark.range(0, 1000, 1, 7).selectExpr("cast(id * 3 as string) AS k")
    numbered = dense_ids(df, "n")
    first = {r.k: r.n for r in numbered.collect()}
    assert sorted(first.values()) == list(range(1000))
    assert {r.k: r.n for r in numbered.collect()} == first
