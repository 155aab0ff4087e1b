"""Nearest vectors by cosine, found through a few random projections.

Vectors of length one are projected onto eight normal directions.  The square
of a projected distance, divided by the square of the true one, then follows
a chi-square law with eight degrees of freedom.  So vectors are looked at in
the order of their projected distance, leaf by leaf of a kd-tree, until that
law says that a nearer one is unlikely to be left.  Leaves are scored in
growing groups; a group that goes beyond the last leaf needed is halved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8
LEAF = 64
GROUP = 64  # leaves scored at once, at most
BLOCK_VECTORS, BLOCK_QUERIES = 10_000, 5_000


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, confidence: float = 0.98) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest cosines of each query.

    Every row of ``vectors(vec_id, embedding)`` is a candidate for every query
    but itself; ``is_query`` picks the queries.  A true neighbour is missed
    with a probability of at most 1 - ``confidence``.  Equal scores go to the
    smaller ``vec_id``.  Vectors are compared with those of their own length
    only.  Rows without ``vec_id`` and vectors that are null, empty, all zero
    or hold a null or non-finite number take no part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query"))
    kept = kept.where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)).withColumn(
        "width", F.size("embedding"))
    total, asked = kept.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, parts = max(1, -(-total // BLOCK_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "embedding", "width", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    key = "width", "block", "part"
    found = dealt(kept, "block", blocks, "part", parts).groupBy(*key).cogroup(
        dealt(kept.where("query"), "part", parts, "block", blocks).groupBy(*key)).applyInArrow(
        lambda rows, queries: _search(rows, queries, k, confidence), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1)


def _search(rows: pa.Table, queries: pa.Table, k: int, confidence: float) -> pa.Table:
    """The ``k`` nearest rows of one block for every query of one part."""
    out: tuple[list, ...] = ([], [], [])
    if rows.num_rows and queries.num_rows:
        ids, points = _matrix(rows)
        names, asked = _matrix(queries)
        # Scale by the largest number first, so that squares neither overflow nor vanish.
        points, asked = (x / np.abs(x).max(axis=1, keepdims=True) for x in (points, asked))
        length, asked_length = np.sqrt((points * points).sum(axis=1)), np.sqrt((asked * asked).sum(axis=1))
        directions = np.random.default_rng(1).standard_normal((points.shape[1], DIRECTIONS))
        order, cuts, low, high = kd_leaves((points / length[:, None]) @ directions)
        ids, points, length = ids[order], points[order], length[order]
        leaves = np.split(np.arange(len(ids)), cuts[1:-1])
        for name, vector, size in zip(names, asked, asked_length):
            place = (vector / size) @ directions
            bound = (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(axis=1)
            order = np.argsort(bound)

            def unlikely(turn: int, best: np.ndarray) -> bool:
                """Whether leaves from this turn on hardly hold a row nearer than the last of ``best``."""
                return len(best) == k and chi_square(bound[order[turn]] / max(2 - 2 * best[-1], 1e-12)) >= confidence

            best_id, best = np.zeros(0, np.int64), np.zeros(0)
            seen, group, beyond = 0, 1, False
            while seen < len(order) and not unlikely(seen, best):
                stop = min(seen + group, len(order))
                rows = np.concatenate([leaves[leaf] for leaf in order[seen:stop]])
                rows = rows[ids[rows] != name]
                if len(best) == k:  # a quick product, whose rounding differs, leaves out rows that are clearly farther
                    rows = rows[points[rows] @ vector / (length[rows] * size) >= best[-1] - 1e-9]
                score = np.append(best, (points[rows] * vector).sum(axis=1) / (length[rows] * size))
                found = np.append(best_id, ids[rows])
                top = np.lexsort((found, -score))[:k]
                if stop - seen > 1 and unlikely(stop - 1, score[top]):
                    beyond = True
                else:
                    seen, best_id, best = stop, found[top], score[top]
                group = max(group // 2, 1) if beyond else min(max(seen // 2, 1), GROUP)
            for column, values in zip(out, ([name] * len(best), best_id, best)):
                column.extend(values)
    return pa.table([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"])


def kd_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the points by kd-tree leaf, where each leaf begins, and the leaves' boxes."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        node = open_nodes.pop()
        if len(node) <= LEAF:
            leaves.append(node)
            continue
        axis = int(np.argmax(np.ptp(points[node], axis=0)))
        half = np.argpartition(points[node, axis], len(node) // 2)
        open_nodes += [node[half[:len(node) // 2]], node[half[len(node) // 2:]]]
    cuts = np.cumsum([0, *map(len, leaves)])
    return (np.concatenate(leaves), cuts, np.array([points[x].min(axis=0) for x in leaves]),
            np.array([points[x].max(axis=0) for x in leaves]))


def chi_square(x: float) -> float:
    """The chi-square distribution function for ``DIRECTIONS`` (an even number) degrees of freedom."""
    term = total = 1.0
    for i in range(1, DIRECTIONS // 2):
        term *= x / 2 / i
        total += term
    return 1 - total * float(np.exp(-x / 2))
