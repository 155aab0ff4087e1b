"""Clusters of vectors around centroids, in whole numbers, with stored dot products.

Each vector keeps its exact dot product with every centroid.  When a centroid
moves, the products change by the vector's components at the places that
moved, times how far they did; centroids that stay cost nothing.  The squared
distances follow from the products and the lengths alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.storage import by_batch
from shelfstream.session import checkpoint_root

LARGEST = 1 << 26  # of a component, so that sums of squares stay exact in 64 bits


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256,
            seed: str = "2") -> DataFrame:
    """The nearest of ``k`` centroids for every vector, after ``rounds`` rounds of moving them.

    Takes the vectors of ``vectors(vec_id, embedding)`` that have ``width``
    finite components; all others are left out, other columns ignored.
    Components become ``floor(scale * x)``.  The ``k`` vectors whose
    ``sha256("<seed>:<vec_id>")`` is smallest are the first centroids (fewer
    if there are fewer; ids that are null don't count, equal ids go by their
    components).  A round moves each centroid to the rounded-down mean of the
    vectors nearest to it, the smaller number among equals; without any it
    stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``, the hash of the final centroid's
    comma-separated components; these are null if no vector has an id.  Raises
    an error if a component exceeds 2**26.
    """
    checkpoint_root(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = vectors.where((F.size("embedding") == width) & sound).select("vec_id", whole.alias("vector"))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.where("vec_id is not null").orderBy(place, "vector").limit(k).collect()
    if not start:
        return rows.select("vec_id", *(F.lit(None).cast(t).alias(n) for n, t in RESULT.items()))
    top = rows.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0]
    if top > LARGEST:
        raise ValueError(f"components have to stay within {LARGEST / scale:g}")
    centroids = np.array([r.vector for r in start], np.int64).reshape(-1, width)
    # The smallest whole numbers that hold every product exactly.
    number = np.int32 if width * top * top < 1 << 31 else np.int64
    state, before = _packed(rows, width, len(centroids), number), np.zeros_like(centroids)
    for _ in range(rounds):
        state, before = _moved(state, before, centroids, number).checkpoint(), centroids
        centroids = _means(state, centroids, number)
    state = _moved(state, before, centroids, number).checkpoint()
    return _report(state, centroids)


RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}


def _packed(rows: DataFrame, width: int, k: int, number: type) -> DataFrame:
    """Vectors as bytes, with products of zero: those with centroids at the origin."""
    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = batch.column("vector").flatten().to_numpy().reshape(-1, width)
        yield _state(batch.column("vec_id"), vectors.astype(number), np.zeros((len(vectors), k), number),
                     np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64))

    return rows.mapInArrow(by_batch(pack), _kind(rows))


def _moved(state: DataFrame, before: np.ndarray, after: np.ndarray, number: type) -> DataFrame:
    """Products, nearest centroid and its distance after the centroids went from ``before`` to ``after``."""
    moves, lengths = after - before, (after * after).sum(axis=1)

    def move(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors, products = _matrix(batch.column("vector"), number), _matrix(batch.column("products"), number).copy()
        for centroid, by in enumerate(moves):
            places = np.flatnonzero(by)
            if len(places):
                products[:, centroid] += (vectors[:, places] * by[places]).sum(axis=1).astype(number)
        own = (vectors.astype(np.int64) ** 2).sum(axis=1)
        distances = lengths - 2 * products.astype(np.int64)
        nearest = distances.argmin(axis=1)  # the smaller number among equals
        yield _state(batch.column("vec_id"), vectors, products, nearest.astype(np.int32),
                     own + distances[np.arange(len(own)), nearest])

    return state.mapInArrow(by_batch(move), _kind(state))


def _means(state: DataFrame, centroids: np.ndarray, number: type) -> np.ndarray:
    """The rounded-down mean of each cluster; every task sends one sum for each cluster and component."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            clusters, vectors = batch.column("cluster").to_numpy(), _matrix(batch.column("vector"), number)
            for c in np.unique(clusters):
                own = vectors[clusters == c]
                sums[c] += np.append(own.sum(axis=0, dtype=np.int64), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    # Decimals, since a sum over all vectors may exceed 64 bits.
    rows = state.select("cluster", "vector").mapInArrow(add, "place long, total long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
    totals = [[0] * (width + 1) for _ in range(k)]
    for place, total in rows:
        totals[place // (width + 1)][place % (width + 1)] = int(total)
    return np.array([[x // n for x in own] if n else old for (*own, n), old in zip(totals, centroids.tolist())], np.int64)


def _report(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    by_cluster = F.array(*(F.struct(F.lit(sums.get(c, 0)).cast("long").alias("inertia"), F.lit(name).alias("name"))
                           for c, name in enumerate(names)))
    own = F.element_at(by_cluster, F.col("cluster") + 1)
    return state.select("vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"), own["name"].alias("centroid_sha256"))


def _kind(df: DataFrame) -> str:
    return (f"vec_id {df.schema['vec_id'].dataType.simpleString()}, vector binary, products binary, "
            "cluster int, distance long")


def _state(ids: pa.Array, vectors: np.ndarray, products: np.ndarray, clusters: np.ndarray,
           distances: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, _bytes(vectors), _bytes(products), pa.array(clusters), pa.array(distances)],
                                      ["vec_id", "vector", "products", "cluster", "distance"])


def _bytes(rows: np.ndarray) -> pa.Array:
    """Each row of numbers as one binary value."""
    size = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(size)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _matrix(column: pa.Array, number: type) -> np.ndarray:
    """The numbers that ``_bytes`` packed."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view(number).reshape(len(column), -1)
