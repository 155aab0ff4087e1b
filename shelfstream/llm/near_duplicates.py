"""Groups of near-duplicate documents by weighted Jaccard similarity.

Documents are compared as multisets of five-word shingles.  BagMinHash
signatures are cut into bands; documents that agree in a band are candidates,
and every link is confirmed on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.bag_minhash import signatures
from shelfstream.llm.components import connected
from shelfstream.llm.key_filter import with_possible
from shelfstream.llm.storage import by_batch, saved
from shelfstream.llm.words import counted, hash_words, mix, row_slices, shingles

REGISTERS = 128
BANDS = 16
BAND_ROWS = 4  # a pair of similarity 0.8 meets in one of 16 bands of 4 with probability 0.9998
SLICE_BYTES = 4 << 20
BLOCK_TEXTS = 2000


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row of ``docs``.

    Two documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``similarity``; a class is everything
    connected by links, named by its smallest ``doc_id``, which is the one
    kept.  Equal texts are one node, however many copies there are.

    In each band bucket all texts are first compared with one central text,
    the one that shares most buckets.  Texts that stay outside its component
    are then compared with every other member whose signature comes close, so
    work is all pairs neither of copies nor of a group around one original.
    A link between components is missed only if the two share no bucket or
    their signatures are more than 4 standard deviations off: a few in ten
    thousand at the least similarity, fewer above it.

    Null and empty texts are copies of each other.  Rows that repeat a
    ``doc_id`` within a class are kept or dropped together; a class without
    any ``doc_id`` has a null ``class_id`` and is kept.  Other columns are
    ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("node", F.unhex(F.md5("text")))
    signed = rows.select("node", "text").mapInArrow(
        by_batch(_sign), "node binary, signature binary, bands array<long>")
    signed = saved(signed.dropDuplicates(["node"]), "near-duplicates")

    members = signed.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = saved(members.join(shared, "band"), "near-duplicates")
    compared = members.select("node").distinct()
    texts = with_possible(rows.select("node", "text"), compared, "node").where("possible").drop("possible")
    texts = texts.join(compared, "node", "left_semi")
    texts = saved(texts.dropDuplicates(["node"]), "near-duplicates")

    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    centres = members.join(reach, "node").groupBy("band").agg(
        F.max_by("node", F.struct("reach", "node")).alias("centre"))
    members = saved(members.join(centres, "band"), "near-duplicates")
    first = members.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = saved(_confirmed(first, texts, similarity), "near-duplicates")
    found = saved(connected(links), "near-duplicates")

    links = links.unionByName(_outside(members, found, signed, texts, similarity))
    component = connected(links)
    placed = rows.select("doc_id", "node").join(component, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("class"))
    placed = saved(placed, "near-duplicates")
    classes = placed.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "class").select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def _outside(members: DataFrame, found: DataFrame, signed: DataFrame, texts: DataFrame,
             similarity: float) -> DataFrame:
    """Links between bucket members in different components.

    One side of each link is a text outside its bucket centre's component.
    Members meet in blocks of bounded size.  The signatures, allowing for 4
    standard deviations, say which texts to compare, and only links leave a
    block.
    """
    centre = found.select(F.col("node").alias("centre"), F.col("component").alias("centre_component"))
    placed = members.join(found, "node", "left").join(centre, "centre", "left").select(
        "band", "size", "node", F.coalesce("component", "node").alias("component"),
        F.coalesce("centre_component", "centre").alias("centre_component"))
    placed = saved(placed, "near-duplicates")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_TEXTS)).alias("block")
    packed = F.collect_list(F.struct("node", "component", "signature", "text"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        full = rows.join(signed.select("node", "signature"), "node").join(texts, "node")
        return full.groupBy("band", block).agg(packed.alias(name)).drop("block")

    outside = placed.where("component != centre_component")
    everyone = placed.join(outside.select("band").distinct(), "band", "left_semi")
    slack = 4 * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for band, some, every in zip(batch.column("band").to_pylist(), batch.column("some"), batch.column("all")):
            left, right = _Block(some.values), _Block(every.values)
            for i in range(len(left.nodes)):
                near = (right.signatures == left.signatures[i]).sum(axis=1) >= REGISTERS * (similarity - slack)
                near &= right.components != left.components[i]
                shared = np.where(right.bands == left.bands[i], right.bands, np.iinfo(np.int64).max)
                near &= shared.min(axis=1) == band  # of all buckets that a pair shares, one compares it
                if not near.any():
                    continue
                hashes, counts = left.shingles_of(i)
                some_rows = near[right.rows]
                h, r, c = right.hashes[some_rows], right.rows[some_rows], right.counts[some_rows]
                at = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
                same = hashes[at] == h
                common = np.bincount(r[same], np.minimum(counts[at], c)[same], len(near))
                linked = near & (common >= similarity * (counts.sum() + right.sizes - common) - 1e-9)
                if linked.any():
                    others = right.nodes[linked].tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([left.nodes[i]] * len(others), pa.binary()), pa.array(others, pa.binary())], ["a", "b"])

    return blocks(outside, "some").join(blocks(everyone, "all"), "band").mapInArrow(
        by_batch(compare), "a binary, b binary").distinct()


class _Block:
    """Some texts with their components, signatures and counted shingles, sorted within each text."""

    def __init__(self, members: pa.StructArray):
        self.nodes, self.components = (np.array(members.field(c).to_pylist(), object) for c in ("node", "component"))
        n = len(self.nodes)
        self.signatures = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint32).reshape(n, REGISTERS)
        self.bands = _band_keys(self.signatures)
        hashes, rows, counts = counted(*shingles(hash_words(members.field("text"))))
        order = np.lexsort((hashes, rows))
        self.hashes, self.rows, self.counts = hashes[order], rows[order], counts[order]
        self.sizes = np.bincount(rows, counts, n)

    def shingles_of(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.rows, [i, i + 1])
        return self.hashes[a:b], self.counts[a:b]


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    n = len(signatures)
    parts = signatures[:, :BANDS * BAND_ROWS].reshape(n, BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
    for i in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return key.view(np.int64)


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts have at least the asked weighted Jaccard similarity."""
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")

    def confirm(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sides = batch.column("text_a"), batch.column("text_b")
        for start, stop in row_slices(sides[0], SLICE_BYTES):
            both = [counted(*shingles(hash_words(t.slice(start, stop - start)))) for t in sides]
            hashes, rows, counts = (np.concatenate(x) for x in zip(*both))
            order = np.argsort(hashes + mix(rows.astype(np.uint64)))
            h, r, c = hashes[order], rows[order], counts[order]
            same = (h[1:] == h[:-1]) & (r[1:] == r[:-1])
            common = np.bincount(r[1:][same], np.minimum(c[1:], c[:-1])[same], stop - start)
            total = np.bincount(rows, counts, stop - start)
            keep = np.flatnonzero(common >= similarity * (total - common) - 1e-9)
            part = batch.slice(start, stop - start).select(["a", "b"])
            yield part.take(pa.array(keep))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(by_batch(confirm), "a binary, b binary")


def _sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = batch.column("text")
    for start, stop in row_slices(texts, SLICE_BYTES):
        n = stop - start
        hashes, row, weight = counted(*shingles(hash_words(texts.slice(start, n))))
        sign = signatures(hashes, row, weight, n, REGISTERS)
        filled = np.bincount(row, minlength=n) > 0
        bands = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)),
            pa.array(_band_keys(sign)[filled].ravel()))
        packed = pa.Array.from_buffers(pa.binary(REGISTERS * 4), n, [None, pa.py_buffer(sign.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").slice(start, n), packed.cast(pa.binary()), bands], ["node", "signature", "bands"])
