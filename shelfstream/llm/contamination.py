"""Benchmark passages inside training documents.

MinHash compares sets of like size well and a short passage with a long
document badly.  So benchmark items are put in classes by size, and for each
class a document is cut into overlapping windows of twice the class's largest
size: any passage of the class lies whole in one of them.  A window that
shares a minimum with an item is a candidate, and the exact share of the
item's shingles found in the document decides.  Very short items have too few
shingles for that; any document that has one of them is a candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.storage import by_batch
from shelfstream.llm.words import hash_words, mix, row_slices, shingles

MINIMA = 32  # an item of 80 % containment shares one of 32 minima with its window with probability 0.999
SHORT = 8  # shingles; items with fewer are looked up by every shingle
SMALLEST = 16  # shingles; the first class holds all items from SHORT to this size
ITEMS_AT_ONCE = 50_000  # items compared in one pass over the documents; further items take further passes
SLICE_BYTES = 1 << 20
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for each document that holds a benchmark item.

    ``share`` is the part of the item's distinct five-word shingles that occur
    in the document, at least ``containment``.  An item of one to four words
    is found only in a document of the same words; null and empty texts match
    nothing.  A repeated document or item row gives repeated results.  Other
    columns are ignored.
    """
    types = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    docs, found = docs.select("doc_id", "text"), None
    for items in _blocks(benchmark):
        match = _matcher(items, containment)

        def matches(batch: pa.RecordBatch, match=match, names=items.column("item_id")) -> Iterator[pa.RecordBatch]:
            row, item, share = match(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), names.take(pa.array(item)).combine_chunks(),
                 pa.array(share)], ["doc_id", "item_id", "share"])

        part = docs.mapInArrow(by_batch(matches), f"doc_id {types[0]}, item_id {types[1]}, share double")
        found = part if found is None else found.unionByName(part)
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    for items in _blocks(benchmark):
        match = _matcher(items, containment)

        def clean(batch: pa.RecordBatch, match=match) -> Iterator[pa.RecordBatch]:
            keep = np.ones(batch.num_rows, bool)
            keep[match(batch.column("text"))[0]] = False
            yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(by_batch(clean), docs.schema)
    return docs


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark in blocks of bounded size; one empty block if it has no rows."""
    items = benchmark.select("item_id", "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        yield items.where(part == i).toArrow()


def _matcher(items: pa.Table, containment: float) -> Callable[[pa.Array], tuple]:
    """A function from a text column to matching rows, items and shares."""
    sets, row = shingles(hash_words(pa.chunked_array(items.column("text").chunks, pa.string()).combine_chunks()
                                    if items.num_rows else pa.array([], pa.string())))
    sets = [np.unique(s) for s in np.split(sets, np.searchsorted(row, np.arange(1, max(items.num_rows, 1))))]
    size = np.array([len(s) for s in sets])
    level = np.ceil(np.log2(np.maximum(size, SMALLEST) / SMALLEST)).astype(int)
    index = {}
    short = np.flatnonzero((size > 0) & (size < SHORT))
    if len(short):
        index[-1] = _table(np.concatenate([sets[i] for i in short]), np.repeat(short, size[short]))
    for lv in np.unique(level[size >= SHORT]):
        members = np.flatnonzero((level == lv) & (size >= SHORT))
        minima = np.array([(sets[i][:, None] * _FACTORS).min(axis=0) for i in members])
        index[int(lv)] = _table(minima.ravel(), np.repeat(members, MINIMA))

    def match(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found: tuple[list, ...] = ([], [], [])
        for start, stop in row_slices(texts, SLICE_BYTES):
            grams, doc = shingles(hash_words(texts.slice(start, stop - start)))
            first = np.searchsorted(doc, np.arange(stop - start + 1))
            for d, i in _candidates(grams, doc, first, index):
                share = float(np.isin(sets[i], grams[first[d]:first[d + 1]]).mean())
                if share >= containment:
                    for column, value in zip(found, (start + d, i, share)):
                        column.append(value)
        return np.array(found[0], np.int64), np.array(found[1], np.int64), np.array(found[2], np.float64)

    return match


def _table(values: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted values with the item of each, behind a bitmap that rules out most others."""
    order = np.argsort(values, kind="stable")
    seen = np.zeros(1 << 20, bool)
    seen[values >> np.uint64(4) & np.uint64(0xFFFFF)] = True
    return seen, values[order], members[order]


def _candidates(grams: np.ndarray, doc: np.ndarray, first: np.ndarray, index: dict) -> list[tuple[int, int]]:
    """Pairs of a document and an item that share a minimum in some window, or any shingle of a short item."""
    if not len(grams) or not index:
        return []
    cut = np.flatnonzero((np.arange(len(grams)) - first[doc]) % SMALLEST == 0)
    minima = np.stack([np.minimum.reduceat(grams * f, cut) for f in _FACTORS], axis=1)
    owner, pairs = doc[cut], set()

    def meet(keys: np.ndarray, owner: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        seen, values, members = table
        at, register = np.nonzero(seen[keys >> np.uint64(4) & np.uint64(0xFFFFF)])
        value = keys[at, register]
        low, high = np.searchsorted(values, value), np.searchsorted(values, value, "right")
        for k in np.flatnonzero(high > low):
            pairs.update((int(owner[at[k]]), int(i)) for i in members[low[k]:high[k]])

    if -1 in index:
        meet(grams[:, None], doc, index[-1])
    for level in range(max(index) + 1):
        if level:  # join neighbours: each piece is twice as long as before
            begin = np.searchsorted(owner, owner)
            cut = np.flatnonzero((np.arange(len(owner)) - begin) % 2 == 0)
            minima, owner = np.minimum.reduceat(minima, cut, axis=0), owner[cut]
        if level not in index:
            continue
        window = minima.copy()
        same = owner[1:] == owner[:-1]
        window[:-1][same] = np.minimum(minima[:-1][same], minima[1:][same])
        meet(window, owner, index[level])
    return sorted(pairs)
