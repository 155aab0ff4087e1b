"""Documents packed whole into token sequences of one fixed size, by best fit.

Documents are sorted by length over the whole cluster, longest first, and
placed in rounds, one for each length.  A round sweeps over the gaps of the
open sequences: the smallest gap that holds the length is filled, then the
next larger one.  Where several documents want one gap, their rank decides.

Equal lengths are alike, and so are equal gaps, so the sweeps handle runs of
sequences instead of single ones: a few numbers for each run, however many
documents it takes.  Each task then finds the places of its own documents by
looking up their ranks among the runs.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfstream.llm.storage import by_batch, saved
from shelfstream.llm.token_counts import CHUNKS, LETTERS
from shelfstream.llm.words import row_slices
from shelfstream.operators.ids import dense_ids

SLICE_BYTES = 4 << 20
REMEMBERED = 1_000_000  # pieces of text whose ids a worker keeps
# Texts of characters that are one letter or sign in any reading, and the split pattern of byte-level BPE for them.
PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\s0-9A-Za-zÀ-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The token ids of every document, cut where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length`` and ``ids`` (32-bit little-endian).  Each
    document is closed by ``end_id``.  All pieces of a long document are full
    but the first.  A null text reads as empty: its only id is its end.  Rows
    with a null ``doc_id`` and repeated rows are documents like any other.
    Other columns are ignored.  The tokenizer must be a byte-level BPE.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for first, stop in row_slices(batch.column("text"), SLICE_BYTES):
            rows, of = [], []
            for at, text in enumerate(batch.column("text").slice(first, stop - first).to_pylist(), first):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                of += [at] * (len(edges) - 1)
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of)), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        by_batch(cut), f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` in it, in as few sequences as best fit needs.

    ``length`` says how much of the ``capacity`` a row takes; every row has to
    have one, from 1 to ``capacity``.  Columns named ``sequence_id`` or
    ``offset`` are replaced.
    """
    kept = pieces.drop("sequence_id", "offset")
    row = next(name for name in map("row_{}".format, range(len(kept.columns) + 1)) if name not in kept.columns)
    stored = saved(kept.withColumn(row, F.monotonically_increasing_id()), "packing")
    numbers = {length: n for length, n in stored.groupBy("length").count().collect()}  # at most ``capacity`` rows
    if not all(length and 1 <= length <= capacity for length in numbers):
        raise ValueError(f"every length has to be from 1 to {capacity}")
    runs = best_fit(numbers, capacity)
    first, sequence, each, offset, length = np.array(runs or [[0] * 5], np.int64).T

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rank = batch.column("rank").to_numpy()
        run = np.searchsorted(first, rank, "right") - 1
        ahead, inside = np.divmod(rank - first[run], each[run])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sequence[run] + ahead), pa.array(offset[run] + inside * length[run])],
            ["row", "sequence_id", "offset"])

    order = F.desc("length"), F.asc("row")
    ranked = dense_ids(stored.select(F.col(row).alias("row"), "length").repartitionByRange(*order)
                       .sortWithinPartitions(*order), "rank")
    places = ranked.select("row", "rank").mapInArrow(by_batch(place), "row long, sequence_id long, offset long")
    return stored.join(places.withColumnRenamed("row", row), row).select(*kept.columns, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences: ``sequence_id``, ``length`` and ``ids`` (32-bit little-endian), documents in place."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length",
        F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


class Run(NamedTuple):
    """Documents of one length, from rank ``first`` on, that go to sequences side by side."""

    first: int
    sequence: int  # the first of the run's sequences
    each: int  # documents that each of them takes
    offset: int  # where the first of these begins
    length: int


def best_fit(numbers: dict[int, int], capacity: int) -> list[Run]:
    """The runs, by rank, that place ``numbers[length]`` documents of each length, longest first.

    Each document goes where the smallest gap is left that holds it, and to a
    new sequence only if there is none.
    """
    runs, gaps, sizes = [], {}, []  # gap: stretches of sequences that have it
    rank = opened = 0

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((sequence, count))

    for length, waiting in sorted(numbers.items(), reverse=True):
        while waiting:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                gap, sequence, count = capacity, opened, -(-waiting // (capacity // length))
                opened += count
            else:
                gap = sizes[at]
                sequence, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            each = min(gap // length, waiting)
            filled = min(count, waiting // each)
            runs.append(Run(rank, sequence, each, capacity - gap, length))
            leave(gap - each * length, sequence, filled)
            leave(gap, sequence + filled, count - filled)
            rank += filled * each
            waiting -= filled * each
    return runs


class _Encoder:
    """Encodes texts piece by piece, each piece once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces, self.chunks = _Remembered(self._piece), _Remembered(self._chunk)

    def encode(self, text: str) -> bytes:
        """The ids of a text, 32-bit little-endian; its special strings count as one token."""
        if PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return self.pieces.join(PIECES.findall(text))
        return self.chunks.join(CHUNKS.findall(text))

    def _piece(self, piece: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize("".join(map(LETTERS.__getitem__, piece.encode())))]

    def _chunk(self, chunk: str) -> list[int]:
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids


class _Remembered(dict):
    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = array("I", self.find(part)).tobytes()
        return ids

    def join(self, parts: list[str]) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, parts))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> _Encoder:
    return _Encoder(tokenizer_file)
