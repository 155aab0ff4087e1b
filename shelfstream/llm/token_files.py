"""Token-id files: a corpus as compressed blocks of ids, in ascending document order.

A file set is a Parquet folder.  Each row is one block of whole documents:
the part it belongs to, the number of ids before it in that part, the
documents' ids and lengths, and their token ids compressed by
``range_coder``.  Blocks can be read alone, in any order.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfstream.llm.range_coder import decode, encode
from shelfstream.llm.storage import by_batch
from shelfstream.llm.token_counts import LETTERS

BLOCK_IDS = 1 << 21
REMEMBERED = 1_000_000  # words and pieces whose ids a worker keeps
TEXTS_AT_ONCE = 500
# The split pattern of lower-case vocabularies with word ends, and the same for texts of plain
# characters: no special strings, and only letters that have one form.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN = re.compile(r"[\t\n\r -;=-~À-ÖØ-öø-ÿ]*")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, to a new folder.

    Documents are ordered by ``doc_id``, null first.  A null text is encoded
    as empty, so it has only its end.  The tokenizer must drop white space and
    have at most 65,536 ids.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.uint16(end_id).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encode_text = TaskContext.get().partitionId(), 0, _words(tokenizer_file).encode
        waiting: list[tuple[list, list]] = []
        held = 0

        def block() -> pa.RecordBatch:
            names = [x for n, _ in waiting for x in n]
            texts = [x for _, t in waiting for x in t]
            ids = np.frombuffer(b"".join(texts), np.uint16).astype(np.int64)
            lengths = [len(t) // 2 for t in texts]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([names], pa.list_(doc_type)), pa.array([lengths], pa.list_(pa.int32())),
                 pa.array([encode(ids)], pa.binary())], ["part", "before", "doc_ids", "lengths", "ids"])

        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                coded = [encode_text(t or "") + end for t in some.column("text").to_pylist()]
                waiting.append((some.column("doc_id").to_pylist(), coded))
                held += sum(map(len, coded)) // 2
                if held >= BLOCK_IDS:
                    yield block()
                    before, held, waiting = before + held, 0, []
        if waiting:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, f"part int, before long, doc_ids array<{kind}>, lengths array<int>, ids binary"
                       ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    A damaged block fails the read.
    """
    return _read(spark, path, lambda ids: pa.array(ids.astype("<u4")), "ids array<long>", pa.list_(pa.int64()))


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of the ids (little-endian, 32 bits each) in their place."""
    return _read(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long", pa.int64())


def _read(spark: SparkSession, path: str, value, column: str, kind: pa.DataType) -> DataFrame:
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    starts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def documents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for k in range(batch.num_rows):
            ids = decode(batch.column("ids")[k].as_py())
            names = batch.column("doc_ids")[k].values
            lengths = np.array(batch.column("lengths")[k].as_py(), np.int64)
            stops = np.cumsum(lengths)
            starts = stops - lengths
            values = [value(ids[a:b]) for a, b in zip(starts, stops)]
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(starts + batch.column("start")[k].as_py()), pa.array(lengths),
                 pa.array([v.to_pylist() if isinstance(v, pa.Array) else v for v in values], kind)],
                ["doc_id", "start", "n_tokens", column.split()[0]])

    doc_kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(F.broadcast(starts), "part").select(  # one row per written part
        "doc_ids", "lengths", "ids", (F.col("part_start") + F.col("before")).alias("start")).mapInArrow(
        by_batch(documents), f"doc_id {doc_kind}, start long, n_tokens long, {column}")


class _Pieces(dict):
    """Ids, as 16-bit integers, of the lower-case pieces that the tokenizer's split pattern gives."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        coded = piece if piece.isascii() else "".join(map(LETTERS.__getitem__, piece.encode()))
        ids = self[piece] = array("H", [t.id for t in self.model.tokenize(coded)]).tobytes()
        return ids


class _Words(dict):
    """Ids, as 16-bit integers, of the words between spaces."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.pieces = _Pieces(self.tokenizer)
        rules = self.tokenizer.to_str()
        self.by_piece = json.dumps(SPLIT) in rules and '"Lowercase"' in rules

    def __missing__(self, word: str) -> bytes:
        if self.by_piece and PLAIN.fullmatch(word):
            ids = self._plain(word)
        else:
            ids = array("H", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text.lower())))

    def encode(self, text: str) -> bytes:
        """Each piece, or else each word, is encoded once; a space always parts tokens."""
        for known in (self, self.pieces):
            if len(known) > REMEMBERED:
                known.clear()
        if self.by_piece and PLAIN.fullmatch(text):
            return self._plain(text)
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def _words(tokenizer_file: str) -> _Words:
    return _Words(tokenizer_file)
