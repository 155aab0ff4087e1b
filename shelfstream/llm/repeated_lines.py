"""Passages that repeat across a corpus: found by digests, kept once, cut elsewhere.

Lines are taken apart at their punctuation, and each part is compared by its
digest.  So a passage is found wherever in a line it begins, and how long it is
shows in the unbroken run of repeated parts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm.storage import by_batch, saved

PART = re.compile(r"[^\s.!?,;:][^.!?,;:\n]*[.!?,;:]*")


def repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Every occurrence of a repeated part of a line but its first, which stays.

    Parts are compared in lower case with runs of white space as one space.
    Occurrences are ranked by ``doc_id`` (null first), then by position.  With
    a higher ``min_words`` only runs of so many words remain, all of whose
    parts stand somewhere before; this spares set phrases when cutting.
    Returns ``doc_id``, ``start`` and ``stop`` (characters of the original
    text, from 0) of each part to cut, and ``kept_doc_id`` and ``kept_start``
    of the one that stays.

    Null and empty texts have no parts.  Rows that repeat both ``doc_id`` and
    text count as one document.  Other columns are ignored.
    """
    def digests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out: tuple[list, ...] = ([], [], [], [], [], [], [])
        for doc, row, text in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), batch.column("text")):
            for number, part in enumerate(PART.finditer(text.as_py() or "")):
                words = part[0].lower().split()
                digest = hashlib.md5(" ".join(words).encode("utf-8", "replace")).digest()
                for column, value in zip(out, (digest, doc, row, number, len(words), part.start(), part.end())):
                    column.append(value)
        kinds = pa.binary(), batch.schema.field("doc_id").type, pa.int64(), *[pa.int32()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)],
                                         ["digest", "doc_id", "row", "number", "words", "start", "stop"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        by_batch(digests), f"digest binary, doc_id {kind}, row long, number int, words int, start int, stop int")
    # Most parts occur once, so only the others are written.  As a table of its own they leave Spark free to split
    # the join where one part is very frequent.
    first = saved(parts.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-lines")
    again = parts.join(first, "digest").where(
        ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))))
    if min_words > 1:
        run = F.col("number") - F.row_number().over(Window.partitionBy("row").orderBy("number"))
        again = again.withColumn("run", run).withColumn(
            "length", F.sum("words").over(Window.partitionBy("row", "run"))).where(F.col("length") >= min_words)
    return again.select("doc_id", "start", "stop", F.col("first.doc_id").alias("kept_doc_id"),
                        F.col("first.start").alias("kept_start")).distinct()


def without_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` with the given parts cut from ``text``; ``cut`` lists their original offsets.

    Line breaks stay, so the text keeps its number of lines.  ``cut`` is null
    for a document that loses nothing, and replaces a column of this name.
    Rows with a null ``doc_id`` are matched like any other.
    """
    spans = lines.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cut"))
    text = F.col("row.text")
    left = F.aggregate(
        "cut", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"])).alias("text"),
            span["stop"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    kept = docs.drop("cut")
    rows = kept.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    return rows.withColumn("row", F.col("row").withField("text", F.when(F.col("cut").isNull(), text).otherwise(left))).select("row.*", "cut")
