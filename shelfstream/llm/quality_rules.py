"""A document quality score from a few readable rules.

Small trees over text statistics are taken apart into their paths, each a
conjunction of thresholds.  A lasso logistic regression keeps the useful
ones, and the result is a Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from shelfstream.llm.storage import by_batch, saved
from shelfstream.llm.words import hash_words, row_slices, text_bytes

STATISTICS = ("words", "word_length", "upper", "digits", "stops", "symbols", "breaks", "foreign", "echoes")
PREFIX = "_stat_"
TRAIN_ROWS = 20_000
SLICE_BYTES = 1 << 20

# Kinds of bytes: 0 other, 1 capital, 2 digit, 3 stop or comma, 4 other symbol, 5 line break, 6 beyond ASCII.
_KIND = np.zeros(256, np.int64)
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4
_KIND[65:91], _KIND[48:58], _KIND[[44, 46]], _KIND[10], _KIND[128:] = 1, 2, 3, 5, 6


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with nine statistics of the whole text, in columns named ``_stat_...``.

    They are the logarithm of the word count, the bytes per word, the shares
    of capitals, digits, stops, other symbols, line breaks and bytes beyond
    ASCII, and the share of words equal to the one before.  All are 0 for a
    null or empty text.
    """
    docs = docs.drop(*(PREFIX + s for s in STATISTICS))
    schema = StructType(list(docs.schema))
    for name in STATISTICS:
        schema = schema.add(PREFIX + name, DoubleType())

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column("text")
        parts = [_statistics(texts.slice(a, b - a)) for a, b in row_slices(texts, SLICE_BYTES)]
        columns = [pa.array(np.ascontiguousarray(c)) for c in np.concatenate(parts).T]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return docs.mapInArrow(by_batch(measure), schema)


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    words = hash_words(texts)
    n, size = len(texts), np.maximum(np.diff(offsets), 1)
    row = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(row * 7 + _KIND[data], minlength=n * 7).reshape(n, 7)
    owner = np.repeat(np.arange(n), words.counts)
    echo = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    echoes = np.bincount(owner[1:][echo], minlength=n) / np.maximum(words.counts, 1)
    length = np.diff(offsets) / np.maximum(words.counts, 1)
    return np.column_stack([np.log1p(words.counts), length, *(kinds[:, k] / size for k in range(1, 7)), echoes])


def fit_quality_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, trees: int = 20,
                      depth: int = 3, penalty: float = 0.002, seed: int = 7) -> Column:
    """Learn a score from ``labels(doc_id, quality)``: an expression over the statistics, from 0 to 1.

    About ``rows`` labelled documents are used, picked by a hash of their id;
    labels that are null are left out.  Without both classes of label the
    score is the share of good ones, or 0.5 if there are none.
    """
    known = labels.where("quality is not null and doc_id is not null").select(
        "doc_id", F.col("quality").cast("double").alias("_label"))
    total = known.count()
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * rows / max(total, 1))
    stats = [PREFIX + s for s in STATISTICS]
    chosen = with_statistics(docs.select("doc_id", "text").join(known, "doc_id")).select("_label", *stats)
    chosen = saved(chosen, "quality-rules").coalesce(4)  # some thousand rows, read in every round of the fit
    seen = chosen.agg(F.avg("_label"), F.count_distinct("_label")).first()
    if seen[1] < 2:
        return F.lit(0.5 if seen[0] is None else float(seen[0]))

    forest = RandomForestClassifier(labelCol="_label", featuresCol="_x", numTrees=trees, maxDepth=depth, seed=seed)
    forest = forest.fit(VectorAssembler(inputCols=stats, outputCol="_x").transform(chosen))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), ())})
    held = [_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]
    table = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="_x").transform(
        chosen.select("_label", *held))
    lasso = LogisticRegression(labelCol="_label", featuresCol="_x", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=25).fit(table)
    terms = [F.when(_holds(rule), F.lit(float(w))).otherwise(F.lit(0.0))
             for rule, w in zip(rules, lasso.coefficients) if w]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(float(lasso.intercept)))))


def _paths(node, above: tuple) -> Iterator[tuple]:
    """Every path from a tree's root to a node below it, as (statistic, is above, threshold) tests."""
    if above:
        yield tuple(sorted(above))
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        test = STATISTICS[split.featureIndex()], float(split.threshold())
        yield from _paths(node.leftChild(), (*above, (test[0], False, test[1])))
        yield from _paths(node.rightChild(), (*above, (test[0], True, test[1])))


def _holds(rule: tuple) -> Column:
    return reduce(lambda a, b: a & b, (
        F.col(PREFIX + name) > bound if beyond else F.col(PREFIX + name) <= bound for name, beyond, bound in rule))
