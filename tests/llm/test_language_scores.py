"""Scores by the distributed suffix tree against a plain one held in memory."""

import collections
import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfstream.llm import language_scores
from shelfstream.llm.suffix_tree import Places, question

END, OTHER = "\n", None


def plain_scores(train, texts):
    """Log10 probability of each text, from counts over the ``train`` texts in dictionaries."""
    n = collections.Counter(w for t in train for w in t)
    once = sum(c == 1 for c in n.values())
    total = sum(n.values()) + len(train)
    frequent = len(n) - once

    def row(text):
        return [END] * 3 + [w if n[w] > 1 else OTHER for w in text] + [END]

    seen = collections.Counter()
    for text in map(row, train):
        for i in range(3, len(text)):
            seen.update(tuple(text[i - k:i + 1]) for k in range(4))

    def chances(text, i):
        """(context, chance after it, count of both together, count of the context) for each length."""
        found = [((), (seen[text[i],] + 1) / (total + frequent + 2), 0, 0)]
        for k in (1, 2, 3):
            context = tuple(text[i - k:i])
            whole = len(train) if set(context) == {END} else seen[context]
            if whole > 1:
                both = seen[*context, text[i]]
                found.append((context, (both + 4 * found[-1][1]) / (whole + 4), both, whole))
        return found

    evidence = collections.Counter()
    for text in map(row, train):
        for i in range(3, len(text)):
            levels = chances(text, i)
            for (_, shorter, _, _), (context, _, both, whole) in zip(levels, levels[1:]):
                if both > 1:
                    evidence[context] += round(64 * math.log(both / whole / shorter))
    unseen = (once + 1) / (2 * once + 2)
    for text in texts:
        symbols = row(text)
        score = sum(math.log10([p for c, p, _, _ in chances(symbols, i) if not c or evidence[c] >= 640][-1])
                    for i in range(3, len(symbols)))
        yield score + sum(math.log10((1 - unseen) / max(once, 1) if n[w] else unseen) for w in text if n[w] < 2)


@pytest.mark.parametrize("slice_bytes, keys", [(2 << 20, 2_000_000), (900, 500)])
def test_scores_equal_a_plain_suffix_tree(spark, monkeypatch, slice_bytes, keys):
    monkeypatch.setattr(language_scores, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(language_scores, "BUCKET_KEYS", keys)
    rng = random.Random(5)  # texts of made-up words: set phrases, common words and rare ones
    phrases = [[f"p{i}-{k}" for k in range(6)] for i in range(8)]
    texts = [[w for _ in range(rng.randrange(12)) for w in rng.choice(
        [rng.choice(phrases), [f"c{rng.randrange(9)}"], [f"r{rng.randrange(400)}"], ["x", "y", "z"], ["y"],
         ["x", "y", f"r{rng.randrange(400)}"]])] for _ in range(150)]
    texts[::5] = texts[1::5]  # texts outside the training texts repeat what only one of these has
    table = spark.createDataFrame(list(enumerate(map(" ".join, texts))), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in language_scores.score_language(table, F.col("doc_id") % 5 == 0).collect()}
    expected = plain_scores([t for i, t in enumerate(texts) if i % 5], texts)
    assert [found[i] for i in range(150)] == pytest.approx(list(expected), rel=1e-6)


def test_longer_sequences_are_asked_for_only_where_they_can_matter():
    """A passage seen twice whose words stand nowhere else: behind its first word, pairs already tell all."""
    n = 20
    before = np.arange(n) < 3
    places = Places(np.arange(n, dtype=np.uint64), np.where(before, 50.0, 2.0), before, np.ones(n, bool))
    root = np.full(n, 1e-4)
    pairs, _ = question(places, root, [])
    assert len(pairs) == n - 3
    longer, _ = question(places, root, [np.full(len(pairs), 2)])
    assert len(longer) == 2


def test_small_negative_numbers_are_stored_in_few_bytes():
    values = np.random.default_rng(3).integers(-100, 100, 20_000)
    packed = language_scores._planed(language_scores._unsigned(values))
    assert len(packed) < 1.1 * len(values) < 0.9 * len(language_scores._planed(values))
    assert (language_scores._signed(language_scores._unplaned(packed, np.int64)) == values).all()


def test_frequent_words_have_small_numbers():
    texts = pa.array(["b a c a", "a c a", "d d d d d d"])  # the last is outside the training texts
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), texts, pa.array([False, False, True])], ["doc_id", "text", "held_out"])
    tokens = language_scores._unplaned(next(_slices_of(batch)).column("tokens")[0].as_py(), np.uint32)
    assert tokens.tolist() == [2, 0, 1, 0, 0, 1, 0, *[3] * 6]


def _slices_of(batch):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_scores.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
        yield from language_scores._slices(iter([batch]))


def test_texts_are_placed_once(spark):
    """Only the answers are shuffled to join them to the texts, and no table stays in the catalog."""
    rows = [(None, "a b a b"), (1, None), (1, ""), (2, "a b c"), (2, "a b c")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = language_scores.score_language(table, F.col("doc_id") == 2)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == plan.count("Exchange") == 1
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("shelfstream_")]
    found = sorted((r.doc_id or 0, r.held_out, r.n_tokens) for r in scores.collect())
    assert found == [(0, False, 5), (1, False, 1), (1, False, 1), (2, True, 4), (2, True, 4)]
    assert language_scores.score_language(table.limit(0), F.lit(False)).count() == 0
