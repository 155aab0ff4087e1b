"""Spelling variants against a comparison of all pairs; the words are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from shelfstream.llm.spelling_variants import letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, min_length, min_count, min_ratio):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= min_ratio * n[w]:
            form[w] = best
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return rows


def test_as_with_all_pairs(spark):
    rng = random.Random(4)
    words = [None, "", "é"] * 3
    for _ in range(40):
        word = "".join(rng.choices("abéz", k=rng.randint(2, 9)))
        for times in (40, 9, 2, 1):
            words += [word] * times
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + "é" + word[at:], word[:at] + "b" + word[at + 1:]])
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    for limits in ((2, 1, 2), (4, 2, 3), (7, 2, 10)):
        assert {tuple(r) for r in spelling_variants(df, *limits).collect()} == plain_variants(words, *limits)


def test_forms_follow_to_the_last(spark):
    chain = {"settings": 2, "setting": 20, "settin": 200, "setti": 2000}
    words = spark.createDataFrame([(w,) for w, n in chain.items() for _ in range(n)], "word string")
    found = {r.word: (r.form, r.root) for r in spelling_variants(words, 5).collect()}
    assert found == {"settings": ("setting", "setti"), "setting": ("settin", "setti"), "settin": ("setti", "setti"), "setti": (None, "setti")}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Été ÉTÉ x2y œuf"), (2, None), (3, ""), (None, "A"), (5, "ab" * 9000)], "doc_id long, text string")
    found = Counter((r.doc_id, r.word) for r in letter_runs(docs).collect())
    assert found == Counter([(1, w) for w in ["don", "t", "stop", "Été", "ÉtÉ", "x", "y", "uf"]] + [(None, "a"), (5, "ab" * 9000)])
    assert spelling_variants(letter_runs(docs.limit(0))).count() == 0


def test_each_pair_is_found_once(spark):
    """Letters repeated in a row can be inserted at several places; a null has no near words."""
    words = ["".join(w) for size in range(7) for w in product("ab", repeat=size)] + ["aaaaaaaé", "aaaaaaa", "aaaaaaaa", "éaaaaaaa"]
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(words)] + [(None, 1)], "word string, n long")
    found = Counter(tuple(r) for r in near_words(counts).collect())
    assert found == Counter((w, v, i) for w in words for i, v in enumerate(words) if one_edit(w, v))


def test_words_with_a_common_ending_are_hardly_compared(spark, monkeypatch):
    """Without the check of the distance, all pairs compared are returned."""
    monkeypatch.setattr(F, "levenshtein", lambda *_: F.lit(1))
    rng = random.Random(8)
    words = {"".join(rng.choices("abcdefghijklmnop", k=8)) + "fication" for _ in range(1000)}
    assert near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).count() < 1000
