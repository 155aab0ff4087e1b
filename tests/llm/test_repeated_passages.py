"""Repeated passages against a comparison of all parts in plain Python; all texts are made up for these tests."""

from __future__ import annotations

import random
import re

from shelfstream.llm.repeated_lines import repeated_lines, without_lines


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(3, 7))) for _ in range(words)) + rng.choice([".", ",", "!", "; "])


def plain_repeats(docs, min_words):
    """Spans of parts with an earlier occurrence, in runs of ``min_words``."""
    parts = [(d, n, m.start(), m.end(), " ".join(m[0].lower().split())) for d, t in docs for n, m in enumerate(
        re.finditer(r"[^\s.!?,;:][^.!?,;:\n]*[.!?,;:]*", t or ""))]
    first = {}
    for d, _, start, _, words in sorted(parts):
        first.setdefault(words, (d, start))
    found, run = set(), []
    for d, n, start, end, words in [*sorted(parts), (None, 0, 0, 0, "")]:
        again = d is not None and first[words] != (d, start)
        if run and not (again and (d, n) == (run[-1][0], run[-1][1] + 1)):
            if sum(len(r[4].split()) for r in run) >= min_words:
                found.update((r[0], r[2], r[3], *first[r[4]]) for r in run)
            run = []
        if again:
            run.append((d, n, start, end, words))
    return found


def test_passages_that_span_lines_and_begin_inside_them(spark):
    rng = random.Random(2)
    phrase, passage = "read more here.", [sentence(rng, 9) for _ in range(6)]
    docs = []
    for i in range(30):
        text = [sentence(rng, rng.randint(3, 15)) for _ in range(12)] + [phrase] * 2
        rng.shuffle(text)
        if i % 3 == 0:  # the passage with other line breaks, white space and case, and its first words missing
            own = [p.upper() if i % 2 else p for p in passage]
            text[5:5] = [own[0][20:], *own[1:]]
        docs.append((i, "".join(t + rng.choice([" ", "\n", "  "]) for t in text), 1))
    docs += [(30, None, 1), (31, "", 1), (32, "?!", 1), (33, docs[3][1], 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, cut int").repartition(4)
    plain = [(d, t) for d, t, _ in docs]
    for words in (1, 30):
        found = repeated_lines(df, words)
        assert {tuple(r) for r in found.collect()} == plain_repeats(plain, words)
    assert {r.doc_id for r in found.collect()} == {*range(3, 30, 3), 33}

    cut = {r.doc_id: r for r in without_lines(df, found).collect()}
    assert set(cut) == set(range(34)) and cut[1].text == docs[1][1] and cut[1].cut is None
    for d, text, _ in docs:
        for start, stop in reversed(cut[d].cut or []):
            text = text[:start] + text[stop:]
        assert cut[d].text == text


def test_columns_of_any_name_stay(spark):
    df = spark.createDataFrame([(1, "a b", 5, 6, 7), (2, "a b", 5, 6, 7)], "doc_id long, text string, row int, _doc int, start int")
    rows = without_lines(df, repeated_lines(df)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "a b", 5, 6, 7, None), (2, "", 5, 6, 7, [(0, 3)])]
