"""Search corrections against comparing every unknown word with every known one.

All words are made up for these tests.
"""

import random
from collections import Counter

from shelfstream.operators.corrections import search_corrections


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng: random.Random, word: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(word))
        word = word[:at] + rng.choice(["", "ж", "q", word[at] + "ы"]) + word[at + 1:]
    return word


def corrected(spark, searches, names):
    found = search_corrections(spark.createDataFrame([(s,) for s in searches], "norm_query string"),
                               spark.createDataFrame([(n,) for n in names], "name string"))
    return {r.word: (r.suggestion, r.edits, r.searches) for r in found.collect()}


def test_equals_comparing_all_words(spark):
    rng = random.Random(11)
    known = ["".join(rng.choices("абвdeё", k=rng.choice([2, 3, 4, 5, 6, 7, 9, 13, 14, 15, 16, 17, 18, 19, 30, 90]))) for _ in range(300)]
    names = [" ".join(rng.choices(known, k=3)) for _ in range(250)]
    searches = [" ".join(misspelt(rng, w, rng.randrange(4)) for w in rng.choices(known, k=2)) for _ in range(250)]
    in_names, asked = (Counter(w for t in texts for w in set(t.split())) for texts in (names, searches))
    expected = {}
    for word in asked.keys() - in_names.keys():
        near = [(edits(word, k), -n, k) for k, n in in_names.items() if abs(len(k) - len(word)) <= 2]
        near = [c for c in near if len(word) > 2 and c[0] <= (2 if len(word) > 5 else 1)]
        if near:
            expected[word] = (min(near)[2], min(near)[0], asked[word])
    assert len(expected) > 100 and max(map(len, expected)) > 80
    assert corrected(spark, searches, names) == expected


def test_ties_digits_repeats_and_empty_tables(spark):
    names = ["Зимние ботинки", "ботинка", "ботинка, ботинка", "lamp4", "lame", None, ""]
    searches = ["ботинкы", "БОТИНКЫ! ботинкы", "зимние", "lamp5", "lamq", "lam", "зи", None, "", "ботинкы"]
    assert corrected(spark, searches, names) == {
        "ботинкы": ("ботинка", 1, 3), "lamq": ("lame", 1, 1), "lam": ("lame", 1, 1)}
    assert corrected(spark, [None], names) == {} == corrected(spark, searches, [None])
