"""Spelling variants: words one edit apart, each with its most frequent form.

Words are matched by what is left of them around a hole.  A word is cut into
four parts, and each in turn is its hole.  In the other word, as long or one
longer, the hole is as much longer.  A single edit lies in one of the parts or
at its edge, so words one edit apart are equal around that hole.  The edit
distance of every pair found is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.storage import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
HOLES = 4  # per word: with more, fewer other words are compared, but more rows are shuffled
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in a text, with A-Z as a-z; a null text has none."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, min_ratio: int = 10) -> DataFrame:
    """The most frequent spelling near each word of ``words(word)``, which has one row per occurrence.

    Takes words of at least ``min_length`` (2 or more) code points and
    ``min_count`` occurrences; null words and other columns are ignored.
    Words are near if one insertion, deletion or replacement of a code point
    turns one into the other.  A word's form is its near word with the most
    occurrences (the first in code-point order among equals), if these are at
    least ``min_ratio`` (2 or more) times its own.

    Returns ``word``, ``form`` (null if none), ``root`` (the last of the forms
    that follow from the word; the word itself if none), ``n`` (occurrences),
    ``n_near`` (near words) and ``form_n`` (the form's occurrences).
    """
    counts = saved(words.where(F.char_length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "spelling")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = -F.col("best.less") >= min_ratio * F.col("n")
    own = saved(counts.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(formed, -F.col("best.less")).alias("form_n")),
        "spelling")
    return own.join(_roots(own), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(counts: DataFrame) -> DataFrame:
    """Both directions of every pair of words in ``counts(word, n)`` that are one edit apart: ``word, near, near_n``."""
    size = F.char_length("word")

    def holes(longer: int) -> list[Column]:
        """The rest around each hole, for words shorter by ``longer``, whose letters from the hole on are ``tail``."""
        short = size - longer
        cuts = [F.floor(short * i / HOLES).cast("int") for i in range(HOLES + 1)]
        return [F.struct(F.xxhash64(short, F.lit(i), F.substring("word", F.lit(1), start),
                                    F.substring("word", stop + longer + 1, short)).alias("rest"),
                         (short - start if i else short + 1).alias("tail"))
                for i, (start, stop) in enumerate(zip(cuts, cuts[1:]))]

    rests = counts.select("word", "n", F.explode(F.array(*holes(0))).alias("hole")).select("word", "n", "hole.*")
    others = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(
        F.array(*holes(0), *holes(1))).alias("hole")).select("near", "near_n", "hole.rest")
    # Of two words of one length, only the first in order is ``word``.  A pair can fit several holes;
    # it is taken at the first, the only one from which on its words differ.
    pairs = rests.join(others, "rest").where(
        ((F.char_length("near") > size) | (F.col("near") > F.col("word")))
        & (F.levenshtein("word", "near", 1) == 1) & (F.right("word", "tail") != F.right("near", "tail")))
    both = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of every word that has one.

    Each step doubles how far the words see.  Occurrences grow at each form,
    so there are no circles, and a few steps are enough.
    """
    seen = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = seen.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(seen.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")), "spelling")
        seen = step.select("word", "root")
        if step.where("moved").isEmpty():
            return seen
