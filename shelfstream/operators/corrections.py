"""Corrections for searched words that no product name contains.

Words are met by what is left of them after deleting letters: two words at
most two edits apart have a rest in common after at most two deletions from
each.  Long words are met by thirds instead, as deletions grow with the square
of the length: two edits leave one third as it is and move it by two places at
most.  So no unknown word is compared with all names' words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import distinct_tokens
from shelfstream.sources.sinks import stored

SHORTEST = 3  # letters a word must have to be corrected
TWO_EDITS_FROM = 6  # letters from which two edits are allowed

THIRDS_FROM = 16  # letters from which an unknown word is met by its thirds


def search_corrections(searches: DataFrame, documents: DataFrame, field: str = "name") -> DataFrame:
    """A suggestion for every searched word that is in no document's ``field``.

    Takes ``norm_query`` of each search, and documents.  Returns ``word``,
    ``suggestion`` (the known word with the fewest edits, then in the most
    documents, then first in code-point order), ``edits`` and ``searches``
    (those that contain the word).  Words of 3 to 5 letters may be one edit
    off, longer ones two.  Shorter words and words with a digit are left
    alone, and words with no known one near have no row.
    """
    known = stored(_counted(documents, field, "documents"), "known_words")
    asked = _counted(searches.select("norm_query"), "norm_query", "searches")
    unknown = stored(_letters_only(asked.join(known, "word", "left_anti").where(F.char_length("word") >= SHORTEST)), "unknown_words")
    near = near_known_words(unknown.select("word"), _letters_only(known))
    best = near.groupBy("word").agg(F.min(F.struct("edits", (-F.col("documents")).alias("less"), "known")).alias("best"))
    return best.join(unknown, "word").select(
        "word", F.col("best.known").alias("suggestion"), F.col("best.edits").alias("edits"), "searches")


def near_known_words(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of ``unknown(word)`` and ``known(word, documents)`` within the edits the unknown word may be off."""
    word, size = F.col("word"), F.char_length("word")
    asked = unknown.select("word", F.explode(F.when(size < THIRDS_FROM, _rests(word, _allowed(size))).otherwise(
        _thirds(word, F.array(size), [0]))).alias("key"))
    # A known word may be up to two letters shorter or longer than those it meets.
    none, sizes = F.array().cast("array<string>"), F.sequence(size - 2, size + 2)
    given = known.select(F.col("word").alias("known"), "documents", F.explode(F.array_distinct(F.concat(
        F.when(size < THIRDS_FROM + 2, _rests(word, _allowed(size + 2))).otherwise(none),
        F.when(size >= THIRDS_FROM - 2, _thirds(word, sizes, range(-2, 3))).otherwise(none)))).alias("key"))
    pairs = asked.join(given, "key").select("word", "known", "documents").distinct()
    return pairs.withColumn("edits", F.levenshtein("word", "known")).where(F.col("edits") <= _allowed(size))


def _counted(rows: DataFrame, field: str, name: str) -> DataFrame:
    """In how many rows each word of ``field`` is."""
    return rows.select(F.explode(distinct_tokens(F.col(field))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias(name))


def _letters_only(words: DataFrame) -> DataFrame:
    return words.where(~F.col("word").rlike(r"\p{Nd}"))


def _allowed(length: Column) -> Column:
    return F.when(length >= TWO_EDITS_FROM, 2).otherwise(1)


def _rests(word: Column, edits: Column) -> Column:
    """The word, and what is left of it after each deletion of up to ``edits`` letters."""
    one = _without_one(word)
    two = F.when(edits == 2, F.flatten(F.transform(one, _without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(word), one, two))


def _without_one(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))


def _thirds(word: Column, sizes: Column, shifts: Iterable[int]) -> Column:
    """What the word has where the thirds of a word of one of ``sizes`` lie, moved by each of ``shifts``."""
    third = F.array_distinct(F.transform(sizes, lambda size: F.floor(size / 3).cast("int")))
    return F.array_distinct(F.flatten(F.transform(third, lambda long: F.array(*(
        F.substring(word, F.greatest(part * long + 1 + shift, F.lit(1)), long) for part in range(3) for shift in shifts)))))
