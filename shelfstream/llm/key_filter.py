"""Telling before a join which rows it can concern, so that only these are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25  # broadcast as rows of 64 bits, half a million at most


def with_possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``possible``, which is false only where ``keys`` lacks the row's ``key``.

    Keys are marked by hash in a bitmap of fixed size.  Of rows whose key is
    missing about one in ten is marked for three million keys and nearly all
    for a hundred million, so a join still has to settle the marked ones.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    place = {"_word": F.shiftright(spot, 6), "_bit": F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))}
    words = keys.select(*(c.alias(n) for n, c in place.items())).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumns(place).join(F.broadcast(words), "_word", "left")
    possible = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return marked.withColumn("possible", possible).drop("_word", "_bit", "_bits")
