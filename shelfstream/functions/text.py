"""Search tokens and query normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and decimal digits.  Combining
# marks (a decomposed breve, for instance) and every other character split
# tokens.  Java's \w would miss Cyrillic, so the classes are spelled out.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# Leading and trailing white space, Unicode-aware, plus the ASCII information
# separators that text processing also treats as space.
OUTER_SPACE_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text column, in order, repeats kept.

    Null text has no tokens (an empty array).
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def distinct_tokens(text: Column) -> Column:
    """The set of lower-cased tokens of a text column."""
    return F.array_distinct(tokens(text))


def normalize_query(query: Column) -> Column:
    """Outer white space removed and lower-cased; inner text kept as it is."""
    return F.lower(F.regexp_replace(query, OUTER_SPACE_PATTERN, ""))
