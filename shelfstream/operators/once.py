"""Evaluate expensive expressions exactly once per row.

Catalyst pushes a filter below the projection that computes its columns by
substituting their expressions, so a filter on a parsed field would parse
the payload again (once per reference).  A one-element generator is a
boundary such pushdown does not cross: expressions computed inside it run
once, and later filters stop above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``columns``, each computed once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.explode(F.array(packed)).alias("_once")).select(*keep, "_once.*")
