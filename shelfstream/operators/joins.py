"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table (in rows) that is ever broadcast on an explicit hint.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it is proven to hold at most ``max_rows`` rows.

    The check runs a limited count (a small job that stops at ``max_rows + 1``
    rows).  Larger tables are returned unchanged, so the join falls back to a
    shuffle join, which AQE may still turn into a broadcast at run time once
    it has measured the shuffled side.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
