"""Skew-safe access to the previous row of a group in a given order.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a product or user holding a third of all messages would then be a
single straggler task.  ``with_previous`` splits each key's rows into
segments of the order (offset ranges, time buckets), orders every
(key, segment) independently in parallel, and hands the first row of each
segment the last row of the nearest earlier non-empty segment.  That hand-off
runs over the first and last rows of the segments alone, so its size is the
number of segments rather than rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], segment: list[Column],
                  values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><v>`` for each ``v`` in ``values``: its value on the
    previous row of the same key in ``order`` (null on a key's first row).

    ``segment`` must never decrease along ``order`` within a key; ``order``
    should be unique within a key so that "previous" is well defined.
    Rows with a null key form one group, as in any window.
    """
    seg_names = [f"_seg{i}" for i in range(len(segment))]
    base = df.select("*", *[c.alias(n) for c, n in zip(segment, seg_names)])
    added = [f"{prefix}{v}" for v in values]

    within = Window.partitionBy(*keys, *seg_names).orderBy(*order)
    local = base.select(
        "*",
        F.lag(F.lit(True)).over(within).isNull().alias("_first"),
        F.lead(F.lit(True)).over(within).isNull().alias("_last"),
        *[F.lag(v).over(within).alias(name) for v, name in zip(values, added)],
    )
    # Both branches read the same shuffled rows, so the input is computed once.
    across = Window.partitionBy(*keys).orderBy(*seg_names, *order)
    edges = local.where(F.col("_first") | F.col("_last")).withColumns(
        {name: F.lag(v).over(across) for v, name in zip(values, added)})
    return local.where(~F.col("_first")).unionByName(edges.where(F.col("_first"))) \
        .select(*df.columns, *added)


def running_max_before(df: DataFrame, keys: list[str], order: list[str], segment: list[Column],
                       value: str, name: str, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the earlier rows of the same
    key in ``order`` (the current row too when ``inclusive``), null if none.

    Computed per (key, segment) in parallel, then completed with the maxima
    of all earlier segments, taken from one summary row per segment.
    ``segment`` must never decrease along ``order``.
    """
    seg_names = [f"_rseg{i}" for i in range(len(segment))]
    base = df.select("*", *[c.alias(n) for c, n in zip(segment, seg_names)])
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, *seg_names).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    local = base.withColumn("_local", F.max(value).over(within))
    summary = base.groupBy(*keys, *seg_names).agg(F.max(value).alias("_seg_max"))
    across = Window.partitionBy(*keys).orderBy(*seg_names).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, *seg_names, F.max("_seg_max").over(across).alias("_carry"))
    joined = local.join(carry, on=[*keys, *seg_names], how="left")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(name))


def overlap_groups(df: DataFrame, keys: list[str], start: str, end: str, segment: Column, name: str) -> DataFrame:
    """Add ``name``: when the unbroken stretch began that a row's time from
    ``start`` to ``end`` is part of.

    Rows of one key that overlap or touch, directly or over others, share it.
    ``segment`` must never decrease along ``start``; neither time may be null.
    """
    seen = running_max_before(df, keys, [start, end], [segment], end, "_before")
    opens = F.when(F.col("_before").isNull() | (F.col(start) > F.col("_before")), F.col(start))
    # Among equal starts the row that opens a stretch goes first.
    order = [F.col(start), F.col("_opens").isNull()]
    return running_max_before(seen.withColumn("_opens", opens), keys, order, [segment], "_opens", name,
                              inclusive=True).select(*df.columns, name)
