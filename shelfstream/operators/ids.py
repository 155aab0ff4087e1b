"""Exact, dense row numbers without a global sort or a driver-side list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.session import checkpoint_root

ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_ids(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name`` numbering its rows 0, 1, 2, ... without gaps.

    ``df`` is written to the checkpoint folder first, so its partitions and
    row order are fixed and the numbers are the same on every recomputation.
    A row's number is its position in its partition plus the rows of all
    earlier partitions; the per-partition counts are one row per partition,
    the only data broadcast.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), ROW_BITS)
    return fixed.join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_start") + local).alias(name))
