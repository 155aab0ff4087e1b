"""Tables kept as the changes of each micro-batch.

A micro-batch writes what it changes into its own folder.  Every ``FOLD``
folders are then merged into one, and every ``FOLD`` of those again: each
change is rewritten a few times in all, and a few folders hold the table
however many micro-batches there were.  A replayed micro-batch overwrites its
folders and reads only those before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfstream.sources.sinks import batch_folder

FOLD = 16


def write_changes(changes: DataFrame, table_path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write one micro-batch's changes; ``merge`` makes one row per key of those of several."""
    changes.write.mode("overwrite").parquet(change_folder(table_path, 1, batch_id))
    size = FOLD
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        parts = [change_folder(table_path, size // FOLD, at) for at in range(first, batch_id + 1, size // FOLD)]
        merged = merge(changes.sparkSession.read.schema(changes.schema).parquet(*parts))
        merged.write.mode("overwrite").parquet(change_folder(table_path, size, first))
        size *= FOLD


def read_changes(spark: SparkSession, table_path: str, batches: int, schema: str) -> DataFrame:
    """The changes of the first ``batches`` micro-batches, to be merged; none before the first."""
    folders = current_folders(table_path, batches)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def change_folder(table_path: str, size: int, first: int) -> str:
    """The changes of ``size`` micro-batches from number ``first`` on."""
    return batch_folder(f"{table_path}/changes" if size == 1 else f"{table_path}/folded/size={size}", first)


def current_folders(table_path: str, batches: int) -> list[str]:
    """The fewest folders that hold the changes of the first ``batches`` micro-batches."""
    folders, at = [], 0
    while at < batches:
        size = 1
        while at % (size * FOLD) == 0 and at + size * FOLD <= batches:
            size *= FOLD
        folders.append(change_folder(table_path, size, at))
        at += size
    return folders
