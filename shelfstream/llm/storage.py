"""Intermediate tables in the cluster's shared folder, and the corpus tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfstream.session import run_folder
from shelfstream.sources.tables import read_table

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    The written table ends the lineage: losing an executor later repeats
    nothing that came before it, so Spark may delete the shuffle files behind
    it at once.
    """
    path = run_folder(df.sparkSession, job)
    with _freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(key: str, df: DataFrame, job: str) -> DataFrame:
    """As ``saved``, with the rows placed by ``key``, so that joins by it don't shuffle them again.

    Spark keeps the placement (buckets) only for tables of its catalog, so the
    files are registered there until they are read back.
    """
    spark = df.sparkSession
    path, table = run_folder(spark, job), f"shelfstream_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _freed_shuffles(spark):
        df.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(table, format="parquet", path=path)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")  # only its name: the files are outside the catalog's folder


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files when they end."""
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def by_batch(make: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]):
    """A ``mapInArrow`` function from one that turns a single batch into batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from make(batch)
    return run
