"""Topic messages as batch tables and streams.

A topic is read either through Spark's Kafka source (connection options come
from the caller; nothing is built in) or from a folder of Parquet files of
records with the same six columns, which is how topic extracts are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.schemas import RECORD, RECORD_COLUMNS


def kafka_stream(spark: SparkSession, topics: list[str], options: dict[str, str],
                 starting_offsets: str = "earliest") -> DataFrame:
    """Stream the listed topics through Spark's Kafka source.

    ``options`` carries ``kafka.bootstrap.servers`` and any security
    settings; ``maxOffsetsPerTrigger`` bounds each micro-batch.  A topic has
    few partitions (three here), so ``minPartitions`` defaults to the
    cluster's parallelism: the source then splits offset ranges into that
    many tasks, without a shuffle, and the JSON decoding runs on every core.
    """
    reader = (spark.readStream.format("kafka")
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    settings = {"minPartitions": str(spark.sparkContext.defaultParallelism), **options}
    for key, value in settings.items():
        reader = reader.option(key, value)
    return reader.load().select(*RECORD_COLUMNS)


def parquet_record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream record files as they appear in a folder, from the earliest file.

    ``file_glob`` restricts the files (a stored table file name, for
    instance); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(RECORD)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
