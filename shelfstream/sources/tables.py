"""Reading the shop's stored tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``; Spark prunes
columns and pushes filters down to the scan, so callers select only what a
job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PRODUCT_RECORDS = "product_records"
REQUEST_RECORDS = "request_records"
CATALOG_FILES = "catalog_files"
BANNED_PRODUCTS = "banned_products"
BAN_PERIODS = "ban_periods"
METRIC_SAMPLES = "metric_samples"
JMX_READINGS = "jmx_readings"
ALERT_RULES = "alert_rules"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """A stored table as a DataFrame.

    A table stored as fewer splits than the cluster has cores (one small
    file with one row group, say) would leave the per-row work, above all
    JSON parsing, to one task; with ``spread`` such a table is dealt round
    robin over the default parallelism first.  A large table already scans
    in many splits and is never reshuffled.
    """
    df = spark.read.parquet(table_path(folder, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores)
    return df


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the files of a stored table as they appear, from the earliest,
    at most ``max_files_per_trigger`` in one micro-batch, so that a long
    history is worked through in steps.

    A table stored as a folder of Parquet files is streamed as that folder;
    a table stored as one local file is streamed from its parent folder,
    restricted to that file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
