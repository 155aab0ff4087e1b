"""Reading back folders that streaming jobs write."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet data under ``path``, or None while nothing is written there."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    return read_parquet_or_none(spark, path) is not None
