"""Starting, awaiting and failing streaming queries together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass
class Trigger:
    """How a query runs: ``available_now`` consumes what is there and stops;
    ``processing_time`` (e.g. ``"10 seconds"``) runs until stopped."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for every query; if one fails, stop the others and raise its error.

    A failed query is never left unnoticed while the others keep running.
    Only the given queries are watched, not every query of the session.
    """
    active = list(queries)
    try:
        while active:
            for q in list(active):
                # awaitTermination raises the query's error if it failed.
                if q.awaitTermination(poll_seconds) or not q.isActive:
                    active.remove(q)
                    if q.exception() is not None:
                        raise q.exception()
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The last emitted row per key, by micro-batch number."""
    cols = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_l"))
    return latest.select(*keys, "_l.*")
