"""Copying topics to a second destination."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfstream.operators.feed import mirror_topics
from shelfstream.streaming.runner import Trigger


def start_mirror(records: DataFrame, destination: dict[str, str], checkpoint: str,
                 topics: list[str] | None = None, trigger: Trigger = Trigger()):
    """Copy every message of the listed topics, key, value and topic
    byte-for-byte, null and malformed payloads included.

    ``destination`` is ``{"path": folder}`` (a Parquet record folder written
    by the exactly-once file sink, keeping the source position) or Kafka
    producer options (at-least-once, as Spark's Kafka sink is).
    """
    copies = mirror_topics(records, topics)
    if "path" in destination:
        writer = (copies.writeStream.format("parquet").option("path", destination["path"])
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    else:
        writer = copies.select("topic", "key", "value").writeStream.format("kafka") \
            .option("checkpointLocation", checkpoint)
        for key, value in destination.items():
            writer = writer.option(key, value)
    return trigger.apply(writer).start()
