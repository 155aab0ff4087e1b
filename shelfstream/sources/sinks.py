"""Writers for topics, document tables, logs and result tables.

Batch writers take a DataFrame; ``topic_batch_writer`` returns
functions for ``writeStream.foreachBatch`` that write each micro-batch into
its own ``batch=<id>`` folder with overwrite, so a replayed micro-batch after
a restart replaces its earlier output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.session import run_folder


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_topic(messages: DataFrame, destination: dict[str, str], topic: str | None = None) -> None:
    """Publish messages with ``key`` and ``value`` to a topic.

    ``destination`` is either ``{"path": folder}`` for a Parquet record
    folder, or Kafka producer options (``kafka.bootstrap.servers`` and so on).
    """
    if topic is not None:
        messages = messages.withColumn("topic", F.lit(topic))
    if "path" in destination:
        messages.write.mode("append").parquet(destination["path"])
    else:
        writer = messages.select("key", "value", *(["topic"] if "topic" in messages.columns else [])) \
            .write.format("kafka")
        for key, value in destination.items():
            writer = writer.option(key, value)
        writer.save()


def topic_batch_writer(destination: dict[str, str], topic: str | None = None,
                       transform: Callable[[DataFrame, int], DataFrame] | None = None
                       ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each micro-batch to a topic.

    With a Parquet destination every micro-batch goes to its own folder,
    overwritten on replay, so a restart neither loses nor repeats messages.
    Kafka delivery is at least once, as Spark's Kafka sink is.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        if topic is not None:
            out = out.withColumn("topic", F.lit(topic))
        if "path" in destination:
            out.write.mode("overwrite").parquet(batch_folder(destination["path"], batch_id))
        else:
            write_topic(out, destination)
    return write


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as the table of one run of ``job``, in a new folder, and read back.

    A rerun writes its own folder, so rows are never repeated.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
