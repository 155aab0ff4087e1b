"""Streaming jobs over the client request topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstream.functions.payloads import compact_json, epoch_millis_json, set_json_field
from shelfstream.functions.times import utc_day
from shelfstream.operators.requests import decode_requests, with_request_status
from shelfstream.sources.sinks import batch_folder
from shelfstream.streaming.runner import Trigger


class BadRequestMessage(ValueError):
    """A request message whose payload is null or not a JSON object."""


def _object_requests(batch: DataFrame) -> DataFrame:
    return with_request_status(batch).withColumnRenamed("status", "_status")


def start_request_index(spark: SparkSession, records: DataFrame, index_path: str, checkpoint: str,
                        quarantine_path: str | None = None, lenient: bool = False,
                        trigger: Trigger = Trigger()):
    """Store every request message as a document: the JSON object unchanged
    (its own ``timestamp`` included) plus ``@timestamp``, the message time in
    epoch milliseconds.  Repeated messages are separate documents.

    A null or non-object payload stops the job with an error naming its
    partition and offset; with ``lenient=True`` it goes to the quarantine
    table instead and the job goes on.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = _object_requests(batch)
        bad = staged.where(F.col("_status") != "ok")
        if not lenient:
            first = bad.select("partition", "offset").limit(1).collect()
            if first:
                raise BadRequestMessage(
                    f"request message at partition {first[0].partition} offset {first[0].offset} "
                    "is not a JSON object")
        elif quarantine_path:
            bad.select("topic", "partition", "offset", "timestamp", F.col("_status").alias("status"),
                       "value").write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id))
        text = F.col("value").cast("string")
        docs = staged.where(F.col("_status") == "ok").select(
            "partition", "offset", F.col("timestamp").alias("record_ts"),
            set_json_field(text, "@timestamp", epoch_millis_json(F.col("timestamp"))).alias("document"))
        docs.write.mode("overwrite").parquet(batch_folder(index_path, batch_id))
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def start_request_log(spark: SparkSession, records: DataFrame, log_path: str, checkpoint: str,
                      trigger: Trigger = Trigger()):
    """Append every request whose payload is a JSON object to a JSON-lines
    log: one compact line per message, non-ASCII text written as itself.

    Each micro-batch writes its own ``batch=<id>`` folder of UTF-8 text files
    (overwritten on replay) and, beside it, an index of (partition, offset,
    digest of the line), by which ``read_request_log`` traces each line to its
    message.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = _object_requests(batch).where(F.col("_status") == "ok").select(
            "partition", "offset", compact_json(F.col("value").cast("string")).alias("line"))
        lines = lines.persist()
        try:
            lines.select("line").write.mode("overwrite").text(batch_folder(f"{log_path}/lines", batch_id))
            lines.select("partition", "offset", F.sha2("line", 256).alias("digest")).write.mode("overwrite").parquet(
                batch_folder(f"{log_path}/index", batch_id))
        finally:
            lines.unpersist()
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def read_request_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The lines of the log with their messages' ``partition`` and ``offset``.

    Of equal lines in one micro-batch each takes one of their messages.
    """
    equal = Window.partitionBy("batch", "digest")
    lines = spark.read.text(f"{log_path}/lines").select("batch", F.col("value").alias("line"), F.sha2("value", 256).alias("digest"))
    index = spark.read.parquet(f"{log_path}/index").withColumn("n", F.row_number().over(equal.orderBy("partition", "offset")))
    return lines.withColumn("n", F.row_number().over(equal.orderBy("line"))).join(
        index, ["batch", "digest", "n"]).select("partition", "offset", "line")


def start_request_counts(spark: SparkSession, records: DataFrame, output_path: str, checkpoint: str,
                         trigger: Trigger = Trigger()):
    """Requests per one-minute event-time window and type, emitting the
    changed windows of every micro-batch.  No watermark: a late request
    still counts in its window, so final counts equal the batch counts
    (state holds one row per window and type, bounded by the time span)."""
    decoded = decode_requests(records, keep=())
    ok = decoded.where((F.col("status") == "ok") & F.col("event_ts").isNotNull())
    counts = ok.groupBy(F.window("event_ts", "1 minute"), "type").agg(
        F.count(F.lit(1)).alias("requests"))
    shaped = counts.select(F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "type", "requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output_path, batch_id))
    writer = shaped.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    return trigger.apply(writer).start()


def start_request_users(spark: SparkSession, records: DataFrame, output_path: str, checkpoint: str,
                        rsd: float = 0.01, trigger: Trigger = Trigger()):
    """Requests and approximate distinct users per UTC day and type, kept up
    to date as a stream.  The state is one HyperLogLog++ sketch per (day,
    type), whatever the number of users; sketches merge by register maxima,
    so the final estimates equal the batch job's."""
    decoded = decode_requests(records, keep=())
    ok = decoded.where((F.col("status") == "ok") & F.col("event_ts").isNotNull())
    counts = ok.groupBy(utc_day(F.col("event_ts")).alias("day"), "type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_approx"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output_path, batch_id))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    return trigger.apply(writer).start()
