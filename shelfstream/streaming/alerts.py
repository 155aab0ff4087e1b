"""Streaming alert evaluation: firing and resolved events as samples arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfstream.operators.alert_state import OUTPUT_DDL, STATE_DDL, evaluate_series
from shelfstream.operators.alerts import tick_of, tick_time, watched
from shelfstream.operators.metrics import with_label_entries
from shelfstream.schemas import LABEL_ENTRIES
from shelfstream.sources.sinks import batch_folder
from shelfstream.streaming.runner import Trigger

LATENESS = "2 minutes"
GROUP = ["alertname", "metric", "job", "instance", "labels_json"]


def start_alert_stream(samples: DataFrame, rules: DataFrame, output_path: str, checkpoint: str,
                       trigger: Trigger = Trigger()):
    """Evaluate the rules continuously; rules are read once at start.

    State is kept per (rule, series) with a two-minute lateness allowance
    (the watermark); each micro-batch's events go to their own folder of the
    output table.  ``read_alert_stream`` turns that table into the last
    event per episode.
    """
    hits = watched(with_label_entries(samples), rules)
    shaped = hits.select(
        "alertname", "metric", "job", "instance", F.to_json("labels").alias("labels_json"), "ts",
        tick_of(F.col("ts")).alias("tick"), F.unix_micros("ts").alias("ts_us"), "value",
        "op", "threshold", F.ceil(F.col("hold_seconds") / 15).alias("hold_ticks"), "severity")
    events = shaped.withWatermark("ts", LATENESS).groupBy(*GROUP).applyInPandasWithState(
        evaluate_series, OUTPUT_DDL, STATE_DDL, "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output_path, batch_id))
    writer = events.writeStream.outputMode("append").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    return trigger.apply(writer).start()


def read_alert_stream(rows: DataFrame) -> DataFrame:
    """The last event per episode from the output table.

    Final events are kept; of the provisional ones (ticks after the
    watermark) only each series' latest view counts, and it takes precedence
    because it was computed from the most samples.
    """
    markers = rows.where(F.col("marker")).groupBy(*GROUP).agg(F.max("batch").alias("_latest"))
    provisional = rows.where(~F.col("final") & ~F.col("marker")).join(markers, GROUP).where(
        F.col("batch") == F.col("_latest")).drop("_latest").withColumn("_prio", F.lit(1))
    final = rows.where(F.col("final")).withColumn("_prio", F.lit(0))
    both = provisional.unionByName(final)
    episode = [*GROUP, "started_at"]
    rank = F.struct(F.col("_prio"), F.col("resolved_at").isNotNull(), F.col("batch"))
    latest = both.groupBy(*episode).agg(F.max_by(F.struct("severity", "fired_at", "resolved_at",
                                                           "fire_value"), rank).alias("_e"))
    return latest.select(
        "alertname", "_e.severity", "metric", "job", "instance",
        F.from_json("labels_json", LABEL_ENTRIES).alias("labels"),
        tick_time(F.col("started_at")).alias("started_at"),
        tick_time(F.col("_e.fired_at")).alias("fired_at"),
        tick_time(F.col("_e.resolved_at")).alias("resolved_at"),
        F.col("_e.fire_value").alias("fire_value"))

