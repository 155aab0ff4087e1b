"""Streaming byte-counter rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.metrics import (
    BYTES_IN, BYTES_OUT, RATE_WINDOW_SECONDS, SERIES, STEP_SECONDS, counter_increase,
    with_label_entries)
from shelfstream.sources.sinks import batch_folder
from shelfstream.streaming.runner import Trigger

LATENESS = "2 minutes"


def rate_of_window(samples: Column) -> Column:
    """Rate over an array of (ts, value) of one series and window.

    Samples are sorted, one per timestamp is kept (the greatest value), and
    consecutive differences summed (a drop counts as a reset contributing
    the new value) over the seconds from first to last; null below two.

    One pass over the sorted samples: inside a function over an array, Spark
    computes whatever the function refers to anew for every element."""
    start = F.lit(None).cast("struct<first: timestamp, ts: timestamp, value: double, before: double, total: double>")

    def increase(at: Column) -> Column:
        return F.coalesce(counter_increase(at["value"], at["before"]), F.lit(0.0))

    def add(at: Column, x: Column) -> Column:
        same = at["ts"] == x["ts"]
        return F.struct(
            F.coalesce(at["first"], x["ts"]).alias("first"), x["ts"].alias("ts"), x["value"].alias("value"),
            F.when(same, at["before"]).otherwise(at["value"]).alias("before"),
            F.when(same, at["total"]).otherwise(F.coalesce(at["total"] + increase(at), F.lit(0.0))).alias("total"))

    def rate(at: Column) -> Column:
        seconds = (F.unix_micros(at["ts"]) - F.unix_micros(at["first"])) / 1e6
        return F.when(seconds > 0, (at["total"] + increase(at)) / seconds)
    return F.aggregate(F.array_sort(samples), start, add, rate)


def start_counter_rates(samples: DataFrame, output_path: str, checkpoint: str,
                        metrics: list[str] | None = None, trigger: Trigger = Trigger()):
    """Rates of ``metric_rate`` computed continuously as samples stream in.

    Each sample joins the four trailing one-minute windows ending at the
    next ticks (a sliding event-time window over ``ts`` minus one
    microsecond, so that windows are (t - 60 s, t]).  Samples up to two
    minutes out of order still count (the watermark); a window's state is
    dropped once the watermark passes its end.  Every micro-batch emits the
    windows it changed; the last emission per series and tick is final.
    """
    metrics = metrics or [BYTES_IN, BYTES_OUT]
    chosen = with_label_entries(samples.where(F.col("metric").isin(*metrics)))
    # The watermark has to be on the very column that the window is made of, or no state is ever dropped.
    shifted = chosen.withColumn("_t", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")).withWatermark("_t", LATENESS)
    win = F.window("_t", f"{RATE_WINDOW_SECONDS} seconds", f"{STEP_SECONDS} seconds")
    grouped = shifted.groupBy(*SERIES, win.alias("w")).agg(
        F.collect_list(F.struct("ts", "value")).alias("_samples"))
    rates = grouped.select(*SERIES, F.col("w.end").alias("tick"),
                           rate_of_window(F.col("_samples")).alias("rate")).where(F.col("rate").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output_path, batch_id))
    writer = rates.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(write)
    return trigger.apply(writer).start()
