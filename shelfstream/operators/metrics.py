"""Broker monitoring samples: naming, relabelling, series queries and rates.

A series is (metric, job, instance, labels); labels travel as a key-sorted
array of entries so that series can be grouped and joined (maps cannot).
A series holds at most one sample per scrape, so per-series ordered work is
bounded by the time span it covers, not by the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.monitoring import labels_entries, metric_name
from shelfstream.operators.ordered import with_previous

SERIES = ["metric", "job", "instance", "labels"]
STEP_SECONDS = 15
RATE_WINDOW_SECONDS = 60
GAP_SECONDS = 22.5

UP = "up"
BROKER_JOB = "kafka-brokers"
ACTIVE_CONTROLLERS = "kafka_controller_KafkaController_ActiveControllerCount"
UNDER_REPLICATED = "kafka_server_ReplicaManager_UnderReplicatedPartitions"
BYTES_IN = "kafka_server_BrokerTopicStats_BytesInPerSec"
BYTES_OUT = "kafka_server_BrokerTopicStats_BytesOutPerSec"

# The exporter every broker target is scraped through.
EXPORTER_ADDRESS = "jmx-exporter:9110"

# Segment of the time order used by ordered per-series work: one hour.
HOUR_US = 3600 * 1_000_000


def with_label_entries(samples: DataFrame) -> DataFrame:
    """Samples with ``labels`` as key-sorted entries."""
    return samples.withColumn("labels", labels_entries(F.col("labels")))


def dedup_samples(samples: DataFrame) -> DataFrame:
    """One sample per series and timestamp; exact repeats collapse, and of
    differing values the greatest is kept (NaN above every number, as Spark
    orders doubles).  Aggregated map-side before the shuffle."""
    return with_label_entries(samples).groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))


def select_samples(samples: DataFrame, metric: str = UP,
                   matchers: dict[str, str] | None = None,
                   start: Column | str | None = None, end: Column | str | None = None) -> DataFrame:
    """Samples of one metric whose job, instance or labels equal the given
    values, within an inclusive time range.  A matcher on a missing label
    never matches; repeated rows stay repeated."""
    matchers = {"job": BROKER_JOB} if matchers is None else matchers
    cond = F.col("metric") == metric
    for key, value in matchers.items():
        if key in ("job", "instance"):
            cond = cond & (F.col(key) == value)
        else:
            cond = cond & F.coalesce(F.col("labels")[key] == value, F.lit(False))
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") <= F.lit(end).cast("timestamp"))
    return with_label_entries(samples.where(cond))


def latest_values(samples: DataFrame, selection: Column, at: Column | None = None) -> DataFrame:
    """The latest sample at or before ``at`` of each selected series (its
    value as stored, NaN included).  ``at`` defaults to the greatest ts of
    the whole table."""
    at = at if at is not None else samples.select(F.max("ts")).scalar()
    chosen = dedup_samples(samples.where(selection & (F.col("ts") <= at)))
    latest = chosen.groupBy(*SERIES).agg(F.max_by(F.struct("ts", "value"), "ts").alias("_l"))
    return latest.select(*SERIES, "_l.ts", "_l.value")


def status_panels_selection() -> Column:
    """Broker status (``up`` of the broker job) and active controller count."""
    return (((F.col("metric") == UP) & (F.col("job") == BROKER_JOB))
            | (F.col("metric") == ACTIVE_CONTROLLERS))


def counter_increase(value: Column, prev: Column) -> Column:
    """Growth of a counter from ``prev`` to ``value``: the difference, or
    the new value after a reset (a drop).  NaN compares as IEEE does (never
    a drop), so a NaN on either side gives NaN, as plain float arithmetic
    would; Spark alone would order NaN above every number."""
    drop = ~F.isnan(value) & ~F.isnan(prev) & (value < prev)
    return F.when(drop, value).otherwise(value - prev)


def counter_rates(samples: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Per-second growth of counters over a trailing minute, every 15 s.

    At tick t the samples in (t - 60 s, t] are taken; at least two are
    needed.  Consecutive differences are summed, a drop counting as a reset
    that contributes the new value, and divided by the seconds between the
    first and last sample taken (no extrapolation).

    Each sample's increment over its predecessor is computed once (ordered
    per series, skew-safe), each sample then falls into exactly four ticks,
    and the sum over a tick is an ordinary partial aggregate: the window's
    increments minus that of its first sample.  No list is ever collected.
    """
    metrics = metrics or [BYTES_IN, BYTES_OUT]
    deduped = dedup_samples(samples.where(F.col("metric").isin(*metrics)))
    with_prev = with_previous(deduped, keys=SERIES, order=["ts"],
                              segment=[F.floor(F.unix_micros("ts") / HOUR_US)], values=["value"])
    inc = F.when(F.col("prev_value").isNull(), F.lit(0.0)).otherwise(
        counter_increase(F.col("value"), F.col("prev_value")))
    step_us = STEP_SECONDS * 1_000_000
    first_tick = F.ceil(F.unix_micros("ts") / step_us)
    ticks = F.sequence(first_tick, first_tick + (RATE_WINDOW_SECONDS // STEP_SECONDS - 1))
    spread = with_prev.select(*SERIES, "ts", inc.alias("inc"), F.explode(ticks).alias("_tick"))
    # NaN increments are counted apart from the finite sum, so that the
    # window's first increment can be taken out exactly (NaN - NaN is not 0).
    nan = F.isnan("inc")
    per_tick = spread.groupBy(*SERIES, "_tick").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.sum(F.when(~nan, F.col("inc")).otherwise(0.0)).alias("_sum"),
        F.count_if(nan).alias("_nans"),
        F.min_by("inc", "ts").alias("_first_inc"))
    seconds = (F.unix_micros("_last") - F.unix_micros("_first")) / 1e6
    first_nan = F.isnan("_first_inc")
    nans_inside = F.col("_nans") - F.when(first_nan, 1).otherwise(0)
    total = F.col("_sum") - F.when(first_nan, 0.0).otherwise(F.col("_first_inc"))
    rate = F.when(nans_inside > 0, F.lit(float("nan"))).otherwise(total / seconds)
    return per_tick.where(F.col("_n") >= 2).select(
        *SERIES, F.timestamp_seconds(F.col("_tick") * STEP_SECONDS).alias("tick"), rate.alias("rate"))


def scrape_gaps(samples: DataFrame, max_gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Pairs of consecutive samples of a series more than ``max_gap`` apart,
    with the number of missing 15 s steps between them."""
    deduped = dedup_samples(samples)
    with_prev = with_previous(deduped, keys=SERIES, order=["ts"],
                              segment=[F.floor(F.unix_micros("ts") / HOUR_US)], values=["ts"])
    gap_s = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    gaps = with_prev.where(F.col("prev_ts").isNotNull() & (gap_s > max_gap_seconds))
    return gaps.select(*SERIES, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                       (F.bround(gap_s / STEP_SECONDS, 0) - 1).cast("bigint").alias("missing_steps"))


def availability(samples: DataFrame) -> DataFrame:
    """Per (job, instance): deduplicated ``up`` samples, those equal to 1,
    and their share."""
    up = dedup_samples(samples.where(F.col("metric") == UP))
    return up.groupBy("job", "instance").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value") == 1).alias("up_samples")
    ).withColumn("availability", F.col("up_samples") / F.col("samples"))


def name_readings(readings: DataFrame) -> DataFrame:
    """Readings with the metric name of the first matching naming rule;
    unmatched readings are dropped, repeats kept."""
    return readings.withColumn("metric", metric_name(F.col("bean"))).where(F.col("metric").isNotNull())


def relabel_targets(readings: DataFrame, job: str = BROKER_JOB,
                    exporter: str = EXPORTER_ADDRESS) -> DataFrame:
    """The scrape relabelling of each distinct target, applied in order:
    the target becomes ``param_target``, ``instance`` copies it, and the
    scrape address is replaced by the exporter's."""
    targets = readings.select("target").distinct()
    step1 = targets.select("target", F.lit(job).alias("job"), F.col("target").alias("param_target"))
    step2 = step1.withColumn("instance", F.col("param_target"))
    return step2.withColumn("address", F.lit(exporter))


def ingest_readings(readings: DataFrame, job: str = BROKER_JOB) -> DataFrame:
    """Named, relabelled broker samples: one per (metric, instance, ts), the
    greatest value kept when readings disagree."""
    named = name_readings(readings).select("metric", F.lit(job).alias("job"),
                                           F.col("target").alias("instance"), "ts", "value")
    return named.groupBy("metric", "job", "instance", "ts").agg(F.max("value").alias("value"))


def dashboard(samples: DataFrame) -> DataFrame:
    """The broker dashboard's five panels as one table with a ``panel`` column."""
    cols = ["panel", *SERIES, "ts", "value"]
    latest = latest_values(samples, status_panels_selection())
    under = dedup_samples(samples.where(F.col("metric") == UNDER_REPLICATED))
    rates = counter_rates(samples).withColumnsRenamed({"tick": "ts", "rate": "value"})
    is_status, is_inbound = F.col("metric") == UP, F.col("metric") == BYTES_IN
    return latest.withColumn("panel", F.when(is_status, "broker_status").otherwise("active_controller")) \
        .select(*cols).unionByName(
        under.withColumn("panel", F.lit("under_replicated")).select(*cols)).unionByName(
        rates.withColumn("panel", F.when(is_inbound, "bytes_in").otherwise("bytes_out")).select(*cols))
