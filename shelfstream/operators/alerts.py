"""Threshold-and-hold alerting over monitoring samples.

Rules are data (``alert_rules``): a metric, an optional job, ``==`` or ``>``
against a threshold, a hold time and a severity.  Evaluation runs on ticks,
multiples of the 15 s evaluation step: the value of a series at tick t is its
latest sample in (t - 15 s, t], so every sample belongs to exactly one tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.monitoring import render_template
from shelfstream.operators.joins import broadcast_if_small
from shelfstream.operators.metrics import SERIES, STEP_SECONDS, with_label_entries
from shelfstream.operators.ordered import overlap_groups

STEP_US = STEP_SECONDS * 1_000_000
RULE_COLUMNS = ["alertname", "severity", "op", "threshold", "hold_seconds"]


def watched(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Samples joined to every rule that watches them (same metric; same job
    unless the rule's job is null).  The rule table is broadcast after a
    size check."""
    r = broadcast_if_small(rules.select(
        *RULE_COLUMNS, F.col("metric").alias("_rule_metric"), F.col("job").alias("_rule_job"),
        "summary", "description"))
    cond = (samples["metric"] == r["_rule_metric"]) & (
        r["_rule_job"].isNull() | (samples["job"] == r["_rule_job"]))
    return samples.join(r, cond).drop("_rule_metric", "_rule_job")


def breaches(value: Column | None = None) -> Column:
    """``value op threshold``; NaN never breaches."""
    value = value if value is not None else F.col("value")
    cmp = F.when(F.col("op") == "==", value == F.col("threshold")).when(
        F.col("op") == ">", value > F.col("threshold"))
    return F.coalesce(cmp & ~F.isnan(value), F.lit(False))


def threshold_breaches(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (breaching sample, rule); repeated samples stay repeated."""
    hits = watched(with_label_entries(samples), rules).where(breaches())
    return hits.select("alertname", *SERIES, "ts", "value")


def tick_time(tick: Column) -> Column:
    """The timestamp of a tick number."""
    return F.timestamp_micros(tick * STEP_US)


def tick_of(ts: Column) -> Column:
    """The tick whose window (t - 15 s, t] holds ``ts``, as a tick number."""
    return F.ceil(F.unix_micros(ts) / STEP_US)


def evaluation_range(samples: DataFrame) -> tuple[Column, Column]:
    """First and last tick numbers whose window holds a sample of the table."""
    return (samples.select(F.min(tick_of(F.col("ts")))).scalar(),
            samples.select(F.max(tick_of(F.col("ts")))).scalar())


def episodes(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Every fired alert episode: started_at, fired_at, resolved_at, fire_value.

    An episode is a maximal run of consecutive breaching ticks of one rule
    and series.  It fires at the first tick at least the hold time after its
    start; it resolves at the first tick after the run, or never (null) if
    the run reaches the last tick of the table.  Unfired runs give no row.
    """
    _, last_tick = evaluation_range(samples)
    # The value at a tick is the sample with the greatest ts, of equal ts the
    # greatest value: one aggregate gives both the deduplication and the pick.
    values = with_label_entries(samples).groupBy(*SERIES, tick_of(F.col("ts")).alias("tick")).agg(
        F.max_by("value", F.struct("ts", "value")).alias("value"))
    hits = watched(values, rules).where(breaches())
    series = ["alertname", *SERIES]
    run = Window.partitionBy(*series).orderBy("tick")
    islands = hits.withColumn("_island", F.col("tick") - F.row_number().over(run))
    # Windows and the aggregate below refine the series partitioning, so they
    # add no shuffle; the value at the firing tick is picked in the same pass.
    in_run = Window.partitionBy(*series, "_island")
    islands = islands.withColumn("_start", F.min("tick").over(in_run)).withColumn(
        "_fire", F.col("_start") + F.ceil(F.col("hold_seconds") / STEP_SECONDS))
    runs = islands.groupBy(*series, "severity", "_island").agg(
        F.min("_start").alias("_start"), F.max("tick").alias("_end"), F.min("_fire").alias("_fire"),
        F.max(F.when(F.col("tick") == F.col("_fire"), F.col("value"))).alias("fire_value"))
    fired = runs.where(F.col("_end") >= F.col("_fire"))
    return fired.select(
        "alertname", "severity", *SERIES,
        tick_time(F.col("_start")).alias("started_at"), tick_time(F.col("_fire")).alias("fired_at"),
        F.when(F.col("_end") < last_tick, tick_time(F.col("_end") + 1)).alias("resolved_at"),
        "fire_value")


def firing_events(eps: DataFrame) -> DataFrame:
    return eps.select("alertname", "severity", *SERIES, "fired_at", F.col("fire_value").alias("value"))


def resolved_events(eps: DataFrame) -> DataFrame:
    return eps.where(F.col("resolved_at").isNotNull()).select(
        "alertname", *SERIES, "fired_at", "resolved_at")


def render_alerts(eps: DataFrame, rules: DataFrame) -> DataFrame:
    """Episodes with the rule's summary and description templates filled in
    with the series' instance and the value at firing."""
    r = broadcast_if_small(rules.select("alertname", F.col("summary").alias("_s"),
                                        F.col("description").alias("_d")))
    joined = eps.join(r, "alertname")
    return joined.select(
        "alertname", *SERIES, "started_at", "severity",
        render_template(F.col("_s"), F.col("instance"), F.col("fire_value")).alias("summary"),
        render_template(F.col("_d"), F.col("instance"), F.col("fire_value")).alias("description"))


def incidents(eps: DataFrame, samples: DataFrame) -> DataFrame:
    """Fired episodes of one cluster that overlap or touch, as one incident.

    An instance's cluster is the least ``cluster`` label of its samples; an
    instance without one is its own.  ``ended_at`` is null while an episode
    lasts; ``began_with`` lists the alerts that started the incident.
    """
    clusters = samples.groupBy("instance").agg(F.min(F.col("labels")["cluster"]).alias("cluster"))
    lasting = F.lit("9999-12-31").cast("timestamp")
    spans = eps.join(clusters, "instance", "left").select(
        F.coalesce("cluster", "instance").alias("cluster"), "alertname", "instance", "severity", "started_at",
        F.coalesce("resolved_at", lasting).alias("_end"))
    grouped = overlap_groups(spans, ["cluster"], "started_at", "_end", F.trunc("started_at", "month"), "_began")
    first = F.when(F.col("started_at") == F.col("_began"), F.struct("alertname", "instance"))
    return grouped.groupBy("cluster", F.col("_began").alias("started_at")).agg(
        F.max("_end").alias("_end"), F.sort_array(F.collect_set(first)).alias("began_with"),
        F.sort_array(F.collect_set("alertname")).alias("alertnames"), F.sort_array(F.collect_set("instance")).alias("instances"),
        F.count(F.lit(1)).alias("episodes"), F.bool_or(F.col("severity") == "critical").alias("critical")).select(
        "cluster", "started_at", F.when(F.col("_end") < lasting, F.col("_end")).alias("ended_at"),
        "began_with", "alertnames", "instances", "episodes", F.coalesce("critical", F.lit(False)).alias("critical"))


def last_tick_time(samples: DataFrame) -> Column:
    """Time of the last tick whose window holds a sample of the table."""
    _, last = evaluation_range(samples)
    return tick_time(last)
