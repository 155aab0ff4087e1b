"""Batch jobs over broker monitoring samples, exporter readings and alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import alerts, metrics, notices
from shelfstream.session import checkpoint_root
from shelfstream.sources.sinks import stored
from shelfstream.sources.tables import ALERT_RULES, JMX_READINGS, METRIC_SAMPLES, read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_SAMPLES)


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALERT_RULES)


def metric_sample_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One sample per series and timestamp."""
    return metrics.dedup_samples(_samples(spark, folder))


def metric_select(spark: SparkSession, folder: str, metric: str = metrics.UP,
                  matchers: dict[str, str] | None = None, start=None, end=None) -> DataFrame:
    """Samples of one metric by label equality and time range (default:
    ``up`` of the broker job, all time)."""
    return metrics.select_samples(_samples(spark, folder), metric, matchers, start, end)


def metric_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of broker status and active controller count series."""
    return metrics.latest_values(_samples(spark, folder), metrics.status_panels_selection())


def metric_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second growth of the byte counters over a trailing minute."""
    return metrics.counter_rates(_samples(spark, folder))


def scrape_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing 15-second scrapes within each series."""
    return metrics.scrape_gaps(_samples(spark, folder))


def broker_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scrapes that found each instance up."""
    return metrics.availability(_samples(spark, folder))


def broker_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The broker dashboard's five panels."""
    return metrics.dashboard(_samples(spark, folder))


def metric_name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Exporter readings named by the four ordered naming rules."""
    return metrics.name_readings(read_table(spark, folder, JMX_READINGS))


def metric_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """The broker scrape relabelling of every target."""
    return metrics.relabel_targets(read_table(spark, folder, JMX_READINGS))


def jmx_metric_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Exporter readings turned into broker samples; the metric table written by this run."""
    return stored(metrics.ingest_readings(read_table(spark, folder, JMX_READINGS)), "metric_table")


def metric_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Samples breaching an alert rule, tagged with the rule."""
    return alerts.threshold_breaches(_samples(spark, folder), _rules(spark, folder))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every fired alert episode with its start, firing and resolve times."""
    return alerts.episodes(_samples(spark, folder), _rules(spark, folder))


def alert_firing(spark: SparkSession, folder: str) -> DataFrame:
    """A firing event per alert whose breach lasted its hold time."""
    return alerts.firing_events(alert_episodes(spark, folder))


def alert_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """A resolved event per firing alert that cleared."""
    return alerts.resolved_events(alert_episodes(spark, folder))


def alert_render(spark: SparkSession, folder: str) -> DataFrame:
    """Fired alerts with their summary and description filled in."""
    return alerts.render_alerts(alert_episodes(spark, folder), _rules(spark, folder))


def broker_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping alerts of a cluster combined into incidents."""
    return alerts.incidents(alert_episodes(spark, folder), _samples(spark, folder))


def _saved_episodes(spark: SparkSession, samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Episodes written once to the checkpoint folder: they are read by the
    digest, the rendering and the message lookup, and are few compared with
    the samples they come from."""
    checkpoint_root(spark)
    return alerts.episodes(samples, rules).checkpoint(eager=True)


def _notices(spark: SparkSession, samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Every notice and listed series up to the samples' last tick."""
    eps = notices.episode_times(_saved_episodes(spark, samples, rules))
    until = F.unix_seconds(alerts.last_tick_time(samples))
    return notices.notices(notices.checked(eps, until).checkpoint())


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Grouped notifications per alert name (30 s wait, 5 min interval, 3 h
    repeat); the digest table written by this run."""
    return stored(notices.digest(_notices(spark, _samples(spark, folder), _rules(spark, folder))), "alert_digest")


def broker_alert_notify(spark: SparkSession, folder: str) -> DataFrame:
    """Notification messages of firing and resolved broker alerts, end to end:
    the digest table and the outbox table of this run, the latter read back."""
    rules = _rules(spark, folder)
    rows = stored(_notices(spark, _samples(spark, folder), rules), "alert_notices")
    stored(notices.digest(rows), "alert_digest")
    return stored(notices.messages(rows, rules), "alert_outbox")


def ingest_job(spark: SparkSession, folder: str, metric_table: str) -> None:
    """Name, relabel and deduplicate exporter readings into a new metric table."""
    jmx_metric_ingest(spark, folder).write.parquet(metric_table)


def notify_job(spark: SparkSession, folder: str, digest_table: str, outbox_table: str) -> None:
    """The monitoring job end to end: evaluate the rules and hold times, write
    a new digest table and the notification messages to a new outbox table."""
    rules = _rules(spark, folder)
    rows = stored(_notices(spark, _samples(spark, folder), rules), "alert_notices")
    notices.digest(rows).write.parquet(digest_table)
    notices.messages(rows, rules).write.parquet(outbox_table)
