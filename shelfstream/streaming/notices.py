"""Alert notices while samples stream in, each sent once.

Samples may be up to two minutes late.  So a tick is settled once the newest
sample is further ahead than that, and only settled ticks are evaluated: what
has been sent never changes.  Two tables carry the state from one micro-batch
to the next, a folder each: the values of unsettled ticks, and the alerts that a
later notice can still list.  A micro-batch reads the folder before its own and
writes all its outputs anew, so a restart neither loses nor repeats a notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstream.functions.monitoring import series_name
from shelfstream.operators import notices
from shelfstream.operators.alerts import STEP_US, breaches, tick_of, watched
from shelfstream.operators.metrics import SERIES, STEP_SECONDS, with_label_entries
from shelfstream.schemas import METRIC_SAMPLE
from shelfstream.sources.sinks import batch_folder, stored
from shelfstream.streaming.runner import Trigger

LATENESS_US = 120 * 1_000_000
LONG_AGO = -(1 << 40)
_SERIES = "metric string, job string, instance string, labels array<struct<key:string,value:string>>"
TICKS = f"{_SERIES}, tick long, newest struct<ts:timestamp,value:double>"
# start, fire and end are ticks; an alert without end is still breaching, one before its fire tick hasn't fired.
ALERTS = f"alertname string, {_SERIES}, start long, fire long, end long, fire_value double, opened long, noticed long"


def start_notices(samples: DataFrame, rules: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()):
    """Evaluate the rules, read once now, over a stream of samples.

    Notices go to ``<path>/outbox`` (a message per listed series) and
    ``<path>/digest``.  Samples more than two minutes older than the newest
    one of an earlier micro-batch don't count.
    """
    fixed = stored(rules, "alert_rules")

    def step(batch: DataFrame, number: int) -> None:
        _advance(batch, fixed, path, number)
    return trigger.apply(samples.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)).start()


def finish_notices(spark: SparkSession, rules: DataFrame, path: str) -> None:
    """Send what is left once no more samples come: checks up to the last tick.

    If the stream goes on after all, its next micro-batch replaces these notices.
    """
    last = spark.read.parquet(f"{path}/ticks").agg(F.max("batch")).first()[0]
    if last is not None:
        _advance(spark.createDataFrame([], METRIC_SAMPLE), rules, path, last + 1, ended=True)


def _advance(batch: DataFrame, rules: DataFrame, path: str, number: int, ended: bool = False) -> None:
    """Evaluate the ticks that ``batch`` settles, or all that are left if the stream has ended."""
    spark = batch.sparkSession

    def state(name: str, schema: str) -> DataFrame:
        return (spark.read.schema(schema).parquet(batch_folder(f"{path}/{name}", number - 1)) if number
                else spark.createDataFrame([], schema))

    ticks, alerts = state("ticks", TICKS), state("alerts", ALERTS)
    before = ticks.agg(F.max(F.unix_micros("newest.ts"))).first()[0]
    newest = max([t for t in (before, batch.agg(F.max(F.unix_micros("ts"))).first()[0]) if t is not None], default=None)
    since = _settled(before)
    until = -(-newest // STEP_US) if ended and newest is not None else _settled(newest)

    fresh = with_label_entries(batch).select(*SERIES, tick_of(F.col("ts")).alias("tick"), F.struct("ts", "value").alias("newest"))
    values = ticks.unionByName(fresh.where(F.col("tick") > since)).groupBy(*SERIES, "tick").agg(
        F.max("newest").alias("newest")).persist()
    ready = values.where(F.col("tick") <= until).select(*SERIES, "tick", "newest.value")
    runs = _runs(ready, alerts.where("end is null"), rules, since).checkpoint()

    fired = runs.where("end >= fire").withColumn("end", F.when(F.col("end") < until, F.col("end")))
    episodes = fired.unionByName(alerts.where("end is not null")).select(
        "*", series_name(F.col("instance"), F.col("labels")).alias("series"), (F.col("fire") * STEP_SECONDS).alias("fired"),
        ((F.col("end") + 1) * STEP_SECONDS).alias("resolved"))
    known = notices.checked(episodes, F.lit(until * STEP_SECONDS)).checkpoint()
    sent = notices.notices(known, F.lit(since * STEP_SECONDS)).checkpoint()
    outputs = {"outbox": notices.messages(sent, rules), "digest": notices.digest(sent)}
    if not ended:
        latest = sent.groupBy(*notices.GROUP).agg(F.max("check").alias("latest"))
        listed = known.where(F.col("leaves").isNull() | (F.col("leaves") > F.col("last"))).join(latest, notices.GROUP, "left")
        names = [c for c in alerts.columns if c != "noticed"]
        waiting = runs.where((F.col("end") == until) & (F.col("end") < F.col("fire"))).withColumn("end", F.lit(None).cast("long"))
        outputs["alerts"] = listed.select(*names, F.greatest("noticed", "latest").alias("noticed")).unionByName(waiting)
        outputs["ticks"] = values.where(F.col("tick") > until)
    for name, rows in outputs.items():
        rows.write.mode("overwrite").parquet(batch_folder(f"{path}/{name}", number))
    values.unpersist()


def _settled(newest: int | None) -> int:
    """The last tick that no sample can change any more, given the newest sample's time."""
    return LONG_AGO if newest is None else -(-(newest - LATENESS_US) // STEP_US) - 1


def _runs(ready: DataFrame, going: DataFrame, rules: DataFrame, since: int) -> DataFrame:
    """Runs of breaching ticks: new ones, and those that were going on at tick ``since``."""
    series = ["alertname", *SERIES]
    hits = watched(ready, rules).where(breaches()).select(
        *series, "tick", "value", F.ceil(F.col("hold_seconds") / STEP_SECONDS).alias("hold"))
    known = going.select(*series, F.lit(since).alias("tick"), (F.col("fire") - F.col("start")).alias("hold"),
                         "start", "fire_value", "opened", "noticed")
    in_time = Window.partitionBy(*series).orderBy("tick")
    ticks = hits.unionByName(known, allowMissingColumns=True).withColumn("_run", F.col("tick") - F.row_number().over(in_time))
    in_run = Window.partitionBy(*series, "_run")
    ticks = ticks.withColumn("start", F.min(F.coalesce("start", "tick")).over(in_run)).withColumn(
        "fire", F.col("start") + F.max("hold").over(in_run))
    at_fire = F.when(F.col("tick") == F.col("fire"), F.col("value"))
    return ticks.groupBy(*series, "_run").agg(
        F.min("start").alias("start"), F.min("fire").alias("fire"), F.max("tick").alias("end"),
        F.max(F.coalesce("fire_value", at_fire)).alias("fire_value"),
        F.max("opened").alias("opened"), F.max("noticed").alias("noticed")).drop("_run")
