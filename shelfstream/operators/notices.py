"""Grouped notices of alerts: when one goes out and which series it lists.

An alert name has one group at a time.  It opens at a firing, is checked after
a wait and then once per interval, and closes at a check that finds nothing
firing.  A notice goes out at every check whose firing series differ from those
of the check before, and as a reminder after the repeat time without a change.

With the checks of a group numbered from 0, an episode is listed from the first
check after its firing until the first one after its end.  So the notices
follow from joins and windows over these numbers: no group is replayed, and an
alert that never ends costs no more than the notices that list it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.monitoring import FIRING_MARK, RESOLVED_MARK, render_template, series_name
from shelfstream.operators.joins import broadcast_if_small
from shelfstream.operators.ordered import overlap_groups

WAIT_SECONDS = 30
INTERVAL_SECONDS = 300
REPEAT_CHECKS = 3 * 3600 // INTERVAL_SECONDS
NEVER = 1 << 62
GROUP = ["alertname", "opened"]


def first_check(opened: Column, at: Column) -> Column:
    """Number of the first check at or after a time, all in seconds."""
    return F.greatest(F.lit(0).cast("long"), F.ceil((at - opened - WAIT_SECONDS) / INTERVAL_SECONDS))


def last_check(opened: Column, at: Column) -> Column:
    """Number of the last check at or before a time; negative if there was none yet."""
    return F.floor((at - opened - WAIT_SECONDS) / INTERVAL_SECONDS)


def episode_times(episodes: DataFrame) -> DataFrame:
    """Fired episodes as ``checked`` takes them."""
    return episodes.select(
        "alertname", "instance", series_name(F.col("instance"), F.col("labels")).alias("series"), "fire_value",
        F.unix_seconds("fired_at").alias("fired"), F.unix_seconds("resolved_at").alias("resolved"),
        F.lit(None).cast("long").alias("opened"), F.lit(None).cast("long").alias("noticed"))


def checked(episodes: DataFrame, until: Column) -> DataFrame:
    """Episodes with their group and the checks that they span.

    Takes ``fired`` and ``resolved`` (null if firing) in seconds.  ``opened``
    and ``noticed`` are null but for episodes of a group known from before:
    when it opened, and the number of its last notice.  Adds ``enters`` and
    ``leaves`` (null if firing), the first checks after firing and end, and
    ``last``, the group's last check up to ``until``.
    """
    ends = episodes.withColumn("_end", F.coalesce("resolved", F.lit(NEVER)))
    # The busy time that an episode is part of, by its start: something is firing all through it.
    busy = overlap_groups(ends, ["alertname"], "fired", "_end", F.floor(F.col("fired") / 3600), "_busy")
    return busy.drop("opened", "_end").join(_openings(busy), ["alertname", "_busy"]).drop("_busy").select(
        "*", first_check(F.col("opened"), F.col("fired")).alias("_enters"),
        first_check(F.col("opened"), F.col("resolved")).alias("_leaves"),
        last_check(F.col("opened"), until).alias("last")).select(
        "*", F.greatest("_enters", "noticed").alias("enters"),  # earlier checks are past
        F.when(F.col("resolved").isNotNull(), F.col("_leaves")).alias("leaves")).drop("_enters", "_leaves")


def _openings(episodes: DataFrame) -> DataFrame:
    """When the group of each busy time opened.

    A group outlives an idle gap if none of its checks falls into it.  After a
    gap as long as the interval there is always a new group, so only busy
    times closer than that are followed one after the other.
    """
    times = episodes.groupBy("alertname", "_busy").agg(F.max("_end").alias("_end"), F.min("opened").alias("_known"))
    by_time = Window.partitionBy("alertname").orderBy("_busy")
    apart = F.coalesce(F.col("_busy") >= F.lag("_end").over(by_time) + INTERVAL_SECONDS, F.lit(True))
    times = times.withColumn("_first", F.when(apart, F.col("_busy"))).withColumn("_stretch", F.max("_first").over(by_time))

    def follow(done: Column, time: Column) -> Column:
        before = F.try_element_at(done, F.lit(-1))
        closed = first_check(before["opened"], before["_end"]) * INTERVAL_SECONDS + before["opened"] + WAIT_SECONDS
        opened = F.when(before.isNull(), F.coalesce(time["_known"], time["_busy"])).when(
            closed < time["_busy"], time["_busy"]).otherwise(before["opened"])
        return F.concat(done, F.array(F.struct(time["_busy"].alias("_busy"), time["_end"].alias("_end"), opened.alias("opened"))))

    groups = times.groupBy("alertname", "_stretch").agg(
        F.array_sort(F.collect_list(F.struct("_busy", "_end", "_known"))).alias("_times"))
    none = F.array().cast("array<struct<_busy:bigint,_end:bigint,opened:bigint>>")
    return groups.select("alertname", F.explode(F.aggregate("_times", none, follow)).alias("_t")).select(
        "alertname", "_t._busy", "_t.opened")


def notices(episodes: DataFrame, since: Column | None = None) -> DataFrame:
    """One row per notice and series that it lists, for ``checked`` episodes.

    Returns ``alertname``, ``opened``, ``check``, ``sent_at``, ``series``,
    ``status`` (``firing`` or ``resolved``) and, for its texts, ``instance``
    and ``fire_value`` of the episode meant: the one firing, or the latest
    that ended.  Leaves out checks up to ``since`` (seconds).
    """
    listed = episodes.where((F.col("enters") <= F.col("last")) & (F.col("leaves").isNull() | (F.col("leaves") > F.col("enters"))))
    spells = _spells(listed)
    sent = _checks_with_notice(spells)
    if since is not None:
        sent = sent.where(F.col("check") > last_check(F.col("opened"), since))

    # Between two notices of a firing group lie at most REPEAT_CHECKS checks, so each part holds one.
    end = F.least(F.coalesce(F.col("leaves") - 1, F.col("last")), F.col("last"))
    part = F.explode(F.sequence(F.floor(F.col("enters") / REPEAT_CHECKS), F.floor(end / REPEAT_CHECKS))).alias("part")
    firing = listed.select(*GROUP, "series", "instance", "fire_value", "fired", "enters", end.alias("end"), part).join(
        sent.withColumn("part", F.floor(F.col("check") / REPEAT_CHECKS)), [*GROUP, "part"]).where(
        F.col("check").between(F.col("enters"), F.col("end"))).groupBy(*GROUP, "check", "series").agg(
        F.max_by(F.struct("instance", "fire_value"), "fired").alias("text")).withColumn("status", F.lit("firing"))
    ended = episodes.where(F.col("leaves") <= F.col("last")).groupBy(*GROUP, F.col("leaves").alias("check"), "series").agg(
        F.max_by(F.struct("instance", "fire_value"), F.struct("resolved", "fired")).alias("text")).withColumn("status", F.lit("resolved"))
    gone = spells.select(*GROUP, F.col("leaves").alias("check"), "series").join(sent, [*GROUP, "check"])
    rows = firing.unionByName(ended.join(gone, [*GROUP, "check", "series"], "left_semi"))
    sent_at = F.timestamp_seconds(F.col("opened") + WAIT_SECONDS + F.col("check") * INTERVAL_SECONDS)
    return rows.select(*GROUP, "check", sent_at.alias("sent_at"), "series", "status", "text.*")


def _spells(listed: DataFrame) -> DataFrame:
    """From which check until before which each series is listed, without a break."""
    by_check = Window.partitionBy(*GROUP, "series").orderBy("enters", "fired")
    leaves = F.coalesce("leaves", F.lit(NEVER))
    before = F.max(leaves).over(by_check.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(before.isNull() | (F.col("enters") > before), F.col("enters"))
    return listed.withColumn("_fresh", fresh).withColumn("_spell", F.max("_fresh").over(by_check)).groupBy(
        *GROUP, "series", "_spell", "last").agg(F.max(leaves).alias("leaves")).withColumnRenamed("_spell", "enters")


def _checks_with_notice(spells: DataFrame) -> DataFrame:
    """The checks at which a series comes or goes, and the reminders between them."""
    moves = F.explode(F.array(F.struct(F.col("enters").alias("check"), F.lit(1).alias("more")),
                              F.struct(F.col("leaves").alias("check"), F.lit(-1).alias("more"))))
    changes = spells.select(*GROUP, "last", moves.alias("_m")).select(*GROUP, "last", "_m.*").where(
        F.col("check") <= F.col("last")).groupBy(*GROUP, "check", "last").agg(F.sum("more").alias("more"))
    by_check = Window.partitionBy(*GROUP).orderBy("check")
    stop = F.coalesce(F.lead("check").over(by_check) - 1, F.col("last"))
    changes = changes.withColumn("firing", F.sum("more").over(by_check)).withColumn("stop", stop)
    again = F.when(F.col("firing") > 0, F.sequence("check", "stop", F.lit(REPEAT_CHECKS).cast("long"))).otherwise(F.array("check"))
    return changes.select(*GROUP, F.explode(again).alias("check"))


def digest(rows: DataFrame) -> DataFrame:
    """One row per notice, with its ``firing`` and its newly ``resolved`` series in order."""
    def of(status: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("status") == status, F.col("series")))).alias(status)
    return rows.groupBy("alertname", "sent_at").agg(of("firing"), of("resolved"))


def messages(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The message of each notice for every series it lists, from the rule's templates."""
    texts = broadcast_if_small(rules.select("alertname", "summary", "description"))
    head = F.concat(F.when(F.col("status") == "firing", F.lit(FIRING_MARK)).otherwise(F.lit(RESOLVED_MARK)),
                    F.lit(" ["), F.upper("status"), F.lit("] "), F.col("alertname"))
    body = [render_template(F.col(t), F.col("instance"), F.col("fire_value")) for t in ("summary", "description")]
    return rows.join(texts, "alertname").select(
        "alertname", "sent_at", "series", "status", F.concat_ws("\n", head, *body).alias("message"))
