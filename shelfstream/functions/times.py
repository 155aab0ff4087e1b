"""Parsing and writing the time encodings of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time, optional fraction of up to six digits, optional zone.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text; a missing zone means UTC, anything else is null.

    Impossible dates and times (30 February, hour 24) give null as well.
    """
    base = F.regexp_extract(text, ISO_PATTERN, 1)
    fraction = F.rpad(F.regexp_extract(text, ISO_PATTERN, 2), 6, "0")
    zone = F.regexp_extract(text, ISO_PATTERN, 3)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    normal = F.concat(base, F.lit("."), fraction, zone)
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(ISO_PATTERN), parsed)


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def iso_utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` in UTC, plus ``.ffffff`` when the microseconds are not zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    seconds = F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, seconds).otherwise(
        F.concat(seconds, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


DAY_SECONDS = 86_400


def utc_floor(ts: Column, seconds: int) -> Column:
    """An instant truncated to a whole number of ``seconds`` since the epoch
    (a UTC day, hour or minute), independent of the session time zone."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def utc_day(ts: Column) -> Column:
    """Start of the UTC day of an instant."""
    return utc_floor(ts, DAY_SECONDS)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    return utc_floor(ts, 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))
