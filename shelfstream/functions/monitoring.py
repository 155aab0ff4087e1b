"""Metric naming, alert templates and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exporter's naming rules, tried in order against the whole bean name:
# (pattern, metric name).  Case is kept; \w is ASCII in Java regular
# expressions, and the dot after "kafka" matches any character.
NAMING_RULES = [
    (r"kafka.<name=(\w+)><>(Count|Value|Mean|OneMinuteRate|FiveMinuteRate|FifteenMinuteRate|Percentile\d*|StdDev|Min|Max)",
     "kafka_$1_$2"),
    (r"kafka.server<type=(\w+), name=(\w+)><>Value", "kafka_server_$1_$2"),
    (r"kafka.server<type=(\w+), name=(\w+), (\w+)=(\w+)><>Value", "kafka_server_$1_$2_$3_$4"),
    (r"kafka.controller<type=(\w+), name=(\w+)><>Value", "kafka_controller_$1_$2"),
]

# Placeholders of the alert templates.
INSTANCE_PLACEHOLDER = "{{ $labels.instance }}"
VALUE_PLACEHOLDER = "{{ $value }}"

# Status line heads of notifications: fire emoji and check mark.
FIRING_MARK = "\U0001F525"
RESOLVED_MARK = "✅"


def metric_name(bean: Column, rules: list[tuple[str, str]] = NAMING_RULES) -> Column:
    """Metric name given by the first rule matching the whole bean; null if none."""
    names = []
    for pattern, template in rules:
        whole = rf"\A(?:{pattern})\z"
        names.append(F.when(bean.rlike(whole), F.regexp_replace(bean, whole, template)))
    return F.coalesce(*names)


def shortest_number(value: Column) -> Column:
    """A double written as the shortest decimal that reads back the same,
    with no exponent and no trailing ``.0`` (3.0 gives ``3``, 1e20 gives ``1`` and 20 zeros)."""
    text = value.cast("string")
    form = r"\A(-?)(\d)\.(\d+)E(-?\d+)\z"
    sign, digits = F.regexp_extract(text, form, 1), F.concat(F.regexp_extract(text, form, 2), F.regexp_extract(text, form, 3))
    power = F.when(text.rlike(form), F.regexp_extract(text, form, 4).cast("int"))
    wide = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    large = F.concat(sign, wide.substr(F.lit(1), power + 1), F.lit("."), wide.substr(power + 2, F.length(wide)))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.when(power.isNull(), text).when(power >= 0, large).otherwise(small)
    return F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+\z", "$1"), r"\.\z", "")


def render_template(template: Column, instance: Column, value: Column) -> Column:
    """Fill the instance and value placeholders of an alert template."""
    filled = F.replace(template, F.lit(INSTANCE_PLACEHOLDER), F.coalesce(instance, F.lit("")))
    return F.replace(filled, F.lit(VALUE_PLACEHOLDER), F.coalesce(shortest_number(value), F.lit("")))


def labels_entries(labels: Column) -> Column:
    """A label map as key-sorted ``array<struct<key, value>>``, the series identity."""
    return F.array_sort(F.map_entries(labels))


def series_name(instance: Column, entries: Column) -> Column:
    """``instance{k=v,...}``, labels sorted by key, as notifications list series."""
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    return F.concat(instance, F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
