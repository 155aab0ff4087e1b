"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    """A hashable, comparable form of a result value: NaN as None, timestamps
    as naive UTC, structs as sorted items."""
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows, cols) -> Counter:
    """Rows as a multiset over the given columns."""
    out = Counter()
    for r in rows:
        if hasattr(r, "asDict"):
            r = r.asDict()
        out[tuple(norm(r[c]) for c in cols)] += 1
    return out


def records(spark, rows):
    """A DataFrame of topic messages from (partition, offset, value[, key])."""
    from shelfstream.schemas import RECORD
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = []
    for row in rows:
        partition, offset, value = row[:3]
        key = row[3] if len(row) > 3 else None
        if isinstance(value, str):
            value = value.encode("utf-8")
        data.append((key, value, "products", partition, offset, base + dt.timedelta(seconds=offset)))
    return spark.createDataFrame(data, RECORD)


def _sort_key(row):
    """Order rows by their values, floats coarsened so that tiny summation
    differences do not reorder them."""
    def key(v):
        if isinstance(v, float):
            return (1, round(v, 2))
        if v is None:
            return (0, "")
        if isinstance(v, tuple):
            return (2, tuple(key(x) for x in v))
        return (3, repr(v))
    return tuple(key(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, cols) -> None:
    """The two row collections are equal as multisets over ``cols``, doubles
    compared with a relative tolerance (sums of doubles depend on the order
    in which partitions are added)."""
    a = sorted(bag(actual, cols).elements(), key=_sort_key)
    b = sorted(bag(expected, cols).elements(), key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
