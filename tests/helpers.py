"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalise(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def assert_same_bag(actual, expected, digits: int = 9) -> None:
    a = Counter(normalise(actual, digits))
    e = Counter(normalise(expected, digits))
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
        f" ({sum(missing.values())} missing, {sum(extra.values())} extra)")


def assert_same_list(actual, expected, digits: int = 9) -> None:
    assert normalise(actual, digits) == normalise(expected, digits)
