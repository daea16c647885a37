"""Multiset comparison of query results with a tolerance for floating point."""

import datetime
import decimal
import math

from pyspark.sql import Row


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return int(value)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, value)
    if isinstance(value, int):
        return (2, float(value))
    if isinstance(value, tuple):
        return (3, tuple(_sort_key(v) for v in value))
    if isinstance(value, (datetime.date, datetime.datetime)):
        return (4, value.isoformat())
    return (5, str(value))


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    got = [normalize(r) for r in actual]
    want = [normalize(r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    window = 0 if ordered else 8
    for i in range(len(got)):
        if close(got[i], want[i], rel):
            continue
        # Values equal within tolerance may sort in a different order on each side.
        for j in range(i + 1, min(len(want), i + 1 + window)):
            if close(got[i], want[j], rel):
                want[i], want[j] = want[j], want[i]
                break
        assert close(got[i], want[i], rel), f"row {i} differs:\n got {got[i]}\nwant {want[i]}"
