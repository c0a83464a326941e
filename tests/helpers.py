"""Comparing Spark results with reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.0001"))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, name=""):
    assert list(actual_cols) == list(expected_cols), f"{name}: columns differ"
    a, e = rows_of(actual_rows), rows_of(expected_rows)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} expected rows missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
