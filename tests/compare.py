"""Row-multiset comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_rows(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(actual, expected, limit=5):
    a, e = as_rows(actual), as_rows(expected)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return missing, extra


def assert_same_rows(actual, expected):
    missing, extra = diff(actual, expected)
    assert not missing and not extra, f"missing={missing}\nextra={extra}"
