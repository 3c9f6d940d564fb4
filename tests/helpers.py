"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(got, want) -> None:
    g, w = as_multiset(got), as_multiset(want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert g == w, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
