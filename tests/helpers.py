"""Row comparison helpers for tests."""

from __future__ import annotations

import decimal
from collections import Counter


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, float):
        return round(v, 6)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]
