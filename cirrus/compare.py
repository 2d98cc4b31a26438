"""Compare a Spark result with a reference result as unordered multisets of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pandas as pd


def _norm(value, digits: int):
    """Canonical form: numbers as rounded floats, dates and times as UTC ISO text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)) or hasattr(value, "dtype") and not hasattr(value, "tolist"):
        number = float(value)
        if math.isnan(number):
            return None
        return round(number + 0.0, digits) + 0.0
    if isinstance(value, (pd.Timestamp, datetime.datetime, datetime.date)):
        stamp = pd.Timestamp(value)
        if stamp.tzinfo is not None:
            stamp = stamp.tz_convert("UTC").tz_localize(None)
        return stamp.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    out = Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v if not (isinstance(v, float) and math.isnan(v)) else None, digits)
                  for v in rec)] += 1
    return out


def diff(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> str | None:
    """``None`` when equal, else a short description of the difference."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    if missing:
        return f"missing columns {missing}"
    a = rows_of(actual.astype(object).where(actual.notna(), None), cols, digits)
    e = rows_of(expected.astype(object).where(expected.notna(), None), cols, digits)
    if a == e:
        return None
    extra, lost = a - e, e - a
    return (f"rows actual={sum(a.values())} expected={sum(e.values())}; "
            f"unexpected {list(extra.items())[:3]}; missing {list(lost.items())[:3]}")
