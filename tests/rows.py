"""Comparison of result rows as multisets, independent of row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("0", "")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_value(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _value(x)) for k, x in v.items())))
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    """Rows (Spark ``Row`` or tuples) as sorted tuples of comparable values."""
    return sorted(tuple(_value(v) for v in tuple(r)) for r in rows)


def spark_rows(df) -> list[tuple]:
    return normalise(df.collect())
