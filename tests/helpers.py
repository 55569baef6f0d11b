"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal


def norm(v):
    """A hashable, engine-neutral form of a value (timestamps as UTC ISO text)."""
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return ("n", round(f, 6)) if abs(f) < 1e6 else ("n", float(f"{f:.9g}"))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df_or_list):
    """Sorted list of normalised row tuples (a multiset)."""
    items = df_or_list.collect() if hasattr(df_or_list, "collect") else df_or_list
    return sorted((tuple(norm(x) for x in r) for r in items), key=repr)
