"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if abs(v) < 1e-9 else float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canonical(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_rows):
    got = canonical([tuple(r) for r in spark_df.collect()])
    exp = canonical(duck_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = set(got) ^ set(exp)
    assert got == exp, sorted(diff, key=str)[:6]
