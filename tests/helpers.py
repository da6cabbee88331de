"""Shared test helpers: building invoice-line frames and comparing results."""

import math
from datetime import date, datetime

from tillcast.schema import BRONZE_SCHEMA


def lines_frame(spark, rows):
    """Invoice lines from tuples in the bronze column order; times as 'YYYY-MM-DD HH:MM'."""
    fixed = []
    for r in rows:
        r = list(r)
        if isinstance(r[4], str):
            r[4] = datetime.strptime(r[4], "%Y-%m-%d %H:%M")
        fixed.append(tuple(r))
    return spark.createDataFrame(fixed, BRONZE_SCHEMA)


def daily_frame(spark, targets, start=date(2010, 1, 1), skip=()):
    """A daily series with consecutive dates (minus ``skip`` offsets)."""
    from datetime import timedelta

    rows = [(start + timedelta(days=i), float(t)) for i, t in enumerate(targets) if i not in skip]
    return spark.createDataFrame(rows, "event_date date, target double")


def norm_value(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits + 3}g}")
    return v


def as_multiset(rows, digits=6):
    return sorted((tuple(norm_value(v, digits) for v in r) for r in rows), key=repr)
