"""Coming days, backtests and intervals on planted series."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tillcast.models import backtest
from tillcast.operators import features
from helpers import daily_frame

SMALL = {"numTrees": 5, "maxDepth": 4, "minInstancesPerNode": 1}


def planted(day):
    return 1000 + 2 * day + 150 * math.sin(2 * math.pi * day / 7)


def series(spark, days, changed=None):
    """A weekly season on a rising trend, with alternating noise."""
    targets = [planted(d) + (-1) ** (d // 3) * 10 + (500 if d == changed else 0) for d in range(days)]
    return features.feature_table(daily_frame(spark, targets), "train").orderBy("event_date").coalesce(1)


def test_backtest_never_looks_ahead(spark):
    changed = 100
    before, after = (backtest.backtest_by_month(series(spark, 140, c), SMALL).orderBy("event_date").collect() for c in (None, changed))
    days = [date(2010, 1, 1) + timedelta(d) for d in range(28, 140)]
    assert [r.event_date for r in before] == [d for d in days if d.month > 1]
    assert all(r.train_days == sum(d < r.event_date.replace(day=1) for d in days) for r in before)
    at = date(2010, 1, 1) + timedelta(changed)
    assert [r.prediction for r in before if r.event_date <= at] == [r.prediction for r in after if r.event_date <= at]
    assert [r.prediction for r in before] != [r.prediction for r in after]
    assert backtest.backtest_by_month(series(spark, 140).limit(0), SMALL).count() == 0


def test_error_bound(spark):
    errors = spark.createDataFrame([(float(e),) for e in [5, 1, 2, 3, 4, 4, 7, 8, 9]], "error double")
    assert backtest.error_bound(errors) == 9
    assert backtest.error_bound(errors, 0.5) == 4
    assert backtest.error_bound(errors.limit(8)) is None


def test_intervals_cover_the_planted_series(spark):
    split = features.chronological_split(series(spark, 428))
    rows = backtest.forecast_intervals(split, SMALL, coverage=0.8).collect()
    valid = [r for r in rows if r.split == "validation"]
    inside = [r.lower - 1e-6 <= r.target <= r.upper + 1e-6 for r in valid]
    assert len(rows) == 120 and sum(inside) == math.ceil(0.8 * (len(valid) + 1))
    assert len({round(r.upper - r.lower, 6) for r in rows}) == 1
    few = backtest.forecast_intervals(features.chronological_split(series(spark, 60)), SMALL).collect()
    assert few and all(r.lower is None and r.prediction for r in few)
    assert backtest.forecast_intervals(split.where(F.lit(False)), SMALL).count() == 0
