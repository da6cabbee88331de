"""How good the production forecaster is on days that it has not seen."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .forecasters import RANDOM_FOREST_GRID, fit_random_forest, predict
from .selection import run_concurrently


def backtest_by_month(days: DataFrame, params: dict | None = None) -> DataFrame:
    """Forecast each calendar month with a forest fitted on all days before it.

    ``days`` is a feature table.  Returns ``event_date``, ``train_days`` (rows fitted on), ``target`` and
    ``prediction``; the first month has nothing before it and is left out.
    """
    days = materialize(days.withColumn("month_start", F.trunc("event_date", "month")))
    months = [row["month_start"] for row in days.select("month_start").distinct().orderBy("month_start").collect()]

    def one(month) -> DataFrame:
        seen = days.filter(F.col("event_date") < F.lit(month)).drop("month_start")
        model = fit_random_forest(seen, params or RANDOM_FOREST_GRID[0])
        pred = predict(model, days.filter(F.col("month_start") == F.lit(month)))
        return pred.select("event_date", F.lit(seen.count()).cast("long").alias("train_days"), "target", "prediction")

    parts = run_concurrently([lambda m=m: one(m) for m in months[1:]])
    none = days.select("event_date", F.lit(0).cast("long").alias("train_days"), "target",
                       F.lit(None).cast("double").alias("prediction")).limit(0)
    return reduce(DataFrame.unionByName, parts, none)


def error_bound(errors: DataFrame, coverage: float = 0.9) -> float | None:
    """The error that a new forecast stays within with probability ``coverage`` (split conformal prediction).

    ``errors`` has one column of absolute errors on n days that the model has not seen.  The
    bound is the k-th smallest, k being ``coverage * (n + 1)`` rounded up; None if k exceeds n.
    """
    name, n = errors.columns[0], errors.count()
    k = math.ceil(Fraction(str(coverage)) * (n + 1))
    return errors.orderBy(name).offset(k - 1).limit(1).first()[0] if k <= n else None


def forecast_intervals(split: DataFrame, params: dict | None = None, coverage: float = 0.9) -> DataFrame:
    """Forecasts of the validation and test days, with a range that should hold the true value.

    The forest is fitted on the train days of ``split``, and the width of the ranges is judged on the
    validation days alone.  Too few of those leave the ranges NULL; without train days there are no rows.
    """
    split = materialize(split)
    train, later = split.filter("split = 'train'"), split.filter("split in ('validation', 'test')")
    if train.isEmpty():
        return later.limit(0).select("event_date", "split", "target", *[
            F.lit(None).cast("double").alias(c) for c in ("prediction", "lower", "upper")])
    pred = predict(fit_random_forest(train, params or RANDOM_FOREST_GRID[0]), later, ("event_date", "split", "target"))
    errors = pred.filter("split = 'validation'").select(F.abs(F.col("prediction") - F.col("target")).alias("error"))
    width = F.lit(error_bound(errors, coverage)).cast("double")
    return pred.select("*", (F.col("prediction") - width).alias("lower"), (F.col("prediction") + width).alias("upper"))
