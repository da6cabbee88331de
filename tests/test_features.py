"""Lag, rolling, calendar features and the chronological split on planted series."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tillcast.operators import features
from helpers import daily_frame


def test_ramp_features(spark):
    table = features.feature_table(daily_frame(spark, range(1, 41)), "train").orderBy("event_date").collect()
    assert len(table) == 12
    first = table[0]
    assert first["event_date"] == date(2010, 1, 29)
    assert (first["lag_1"], first["lag_7"], first["lag_14"], first["lag_28"]) == (28, 22, 15, 1)
    assert first["day_of_week"] == 6 and first["week_of_year"] == 4
    assert first["rolling_mean_7"] == pytest.approx(25.0)
    assert first["rolling_std_7"] == pytest.approx(2.160247, abs=1e-6)
    assert first["rolling_mean_28"] == pytest.approx(14.5)


def test_score_profile_windows(spark):
    table = features.feature_table(daily_frame(spark, range(1, 41)), "score").orderBy("event_date").first()
    assert table["rolling_mean_7"] == pytest.approx(25.5)
    assert table["rolling_std_7"] == pytest.approx(1.870829, abs=1e-6)
    assert table["rolling_mean_28"] == pytest.approx(15.0)


def test_short_series_has_no_rows(spark):
    assert features.feature_table(daily_frame(spark, range(28)), "train").count() == 0


def test_lags_count_rows_not_days(spark):
    daily = daily_frame(spark, range(1, 41), skip={10})
    lags = {r["event_date"]: r["lag_1"] for r in features.lag_features(daily).collect()}
    assert lags[date(2010, 1, 12)] == 10.0


def test_iso_week_and_weekend(spark):
    cal = features.calendar_features(daily_frame(spark, [1, 2, 3])).orderBy("event_date").collect()
    assert cal[0]["week_of_year"] == 53 and cal[0]["day_of_week"] == 6
    assert [r["is_weekend"] for r in cal] == [0, 1, 1]


def test_split_sizes(spark):
    for n, expected in ((40, {"train": 8, "validation": 2, "test": 2}),
                        (118, {"train": 62, "validation": 14, "test": 14})):
        table = features.feature_table(daily_frame(spark, range(1, n + 1)), "train")
        split = features.chronological_split(table)
        counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        assert counts == expected
        bounds = {r["split"]: (r["lo"], r["hi"]) for r in
                  split.groupBy("split").agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).collect()}
        assert bounds["train"][1] < bounds["validation"][0] <= bounds["validation"][1] < bounds["test"][0]


def test_future_change_does_not_move_past_predictors(spark):
    base = features.feature_table(daily_frame(spark, range(1, 61)), "train")
    bumped = features.feature_table(daily_frame(spark, [*range(1, 45), 999, *range(46, 61)]), "train")
    cols = [c for c in base.columns if c != "target"]
    cut = date(2010, 2, 14)
    a = base.filter(F.col("event_date") <= cut).select(cols).orderBy("event_date").collect()
    b = bumped.filter(F.col("event_date") <= cut).select(cols).orderBy("event_date").collect()
    assert a == b


def test_keyed_series_are_independent(spark):
    one = daily_frame(spark, range(1, 41)).withColumn("country", F.lit("A"))
    two = daily_frame(spark, range(100, 150)).withColumn("country", F.lit("B"))
    both = features.feature_table(one.unionByName(two), "train", keys=["country"])
    counts = {r["country"]: r["count"] for r in both.groupBy("country").count().collect()}
    assert counts == {"A": 12, "B": 22}
    alone = features.feature_table(daily_frame(spark, range(1, 41)), "train").orderBy("event_date").collect()
    keyed = both.filter(F.col("country") == "A").drop("country").orderBy("event_date").collect()
    assert alone == keyed
