"""Forecast-log parsing and monitoring figures."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tillcast.functions.columns import date_from_text, utc_timestamp_from_iso
from tillcast.monitoring import checks
from tillcast.sources.prediction_log import parse_prediction_log, read_raw_log


def test_date_rule(spark):
    texts = ["2011-03-04", "2011-03-04 00:00:00", " 2011-6-7 ", "2011-03-04T10:00:00", "2011-02-30",
             "12/05/2011", "2011-13-01", "tomorrow", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(date_from_text(F.col("t"))).collect()]
    assert got == [date(2011, 3, 4), date(2011, 3, 4), date(2011, 6, 7), date(2011, 3, 4), None, None, None, None,
                   None, None]


def test_logged_at_is_utc_without_zone(spark):
    df = spark.createDataFrame([("2011-12-11T02:00:04.512331+00:00",), ("2011-12-11T07:00:00+05:00",), ("junk",)], "t string")
    got = [r[0] for r in df.select(utc_timestamp_from_iso(F.col("t"))).collect()]
    assert got == [datetime(2011, 12, 11, 2, 0, 4, 512331), datetime(2011, 12, 11, 2, 0), None]


def _log(spark):
    # A made-up forecast log for the test.
    rows = [("2011-12-10T02:00:00+00:00", "2011-01-01", 110.0), ("2011-12-10T02:00:01+00:00", "2011-01-01", 90.0),
            ("2011-12-10T02:00:02+00:00", "2011-01-02 00:00:00", 180.0), ("2011-12-10T02:00:03+00:00", "2011-01-03", 50.0)]
    return spark.createDataFrame(rows, "logged_at string, event_date string, prediction double")


def test_summary_and_live_errors(spark):
    log = parse_prediction_log(_log(spark))
    s = checks.prediction_summary(log).first()
    assert s["total_predictions"] == 4 and s["mean_prediction"] == 107.5
    assert (s["min_prediction"], s["max_prediction"], s["std_prediction"]) == (50.0, 180.0, 54.39)
    assert s["date_from"] == date(2011, 1, 1) and s["date_to"] == date(2011, 1, 3)
    actuals = spark.createDataFrame([(date(2011, 1, 1), 100.0), (date(2011, 1, 2), 200.0)], "event_date date, actual double")
    m = checks.live_error_metrics(checks.match_actuals(log, actuals)).first()
    assert (m["n_compared"], m["rmse"], m["mae"], m["mape"]) == (3, 14.14, 13.33, 10.0)


def test_empty_inputs_give_no_row(spark, tmp_path):
    empty = read_raw_log(spark, str(tmp_path / "missing"))
    assert empty.count() == 0
    assert checks.prediction_summary(parse_prediction_log(empty)).count() == 0
    actuals = spark.createDataFrame([], "event_date date, actual double")
    assert checks.live_error_metrics(checks.match_actuals(parse_prediction_log(_log(spark)), actuals)).count() == 0


def test_recent_predictions_oldest_first(spark):
    recent = checks.recent_predictions(_log(spark), n=2).collect()
    assert [r["prediction"] for r in recent] == [180.0, 50.0]
    series = checks.prediction_series(checks.recent_predictions(_log(spark), n=3)).collect()
    assert [r["event_date"] for r in series] == [date(2011, 1, 1), date(2011, 1, 2), date(2011, 1, 3)]


def test_drift_alarm(spark):
    feats = spark.createDataFrame([(1.0, 5.0), (300001.0, 5.0)], "lag_1 double, rolling_mean_7 double")
    assert checks.drift_check(feats).first()["high_variance"] is True
    one = spark.createDataFrame([(1.0, 5.0)], "lag_1 double, rolling_mean_7 double")
    row = checks.drift_check(one).first()
    assert row["std_lag_1"] is None and row["high_variance"] is False


def test_drift_warning_is_logged(spark, caplog):
    import logging

    feats = spark.createDataFrame([(1.0, 5.0), (300001.0, 5.0)], "lag_1 double, rolling_mean_7 double")
    with caplog.at_level(logging.WARNING):
        assert checks.warn_on_drift(checks.drift_check(feats).first()) is True
    assert any("High variance" in r.message for r in caplog.records)


def test_log_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2011-12-11T07:00:00+05:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(utc_timestamp_from_iso(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == datetime(2011, 12, 11, 2, 0)
