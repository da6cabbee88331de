"""Error metrics, leaderboard, long form and ranks."""

import pytest

from tillcast.models import metrics


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0), (0.0, 5.0), (-50.0, -40.0)],
                               "target double, prediction double")
    row = metrics.regression_metrics(df).first()
    assert row["n"] == 4
    assert row["mae"] == pytest.approx(11.25)
    assert row["rmse"] == pytest.approx(12.5)
    assert row["mape_percent"] == pytest.approx(13.3333, abs=1e-4)


def test_mape_null_when_all_labels_zero(spark):
    df = spark.createDataFrame([(0.0, 1.0)], "target double, prediction double")
    assert metrics.regression_metrics(df).first()["mape_percent"] is None


def test_leaderboard_long_form_and_ranks(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 2.0), ("b", 1.0, 1.5), ("b", 2.0, 2.5), ("c", 1.0, 1.5), ("c", 2.0, 2.5)]
    preds = spark.createDataFrame(rows, "model string, target double, prediction double")
    board = metrics.model_leaderboard(preds).collect()
    assert [r["model"] for r in board] == ["b", "c", "a"]
    assert board[0]["rmse"] == pytest.approx(0.5)
    long = metrics.metrics_long(metrics.model_leaderboard(preds))
    assert long.count() == 6
    ranks = metrics.rank_by_metric(long).collect()
    mae = [(r["rank"], r["model"]) for r in ranks if r["metric"] == "MAE"]
    assert mae == [(1, "a"), (2, "b"), (3, "c")]


def test_align_forecasts_keeps_common_dates(spark):
    feats = spark.createDataFrame([(f"2010-01-0{i}", float(i)) for i in range(1, 6)], "event_date string, target double")
    a = feats.selectExpr("event_date", "target AS prediction")
    b = a.filter("event_date > '2010-01-02'")
    out = metrics.align_forecasts(feats, {"x": a, "y": b}).collect()
    assert [r["event_date"] for r in out] == ["2010-01-03", "2010-01-04", "2010-01-05"]
    assert out[0]["x"] == 3.0 and out[0]["y"] == 3.0
