"""Batch jobs: reruns replace, never append; writers round-trip."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tillcast.models import forecasters as fc
from tillcast.operators import cleaning
from tillcast.plans import jobs
from tillcast.schema import PREDICTORS
from tillcast.sources import csv, sinks
from helpers import as_multiset, daily_frame, lines_frame
from test_cleaning import SHEET1, SHEET2


def test_silver_job_rerun_is_stable(spark, tmp_path):
    paths = []
    for i, rows in enumerate((SHEET1, SHEET2)):
        p = str(tmp_path / f"bronze{i}")
        lines_frame(spark, rows).write.parquet(p)
        paths.append(p)
    base = str(tmp_path / "silver")
    report = jobs.build_silver_tables(spark, paths, base)
    first = as_multiset(jobs.read_silver_tables(spark, base).collect())
    jobs.build_silver_tables(spark, paths, base)
    assert as_multiset(jobs.read_silver_tables(spark, base).collect()) == first
    assert report.rows_written == {"all": 5, "known": 4}
    assert report.duplicates_removed == {"all": 1, "known": 1}
    assert report.null_counts["description"] == 1


def test_dated_predictions_replace_only_their_date(spark, tmp_path):
    base = str(tmp_path / "pred")
    preds = daily_frame(spark, [1, 2, 3]).withColumn("prediction", F.col("target") * 2)
    sinks.write_dated_predictions(preds, base, date(2011, 12, 10))
    sinks.write_dated_predictions(preds, base, date(2011, 12, 11))
    sinks.write_dated_predictions(preds.withColumn("prediction", F.lit(0.0)), base, date(2011, 12, 10))
    back = sinks.read_dated_predictions(spark, base)
    assert back.count() == 6
    assert back.filter(F.col("run_date") == date(2011, 12, 10)).agg(F.sum("prediction")).first()[0] == 0.0


def test_prediction_log_modes(spark, tmp_path):
    path = str(tmp_path / "log")
    preds = daily_frame(spark, [1, 2, 3]).withColumn("prediction", F.col("target"))
    sinks.write_prediction_log(preds, path, "2011-12-10T02:00:00+00:00", mode="overwrite")
    sinks.write_prediction_log(preds.limit(1), path, "2011-12-10T09:30:00+00:00", mode="append")
    from tillcast.sources.prediction_log import read_raw_log

    rows = read_raw_log(spark, path).collect()
    assert len(rows) == 4 and {r["event_date"] for r in rows} == {"2010-01-01", "2010-01-02", "2010-01-03"}
    sinks.write_prediction_log(preds.limit(2), path, "2011-12-11T02:00:00+00:00", mode="overwrite")
    assert read_raw_log(spark, path).count() == 2


def test_csv_round_trip_keeps_values(spark, tmp_path):
    rows = SHEET1 + [("500009", " 22133", "TWO BLANKS  ", 1, "2010-01-08 10:00", float("nan"), None, "United Kingdom ")]
    df = lines_frame(spark, rows).repartition(3)
    path = str(tmp_path / "sheet")
    csv.export_csv(df, path)
    csv.ingest_bronze(spark, path, str(tmp_path / "bronze"))
    back = spark.read.parquet(str(tmp_path / "bronze"))
    assert as_multiset(back.collect()) == as_multiset(df.collect())
    inferred = csv.csv_scan(spark, path)
    assert dict(inferred.dtypes)["quantity"] == "int" and dict(inferred.dtypes)["price"] == "double"


def test_daily_scoring_run_rerun_leaves_one_copy(spark, tmp_path):
    sheet = [(str(500000 + i), "10001", "A", 1 + i % 5, f"2010-{1 + i // 28:02d}-{1 + i % 28:02d} 10:00", 2.0, 1.0, "UK")
             for i in range(90)]
    p = str(tmp_path / "bronze")
    lines_frame(spark, sheet).write.parquet(p)
    daily = spark.read.parquet(p)
    train = cleaning.silver_all_lines(daily)
    from tillcast.operators import features

    model = fc.fit_linear(features.feature_table(features.daily_revenue(train), "train"))
    paths = jobs.DailyRunPaths(*(str(tmp_path / n) for n in ("features", "predictions", "actuals", "log")))
    ts = datetime(2011, 12, 10, 2, 0, tzinfo=timezone.utc)
    first = jobs.daily_scoring_run(spark, [p], model, paths, ts)
    n = first.count()
    jobs.daily_scoring_run(spark, [p], model, paths, ts)
    assert sinks.read_dated_predictions(spark, paths.predictions).count() == n == 90 - 28
    assert spark.read.parquet(paths.actuals).count() == n
    assert spark.read.json(paths.prediction_log).count() == n
    served = jobs.daily_scoring_run(spark, [p], model, paths, ts, profile="train")
    assert served.count() == n
    trained = features.feature_table(features.daily_revenue(train), "train").select("event_date", "target")
    assert as_multiset(served.select("event_date", "target").collect()) == as_multiset(trained.collect())


def test_command_line_silver_job(spark, tmp_path):
    from tillcast.__main__ import main

    paths = []
    for i, rows in enumerate((SHEET1, SHEET2)):
        p = str(tmp_path / f"sheet{i}")
        lines_frame(spark, rows).write.parquet(p)
        paths.append(p)
    assert main(["silver", "--sheets", *paths, "--out", str(tmp_path / "silver")]) == 0
    assert spark.read.parquet(str(tmp_path / "silver" / "known")).count() == 4


def test_daily_run_with_too_few_days_writes_empty_outputs(spark, tmp_path):
    sheet = [(str(600000 + i), "10001", "A", 1, f"2010-01-{1 + i:02d} 10:00", 2.0, 1.0, "UK") for i in range(10)]
    p = str(tmp_path / "bronze")
    lines_frame(spark, sheet).write.parquet(p)
    train = spark.createDataFrame([tuple(float(i + j) for j in range(13)) for i in range(30)],
                                  ", ".join(f"{c} double" for c in ["target"] + PREDICTORS))
    model = fc.fit_linear(train)
    paths = jobs.DailyRunPaths(*(str(tmp_path / n) for n in ("features", "predictions", "actuals", "log")))
    out = jobs.daily_scoring_run(spark, [p], model, paths, datetime(2011, 12, 10, 2, 0, tzinfo=timezone.utc))
    assert out.count() == 0


def test_silver_lines_are_sorted_once_for_both_tables(spark, tmp_path, monkeypatch):
    orders, write = [], sinks.write_layer

    def note(df, path, order_by=None):
        orders.append(order_by)
        write(df, path, order_by)

    monkeypatch.setattr(sinks, "write_layer", note)
    lines_frame(spark, [(str(500000 + i), "10001", "A", 1, f"2010-01-{1 + i * 7 % 28:02d} 10:00", 2.0, 1.0, "UK")
                        for i in range(28)]).write.parquet(str(tmp_path / "bronze"))
    jobs.build_silver_tables(spark, [str(tmp_path / "bronze")], str(tmp_path / "silver"))
    assert orders == [["invoice_date"], None, None]
    for name in ("all", "known"):
        days = [r.invoice_date for r in spark.read.parquet(str(tmp_path / "silver" / name)).collect()]
        assert len(days) == 28 and days == sorted(days)
