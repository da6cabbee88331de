"""Exact results for awkward inputs of sources and sinks; all rows are made up for the tests."""

from datetime import date, datetime

import pytest

from pyspark.sql import types as T

from tillcast.functions.columns import utc_timestamp_from_iso
from tillcast.sources import csv, sinks

RECORD = ('{"event_date": "2011-01-05", "lag_1": 1, "lag_7": 2, "lag_14": 3, "lag_28": 4, "rolling_mean_7": 5, '
          '"rolling_std_7": 6, "rolling_mean_28": 7, "day_of_week": 4, "week_of_year": 1, "month": 1, "quarter": 1, '
          '"is_weekend": 0}')


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text('name,n\n"BOX 12"" ROUND, RED",1\n"two\nlines",2\nplain,3\n')
    rows = csv.csv_scan(spark, str(path), "name string, n int").collect()
    assert [tuple(r) for r in rows] == [('BOX 12" ROUND, RED', 1), ("two\nlines", 2), ("plain", 3)]


def test_csv_round_trip(spark, tmp_path):
    rows = [('a "b" c', 1), ("x,y", 2), ("line\nbreak", 3), (" blanks ", 4), ('\\"', 5)]
    csv.export_csv(spark.createDataFrame(rows, "name string, n int"), str(tmp_path / "out"))
    back = csv.csv_scan(spark, str(tmp_path / "out"), "name string, n int").collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_log_times_need_date_time_and_offset(spark):
    texts = ["2011-12-11T02:00:04.5+00:00", "2011-12-11T02:00:04Z", "12:30:00", "2011-12-11", "2011-12-11T02:00:04"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(utc_timestamp_from_iso(rows.t)).collect()]
    assert got == [datetime(2011, 12, 11, 2, 0, 4, 500000), datetime(2011, 12, 11, 2, 0, 4), None, None, None]


def test_empty_rerun_clears_only_its_own_date(spark, tmp_path):
    rows = spark.createDataFrame([(date(2011, 1, 1), 1.0, 2.0)], "event_date date, target double, prediction double")
    for day in ("2011-01-02", "2011-01-03"):
        sinks.write_dated_predictions(rows, str(tmp_path), day)
    sinks.write_dated_predictions(rows.limit(0), str(tmp_path), "2011-01-03")
    assert [r.run_date for r in sinks.read_dated_predictions(spark, str(tmp_path)).collect()] == [date(2011, 1, 2)]


def test_csv_can_be_split_and_keeps_unreadable_rows(spark, tmp_path):
    path, bronze = tmp_path / "sheet.csv", str(tmp_path / "bronze")
    path.write_text("name,n\n" + "".join(f"row {i},{i}\n" for i in range(2000)) + "bad,x\nlong,1,2\n")
    schema = T.StructType.fromDDL("name string, n int")
    with_small_splits = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert csv.csv_scan(spark, str(path), schema).rdd.getNumPartitions() > 2
        assert csv.csv_scan(spark, str(path), schema, line_breaks=True).rdd.getNumPartitions() == 1
        assert csv.csv_scan(spark, str(path), schema, line_breaks=False).rdd.getNumPartitions() > 2
        assert csv.ingest_bronze(spark, str(path), bronze, schema, line_breaks=False) == 2002
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", with_small_splits)
    assert {r.line for r in spark.read.parquet(f"{bronze}_unreadable").collect()} == {"bad,x", "long,1,2"}
    path.write_text("name,n\ngood,1\n")
    csv.ingest_bronze(spark, str(path), bronze, schema)
    assert spark.read.parquet(f"{bronze}_unreadable").count() == 0


@pytest.mark.parametrize("text, expected", [
    ('a,b\n"x ""y"", z",1\n1,"x, y",""\n,\n', False), ('a,b\r\nx,1\r\n', False), ('a,b\n"two\nlines",1\n', True),
    ('a,b\n5" pipe,"1\n2"\n', True), ('a,b\n"old\rbreak",1\n', True)])
def test_finds_rows_that_span_lines(spark, tmp_path, text, expected):
    (tmp_path / "sheet.csv").write_bytes(text.encode())
    assert csv.has_line_breaks(spark, str(tmp_path / "sheet.csv")) == expected


def test_exported_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    rows = spark.range(35).selectExpr("id", "concat('line\n', id) AS name").coalesce(1)
    csv.export_csv(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4
    assert sorted(map(tuple, csv.csv_scan(spark, str(tmp_path / "out"), "id long, name string").collect())) == \
        [(i, f"line\n{i}") for i in range(35)]
