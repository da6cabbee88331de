"""Streaming jobs give the batch result across batch boundaries and a restart."""

import pytest
from pyspark.sql import functions as F

from tillcast.operators import cleaning, features
from tillcast.streaming import lines, monitoring
from helpers import as_multiset, lines_frame

# Made-up lines: a duplicate in a later file, a late line, and a smaller price arriving last.
FILES = [
    [("1", "10001", "A", 2, "2010-01-04 09:00", 2.0, 1.0, "UK"), ("2", "10002", "B", 1, "2010-01-04 10:00", 0.0, None, "UK")],
    [("1", "10001", "A", 2, "2010-01-04 09:00", 2.0, 1.0, "UK"), ("3", "10003", "C", 3, "2010-01-05 09:00", 1.0, 2.0, "FR")],
    [("4", "10004", "D", 1, "2009-12-01 09:00", 0.5, 2.0, "FR"), ("5", "POST", "E", 1, "2010-01-06 09:00", 0.1, 3.0, "FR")],
    [("6", "10001", "A", -2, "2010-01-04 09:00", 2.0, 1.0, "UK"), ("7", "10005", "F", 4, "2010-01-07 09:00", 0.25, None, None)],
]


def _land(spark, landing, files):
    for rows in files:
        lines_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_silver_and_daily_streams(spark, tmp_path):
    landing = str(tmp_path / "landing")
    every = None
    _land(spark, landing, FILES[:2])
    lines.start_silver_stream(spark, landing, str(tmp_path / "silver"), str(tmp_path / "ck1"), 1).awaitTermination()
    lines.start_daily_stream(spark, landing, str(tmp_path / "daily"), str(tmp_path / "ck2"), 1).awaitTermination()
    _land(spark, landing, FILES[2:])
    lines.start_silver_stream(spark, landing, str(tmp_path / "silver"), str(tmp_path / "ck1"), 1).awaitTermination()
    lines.start_daily_stream(spark, landing, str(tmp_path / "daily"), str(tmp_path / "ck2"), 1).awaitTermination()
    for rows in FILES:
        part = lines_frame(spark, rows)
        every = part if every is None else every.unionByName(part)
    assert as_multiset(lines.read_stream_silver(spark, str(tmp_path / "silver")).collect()) == \
        as_multiset(cleaning.silver_all_lines(every).collect())
    assert as_multiset(lines.read_stream_daily(spark, str(tmp_path / "daily")).collect()) == \
        as_multiset(features.daily_revenue(cleaning.clean_for_scoring(every)).collect())


def _files(path):
    return len(list(path.rglob("*.parquet")))


def test_silver_table_is_stored_and_keeps_its_number_of_files(spark, tmp_path):
    writer = lines.silver_batch_writer(str(tmp_path))
    every = lines_frame(spark, [])
    counts = []
    for batch_id in range(4):  # each batch adds lines to the same two months and lowers the minimum price
        batch = lines_frame(spark, [
            (str(batch_id), "10001", "A", 1, "2010-01-04 09:00", 4.0 - batch_id, 1.0, "UK"),
            (str(batch_id), "10002", "B", 1, "2010-02-04 09:00", 0.0, None, "UK")])
        every = every.unionByName(batch)
        writer(batch, batch_id)
        stored = spark.read.parquet(str(tmp_path / "silver")).drop("month_key")
        assert as_multiset(stored.collect()) == as_multiset(cleaning.silver_all_lines(every).collect())
        counts.append(_files(tmp_path / "silver") + _files(tmp_path / "lines"))
    assert counts == [4, 4, 4, 4]


def test_full_parts_of_a_month_are_not_written_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "PART_LINES", 4)
    writer, every, before = lines.silver_batch_writer(str(tmp_path)), lines_frame(spark, []), {}
    # Made-up batches: many lines of one month, repeats with a few new lines, then a priced twin of a free line.
    def numbered(numbers):
        return [(str(i), "10001", "A", 1, "2010-01-04 09:00", 1.0 + i % 3, 1.0, "UK") for i in numbers]
    free, twin = [("x", "10002", "B", 1, "2010-01-04 09:00", p, None, "UK") for p in (0.0, 1.0)]
    for batch_id, rows in enumerate([numbered(range(12)) + [free], numbered(range(9, 14)), numbered(range(13, 16)), [twin]]):
        batch = lines_frame(spark, rows)
        every = every.unionByName(batch)
        writer(batch, batch_id)
        stored = spark.read.parquet(str(tmp_path / "silver")).drop("month_key")
        assert as_multiset(stored.collect()) == as_multiset(cleaning.silver_all_lines(every).collect())
        files = {f.name for f in (tmp_path / "lines").rglob("*.parquet")}
        if batch_id:
            assert len(before - files) <= 1  # at most the last part was replaced
        before = files


def test_silver_replay_after_an_interrupted_replacement(spark, tmp_path, monkeypatch):
    first, second = lines_frame(spark, FILES[0]), lines_frame(spark, FILES[1])
    writer = lines.silver_batch_writer(str(tmp_path))
    writer(first, 0)

    def lose_month(df, path, key):
        """Stands for a failure after the old month was removed and before the new one was in place."""
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(lines, "replace_partitions", lose_month)
        with pytest.raises(OSError):
            writer(second, 1)
    writer(second, 1)
    assert as_multiset(lines.read_stream_silver(spark, str(tmp_path)).collect()) == \
        as_multiset(cleaning.silver_all_lines(first.unionByName(second)).collect())


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    batch = lines_frame(spark, FILES[0])
    writer = lines.daily_batch_writer(str(tmp_path / "state"))
    writer(batch, 0)
    writer(batch, 0)
    got = lines.read_stream_daily(spark, str(tmp_path / "state")).collect()
    assert as_multiset(got) == as_multiset(features.daily_revenue(cleaning.clean_for_scoring(batch)).collect())


def test_monitoring_stream(spark, tmp_path):
    landing, actuals = str(tmp_path / "landing"), str(tmp_path / "actuals")
    spark.createDataFrame([("2011-01-01", 100.0), ("2011-01-02", 200.0)], "d string, actual double") \
        .select(F.to_date("d").alias("event_date"), "actual").write.parquet(actuals)
    entries = [("2011-12-10T02:00:00+00:00", "2011-01-01", 110.0), ("2011-12-10T02:00:01+00:00", "2011-01-01", 90.0),
               ("2011-12-10T02:00:02+00:00", "2011-01-02", 180.0), ("2011-12-10T02:00:03+00:00", "bad", 50.0)]
    for e in entries:
        spark.createDataFrame([e], "logged_at string, event_date string, prediction double") \
            .write.mode("append").parquet(landing)
        monitoring.start_monitoring_stream(spark, landing, actuals, str(tmp_path / "state"),
                                           str(tmp_path / "ck")).awaitTermination()
    row = monitoring.read_monitoring_row(spark, str(tmp_path / "state")).first()
    assert row["total_predictions"] == 4 and row["mean_prediction"] == 107.5 and row["std_prediction"] == 54.39
    assert (row["n_compared"], row["rmse"], row["mae"], row["mape"]) == (3, 14.14, 13.33, 10.0)


def test_totals_survive_a_skipped_batch_id(spark, tmp_path):
    batch = lines_frame(spark, FILES[1])
    writer = lines.daily_batch_writer(str(tmp_path / "state"))
    writer(lines_frame(spark, FILES[0]), 0)
    writer(batch, 2)
    both = lines_frame(spark, FILES[0]).unionByName(batch)
    got = lines.read_stream_daily(spark, str(tmp_path / "state")).collect()
    assert as_multiset(got) == as_multiset(features.daily_revenue(cleaning.clean_for_scoring(both)).collect())


def test_monitoring_survives_an_empty_batch(spark, tmp_path):
    actuals = str(tmp_path / "actuals")
    spark.createDataFrame([], "event_date date, actual double").write.parquet(actuals)
    writer = monitoring.monitoring_batch_writer(str(tmp_path / "state"), actuals)
    writer(spark.createDataFrame([], "logged_at string, event_date string, prediction double"), 0)
    assert monitoring.read_monitoring_row(spark, str(tmp_path / "state")).count() == 0
    writer(spark.createDataFrame([("2011-12-10T02:00:00+00:00", "2011-01-01", 5.0)],
                                 "logged_at string, event_date string, prediction double"), 1)
    row = monitoring.read_monitoring_row(spark, str(tmp_path / "state")).first()
    assert row["total_predictions"] == 1 and row["std_prediction"] is None and row["n_compared"] is None


def test_line_streams_survive_an_empty_batch(spark, tmp_path):
    empty = lines_frame(spark, [])
    batch = lines_frame(spark, FILES[0])
    silver = lines.silver_batch_writer(str(tmp_path / "silver"))
    daily = lines.daily_batch_writer(str(tmp_path / "daily"))
    for writer in (silver, daily):
        writer(empty, 0)
        writer(batch, 1)
    assert as_multiset(lines.read_stream_silver(spark, str(tmp_path / "silver")).collect()) == \
        as_multiset(cleaning.silver_all_lines(batch).collect())
    assert as_multiset(lines.read_stream_daily(spark, str(tmp_path / "daily")).collect()) == \
        as_multiset(features.daily_revenue(cleaning.clean_for_scoring(batch)).collect())
