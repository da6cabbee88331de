"""Cleaning rules on a hand-made dirty sheet, under both profiles."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tillcast.operators import cleaning, features, quality
from helpers import lines_frame

# Made-up invoice lines; rows 1-4 form sheet 1 and rows 5-9 sheet 2.
SHEET1 = [
    ("500001", "10001A", "RED MUG", 2, "2010-01-04 09:00", 2.50, 12001.0, "UK"),
    ("500001", "10001B", "RED MUG", 2, "2010-01-04 09:00", 2.50, 12001.0, "UK"),
    ("C500002", "10001", "RED MUG", -1, "2010-01-04 10:00", 2.50, 12001.0, "UK"),
    ("500003", "POST", "POSTAGE", 1, "2010-01-04 11:00", 0.25, 12002.0, "France"),
]
SHEET2 = [
    ("500004", "10002", "?missing", 3, "2010-01-05 09:00", 1.00, None, "UK"),
    ("500005", "10003", "*BLUE LAMP", 4, "2010-01-05 10:00", 0.0, None, "UK"),
    ("500006", "1234A", "TEA TRAY", 1, "2010-01-05 11:00", -4.00, 12002.0, "France"),
    ("500007", "10004", " nan ", 5, "2010-01-07 09:00", 2.00, 12003.0, "UK"),
    ("500008", "10005", "JAR", 2, "2010-01-07 10:00", 1.50, 12003.0, "None"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return cleaning.union_sheets(lines_frame(spark, SHEET1), lines_frame(spark, SHEET2))


def test_union_keeps_every_row(bronze):
    assert bronze.count() == 9


def test_product_numbers(spark):
    codes = ["12345A", "12345b", "123456", "1A23456", "1234A", "POST", " 22133", "DCGS0001", None]
    df = spark.createDataFrame([(c,) for c in codes], "stock_code string")
    got = [r[0] for r in cleaning.clean_stock_codes(df).collect()]
    assert got == ["12345", "12345", "12345", "23456", "", None, None, None, None]


def test_null_tokens_are_case_sensitive_and_keep_blanks(spark):
    df = spark.createDataFrame([(" nan ",), ("NONE",), ("Nan",), (" RED MUG ",), ("",), ("None",)], "t string")
    assert [r[0] for r in cleaning.normalize_null_tokens(df).collect()] == [None, "NONE", "Nan", " RED MUG ", None, None]


def test_numeric_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "price double")
    assert [r[0] for r in cleaning.normalize_null_tokens(df).collect()] == [None, 1.5]


def test_descriptions(spark):
    df = spark.createDataFrame([("?missing",), ("*?missing",), ("*?",), ("damaged",), ("**TWO",), (None,)], "description string")
    got = [r[0] for r in cleaning.clean_descriptions(df).collect()]
    assert got == [None, "?missing", "?", "damaged", "*TWO", None]


def test_train_profile(bronze):
    silver = cleaning.silver_all_lines(bronze)
    assert silver.count() == 5
    lamp = silver.filter(F.col("description") == "BLUE LAMP").first()
    assert lamp["price"] == pytest.approx(1.50)
    assert lamp["customer_id"] == 0
    tray = silver.filter(F.col("description") == "TEA TRAY").first()
    assert tray["stock_code"] is None and tray["price"] == 4.0
    daily = {r["event_date"]: r["target"] for r in features.daily_revenue(silver).collect()}
    assert daily == {date(2010, 1, 4): pytest.approx(7.5), date(2010, 1, 5): pytest.approx(10.0),
                     date(2010, 1, 7): pytest.approx(3.0)}


def test_known_customers_profile(bronze):
    known = cleaning.silver_known_customers(bronze)
    assert known.count() == 4
    assert known.filter(F.col("customer_id").isNull()).count() == 0


def test_score_profile_keeps_every_row(bronze):
    scored = cleaning.clean_for_scoring(bronze)
    assert scored.count() == 9
    lamp = scored.filter(F.col("description") == "BLUE LAMP").first()
    assert lamp["price"] == pytest.approx(0.25)
    daily = {r["event_date"]: r["target"] for r in features.daily_revenue(scored).collect()}
    assert daily == {date(2010, 1, 4): pytest.approx(12.75), date(2010, 1, 5): pytest.approx(8.0),
                     date(2010, 1, 7): pytest.approx(13.0)}


def test_quality_profiles(bronze):
    nulls = quality.null_counts(cleaning.normalize_null_tokens(bronze)).first().asDict()
    assert nulls["null_description"] == 1 and nulls["null_customer_id"] == 2 and nulls["null_country"] == 1
    assert quality.total_nulls(cleaning.normalize_null_tokens(bronze)).first()[0] == 4
    pct = {r["column"]: r["null_percent"] for r in quality.null_percentages(bronze).collect()}
    assert pct == {"stock_code": pytest.approx(11.11), "description": pytest.approx(25.0)}
    dups = {r["silver"]: r["duplicate_rows"] for r in quality.silver_duplicate_counts(cleaning.silver_groups(bronze)).collect()}
    assert dups == {"all": 1, "known": 1}
    plain = cleaning.silver_candidates(bronze).drop(cleaning.KNOWN_FLAG)
    assert quality.duplicate_count(plain).first()[0] == 1


def test_impute_without_positive_price_gives_null(spark):
    df = lines_frame(spark, [("1", "10001", "A", 1, "2010-01-01 10:00", 0.0, 1.0, "UK")])
    assert cleaning.impute_zero_prices(df).first()["price"] is None


def test_status_and_filter(spark):
    rows = [("C1", "10001", "A", 1, "2011-03-01 10:00", 1.0, 1.0, "UK"),
            ("c2", "10001", "A", 1, "2011-03-01 10:00", 1.0, 1.0, "UK"),
            ("A3", "10001", "A", 1, "2010-12-31 23:59", 1.0, 1.0, "UK"),
            ("4", "10001", "A", 1, "2012-01-01 00:00", 1.0, 1.0, None)]
    silver = cleaning.silver_all_lines(lines_frame(spark, rows))
    status = {r["invoice"]: r["status"] for r in cleaning.invoice_status(silver).collect()}
    assert status == {"C1": "Cancelled", "c2": "Completed", "A3": "Completed", "4": "Completed"}
    kept = [r["invoice"] for r in cleaning.filter_report_lines(silver, year=2011).collect()]
    assert kept == ["c2"]
