"""Reports worked out by hand: ties, the NULL code, cancellations and missing values."""

from datetime import datetime

from tillcast.operators import cleaning, quality, reports
from tillcast.schema import SILVER_SCHEMA

AT = datetime(2011, 3, 1, 10)
LINES = [  # invoice, code, description, quantity, time, price, customer, country
    ("1", 10001, "lamp", 5, AT, 2.0, 1, "France"),
    ("1", 10002, "mug", 5, AT, 4.0, 1, "France"),
    ("2", 10001, "LAMP", 1, AT, 2.0, 2, "Spain"),
    ("C3", 10001, "lamp", 4, AT, 2.0, 2, "Spain"),
    ("C4", 10003, "rug", 10, AT, 1.0, 2, "Spain"),
    ("5", 10003, "rug", 2, AT, None, 3, None),
    (None, 10002, "cup", 5, AT, 1.0, 3, "Italy"),
    ("6", None, "post", 50, AT, 1.0, 1, "France"),
]


def silver(spark):
    return spark.createDataFrame(LINES, SILVER_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_products(spark):
    lines = silver(spark)
    # The NULL code sells most units, but has no description to join; 10003 sells 12, the others 10 each.
    assert rows(reports.top_products_by_quantity(lines, 4)) == [(10003, 12, "rug"), (10001, 10, "LAMP"), (10002, 10, "cup")]
    assert rows(reports.top_products_by_quantity(lines, 2)) == [(10003, 12, "rug")]
    # Cancelled invoices and NULL invoices don't count; equal counts go by code, NULL last.
    assert rows(reports.top_products_by_invoices(lines)) == [
        (10001, 2, "LAMP"), (10002, 1, "cup"), (10003, 1, "rug"), (None, 1, None)]
    # A NULL price adds nothing, and cancellations add turnover.
    assert rows(reports.top_products_by_revenue(lines, 3)) == [(None, 50.0, None), (10002, 25.0, "cup"), (10001, 20.0, "LAMP")]


def test_top_countries_and_customers(spark):
    lines = silver(spark)
    assert rows(reports.top_countries_by_orders(lines)) == [("Spain", 3), ("France", 2), ("Italy", 0)]
    assert rows(reports.top_countries_by_revenue(lines)) == [("France", 80.0), ("Spain", 20.0), ("Italy", 5.0)]
    assert rows(reports.top_customers_by_invoices(lines, 2)) == [(2, 3), (1, 2)]


def test_shares_descriptions_and_previews(spark):
    lines = silver(spark)
    assert sorted(rows(reports.status_share(lines))) == [("Cancelled", 2, 25.0), ("Completed", 6, 75.0)]
    assert sorted(rows(reports.description_map(lines)), key=str) == [
        (10001, "LAMP"), (10002, "cup"), (10003, "rug"), (None, "post")]
    preview = rows(reports.preview_lines(lines, 2))
    assert [r[0] for r in preview] == [None, "1"] and preview[1][1] == 10001


def test_missing_values_and_shape(spark):
    lines = silver(spark)
    assert cleaning.drop_incomplete_lines(lines, ["invoice", "country"]).count() == 6
    assert cleaning.drop_incomplete_lines(lines, ["price", "stock_code"]).count() == 6
    shape = {r[0]: r for r in quality.table_shape({"raw": lines, "none": lines.limit(0)}).collect()}
    assert shape["raw"][1:3] == (8, 8) and shape["none"][1:3] == (0, 8)


def test_last_lines_reads_only_the_last_files(spark, tmp_path):
    sheets = []
    for name in ("first sheet", "second"):
        for start in (0, 20, 40):
            spark.range(start, start + (3 if start == 40 else 20), numPartitions=1).write.mode("append").parquet(f"{tmp_path}/{name}/{start}")
        sheets.append(spark.read.parquet(*[f"{tmp_path}/{name}/{start}" for start in (0, 20, 40)]))
    last = reports.last_lines(sheets, 5)
    assert rows(last) == [(2, 2, 42), (2, 1, 41), (2, 0, 40), (2, 19, 39), (2, 18, 38)]
    assert rows(reports.last_lines(sheets[:1], 100))[-1] == (1, 0, 0)
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
