"""Properties: rules agree with plain-Python versions; results ignore partitioning."""

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillcast.functions.columns import JUNK_DESCRIPTIONS, NULL_TOKENS, date_from_text, product_number, without_junk
from tillcast.operators import cleaning, features, reports
from helpers import as_multiset

CODE_ALPHABET = st.sampled_from(list("0123456789ABab ?*-"))
codes = st.one_of(st.none(), st.text(CODE_ALPHABET, max_size=8))
texts = st.one_of(st.none(), st.sampled_from(NULL_TOKENS + [" nan ", "NONE", "Nan", "*RED", "**X"] + JUNK_DESCRIPTIONS),
                  st.text(st.sampled_from(list("ab *?-")), max_size=6))
dates = st.one_of(st.none(), st.sampled_from(["", "tomorrow", "12/05/2011", " 2011-6-7 ", "2011-03-04 00:00:00",
                                               "2011-03-04T10:00", "2011-02-30", "2011-13-01", "2011-3-4x"]),
                  st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1999, 2013), st.integers(0, 13),
                            st.integers(0, 32)))


def py_product_number(code):
    if code is None or not ("0" <= code[:1] <= "9") or code == "":
        return None
    m = re.search(r"[0-9]{5}", code)
    return m.group(0) if m else ""


def py_without_junk(d):
    if d is None or d in JUNK_DESCRIPTIONS:
        return None
    return d[1:] if d.startswith("*") else d


def py_date(t):
    if t is None:
        return None
    m = re.match(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T][0-9]{1,2}:[0-9]{1,2}.*)?$", t.strip(" "))
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(codes, texts, dates), min_size=1, max_size=40))
def test_column_rules_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "code string, text string, d string")
    got = df.select(product_number(F.col("code")), without_junk(F.col("text")),
                    date_from_text(F.col("d"))).collect()
    for (code, text, d), row in zip(rows, got):
        assert row[0] == py_product_number(code)
        assert row[1] == py_without_junk(text)
        assert row[2] == py_date(d)
    norm = [r[0] for r in cleaning.normalize_null_tokens(df.select("text")).collect()]
    assert norm == [None if t is not None and t.strip(" ") in NULL_TOKENS else t for _, t, _ in rows]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from tillcast.sources.tables import read_bronze

    bronze = read_bronze(spark, small_dir)
    one, many = bronze.repartition(1), bronze.repartition(7)
    for build in (cleaning.silver_all_lines, lambda b: features.feature_table(features.daily_revenue(cleaning.silver_all_lines(b))),
                  lambda b: reports.top_products_by_revenue(cleaning.silver_all_lines(b)),
                  lambda b: reports.top_countries_by_orders(cleaning.silver_all_lines(b))):
        assert as_multiset(build(one).collect()) == as_multiset(build(many).collect())


def test_hot_customer_totals_are_whole(spark):
    # Made-up lines: one customer holds most of them; its total must count every line.
    rows = [(f"{100000 + i}", "10001", "A", 1, None, 1.0, 7.0 if i % 3 else float(i), "UK") for i in range(300)]
    df = spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity int, "
                                     "invoice_date timestamp_ntz, price double, customer_id double, country string")
    known = cleaning.silver_known_customers(df.repartition(5))
    top = {r["customer_id"]: r["total_spend"] for r in reports.top_customers_by_spend(known).collect()}
    assert top[7] == 200.0


def test_period_totals_agree(spark, small_dir):
    import pytest

    from tillcast.sources.tables import read_bronze

    silver = cleaning.silver_all_lines(read_bronze(spark, small_dir)).cache()
    yearly = {r["year"]: r["sales"] for r in reports.yearly_sales(silver).collect()}
    monthly = reports.monthly_sales(silver).collect()
    quarterly = reports.quarterly_sales(silver).collect()
    daily = features.daily_revenue(silver).collect()
    for year in (2010, 2011):
        assert sum(r["sales"] for r in monthly if r["year"] == year) == pytest.approx(yearly[year], rel=1e-9)
        for q in range(1, 5):
            months = sum(r["sales"] for r in monthly if r["year"] == year and (r["month"] - 1) // 3 + 1 == q)
            quarter = [r["sales"] for r in quarterly if r["year"] == year and r["quarter"] == q]
            assert quarter == [] and months == 0 or quarter[0] == pytest.approx(months, rel=1e-9)
        assert sum(r["target"] for r in daily if r["event_date"].year == year) == pytest.approx(yearly[year], rel=1e-9)
    silver.unpersist()
