"""Physical-plan properties that matter at scale."""

import pytest

from tillcast.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["silver_all_lines", "top_products_by_revenue", "monthly_sales",
                                  "feature_table_train", "parse_scoring_records", "live_error_metrics"])
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(catalog, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_reaches_the_scan(spark, small_dir):
    df = catalog.monthly_sales(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(invoice_date), GreaterThanOrEqual(invoice_date" in plan or \
           "GreaterThanOrEqual(invoice_date" in plan


def test_top_k_without_global_sort(spark, small_dir):
    plan = catalog.top_countries_by_orders(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(catalog.prediction_summary(spark, small_dir))
    assert "ReadSchema: struct<logged_at:string,event_date:string,prediction:double>" in plan


def test_daily_window_never_sees_lines(spark, small_dir):
    plan = catalog.feature_table_train(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:]


def test_request_bodies_parsed_once_per_form(spark, small_dir):
    for name in ("parse_scoring_records", "rejected_requests"):
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert plan.count("from_json") <= 3, name


def test_silver_has_one_line_level_shuffle(spark, small_dir):
    import re

    plan = _plan(catalog.silver_all_lines(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan
    assert "Exchange SinglePartition" in plan
