"""Table-level queries: each takes a session and a data folder and returns a DataFrame.

A data folder holds the raw tables as ``<name>.parquet``: the two invoice
sheets, the forecast log, the observed daily revenue, the scoring requests
and the recorded training runs.  Each function here reads what it needs
and chains the operators of the package; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..monitoring import checks, serving_drift
from ..operators import cleaning, companions, customers, features, quality, reports, returns
from ..sources import prediction_log, requests
from ..sources.tables import read_bronze, read_sheets, read_table


# ---------------------------------------------------------------- cleaning steps

def union_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bronze(spark, tables_dir)


def normalize_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_null_tokens(read_bronze(spark, tables_dir))


def clean_stock_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_stock_codes(read_bronze(spark, tables_dir))


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_descriptions(read_bronze(spark, tables_dir))


def absolute_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.absolute_amounts(read_bronze(spark, tables_dir))


def impute_zero_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cleaning.absolute_amounts(cleaning.normalize_null_tokens(read_bronze(spark, tables_dir)))
    return cleaning.impute_zero_prices(lines)


def fill_unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_unknown_customers(read_bronze(spark, tables_dir))


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cleaning.normalize_null_tokens(read_bronze(spark, tables_dir))
    return cleaning.drop_incomplete_lines(lines, ["stock_code", "description", "customer_id"])


def drop_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cleaning.absolute_amounts(cleaning.clean_stock_codes(read_bronze(spark, tables_dir)))
    return cleaning.drop_duplicate_lines(lines)


def cast_line_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cast_line_schema(cleaning.clean_stock_codes(read_bronze(spark, tables_dir)))


def silver_all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.silver_all_lines(read_bronze(spark, tables_dir))


def silver_known_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.silver_known_customers(read_bronze(spark, tables_dir))


def _repeated_lines(spark: SparkSession, tables_dir: str, known_customers: bool = False) -> DataFrame:
    return cleaning.repeated_silver_lines(read_bronze(spark, tables_dir), known_customers)


def clean_for_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_for_scoring(read_bronze(spark, tables_dir))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.line_revenue(silver_all_lines(spark, tables_dir))


def invoice_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.invoice_status(silver_all_lines(spark, tables_dir))


def filter_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_report_lines(silver_all_lines(spark, tables_dir),
                                        completed_only=True, year=2011, require_country=True)


# ---------------------------------------------------------------- data quality

def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = read_bronze(spark, tables_dir)
    return quality.table_shape({"raw": bronze, "silver": cleaning.silver_all_lines(bronze)})


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(normalize_null_tokens(spark, tables_dir))


def total_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.total_nulls(normalize_null_tokens(spark, tables_dir))


def null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_percentages(read_bronze(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_duplicate_counts(cleaning.silver_groups(read_bronze(spark, tables_dir)))


# ---------------------------------------------------------------- reports

def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_share(silver_all_lines(spark, tables_dir))


def description_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.description_map(silver_all_lines(spark, tables_dir))


def preview_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview_lines(silver_all_lines(spark, tables_dir), n=20)


def last_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_lines(read_sheets(spark, tables_dir), n=10)


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_quantity(silver_all_lines(spark, tables_dir))


def top_products_by_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_invoices(silver_all_lines(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(silver_all_lines(spark, tables_dir))


def top_countries_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_by_orders(silver_all_lines(spark, tables_dir))


def top_countries_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_by_revenue(silver_all_lines(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_spend(silver_known_customers(spark, tables_dir))


def top_customers_by_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_invoices(_repeated_lines(spark, tables_dir, known_customers=True))


def approx_top_products_by_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_products_by_invoices(_repeated_lines(spark, tables_dir))


def approx_top_countries_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_countries_by_orders(_repeated_lines(spark, tables_dir))


def yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_sales(silver_all_lines(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales(silver_all_lines(spark, tables_dir), years=(2010, 2011))


def quarterly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_sales(silver_all_lines(spark, tables_dir), years=(2010, 2011))


# ---------------------------------------------------------------- products bought together, returns, customers

def product_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often bought with each product, for cross-selling."""
    lines = _repeated_lines(spark, tables_dir)
    return companions.product_companions(companions.invoice_products(lines), reports.description_map(lines))


def trace_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase that each cancelled line of a known customer reverses."""
    return returns.trace_returns(silver_known_customers(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each known customer bought, rated from 1 to 5."""
    return customers.customer_value_scores(silver_known_customers(spark, tables_dir))


# ---------------------------------------------------------------- daily series and features

def _daily_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.daily_revenue(silver_all_lines(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_train(spark, tables_dir).orderBy("event_date")


def daily_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (features.daily_revenue(silver_all_lines(spark, tables_dir), keys=["country"])
            .orderBy("country", "event_date"))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.lag_features(_daily_train(spark, tables_dir))


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = _daily_train(spark, tables_dir)
    return (features.rolling_means(daily, "train").select(F.lit("train").alias("profile"), "*")
            .unionByName(features.rolling_means(daily, "score").select(F.lit("score").alias("profile"), "*")))


def rolling_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = _daily_train(spark, tables_dir)
    return (features.rolling_std(daily, "train").select(F.lit("train").alias("profile"), "*")
            .unionByName(features.rolling_std(daily, "score").select(F.lit("score").alias("profile"), "*")))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(_daily_train(spark, tables_dir))


def feature_table_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_table(_daily_train(spark, tables_dir), "train")


def feature_table_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = features.daily_revenue(clean_for_scoring(spark, tables_dir))
    return features.feature_table(daily, "score")


def feature_table_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = features.daily_revenue(silver_all_lines(spark, tables_dir), keys=["country"])
    return features.feature_table(daily, "train", keys=["country"])


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.chronological_split(feature_table_train(spark, tables_dir)).select("event_date", "split")


def chronological_split_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = features.chronological_split(feature_table_by_country(spark, tables_dir), keys=["country"])
    return split.select("country", "event_date", "split")


def train_serve_feature_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_skew(feature_table_train(spark, tables_dir), feature_table_score(spark, tables_dir))


def drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift statistics of the scoring features; logs a warning when the alarm is raised."""
    drift = checks.drift_check(feature_table_score(spark, tables_dir))
    row = drift.first()
    checks.warn_on_drift(row)
    return spark.createDataFrame([row], drift.schema)


def drift_check_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.drift_check(feature_table_by_country(spark, tables_dir), keys=["country"])


def serving_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the predictors posted for scoring lie from those of the training days."""
    served = parse_scoring_records(spark, tables_dir).filter("valid")
    return serving_drift.feature_drift(feature_table_train(spark, tables_dir), served)


# ---------------------------------------------------------------- forecast log monitoring

def _raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log").select("logged_at", "event_date", "prediction")


def read_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_log.parse_prediction_log(_raw_log(spark, tables_dir))


def _actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_actuals").select("event_date", "actual")


def match_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.match_actuals(read_prediction_log(spark, tables_dir), _actuals(spark, tables_dir))


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.prediction_summary(read_prediction_log(spark, tables_dir))


def live_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.live_error_metrics(match_actuals(spark, tables_dir))


def forecast_error_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.live_error_by_month(match_actuals(spark, tables_dir))


def recent_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.recent_predictions(_raw_log(spark, tables_dir), n=50)


def prediction_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.prediction_series(recent_predictions(spark, tables_dir))


# ---------------------------------------------------------------- scoring requests

def parse_scoring_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_scoring_records(read_table(spark, tables_dir, "scoring_requests"))


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.rejected_requests(read_table(spark, tables_dir, "scoring_requests"))
