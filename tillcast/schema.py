"""Column names and declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# Invoice-line columns, in the order the workbook sheets export them.
LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity",
                "invoice_date", "price", "customer_id", "country"]

# Bronze lines: the sheets exactly as exported.
BRONZE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

# Silver lines: cleaned, with the product number and customer as integers.
SILVER_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
])

# The 12 model predictors, in the order they are packed into the feature vector.
LAG_COLUMNS = ["lag_1", "lag_7", "lag_14", "lag_28"]
ROLLING_COLUMNS = ["rolling_mean_7", "rolling_std_7", "rolling_mean_28"]
CALENDAR_COLUMNS = ["day_of_week", "week_of_year", "month", "quarter", "is_weekend"]
PREDICTORS = LAG_COLUMNS + ROLLING_COLUMNS + CALENDAR_COLUMNS
DOUBLE_PREDICTORS = LAG_COLUMNS + ROLLING_COLUMNS
INT_PREDICTORS = CALENDAR_COLUMNS

# Forecast log as stored: JSON Lines with three text/number fields.
PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("logged_at", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])

SCORING_RECORD_FIELDS = ["event_date"] + PREDICTORS
