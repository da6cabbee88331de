"""The forecast log: JSON Lines of (logged_at, event_date, prediction)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import date_from_text, utc_timestamp_from_iso
from ..schema import PREDICTION_LOG_SCHEMA
from ..session import path_exists


def read_raw_log(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The log as stored text; a missing log reads as zero rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PREDICTION_LOG_SCHEMA)
    if fmt == "json":
        return spark.read.schema(PREDICTION_LOG_SCHEMA).json(path)
    return spark.read.format(fmt).load(path).select(*PREDICTION_LOG_SCHEMA.fieldNames())


def parse_prediction_log(raw: DataFrame) -> DataFrame:
    """Type the log: ``logged_at`` as a zone-free UTC timestamp, ``event_date`` as a date.

    Unreadable times and dates become NULL; rows are never dropped.
    """
    return raw.select(utc_timestamp_from_iso(F.col("logged_at")).alias("logged_at"),
                      date_from_text(F.col("event_date")).alias("event_date"),
                      F.col("prediction").cast("double").alias("prediction"))


def read_prediction_log(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read and type the forecast log."""
    return parse_prediction_log(read_raw_log(spark, path, fmt))
