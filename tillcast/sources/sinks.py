"""Writers for the layered tables, dated predictions, actuals and the forecast log.

Every writer overwrites or appends whole Spark outputs; re-running a job
never leaves appended copies behind.  Predictions are partitioned by run
date, and a run overwrites the folder of its date, so a rerun replaces its
own date only and readers that filter on ``run_date`` prune the rest.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_layer(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Overwrite a silver, feature or gold table, sorted within files when asked.

    ``order_by`` sorts inside each output file, which keeps row groups
    clustered for later range filters without a global sort shuffle.
    """
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    df.write.mode("overwrite").parquet(path)


def write_dated_predictions(predictions: DataFrame, base: str, run_date: date | str) -> None:
    """Store ``(event_date, target, prediction)`` under ``run_date=<date>``.

    Only this run date's folder is replaced, also when there is nothing to store.
    """
    run_day = run_date if isinstance(run_date, date) else date.fromisoformat(str(run_date))
    (predictions.select("event_date", "target", "prediction")
     .write.mode("overwrite").parquet(f"{base.rstrip('/')}/run_date={run_day.isoformat()}"))


DATED_PREDICTIONS_SCHEMA = "event_date date, target double, prediction double, run_date date"


def read_dated_predictions(spark, base: str) -> DataFrame:
    """All stored predictions with their run date (the partition column)."""
    return (spark.read.schema(DATED_PREDICTIONS_SCHEMA).parquet(base)
            .select("run_date", "event_date", "target", "prediction"))


def write_actuals(predictions: DataFrame, path: str) -> None:
    """Overwrite the actuals table with ``(event_date, actual = target)``."""
    predictions.select("event_date", F.col("target").alias("actual")).write.mode("overwrite").parquet(path)


def iso_utc(ts: datetime | None = None) -> str:
    """An ISO-8601 UTC text with offset, for log entries."""
    ts = ts or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).isoformat()


def log_entries(predictions: DataFrame, logged_at: str) -> DataFrame:
    """Forecast log rows: one shared ``logged_at`` text, the date as ``YYYY-MM-DD`` text."""
    event_date = F.col("event_date")
    if dict(predictions.dtypes).get("event_date") != "string":
        event_date = F.date_format("event_date", "yyyy-MM-dd")
    return predictions.select(F.lit(logged_at).alias("logged_at"), event_date.alias("event_date"),
                              F.col("prediction").cast("double").alias("prediction"))


def write_prediction_log(predictions: DataFrame, path: str, logged_at: str,
                         mode: str = "append") -> None:
    """Write forecast log entries as JSON Lines.

    The nightly job uses ``mode="overwrite"`` with one shared timestamp;
    request scoring appends.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    log_entries(predictions, logged_at).write.mode(mode).json(path)
