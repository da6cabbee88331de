"""Drift and forecast-log monitoring.

All figures are single grouped aggregates.  Joining the log to actuals is
an equi-join on the day; actuals hold one row per trading day, and the
planner broadcasts them only when their measured size allows it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_from_text, utc_timestamp_from_iso
from ..functions.metrics import MAPE_GUARD

log = logging.getLogger(__name__)

DRIFT_THRESHOLD = 100000.0


def drift_check(features: DataFrame, threshold: float = DRIFT_THRESHOLD,
                keys: Sequence[str] = ()) -> DataFrame:
    """Mean and sample deviation of ``lag_1``, mean of ``rolling_mean_7``, and an alarm.

    ``high_variance`` is true when the deviation is strictly above the
    threshold, false otherwise, including when it is NULL.
    """
    aggs = [F.avg("lag_1").alias("mean_lag_1"), F.stddev_samp("lag_1").alias("std_lag_1"),
            F.avg("rolling_mean_7").alias("mean_rolling_mean_7")]
    stats = features.groupBy(*keys).agg(*aggs) if keys else features.agg(*aggs)
    return stats.withColumn("high_variance",
                            F.coalesce(F.col("std_lag_1") > F.lit(float(threshold)), F.lit(False)))


def warn_on_drift(drift_row) -> bool:
    """Log a warning for a collected drift row; returns its alarm flag."""
    if drift_row is not None and drift_row["high_variance"]:
        log.warning("High variance in lag_1: std %.2f above the threshold", drift_row["std_lag_1"])
        return True
    return False


def prediction_summary(log_rows: DataFrame) -> DataFrame:
    """Volume, latest entry, date range and spread of a typed forecast log; no row when empty."""
    p = F.col("prediction")
    return (log_rows.agg(F.count(F.lit(1)).alias("total_predictions"),
                         F.max("logged_at").alias("last_prediction_at"),
                         F.min("event_date").alias("date_from"),
                         F.max("event_date").alias("date_to"),
                         F.round(F.avg(p), 2).alias("mean_prediction"),
                         F.round(F.min(p), 2).alias("min_prediction"),
                         F.round(F.max(p), 2).alias("max_prediction"),
                         F.round(F.stddev_samp(p), 2).alias("std_prediction"))
            .filter(F.col("total_predictions") > 0))


def match_actuals(log_rows: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each dated log entry with the observed revenue of its day (many log rows per day)."""
    dated = log_rows.filter(F.col("event_date").isNotNull()).select("event_date", "prediction")
    return dated.join(actuals.select("event_date", "actual"), "event_date", "inner")


def live_error_metrics(matched: DataFrame) -> DataFrame:
    """n_compared, RMSE, MAE and MAPE to 2 decimals; no row when nothing matched."""
    err = F.col("prediction") - F.col("actual")
    guarded = F.abs(F.col("actual")) > MAPE_GUARD
    return (matched.agg(F.count(F.lit(1)).alias("n_compared"),
                        F.round(F.sqrt(F.avg(err * err)), 2).alias("rmse"),
                        F.round(F.avg(F.abs(err)), 2).alias("mae"),
                        F.round(F.lit(100.0) * F.avg(F.when(guarded, F.abs(err) / F.abs(F.col("actual")))), 2)
                        .alias("mape"))
            .filter(F.col("n_compared") > 0))


def recent_predictions(raw_log: DataFrame, n: int = 50) -> DataFrame:
    """The last ``n`` log entries (by time, date text, prediction), oldest first, as stored text.

    Taken as a descending top-k, then re-sorted; no global sort of the log.
    """
    ts = utc_timestamp_from_iso(F.col("logged_at"))
    keyed = raw_log.select("logged_at", "event_date", "prediction", ts.alias("_ts"))
    last = keyed.orderBy(F.desc_nulls_last("_ts"), F.desc_nulls_last("event_date"),
                         F.desc_nulls_last("prediction")).limit(n)
    return (last.orderBy(F.asc_nulls_first("_ts"), F.asc_nulls_first("event_date"),
                         F.asc_nulls_first("prediction"))
            .select("logged_at", "event_date", "prediction"))


def prediction_series(recent: DataFrame) -> DataFrame:
    """Recent entries as a dated series for charting, ordered by date then prediction."""
    return (recent.select(date_from_text(F.col("event_date")).alias("event_date"), "prediction")
            .filter(F.col("event_date").isNotNull())
            .orderBy("event_date", "prediction"))


def live_error_by_month(matched: DataFrame) -> DataFrame:
    """Live error figures per calendar month of the forecast day, to see when accuracy drifts.

    Same definitions and rounding as ``live_error_metrics``, grouped by the
    month of ``event_date``; months without matched entries are absent.
    """
    err = F.col("prediction") - F.col("actual")
    guarded = F.abs(F.col("actual")) > MAPE_GUARD
    month = F.date_trunc("month", F.col("event_date")).cast("date")
    return (matched.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_compared"),
                 F.round(F.sqrt(F.avg(err * err)), 2).alias("rmse"),
                 F.round(F.avg(F.abs(err)), 2).alias("mae"),
                 F.round(F.lit(100.0) * F.avg(F.when(guarded, F.abs(err) / F.abs(F.col("actual")))), 2)
                 .alias("mape"))
            .orderBy("month"))
