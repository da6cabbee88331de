"""Regression metrics and the model leaderboard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import error_aggregates


def regression_metrics(pred: DataFrame, label: str = "target", prediction: str = "prediction",
                       keys: Sequence[str] = ()) -> DataFrame:
    """n, MAE, RMSE and guarded MAPE %, unrounded, per key (one row without keys)."""
    aggs = error_aggregates(label, prediction)
    cols = [aggs[k].alias(k) for k in ("n", "mae", "rmse", "mape_percent")]
    if keys:
        return pred.groupBy(*keys).agg(*cols)
    return pred.agg(*cols)


def model_leaderboard(preds: DataFrame, label: str = "target", prediction: str = "prediction",
                      model_col: str = "model", digits: int = 4) -> DataFrame:
    """Test metrics per model, rounded, best RMSE first (ties by model name).

    ``preds`` holds every model's predictions in long form with a
    ``model`` column, so all models are scored in one grouped aggregate.
    """
    m = regression_metrics(preds, label, prediction, keys=[model_col])
    return (m.select(F.col(model_col).alias("model"),
                     F.round("mae", digits).alias("mae"),
                     F.round("rmse", digits).alias("rmse"),
                     F.round("mape_percent", digits).alias("mape_percent"),
                     F.col("rmse").alias("_rmse"))
            .orderBy("_rmse", "model").drop("_rmse"))


def predictions_long(preds_by_model: dict[str, DataFrame], label: str = "target") -> DataFrame:
    """Stack per-model ``(event_date, target, prediction)`` frames with a ``model`` column."""
    parts = [df.select("event_date", label, "prediction").withColumn("model", F.lit(name))
             for name, df in preds_by_model.items()]
    return reduce(DataFrame.unionByName, parts)


def metrics_long(board: DataFrame) -> DataFrame:
    """MAE and RMSE per model in long form ``(model, metric, value)``."""
    return board.select("model", F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE")).unpivot(
        ["model"], ["MAE", "RMSE"], "metric", "value")


def rank_by_metric(long: DataFrame) -> DataFrame:
    """Rank models within each metric by value ascending, ties by model name."""
    w = Window.partitionBy("metric").orderBy("value", "model")
    return (long.select("metric", F.row_number().over(w).cast("int").alias("rank"), "model", "value")
            .orderBy("metric", "rank"))


def align_forecasts(features: DataFrame, preds_by_model: dict[str, DataFrame]) -> DataFrame:
    """One row per date every model predicted: the target and one column per model.

    Each model's forecasts are inner-joined on ``event_date`` in turn; the
    sides are daily series (one row per day), and the planner checks their
    size before choosing a broadcast.
    """
    out = features.select("event_date", "target")
    for name, df in preds_by_model.items():
        out = out.join(df.select("event_date", F.col("prediction").alias(name)), "event_date", "inner")
    return out.orderBy("event_date")
