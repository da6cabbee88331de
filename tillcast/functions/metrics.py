"""Forecast error metrics as aggregate expressions.

MAPE skips rows whose label is within 1e-8 of zero, so a zero day cannot
make it infinite; it is NULL when no row qualifies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_GUARD = 1e-8


def error_aggregates(label: str = "target", prediction: str = "prediction") -> dict[str, Column]:
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    guarded = F.abs(F.col(label)) > MAPE_GUARD
    return {
        "n": F.count(F.lit(1)),
        "mae": F.avg(F.abs(err)),
        "rmse": F.sqrt(F.avg(err * err)),
        "mape_percent": F.lit(100.0) * F.avg(F.when(guarded, F.abs(err) / F.abs(F.col(label)))),
    }
