"""Forecasters of daily revenue on the 12 predictors, built from MLlib.

Each fit is an MLlib ``Pipeline`` of a ``VectorAssembler`` (predictors in
the fixed order, unscaled) and a regressor, so a fitted forecaster is a
``PipelineModel`` that saves, loads and scores like any Spark model.
The training rows are the daily feature table: one row per trading day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import PREDICTORS

SEED = 42

# Hyper-parameter grids, in the order candidates are numbered.
RANDOM_FOREST_GRID = [
    {"numTrees": 100, "maxDepth": 8, "minInstancesPerNode": 1},
    {"numTrees": 200, "maxDepth": 10, "minInstancesPerNode": 1},
    {"numTrees": 300, "maxDepth": 12, "minInstancesPerNode": 2},
]
GBT_GRID = [
    {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5},
    {"maxIter": 200, "stepSize": 0.05, "maxDepth": 6},
]


def assembler(cols: Sequence[str] = PREDICTORS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error")


def assemble_features(df: DataFrame, cols: Sequence[str] = PREDICTORS) -> DataFrame:
    """Pack the predictors into one dense double vector ``features``, in order."""
    cast = df.select(*[c for c in df.columns if c not in cols],
                     *[F.col(c).cast("double").alias(c) for c in cols])
    return assembler(cols).transform(cast)


def fit_linear(train: DataFrame, label: str = "target") -> PipelineModel:
    """Ordinary least squares with an intercept and no penalty.

    The normal-equation solver aggregates the 13x13 Gram matrix across
    partitions in one pass and solves it on the driver; the matrix size
    depends on the number of predictors, not on the number of rows.
    """
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal")
    return Pipeline(stages=[assembler(), lr]).fit(train)


def fit_random_forest(train: DataFrame, params: dict, label: str = "target", seed: int = SEED) -> PipelineModel:
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                               seed=seed, **params)
    return Pipeline(stages=[assembler(), rf]).fit(train)


def fit_gbt(train: DataFrame, params: dict, label: str = "target", seed: int = SEED) -> PipelineModel:
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       lossType="squared", seed=seed, **params)
    return Pipeline(stages=[assembler(), gbt]).fit(train)


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("event_date", "target")) -> DataFrame:
    """Score rows; returns the kept columns plus ``prediction``."""
    cols = [c for c in keep if c in rows.columns]
    return model.transform(rows).select(*cols, "prediction")


def params_text(params: dict) -> str:
    """Parameters as ``name=value`` joined by commas, in grid order."""
    return ",".join(f"{k}={v}" for k, v in params.items())
