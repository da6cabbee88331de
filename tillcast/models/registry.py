"""Saved models, run records and promotion to production.

A run record is one row per fit: id, experiment, name, model family,
series, parameters, start time, status, test metrics and the model path.
Records are appended to a Parquet run table, so the history of every
training session stays queryable with Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mape_percent", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
])
#: Parameters that define a recorded forest, and their column names.
FOREST_PARAMS = {"numTrees": "num_trees", "maxDepth": "max_depth", "minInstancesPerNode": "min_instances_per_node"}


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_record(run_id: str, experiment: str, run_name: str, model_name: str, series: str,
               params: dict, started_at: datetime, status: str, metrics: dict | None,
               model_path: str | None) -> tuple:
    metrics = metrics or {}
    return (run_id, experiment, run_name, model_name, series,
            [(str(k), None if v is None else str(v)) for k, v in params.items()],
            started_at, status, metrics.get("mae"), metrics.get("rmse"), metrics.get("mape_percent"),
            model_path)


def append_runs(spark: SparkSession, records: list[tuple], path: str) -> None:
    """Append run records to the run table."""
    spark.createDataFrame(records, RUN_SCHEMA).write.mode("append").parquet(path)


def rebuildable_forests(runs: DataFrame) -> DataFrame:
    """Runs whose parameters can rebuild their forest, with those parameters as columns.

    Each name of ``FOREST_PARAMS`` must be given once, as a positive whole number;
    other parameters don't matter.
    """
    for name, column in FOREST_PARAMS.items():
        given = F.filter("params", lambda p: p["key"] == name)
        text = F.get(given, F.lit(0))["value"]
        runs = runs.withColumn(column, F.when((F.size(given) == 1) & text.rlike("^[0-9]+$"), text.try_cast("int")))
    return runs.where(F.least(*FOREST_PARAMS.values()) > 0).dropna(subset=list(FOREST_PARAMS.values()))


def best_run(runs: DataFrame, model: str = "RandomForest", also: Sequence[str] = ()) -> DataFrame:
    """Per series, the finished run of ``model`` with the lowest RMSE.

    Ties go to the earliest start (NULL last), then the smallest run id, so
    a session logged twice still yields one deterministic pick.  ``also`` names
    further columns of ``runs`` to return.
    """
    cand = runs.filter((F.col("model_name") == model) & (F.col("status") == "FINISHED")
                       & F.col("rmse").isNotNull())
    w = Window.partitionBy("series").orderBy(F.col("rmse"), F.asc_nulls_last("started_at"), F.col("run_id"))
    return (cand.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)
            .select("series", "run_id", "run_name", "mae", "rmse", "mape_percent", "model_path", *also))


def model_path(base: str, run_id: str, name: str) -> str:
    return f"{base.rstrip('/')}/{run_id}/{name}"
