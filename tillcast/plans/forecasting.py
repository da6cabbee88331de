"""Table-level forecasting queries: fits, selection, saved models and scoring.

All of them start from the invoice sheets of a data folder: silver lines,
then the daily feature table and its chronological split, which is
checkpointed once so that every fit reads the same small table with the
same layout (tree fits are only reproducible for a fixed layout).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import forecasters as fc
from ..models import backtest, grouped_linear, registry, seasonal
from ..models.metrics import regression_metrics
from ..models.selection import fit_candidates, rmse_of, run_concurrently, select_on_validation
from ..operators import features
from ..session import materialize, new_work_dir
from ..sources.tables import read_table
from . import catalog


def training_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feature table with its split, checkpointed."""
    return materialize(features.chronological_split(catalog.feature_table_train(spark, tables_dir)))


def _part(split: DataFrame, *names: str) -> DataFrame:
    return split.filter(F.col("split").isin(*names))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.assemble_features(catalog.feature_table_train(spark, tables_dir)).select(
        "event_date", "target", "features")


def fit_linear_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = training_split(spark, tables_dir)
    model = fc.fit_linear(_part(split, "train"))
    return fc.predict(model, _part(split, "test"))


def _grid_predictions(split: DataFrame, fit, grid) -> DataFrame:
    train, test = _part(split, "train"), _part(split, "test")
    parts = None
    for i, model in enumerate(fit_candidates(fit, grid, train), start=1):
        pred = fc.predict(model, test).select(F.lit(i).alias("candidate"), "*")
        parts = pred if parts is None else parts.unionByName(pred)
    return parts


def fit_random_forest_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _grid_predictions(training_split(spark, tables_dir), fc.fit_random_forest, fc.RANDOM_FOREST_GRID)


def fit_gbt_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _grid_predictions(training_split(spark, tables_dir), fc.fit_gbt, fc.GBT_GRID)


def _seasonal_fit(train: DataFrame, candidate) -> seasonal.SeasonalTrendModel:
    scale, mode = candidate
    return seasonal.fit_seasonal_trend(train, scale, mode)


def fit_seasonal_trend_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seasonal-trend candidate's forecasts of the validation and test days."""
    split = training_split(spark, tables_dir)
    train, later = _part(split, "train"), _part(split, "validation", "test")
    parts = None
    models = fit_candidates(_seasonal_fit, seasonal.SEASONAL_GRID, train)
    for i, ((scale, mode), model) in enumerate(zip(seasonal.SEASONAL_GRID, models), start=1):
        pred = model.transform(later.select("event_date", "split", "target")).select(
            F.lit(i).alias("candidate"), F.lit(scale).alias("changepoint_scale"), F.lit(mode).alias("mode"),
            "split", "event_date", "target", "prediction")
        parts = pred if parts is None else parts.unionByName(pred)
    return parts


def select_on_validation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen candidate of each family by validation RMSE."""
    split = training_split(spark, tables_dir)
    train, valid = _part(split, "train"), _part(split, "validation")
    families = (("RandomForest", fc.fit_random_forest, fc.RANDOM_FOREST_GRID), ("GBT", fc.fit_gbt, fc.GBT_GRID))
    tasks = [lambda: rmse_of(fc.fit_linear(train), valid)]
    tasks += [lambda fit=fit, grid=grid: select_on_validation(fit, grid, train, valid) for _, fit, grid in families]
    linear_rmse, *chosen = run_concurrently(tasks)
    rows = [("LinearRegression", 1, "", linear_rmse)]
    for (name, _, grid), (idx, _, scores) in zip(families, chosen):
        rows.append((name, idx, fc.params_text(grid[idx - 1]), scores[idx - 1]))
    return spark.createDataFrame(rows, "model string, candidate int, params string, validation_rmse double")


def refit_seasonal_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the seasonal candidate on validation, refit on train + validation, forecast test."""
    split = training_split(spark, tables_dir)
    train, valid, test = _part(split, "train"), _part(split, "validation"), _part(split, "test")
    idx, _, _ = select_on_validation(_seasonal_fit, seasonal.SEASONAL_GRID, train, valid, skip_failures=True)
    refit = _seasonal_fit(train.unionByName(valid), seasonal.SEASONAL_GRID[idx - 1])
    return refit.transform(test.select("event_date", "target")).select(
        F.lit(idx).alias("candidate"), "event_date", "target", "prediction")


def fit_linear_forecaster_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = materialize(features.chronological_split(catalog.feature_table_by_country(spark, tables_dir),
                                                     keys=["country"]))
    coef = grouped_linear.fit_linear_by_key(_part(split, "train"), ["country"])
    pred = grouped_linear.predict_by_key(_part(split, "test"), coef, ["country"])
    return pred.select("country", "event_date", "target", "prediction")


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload a saved forest (candidate 1) and report its test RMSE."""
    split = training_split(spark, tables_dir)
    test = _part(split, "test")
    model = fc.fit_random_forest(_part(split, "train"), fc.RANDOM_FOREST_GRID[0])
    path = registry.save_model(model, new_work_dir(spark, "models"), registry.new_run_id(), "RandomForest")
    reloaded = registry.load_model(path)
    return regression_metrics(reloaded.transform(test)).select("rmse", F.col("n").cast("bigint").alias("n"))


def save_and_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = training_split(spark, tables_dir)
    test = _part(split, "test")
    model = fc.fit_linear(_part(split, "train"))
    base, run_id = new_work_dir(spark, "models"), registry.new_run_id()
    registry.save_model(model, base, run_id, "LinearRegression")
    path = registry.save_model(model, base, run_id, "LinearRegression")
    reloaded = registry.load_model(path)
    first = fc.predict(model, test)
    again = fc.predict(reloaded, test).select("event_date", F.col("prediction").alias("reloaded_prediction"))
    return first.join(again, "event_date").select("event_date", "target", "prediction", "reloaded_prediction")


def production_forecaster(spark: SparkSession, tables_dir: str):
    """The default production model: the first forest candidate fitted on the train split."""
    split = training_split(spark, tables_dir)
    return fc.fit_random_forest(_part(split, "train"), fc.RANDOM_FOREST_GRID[0])


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = production_forecaster(spark, tables_dir)
    return fc.predict(model, catalog.feature_table_score(spark, tables_dir))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the valid records of the posted requests and append them to a forecast log.

    Replies come in request order, records in their order within a request.
    """
    from .jobs import score_request_batch

    model = production_forecaster(spark, tables_dir)
    work = new_work_dir(spark, "requests")
    scored = score_request_batch(read_table(spark, tables_dir, "scoring_requests"), model,
                                 log_path=f"{work}/prediction_log", quarantine_path=f"{work}/quarantine")
    return scored.orderBy("request_id", "record_no")


# ------------------------------------------------------------------ jobs over a data folder

def _sheet_paths(tables_dir: str) -> list[str]:
    from ..sources.tables import SHEETS, table_path

    return [table_path(tables_dir, s) for s in SHEETS]


def build_silver_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the silver job into a fresh folder and return both tables read back."""
    from .jobs import build_silver_tables as build, read_silver_tables

    base = new_work_dir(spark, "silver")
    build(spark, _sheet_paths(tables_dir), base)
    return read_silver_tables(spark, base)


def daily_scoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nightly job with the default production forecaster into a fresh folder."""
    from .jobs import DailyRunPaths, daily_scoring_run as run

    work = new_work_dir(spark, "daily")
    paths = DailyRunPaths(f"{work}/features", f"{work}/predictions", f"{work}/actuals", f"{work}/prediction_log")
    return run(spark, _sheet_paths(tables_dir), production_forecaster(spark, tables_dir), paths)


def daily_scoring_run_train_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly job serving the features the model was trained on (silver cleaning, 7/28-row windows)."""
    from .jobs import DailyRunPaths, daily_scoring_run as run

    work = new_work_dir(spark, "daily-train-profile")
    paths = DailyRunPaths(f"{work}/features", f"{work}/predictions", f"{work}/actuals", f"{work}/prediction_log")
    return run(spark, _sheet_paths(tables_dir), production_forecaster(spark, tables_dir), paths, profile="train")


def training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the training job on the silver lines into a fresh folder; returns the leaderboard."""
    from .jobs import TrainingPaths, training_run as run

    work = new_work_dir(spark, "training")
    paths = TrainingPaths(f"{work}/features", f"{work}/gold/test_predictions", f"{work}/gold/leaderboard",
                          f"{work}/runs", f"{work}/models", f"{work}/models/production/RandomForest")
    return run(spark, catalog.silver_all_lines(spark, tables_dir), paths)


def best_run_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.best_run(read_table(spark, tables_dir, "model_runs"), "RandomForest")


def promote_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the best recorded forest in production, in a fresh folder, and score the test days with it."""
    from .jobs import promote_recorded_forest

    work = new_work_dir(spark, "promote")
    split = features.chronological_split(catalog.feature_table_train(spark, tables_dir))
    return promote_recorded_forest(read_table(spark, tables_dir, "model_runs"), split, f"{work}/models",
                                   f"{work}/models/production/RandomForest")


def forecast_coming_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the next four weeks with a seasonal-trend model that is put in production first."""
    from .jobs import forecast_coming_days as forecast

    work = new_work_dir(spark, "coming-days")
    return forecast(catalog.feature_table_train(spark, tables_dir), f"{work}/models", f"{work}/models/production/SeasonalTrend")


def backtest_production_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of each month by the production forest as it would have been fitted before it."""
    return backtest.backtest_by_month(catalog.feature_table_train(spark, tables_dir))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts with a range that should hold the true revenue nine times out of ten."""
    return backtest.forecast_intervals(features.chronological_split(catalog.feature_table_train(spark, tables_dir)))
