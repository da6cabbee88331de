"""End-to-end batch jobs: silver tables, the nightly scoring run, request scoring, training.

Jobs take every location as an argument and write whole Spark outputs
(overwrite, dynamic partition overwrite or append), so a rerun leaves one
copy.  Intermediate results that are read more than once are written as
tables and read back, which also cuts their lineage: a lost executor
re-reads a written table rather than recomputing from the raw lines.
Row counts are gathered with ``observe`` on the writes themselves, so
reporting costs no extra pass.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..models import forecasters as fc
from ..models import registry, seasonal
from ..models.metrics import model_leaderboard, regression_metrics
from ..models.selection import rmse_of, run_concurrently, select_on_validation
from ..monitoring.checks import DRIFT_THRESHOLD, drift_check, warn_on_drift
from ..operators import cleaning, features
from ..schema import BRONZE_SCHEMA, LINE_COLUMNS, SILVER_SCHEMA
from ..session import materialize, new_work_dir
from ..sources import requests, sinks

log = logging.getLogger(__name__)


def read_bronze_sheets(spark: SparkSession, sheet_paths: list[str]) -> DataFrame:
    """Read bronze sheets with the declared line schema and stack them by position."""
    return cleaning.union_sheets(*[spark.read.schema(BRONZE_SCHEMA).parquet(p) for p in sheet_paths])


# ------------------------------------------------------------------ silver tables

@dataclass
class SilverReport:
    bronze_rows: int = 0
    null_counts: dict = field(default_factory=dict)
    rows_before_dedupe: dict = field(default_factory=dict)
    rows_written: dict = field(default_factory=dict)

    @property
    def duplicates_removed(self) -> dict:
        return {k: self.rows_before_dedupe[k] - self.rows_written[k] for k in self.rows_written}


def build_silver_tables(spark: SparkSession, sheet_paths: list[str], silver_base: str) -> SilverReport:
    """Build and overwrite ``<silver_base>/all`` and ``<silver_base>/known``.

    Both tables come from one grouped pass over the lines (see
    ``cleaning.silver_groups``), written once to the shared folder and read
    for both, so a lost executor costs no second pass.  Row counts before
    and after duplicate removal and the NULL counts after null-token
    normalisation are observed on the way through.
    """
    report = SilverReport()
    bronze = read_bronze_sheets(spark, sheet_paths)
    nulls = Observation("normalized")
    normalized = cleaning.normalize_null_tokens(bronze).observe(
        nulls, F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in LINE_COLUMNS])
    before = Observation("before_dedupe")
    # The smallest price comes from the unobserved lines, whose scan needs three columns only.
    groups = cleaning.silver_groups(normalized, price_basis=bronze).observe(
        before, F.sum("copies").alias("all"), F.sum("known_copies").alias("known"))
    staged = f"{new_work_dir(spark, 'silver')}/groups"
    # Sorted by time here, where a task holds one shuffle partition, and read back in that order for both
    # tables: their files keep long runs sorted by time, whose statistics let date-range reports skip pages.
    sinks.write_layer(groups, staged, order_by=["invoice_date"])
    groups = spark.read.schema(groups.schema).parquet(staged)
    for name, rows in (("all", groups), ("known", groups.filter(F.col(cleaning.KNOWN_FLAG)))):
        after = Observation(f"{name}_after")
        silver = cleaning.cast_line_schema(rows).observe(after, F.count(F.lit(1)).alias("rows"))
        sinks.write_layer(silver, f"{silver_base}/{name}")
        report.rows_written[name] = int(after.get["rows"])
    counts = before.get
    report.rows_before_dedupe = {"all": int(counts["all"] or 0), "known": int(counts["known"] or 0)}
    stats = nulls.get
    report.bronze_rows = int(stats["rows"])
    report.null_counts = {c: int(stats[c]) for c in LINE_COLUMNS}
    log.info("silver tables: bronze rows %d, nulls %s, written %s, duplicates removed %s",
             report.bronze_rows, report.null_counts, report.rows_written, report.duplicates_removed)
    return report


def read_silver_tables(spark: SparkSession, silver_base: str) -> DataFrame:
    def read(name):
        return spark.read.schema(SILVER_SCHEMA).parquet(f"{silver_base}/{name}").select(F.lit(name).alias("silver"), "*")

    return read("all").unionByName(read("known"))


# ------------------------------------------------------------------ nightly scoring

@dataclass
class DailyRunPaths:
    features: str
    predictions: str
    actuals: str
    prediction_log: str


def daily_scoring_run(spark: SparkSession, sheet_paths: list[str], model, paths: DailyRunPaths,
                      run_ts: datetime | None = None, profile: str = "score",
                      threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Clean all history, rebuild features, check drift, score every feature day, write outputs.

    ``profile="score"`` reproduces the nightly job's cleaning and 6/27-row
    windows; ``profile="train"`` serves the features the model was trained on.
    Returns the predictions stored for this run date.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    run_date = run_ts.astimezone(timezone.utc).date()
    bronze = read_bronze_sheets(spark, sheet_paths)
    lines = cleaning.clean_for_scoring(bronze) if profile == "score" else cleaning.silver_all_lines(bronze)
    table = features.feature_table(features.daily_revenue(lines), profile)
    sinks.write_layer(table, paths.features, order_by=["event_date"])
    feats = spark.read.schema(table.schema).parquet(paths.features)
    drift = drift_check(feats, threshold).first()
    warn_on_drift(drift)
    scored = fc.predict(model, feats)
    sinks.write_dated_predictions(scored, paths.predictions, run_date)
    stored = sinks.read_dated_predictions(spark, paths.predictions).filter(F.col("run_date") == F.lit(run_date))
    sinks.write_actuals(stored, paths.actuals)
    sinks.write_prediction_log(stored, paths.prediction_log, sinks.iso_utc(run_ts), mode="overwrite")
    return stored.select("event_date", "target", "prediction")


# ------------------------------------------------------------------ request scoring

INVALID_RECORD = "record has a missing or unusable field"


def score_request_batch(request_rows: DataFrame, model, log_path: str, quarantine_path: str,
                        scored_path: str | None = None, logged_at: str | None = None) -> DataFrame:
    """Score valid records of posted requests, quarantine the rest, append to the log.

    Rejected requests and invalid records are appended to the quarantine
    with a reason; every call keeps its scored rows in a folder of its own, so
    earlier replies stay readable; each scored record appends one log entry with the date
    text as given.  Bodies are parsed once, into a checkpoint that all of this
    reads; the scored rows are written once for both the log and the result.
    """
    spark = request_rows.sparkSession
    logged_at = logged_at or sinks.iso_utc()
    scored_path = scored_path or f"{quarantine_path.rstrip('/')}_scored/{uuid.uuid4().hex}"
    records = materialize(requests.parse_scoring_records(request_rows, keep_date_text=True, keep_rejected=True))
    unusable = records.filter(~F.col("valid")).select(
        "request_id", "record_no", F.coalesce("reason", F.lit(INVALID_RECORD)).alias("reason"))
    unusable.write.mode("append").parquet(quarantine_path)
    valid = records.filter(F.col("valid")).drop("reason")
    (model.transform(valid)
     .select("request_id", "record_no", "event_date", "event_date_text", "prediction")
     .write.mode("overwrite").parquet(scored_path))
    scored = spark.read.schema("request_id long, record_no int, event_date date, event_date_text string, "
                               "prediction double").parquet(scored_path)
    sinks.write_prediction_log(scored.select(F.col("event_date_text").alias("event_date"), "prediction"),
                               log_path, logged_at, mode="append")
    return scored.select("request_id", "record_no", "event_date", "prediction")


def score_records(spark: SparkSession, model, records: list[dict], log_path: str,
                  quarantine_path: str, request_id: int | None = None) -> DataFrame:
    """Score one caller-supplied list of feature records and append them to the log.

    The list is treated as one posted request body, so validation, the
    quarantine and the log entries follow ``score_request_batch``.  Without a
    ``request_id`` the call gets a random one.
    """
    import json

    request_id = uuid.uuid4().int >> 65 if request_id is None else request_id

    body = json.dumps(records, default=str)
    req = spark.createDataFrame([(int(request_id), datetime.now(timezone.utc).replace(tzinfo=None), None, body)],
                                "request_id long, received_at timestamp_ntz, source string, body string")
    return score_request_batch(req, model, log_path, quarantine_path).orderBy("record_no")


# ------------------------------------------------------------------ training

@dataclass
class TrainingPaths:
    features: str
    test_predictions: str
    leaderboard: str
    runs: str
    models: str
    production: str


PROMOTED_SCHEMA = ("run_id string, num_trees int, max_depth int, min_instances_per_node int, event_date date, "
                   "target double, prediction double")


def promote_recorded_forest(runs: DataFrame, split: DataFrame, models: str, production: str,
                            series: str = "all") -> DataFrame:
    """Rebuild the best recorded forest of a series, put it in production and score the test days.

    The forest is fitted on the train days of ``split`` with the parameters of
    the best run, saved under that run's id in ``models`` and copied over
    ``production``, from where it is loaded again for scoring.  Without a usable
    run, production stays as it is and there are no rows.
    """
    columns = list(registry.FOREST_PARAMS.values())
    usable = registry.rebuildable_forests(runs.where(F.col("series") == series))
    best = registry.best_run(usable, "RandomForest", also=columns).first()
    if best is None:
        return split.sparkSession.createDataFrame([], PROMOTED_SCHEMA)
    split = materialize(split)
    params = {name: best[column] for name, column in registry.FOREST_PARAMS.items()}
    model = fc.fit_random_forest(split.where("split = 'train'"), params)
    live = registry.promote_model(registry.save_model(model, models, best["run_id"], "RandomForest"), production)
    return fc.predict(live, split.where("split = 'test'")).select(
        F.lit(best["run_id"]).alias("run_id"), *[F.lit(best[c]).alias(c) for c in columns],
        "event_date", "target", "prediction")


def forecast_coming_days(days: DataFrame, models: str, production: str, horizon: int = 28) -> DataFrame:
    """Put a seasonal-trend forecaster in production and forecast the coming days with it.

    ``days`` holds ``event_date`` and ``target``.  The candidate with the lowest validation error
    is refitted on all days, saved under ``models``, copied to ``production`` and loaded from
    there.  Returns all days and the ``horizon`` calendar days after the last one, whose target is
    NULL.  Two days are the least to fit on; with no days there are no rows.
    """
    spark = days.sparkSession
    split = materialize(features.chronological_split(days).select("event_date", "target", "split"))
    last = split.agg(F.max("event_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "event_date date, target double, prediction double")
    train, valid = split.where("split = 'train'"), split.where("split = 'validation'")
    fit = lambda rows, c: seasonal.fit_seasonal_trend(rows, c[0], c[1])
    best = 1
    if train.count() > 1 and not valid.isEmpty():
        best, _, _ = select_on_validation(fit, seasonal.SEASONAL_GRID, train, valid, skip_failures=True)
    model = fit(split, seasonal.SEASONAL_GRID[best - 1])
    live = registry.promote_model(registry.save_model(model, models, registry.new_run_id(), "SeasonalTrend"), production)
    coming = spark.range(1, horizon + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("event_date"), F.lit(None).cast("double").alias("target"))
    return live.transform(split.select("event_date", "target").unionByName(coming))


def _try_fit(fit, rows: DataFrame, candidate):
    """Fit one candidate; a failure is logged and gives None, so the family skips it."""
    try:
        return fit(rows, candidate)
    except Exception:
        log.warning("candidate %s failed to fit; skipped", candidate, exc_info=True)
        return None


def _test_metrics(pred: DataFrame) -> dict:
    row = regression_metrics(pred).first()
    return {"mae": row["mae"], "rmse": row["rmse"], "mape_percent": row["mape_percent"]}


def training_run(spark: SparkSession, silver: DataFrame, paths: TrainingPaths,
                 experiment: str = "daily_revenue_forecast", series: str = "all",
                 promote: str = "RandomForest", rf_grid=None, gbt_grid=None,
                 seasonal_grid=None) -> DataFrame:
    """Fit and select the four families, compare them on test, record runs, promote one.

    The linear model, forest and boosted candidates fit on the train split
    and are chosen on validation; the seasonal-trend candidates fit on dates
    and targets, the best on validation is refitted on train + validation.
    Every fit appends a run record and saves its model; the leaderboard and
    the chosen models' test predictions are written as gold tables; the
    model of ``promote`` that was chosen on validation becomes the production
    model (for SeasonalTrend, its refit).
    """
    if promote not in ("LinearRegression", "RandomForest", "GBT", "SeasonalTrend"):
        raise ValueError(f"cannot promote {promote!r}: choose LinearRegression, RandomForest, GBT or SeasonalTrend")
    rf_grid = rf_grid or fc.RANDOM_FOREST_GRID
    gbt_grid = gbt_grid or fc.GBT_GRID
    seasonal_grid = seasonal_grid or seasonal.SEASONAL_GRID
    table = features.feature_table(features.daily_revenue(silver), "train")
    sinks.write_layer(table, paths.features, order_by=["event_date"])
    split = materialize(features.chronological_split(spark.read.schema(table.schema).parquet(paths.features)))
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "validation")
    test = split.filter(F.col("split") == "test")
    records, chosen = [], {}  # run records; the chosen model of each family
    param_map = lambda p: p if isinstance(p, dict) else {"changepoint_scale": p[0], "mode": p[1]}
    seasonal_fit = lambda rows, c: seasonal.fit_seasonal_trend(rows, c[0], c[1])

    def timed(fit):
        """The fit with the time at which it started."""
        return lambda: (datetime.now(timezone.utc).replace(tzinfo=None), fit())

    def record(name, family, params, model, started, status="FINISHED"):
        run_id = registry.new_run_id()
        path = registry.save_model(model, paths.models, run_id, family)
        metrics = _test_metrics(model.transform(test))
        records.append(registry.run_record(run_id, experiment, name, family, series, params,
                                           started, status, metrics, path))
        return path

    # Every candidate of every family is fitted at once: the fits are small,
    # independent chains of jobs, so together they keep the executors busy.
    tasks = [lambda: fc.fit_linear(train)]
    tasks += [lambda p=p: fc.fit_random_forest(train, p) for p in rf_grid]
    tasks += [lambda p=p: fc.fit_gbt(train, p) for p in gbt_grid]
    tasks += [lambda c=c: _try_fit(seasonal_fit, train, c) for c in seasonal_grid]
    starts, fitted = zip(*run_concurrently([timed(task) for task in tasks]))
    lin, rest = fitted[0], fitted[1:]
    rf_models, rest = rest[:len(rf_grid)], rest[len(rf_grid):]
    gbt_models, seasonal_models = rest[:len(gbt_grid)], rest[len(gbt_grid):]

    # Validation scores, saved models and run records of all candidates, also side by side.
    start_of = {id(model): start for start, model in zip(starts, fitted)}
    candidates = [("LinearRegression", "LinearRegression", {}, lin)]
    name_of = lambda p: "_".join(f"{k}{v}" for k, v in p.items())
    candidates += [(f"RandomForest_{name_of(p)}", "RandomForest", p, m) for p, m in zip(rf_grid, rf_models)]
    candidates += [(f"GBT_{name_of(p)}", "GBT", p, m) for p, m in zip(gbt_grid, gbt_models)]
    candidates += [(f"SeasonalTrend_cps{c[0]}_{c[1]}", "SeasonalTrend", param_map(c), m)
                   for c, m in zip(seasonal_grid, seasonal_models) if m is not None]

    def score_and_record(cand):
        name, family_name, params, model = cand
        try:
            score = rmse_of(model, valid)
        except Exception:
            if family_name != "SeasonalTrend":
                raise
            log.warning("seasonal-trend candidate %s failed to score; skipped", name, exc_info=True)
            return None
        return score, record(name, family_name, params, model, start_of[id(model)])

    scores = run_concurrently([lambda c=c: score_and_record(c) for c in candidates])
    best = {}
    for (name, family_name, params, model), found in zip(candidates, scores):
        if found is None:
            continue
        score, path = found
        if family_name not in best or score < best[family_name][1]:
            best[family_name] = (model, score, params, path)
    for family_name in ("LinearRegression", "RandomForest", "GBT"):
        chosen[family_name] = best[family_name][0]
    if "SeasonalTrend" in best:
        params = best["SeasonalTrend"][2]
        scale, mode = params["changepoint_scale"], params["mode"]
        started, refit = timed(lambda: seasonal.fit_seasonal_trend(train.unionByName(valid), scale, mode))()
        path = record(f"SeasonalTrend_refit_cps{scale}_{mode}", "SeasonalTrend",
                      {"changepoint_scale": scale, "mode": mode, "refit": "train+validation"}, refit, started)
        best["SeasonalTrend"] = (refit, best["SeasonalTrend"][1], params, path)
        chosen["SeasonalTrend"] = refit

    preds = None
    for name, model in chosen.items():
        p = model.transform(test).select("event_date", "target", "prediction").withColumn("model", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    preds.write.mode("overwrite").partitionBy("model").parquet(paths.test_predictions)
    stored = spark.read.parquet(paths.test_predictions)
    board = model_leaderboard(stored)
    board.write.mode("overwrite").parquet(paths.leaderboard)
    registry.append_runs(spark, records, paths.runs)

    # The choice was made on validation days, so the test error stays an honest forecast of production.
    production = registry.promote_model(best[promote][3], paths.production)
    check = regression_metrics(production.transform(test)).first()
    log.info("promoted %s to %s; test RMSE %.4f", best[promote][3], paths.production, check["rmse"])
    return spark.read.parquet(paths.leaderboard).orderBy("rmse", "model")
