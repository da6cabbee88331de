"""Forecasters against exact solutions and planted series."""

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tillcast.models import forecasters as fc
from tillcast.models import grouped_linear, registry
from tillcast.schema import PREDICTORS


def _planted(spark, n=80, seed=7, key=None, noise=1.0):
    rng = np.random.default_rng(seed)
    coef = rng.normal(size=len(PREDICTORS))
    rows = []
    for i in range(n):
        x = rng.normal(size=len(PREDICTORS)) * 10 + 50
        y = 3.0 + float(x @ coef) + rng.normal() * noise
        row = (date(2010, 1, 1) + timedelta(days=i), y, *[float(v) for v in x])
        rows.append(((key,) + row) if key else row)
    cols = ", ".join(f"{c} double" for c in PREDICTORS)
    schema = (f"country string, " if key else "") + f"event_date date, target double, {cols}"
    return spark.createDataFrame(rows, schema)


def _lstsq(pdf):
    X = np.c_[np.ones(len(pdf)), pdf[PREDICTORS].values]
    return np.linalg.lstsq(X, pdf["target"].values, rcond=None)[0]


def test_linear_matches_lstsq(spark):
    df = _planted(spark)
    model = fc.fit_linear(df)
    got = fc.predict(model, df).orderBy("event_date").toPandas()
    pdf = df.orderBy("event_date").toPandas()
    beta = _lstsq(pdf)
    expected = np.c_[np.ones(len(pdf)), pdf[PREDICTORS].values] @ beta
    assert np.allclose(got["prediction"].values, expected, rtol=1e-6)


def test_grouped_linear_matches_lstsq_per_key(spark):
    df = _planted(spark, key="A", seed=1).unionByName(_planted(spark, key="B", seed=2, n=60))
    coef = grouped_linear.fit_linear_by_key(df, ["country"])
    pred = grouped_linear.predict_by_key(df, coef, ["country"]).toPandas()
    for country, g in df.toPandas().groupby("country"):
        beta = _lstsq(g)
        mine = pred[pred.country == country].sort_values("event_date")
        g = g.sort_values("event_date")
        expected = np.c_[np.ones(len(g)), g[PREDICTORS].values] @ beta
        assert np.allclose(mine["prediction"].values, expected, rtol=1e-6)


def test_grouped_linear_handles_constant_columns(spark):
    df = _planted(spark, key="A", n=20).withColumn("quarter", F.lit(1.0))
    coef = grouped_linear.fit_linear_by_key(df, ["country"])
    pred = grouped_linear.predict_by_key(df, coef, ["country"]).select("prediction").toPandas()
    assert np.isfinite(pred["prediction"]).all()


def test_forest_stays_within_training_range_and_is_reproducible(spark):
    df = _planted(spark).repartition(1)
    params = {"numTrees": 10, "maxDepth": 4, "minInstancesPerNode": 1}
    a = fc.predict(fc.fit_random_forest(df, params), df).orderBy("event_date").toPandas()
    b = fc.predict(fc.fit_random_forest(df, params), df).orderBy("event_date").toPandas()
    lo, hi = df.agg(F.min("target"), F.max("target")).first()
    assert a["prediction"].between(lo, hi).all()
    assert np.array_equal(a["prediction"].values, b["prediction"].values)


def test_gbt_beats_mean_on_training_rows(spark):
    df = _planted(spark).repartition(1)
    pred = fc.predict(fc.fit_gbt(df, {"maxIter": 10, "stepSize": 0.1, "maxDepth": 3}), df).toPandas()
    mean_rmse = float(np.sqrt(((pred.target - pred.target.mean()) ** 2).mean()))
    rmse = float(np.sqrt(((pred.target - pred.prediction) ** 2).mean()))
    assert np.isfinite(pred.prediction).all() and rmse <= mean_rmse


def test_best_run_tie_rules(spark):
    from datetime import datetime

    runs = [registry.run_record("b", "e", "rf", "RandomForest", "all", {}, datetime(2012, 1, 2), "FINISHED", {"rmse": 1.0}, "p2"),
            registry.run_record("a", "e", "rf", "RandomForest", "all", {}, datetime(2012, 1, 2), "FINISHED", {"rmse": 1.0}, "p1"),
            registry.run_record("c", "e", "rf", "RandomForest", "all", {}, None, "FINISHED", {"rmse": 1.0}, "p3"),
            registry.run_record("d", "e", "rf", "RandomForest", "all", {}, datetime(2012, 1, 1), "FAILED", {"rmse": 0.1}, None),
            registry.run_record("e", "e", "gbt", "GBT", "all", {}, datetime(2012, 1, 1), "FINISHED", {"rmse": 0.1}, "p5")]
    df = spark.createDataFrame(runs, registry.RUN_SCHEMA)
    pick = registry.best_run(df).collect()
    assert [(r["series"], r["run_id"]) for r in pick] == [("all", "a")]
