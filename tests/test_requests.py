"""Scoring request bodies: acceptance, typing and the quarantine."""

import json

FIELDS = {"lag_1": 1.0, "lag_7": 2, "lag_14": "3", "lag_28": 4.5, "rolling_mean_7": 5, "rolling_std_7": 6,
          "rolling_mean_28": 7, "day_of_week": 5, "week_of_year": "35", "month": 9.0, "quarter": 3, "is_weekend": 0}


def _body(*records):
    return json.dumps(list(records))


def test_score_records_logs_each_prediction(spark, tmp_path):
    from pyspark.sql import functions as F

    from tillcast.models import forecasters as fc
    from tillcast.plans import jobs
    from tillcast.schema import PREDICTORS

    train = spark.createDataFrame([tuple(float(i + j) for j in range(13)) for i in range(30)],
                                  ", ".join(f"{c} double" for c in ["target"] + PREDICTORS))
    model = fc.fit_linear(train)
    recs = [dict(FIELDS, event_date="2011-12-10"), dict(FIELDS, event_date="tomorrow")]
    out = jobs.score_records(spark, model, recs, str(tmp_path / "log"), str(tmp_path / "q")).collect()
    assert [r["record_no"] for r in out] == [1]
    logged = spark.read.json(str(tmp_path / "log")).collect()
    assert len(logged) == 1 and logged[0]["event_date"] == "2011-12-10"
    assert spark.read.parquet(str(tmp_path / "q")).filter(F.col("record_no") == 2).count() == 1
