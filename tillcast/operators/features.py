"""Daily revenue series and the forecasting features built on it.

Every function takes optional ``keys`` (for instance ``["country"]``).
Without keys there is one series, the shop's total, and the windows run
over the whole daily series.  That series has one row per trading day, so
it stays small however many lines feed it; the window never sees
line-level rows.  With keys the windows become ``partitionBy(keys)`` and
the series are built side by side across the cluster.

Windows count rows, not calendar days: days without sales are absent from
the series, so ``lag_7`` is seven trading days back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import PREDICTORS

# Rolling-window lengths (rows before the current one) per cleaning profile:
# training uses 7/7/28 rows, the nightly scoring job 6/6/27.
PROFILES = {
    "train": {"rolling_mean_7": 7, "rolling_std_7": 7, "rolling_mean_28": 28},
    "score": {"rolling_mean_7": 6, "rolling_std_7": 6, "rolling_mean_28": 27},
}
LAGS = (1, 7, 14, 28)


def _series_window(keys: Sequence[str]) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy("event_date")


def daily_revenue(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Gross revenue per calendar day (and key) with sales, as ``target``.

    Lines without a date or a revenue are left out; days without lines are
    absent rather than 0.  Amounts are absolute, so cancellations add.  The
    result is left unordered so that a following window sorts only once.
    """
    revenue = F.col("quantity").cast("double") * F.col("price").cast("double")
    dated = (lines
             .select(*keys, F.to_date("invoice_date").alias("event_date"), revenue.alias("revenue"))
             .filter(F.col("event_date").isNotNull() & F.col("revenue").isNotNull()))
    if keys:
        dated = dated.filter(F.col(keys[0]).isNotNull()) if len(keys) == 1 else dated.dropna(subset=list(keys))
    return dated.groupBy(*keys, "event_date").agg(F.sum("revenue").alias("target"))


def lag_columns(keys: Sequence[str] = (), lags: Sequence[int] = LAGS) -> list:
    w = _series_window(keys)
    return [F.lag("target", n).over(w).alias(f"lag_{n}") for n in lags]


def rolling_columns(profile: str = "train", keys: Sequence[str] = ()) -> list:
    """Mean and sample deviation over the preceding rows; the current row is excluded."""
    frames = PROFILES[profile]
    w = _series_window(keys)

    def frame(n: int) -> Window:
        return w.rowsBetween(-n, -1)

    return [F.avg("target").over(frame(frames["rolling_mean_7"])).alias("rolling_mean_7"),
            F.stddev_samp("target").over(frame(frames["rolling_std_7"])).alias("rolling_std_7"),
            F.avg("target").over(frame(frames["rolling_mean_28"])).alias("rolling_mean_28")]


def calendar_columns() -> list:
    """Weekday (1 = Sunday), ISO week, month, quarter and a weekend flag."""
    d = F.col("event_date")
    dow = F.dayofweek(d)
    return [dow.alias("day_of_week"), F.weekofyear(d).alias("week_of_year"),
            F.month(d).alias("month"), F.quarter(d).alias("quarter"),
            dow.isin(1, 7).cast("int").alias("is_weekend")]


def lag_features(daily: DataFrame, keys: Sequence[str] = (), lags: Sequence[int] = LAGS) -> DataFrame:
    """Targets 1, 7, 14 and 28 rows earlier in the series."""
    return daily.select(*keys, "event_date", "target", *lag_columns(keys, lags))


def rolling_means(daily: DataFrame, profile: str = "train", keys: Sequence[str] = ()) -> DataFrame:
    """``rolling_mean_7`` and ``rolling_mean_28`` of one profile."""
    mean_short, _, mean_long = rolling_columns(profile, keys)
    return daily.select(*keys, "event_date", mean_short, mean_long)


def rolling_std(daily: DataFrame, profile: str = "train", keys: Sequence[str] = ()) -> DataFrame:
    """``rolling_std_7`` of one profile: NULL with fewer than two rows in the window."""
    return daily.select(*keys, "event_date", rolling_columns(profile, keys)[1])


def calendar_features(daily: DataFrame) -> DataFrame:
    return daily.select("event_date", *calendar_columns())


def feature_table(daily: DataFrame, profile: str = "train", keys: Sequence[str] = ()) -> DataFrame:
    """Each day's target with the 12 predictors; incomplete rows are dropped.

    All windows share one ordering, so Spark evaluates them in a single
    sort per partition.  The first 28 rows of each series lack ``lag_28``
    and are dropped.
    """
    table = daily.select(*keys, "event_date", "target",
                         *lag_columns(keys), *rolling_columns(profile, keys), *calendar_columns())
    return table.dropna(subset=["target"] + PREDICTORS)


def chronological_split(features: DataFrame, cuts: tuple[float, float] = (0.70, 0.85),
                        keys: Sequence[str] = ()) -> DataFrame:
    """Add ``split``: train, validation or test by date rank within each series.

    With rank ``r`` of ``n`` rows, train is ``r <= floor(n * cuts[0])`` and
    validation ``r <= floor(n * cuts[1])``, products taken in doubles.
    """
    ordered = _series_window(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    r = F.row_number().over(ordered)
    n = F.count(F.lit(1)).over(whole).cast("double")
    split = (F.when(r <= F.floor(n * F.lit(float(cuts[0]))), "train")
             .when(r <= F.floor(n * F.lit(float(cuts[1]))), "validation")
             .otherwise("test"))
    return features.withColumn("split", split)


def feature_skew(train_table: DataFrame, score_table: DataFrame) -> DataFrame:
    """Per day present in both tables: each target and predictor as served minus as trained.

    The nightly job cleans and windows differently from training, so the
    model is served predictors it was not fitted on; this measures by how
    much, day by day.  Both inputs are daily tables (one row per day).
    Differences are rounded to 6 decimals, below which they are summation
    noise.
    """
    cols = ["target"] + PREDICTORS
    t = train_table.select("event_date", *[F.col(c).alias(f"t_{c}") for c in cols])
    s = score_table.select("event_date", *[F.col(c).alias(f"s_{c}") for c in cols])
    joined = t.join(s, "event_date", "inner")
    return joined.select("event_date", *[F.round(F.col(f"s_{c}").cast("double") - F.col(f"t_{c}").cast("double"), 6)
                                         .alias(f"{c}_skew") for c in cols]).orderBy("event_date")


__all__ = ["daily_revenue", "lag_features", "rolling_means", "rolling_std", "calendar_features",
           "feature_table", "feature_skew", "chronological_split", "PROFILES"]
