"""Streaming forecast monitoring: the summary and live error figures kept current.

Log entries arrive as files in a landing folder.  Each micro-batch reduces
its entries to one row of mergeable partial aggregates (counts, sums, sums
of squares, extremes, and the same for the entries that match an actual)
and adds it to the running totals, a single row, so the work per batch
stays constant however long the stream runs.  Counts and sums add and
extremes take the extreme, so the totals equal the aggregates over the
whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.metrics import MAPE_GUARD
from ..schema import PREDICTION_LOG_SCHEMA
from ..sources.prediction_log import parse_prediction_log
from .state import read_totals, write_totals

_PARTIAL_DDL = ("n long, last_at timestamp_ntz, date_from date, date_to date, p_sum double, p_sq double, "
                "p_min double, p_max double, m_n long, m_sq double, m_abs double, m_ape double, m_ape_n long")


def _partials(entries: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row of partial aggregates for a batch of log entries.

    The entries are left-joined to the actuals (one row per day), so every
    entry counts in the summary and the matched ones also count in the error
    sums, all in a single aggregate.
    """
    log = parse_prediction_log(entries)
    rows = log.join(actuals, "event_date", "left")
    p = F.col("prediction")
    matched = F.col("actual").isNotNull()
    err = F.col("prediction") - F.col("actual")
    guarded = matched & (F.abs(F.col("actual")) > MAPE_GUARD)
    return rows.agg(F.count(F.lit(1)).alias("n"), F.max("logged_at").alias("last_at"),
                    F.min("event_date").alias("date_from"), F.max("event_date").alias("date_to"),
                    F.sum(p).alias("p_sum"), F.sum(p * p).alias("p_sq"),
                    F.min(p).alias("p_min"), F.max(p).alias("p_max"),
                    F.count_if(matched).cast("long").alias("m_n"),
                    F.sum(F.when(matched, err * err)).alias("m_sq"),
                    F.sum(F.when(matched, F.abs(err))).alias("m_abs"),
                    F.sum(F.when(guarded, F.abs(err) / F.abs(F.col("actual")))).alias("m_ape"),
                    F.count_if(guarded).cast("long").alias("m_ape_n"))


def _merge(parts: DataFrame) -> DataFrame:
    """Add up partial-aggregate rows into one (counts and sums add, extremes take the extreme)."""
    return parts.agg(F.sum("n").cast("long").alias("n"), F.max("last_at").alias("last_at"),
                     F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to"),
                     F.sum("p_sum").alias("p_sum"), F.sum("p_sq").alias("p_sq"),
                     F.min("p_min").alias("p_min"), F.max("p_max").alias("p_max"),
                     F.sum("m_n").cast("long").alias("m_n"), F.sum("m_sq").alias("m_sq"),
                     F.sum("m_abs").alias("m_abs"), F.sum("m_ape").alias("m_ape"),
                     F.sum("m_ape_n").cast("long").alias("m_ape_n"))


def monitoring_batch_writer(state_dir: str, actuals_path: str):
    """``foreachBatch`` function: fold a batch into the running totals, then refresh the row.

    The totals are one row; each batch adds its partial aggregates to the
    previous batch's totals and writes its own slot, then overwrites the
    ``current`` monitoring table with the figures.
    """
    totals_path = f"{state_dir}/totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        actuals = spark.read.parquet(actuals_path).select("event_date", "actual")
        previous = read_totals(spark, totals_path, _PARTIAL_DDL, before=batch_id)
        write_totals(_merge(previous.unionByName(_partials(batch, actuals))), totals_path, batch_id)
        read_monitoring_row(spark, state_dir).write.mode("overwrite").parquet(f"{state_dir}/current")

    return add


def read_monitoring_row(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monitoring row from the running totals of the last committed batch."""
    parts = read_totals(spark, f"{state_dir}/totals", _PARTIAL_DDL)
    n, m_n = F.sum("n"), F.sum("m_n")
    # try_divide: a stream may commit batches without entries, so counts can be 0.
    mean = F.try_divide(F.sum("p_sum"), n)
    var = F.try_divide(F.sum("p_sq") - F.sum("p_sum") * mean, n - 1)
    row = parts.agg(
        n.cast("long").alias("total_predictions"), F.max("last_at").alias("last_prediction_at"),
        F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to"),
        F.round(mean, 2).alias("mean_prediction"), F.round(F.min("p_min"), 2).alias("min_prediction"),
        F.round(F.max("p_max"), 2).alias("max_prediction"),
        F.round(F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))), 2).alias("std_prediction"),
        F.when(m_n > 0, m_n).cast("long").alias("n_compared"),
        F.round(F.when(m_n > 0, F.sqrt(F.try_divide(F.sum("m_sq"), m_n))), 2).alias("rmse"),
        F.round(F.when(m_n > 0, F.try_divide(F.sum("m_abs"), m_n)), 2).alias("mae"),
        F.round(F.lit(100.0) * F.try_divide(F.sum("m_ape"), F.sum("m_ape_n")), 2).alias("mape"))
    return row.filter(F.col("total_predictions") > 0)


def start_monitoring_stream(spark: SparkSession, landing: str, actuals_path: str, state_dir: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(PREDICTION_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(monitoring_batch_writer(state_dir, actuals_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
