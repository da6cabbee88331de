"""The products with the largest revenue, kept current from a stream in a state of fixed size.

The state is a frequent-items sketch (Misra and Gries) of ``COUNTERS`` products.  A
batch's revenue per product is added to it; if more products have revenue than there are
counters, all are lowered by the largest revenue that finds no room.  A
counter is therefore never too high, and never lower than the true revenue by more than the
total revenue divided by ``COUNTERS + 1``, whatever the batches and their order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleaning import clean_stock_codes
from ..schema import BRONZE_SCHEMA
from .state import read_totals, write_totals

COUNTERS = 4000
_DDL = "stock_code int, total_revenue double"


def product_revenue(lines: DataFrame) -> DataFrame:
    """Gross revenue per product number of raw lines; unreadable amounts count as 0."""
    revenue = F.abs("quantity").cast("double") * F.abs(F.nanvl("price", F.lit(0.0)))
    coded = clean_stock_codes(lines.select("stock_code", F.coalesce(revenue, F.lit(0.0)).alias("total_revenue")))
    coded = coded.withColumn("stock_code", F.col("stock_code").try_cast("int")).filter(F.col("stock_code").isNotNull())
    return coded.groupBy("stock_code").agg(F.sum("total_revenue").alias("total_revenue"))


def add_to_sketch(sketch: DataFrame, revenue: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The sketch of everything in both tables."""
    total = sketch.unionByName(revenue).groupBy("stock_code").agg(F.sum("total_revenue").alias("total_revenue"))
    most = total.orderBy(F.desc("total_revenue"), "stock_code").limit(counters + 1)
    everything = Window.partitionBy()  # of one row more than there are counters
    excess = F.when(F.count("*").over(everything) > counters, F.min("total_revenue").over(everything)).otherwise(0.0)
    return most.select("stock_code", (F.col("total_revenue") - excess).alias("total_revenue")).filter("total_revenue > 0")


def top_products_batch_writer(state_dir: str, counters: int = COUNTERS, k: int = 10) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: add a batch to the sketch, then replace the rows of ``<state>/current``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_totals(spark, f"{state_dir}/sketch", _DDL, before=batch_id)
        write_totals(add_to_sketch(before, product_revenue(batch), counters), f"{state_dir}/sketch", batch_id)
        read_top_products(spark, state_dir, k).write.mode("overwrite").parquet(f"{state_dir}/current")

    return add


def read_top_products(spark: SparkSession, state_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest revenue after the last committed batch, largest first."""
    return read_totals(spark, f"{state_dir}/sketch", _DDL).orderBy(F.desc("total_revenue"), "stock_code").limit(k)


def start_top_products_stream(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream.foreachBatch(top_products_batch_writer(state_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
