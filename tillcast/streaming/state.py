"""State tables written from ``foreachBatch``.

When a query restarts, Structured Streaming replays an unfinished batch with
the same id and the same input.  Tables are therefore written so that a
replay gives the same content: running totals go to slots that name their
batch, and partitions are replaced by content that was staged before.  Nothing
is lost (progress lives in the stream checkpoint) and nothing is counted twice.
A state folder belongs to one stream checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, path_exists


def read_table(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """A table with a declared schema; empty if it was never written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path)


def stage_once(spark: SparkSession, make: Callable[[], DataFrame], path: str, schema_ddl: str,
               batch_id: int) -> DataFrame:
    """Write what ``make`` gives for a batch, unless an earlier attempt at the batch finished that."""
    done = f"{path}/done"
    if read_table(spark, done, "batch long").filter(F.col("batch") == int(batch_id)).isEmpty():
        make().write.mode("overwrite").parquet(f"{path}/rows")
        spark.createDataFrame([(int(batch_id),)], "batch long").write.mode("overwrite").parquet(done)
    return read_table(spark, f"{path}/rows", schema_ddl)


def replace_partitions(df: DataFrame, path: str, key: str) -> None:
    """Replace the partitions of a table that ``df`` has rows of.

    Each task writes a file per partition it has rows of, so ``df`` should come with its partitions gathered.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


# ------------------------------------------------------------------ running totals in two slots

def _slot(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/slot{int(batch_id) % 2}"


def read_totals(spark: SparkSession, path: str, schema_ddl: str, before: int | None = None) -> DataFrame:
    """The running totals of the latest committed batch (before ``before`` when given).

    Totals live in two slots that batches use in turn; each holds the batch
    id it was written by.  The slot of the batch being replayed may hold an
    older or an unfinished write, so the latest batch below ``before`` is
    taken.
    """
    parts = [spark.read.schema(schema_ddl + ", batch long").parquet(p)
             for p in (f"{path.rstrip('/')}/slot0", f"{path.rstrip('/')}/slot1") if path_exists(spark, p)]
    empty = spark.createDataFrame([], schema_ddl + ", batch long")
    if not parts:
        return empty.drop("batch")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if before is not None:
        rows = rows.filter(F.col("batch") < before)
    latest = rows.agg(F.max("batch")).first()[0]
    result = rows.filter(F.col("batch") == F.lit(latest)).drop("batch")
    if before is not None and latest is not None and latest % 2 == before % 2:
        # The totals sit in the slot this batch is about to replace (batch ids
        # were not consecutive): cut the lineage so the write does not read
        # what it overwrites.
        result = materialize(result)
    return result


def write_totals(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's running totals into its slot, replacing what the slot held."""
    df.withColumn("batch", F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(_slot(path, batch_id))
