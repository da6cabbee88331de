"""Reading the raw tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select columns by name so that Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import union_sheets

SHEETS = ("retail_sheet1", "retail_sheet2")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_sheets(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The two workbook sheets as bronze line tables."""
    return [read_table(spark, tables_dir, name) for name in SHEETS]


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sheets stacked by position (overlap and repeats kept)."""
    return union_sheets(*read_sheets(spark, tables_dir))
