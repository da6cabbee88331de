"""Data-quality profiling of invoice lines.

Each profile is a single aggregate over the lines, so it costs one scan
with map-side partial aggregation; the only shuffle is the one of
``duplicate_count``, keyed on all columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import clean_descriptions, clean_stock_codes, normalize_null_tokens


def schema_text(df: DataFrame) -> str:
    """``name:type`` per column, joined by commas, with Spark's lower-case type names."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def table_shape(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage: row count, column count and schema text."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("stage"), "row_count",
                      F.lit(len(df.columns)).alias("column_count"),
                      F.lit(schema_text(df)).alias("schema"))
            for name, df in stages.items()]
    return reduce(DataFrame.unionByName, rows)


def null_counts(df: DataFrame) -> DataFrame:
    """One row with ``null_<column>`` = number of NULL cells per column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in df.columns])


def total_nulls(df: DataFrame) -> DataFrame:
    """Number of NULL cells over all rows and columns."""
    cells = [F.count_if(F.col(c).isNull()) for c in df.columns]
    return df.agg(reduce(lambda a, b: a + b, cells).alias("total_nulls"))


def null_percentages(bronze: DataFrame) -> DataFrame:
    """Share of lines with a NULL code, then of lines with a NULL description.

    The description share is measured after dropping NULL codes and
    removing junk descriptions, the order in which cleaning reports it.
    Both figures come out of one scan.
    """
    coded = clean_stock_codes(normalize_null_tokens(bronze))
    described = clean_descriptions(coded)
    code_missing = F.col("stock_code").isNull()
    agg = described.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(code_missing).alias("null_code"),
        F.count_if(~code_missing).alias("coded_rows"),
        F.count_if(~code_missing & F.col("description").isNull()).alias("null_desc"))
    pct = lambda num, den: F.round(F.try_divide(F.lit(100.0) * F.col(num), F.col(den)), 2)
    return agg.select(F.inline(F.array(
        F.struct(F.lit("stock_code").alias("column"), pct("null_code", "rows").alias("null_percent")),
        F.struct(F.lit("description").alias("column"), pct("null_desc", "coded_rows").alias("null_percent")))))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows: a row present k times adds k - 1."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def silver_duplicate_counts(groups: DataFrame) -> DataFrame:
    """Duplicates removed from each silver table, from ``cleaning.silver_groups``.

    One row per table: 'all' counts every copy, 'known' only the copies that
    had a customer; both come from the same grouped lines.
    """
    extra_all = F.sum(F.col("copies") - 1)
    extra_known = F.sum(F.greatest(F.col("known_copies") - 1, F.lit(0)))
    totals = groups.agg(F.coalesce(extra_all, F.lit(0)).cast("bigint").alias("all"),
                        F.coalesce(extra_known, F.lit(0)).cast("bigint").alias("known"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("all").alias("silver"), F.col("all").alias("duplicate_rows")),
        F.struct(F.lit("known").alias("silver"), F.col("known").alias("duplicate_rows")))))
