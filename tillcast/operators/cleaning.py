"""Cleaning of raw invoice lines into the silver tables.

Two cleaning profiles exist because analysis and training want only
described product lines, without repeats, while the nightly scoring job
keeps every line:

* ``silver_all_lines`` / ``silver_known_customers`` (analysis and training)
  drop lines without a product code or description and remove duplicates;
* ``clean_for_scoring`` (nightly job) applies the same value rules but keeps
  every line.

Every step is a single narrow ``select`` except the duplicate removal (one
shuffle keyed on all eight columns, with map-side pre-aggregation) and the
zero-price imputation, whose table-wide minimum is a scalar subquery that
Spark evaluates once and folds into the projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (has_product_number, is_product_description, null_token,
                                 product_number, starts_cancelled, without_junk)
from ..schema import LINE_COLUMNS, SILVER_SCHEMA


def _replace(df: DataFrame, **changes: Column) -> DataFrame:
    """Project ``df`` with some columns replaced, keeping column order."""
    return df.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in df.columns])


def union_sheets(*sheets: DataFrame) -> DataFrame:
    """Stack sheets into one table of lines, matching columns by position.

    Nothing is removed or merged: the overlap between sheets and repeated
    lines stay, so the row count is the sum of the inputs'.
    """
    if not sheets:
        raise ValueError("union_sheets needs at least one sheet")
    named = [s.toDF(*LINE_COLUMNS) for s in sheets]
    out = named[0]
    for other in named[1:]:
        out = out.unionByName(other)
    return out


def normalize_null_tokens(df: DataFrame) -> DataFrame:
    """In every column, NULL each value whose trimmed text is a null token."""
    return df.select(*[null_token(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def clean_stock_codes(df: DataFrame) -> DataFrame:
    """Reduce stock codes to their five-digit product number (see ``product_number``)."""
    return _replace(df, stock_code=product_number(F.col("stock_code")))


def clean_descriptions(df: DataFrame) -> DataFrame:
    """NULL junk descriptions, then strip one leading ``*`` from the rest."""
    return _replace(df, description=without_junk(F.col("description")))


def absolute_amounts(df: DataFrame) -> DataFrame:
    """Make quantity and price non-negative; returns then add positive turnover."""
    return _replace(df, quantity=F.abs("quantity"), price=F.abs("price"))


def smallest_positive_price(df: DataFrame) -> Column:
    """Scalar subquery: the smallest price above 0 in ``df`` (NULL if none)."""
    return df.filter(F.col("price") > 0).agg(F.min("price")).scalar()


def impute_zero_prices(df: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Replace price 0 by the smallest positive price of ``basis`` (default ``df``)."""
    floor = smallest_positive_price(df if basis is None else basis)
    price = F.col("price")
    return _replace(df, price=F.when(price == 0, floor).otherwise(price))


def fill_unknown_customers(df: DataFrame) -> DataFrame:
    """NULL customer becomes the unknown customer 0."""
    return _replace(df, customer_id=F.coalesce(F.col("customer_id"), F.lit(0).cast(df.schema["customer_id"].dataType)))


def drop_incomplete_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop lines with a NULL (or a NaN number) in any of ``columns`` (default: all)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Keep one row per distinct combination of all column values (NULL equals NULL)."""
    return df.dropDuplicates()


def cast_line_schema(df: DataFrame) -> DataFrame:
    """Cast cleaned lines to the silver types without failing on any value.

    A code that is not an integer (the empty string) and a customer number
    out of range become NULL; the customer is the whole part of the double.
    """
    out = []
    for field in SILVER_SCHEMA.fields:
        out.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def line_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue = quantity * price`` as a double."""
    return df.withColumn("revenue", F.col("quantity").cast("double") * F.col("price").cast("double"))


def invoice_status(df: DataFrame) -> DataFrame:
    """Add ``status``: 'Cancelled' for invoices starting with upper-case C, else 'Completed'."""
    cancelled = F.coalesce(starts_cancelled(F.col("invoice")), F.lit(False))
    return df.withColumn("status", F.when(cancelled, "Cancelled").otherwise("Completed"))


def year_range(year: int) -> Column:
    """``invoice_date`` within a calendar year, as a range the Parquet scan can push down."""
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col("invoice_date") >= start) & (F.col("invoice_date") < end)


def filter_report_lines(df: DataFrame, completed_only: bool = True, year: int | None = None,
                        require_country: bool = True) -> DataFrame:
    """Select the lines a report counts.

    ``completed_only`` keeps invoices that are not NULL and do not start with
    upper-case C; ``year`` keeps one calendar year; ``require_country`` drops
    NULL countries.
    """
    cond = F.lit(True)
    if completed_only:
        cond = cond & F.col("invoice").isNotNull() & ~starts_cancelled(F.col("invoice"))
    if year is not None:
        cond = cond & year_range(year)
    if require_country:
        cond = cond & F.col("country").isNotNull()
    return df.filter(cond)


def apply_value_rules(bronze: DataFrame, drop_missing: bool) -> DataFrame:
    """Shared start of both profiles: steps 1 to 6, with the row drops of the
    analysis profile when ``drop_missing``."""
    # The drops test the raw value with the cheap equivalent of "the cleaned
    # value is not NULL", so no regular expression is evaluated in a filter.
    df = normalize_null_tokens(bronze)
    if drop_missing:
        df = df.filter(has_product_number(F.col("stock_code")) & is_product_description(F.col("description")))
    return absolute_amounts(clean_descriptions(clean_stock_codes(df)))


KNOWN_FLAG = "known_customer"


def silver_candidates(bronze: DataFrame, price_basis: DataFrame | None = None) -> DataFrame:
    """Analysis-profile lines just before duplicate removal, with a customer flag.

    Steps 1 to 8: null tokens, product numbers, drop NULL codes, junk
    descriptions, drop NULL descriptions, absolute amounts, zero-price
    imputation (minimum over all lines left at that point, guest lines
    included), unknown customer 0.  ``known_customer`` tells whether the
    line had a customer before step 8, so the known-customer table is the
    same rows restricted to that flag.  ``price_basis`` may name the same lines once more
    for the minimum, where ``bronze`` does more per row than that pass needs.
    """
    basis = None if price_basis is None else apply_value_rules(price_basis, drop_missing=True)
    imputed = impute_zero_prices(apply_value_rules(bronze, drop_missing=True), basis)
    flagged = imputed.withColumn(KNOWN_FLAG, F.col("customer_id").isNotNull())
    return fill_unknown_customers(flagged)


def silver_groups(bronze: DataFrame, price_basis: DataFrame | None = None) -> DataFrame:
    """Distinct analysis-profile lines, each with ``known_customer`` and its copy counts.

    One aggregate keyed on the eight line columns (map-side partial
    aggregation first, so repeated lines collapse before the shuffle) serves
    both silver tables and both duplicate counts.
    """
    cand = silver_candidates(bronze, price_basis)
    return cand.groupBy(*LINE_COLUMNS).agg(
        F.max(KNOWN_FLAG).alias(KNOWN_FLAG),
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col(KNOWN_FLAG)).alias("known_copies"))


def silver_all_lines(bronze: DataFrame) -> DataFrame:
    """Analysis profile: clean all lines, unknown customers kept as customer 0.

    The distinct cleaned lines, cast to the silver types (the empty-string
    code becomes NULL).
    """
    return cast_line_schema(silver_groups(bronze))


def silver_known_customers(bronze: DataFrame) -> DataFrame:
    """As ``silver_all_lines`` but only lines that had a customer.

    Equal to cleaning, dropping guest lines after the zero-price imputation
    and then removing duplicates: the guest-free lines are exactly the
    distinct lines with at least one copy that had a customer.
    """
    return cast_line_schema(silver_groups(bronze).filter(F.col(KNOWN_FLAG)))


def repeated_silver_lines(bronze: DataFrame, known_customers: bool = False) -> DataFrame:
    """The silver lines with their repetitions, for reports that repeated lines cannot change.

    Distinct counts and smallest values are such reports; they save the shuffle on
    all columns that removing duplicates takes.
    """
    lines = silver_candidates(bronze)
    return cast_line_schema(lines.filter(F.col(KNOWN_FLAG)) if known_customers else lines)


def clean_for_scoring(bronze: DataFrame) -> DataFrame:
    """Scoring profile: the same value rules, but no line is dropped."""
    prepared = apply_value_rules(bronze, drop_missing=False)
    return cast_line_schema(fill_unknown_customers(impute_zero_prices(prepared)))
