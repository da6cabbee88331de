"""Sales reports over the silver lines: shares, period totals and top-k.

Top-k reports aggregate first (partial aggregation on the map side, one
shuffle on the group key), then take ``orderBy(...).limit(k)``, which Spark
runs as a per-partition top-k with no global sort.  A product's description
is the smallest description of its code, an aggregate over the same key,
so it is computed in the same pass as the ranking measure: the lines are
read once and no join with a product dimension is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import starts_cancelled
from .cleaning import invoice_status, line_revenue, year_range


def status_share(lines: DataFrame) -> DataFrame:
    """Line count and percentage per invoice status (lines, not invoices)."""
    counts = invoice_status(lines).groupBy("status").agg(F.count(F.lit(1)).alias("line_count"))
    total = F.sum("line_count").over(Window.partitionBy())
    return counts.select("status", "line_count",
                         (F.lit(100.0) * F.col("line_count") / total).alias("percent"))


def description_map(lines: DataFrame) -> DataFrame:
    """One description per stock code: the smallest text by code point."""
    return lines.groupBy("stock_code").agg(F.min("description").alias("description"))


def _top(grouped: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    return grouped.orderBy(F.desc(measure), F.asc_nulls_last(key)).limit(k)


def _described(top: DataFrame, measure: str) -> DataFrame:
    """Keep the description only where a product code matched (never for the NULL code)."""
    desc = F.when(F.col("stock_code").isNotNull(), F.col("description"))
    return (top.select("stock_code", measure, desc.alias("description"))
            .orderBy(F.desc(measure), F.asc_nulls_last("stock_code")))


def _completed(invoice) -> F.Column:
    return invoice.isNotNull() & ~starts_cancelled(invoice)


def top_products_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """Codes with the most units; codes without a description (the NULL code) drop out.

    The description (``description_map``'s smallest text) is gathered in
    the same aggregate that sums the units, so the lines are read once.
    """
    grouped = lines.groupBy("stock_code").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
        F.min("description").alias("description"))
    top = _top(grouped, "total_quantity", "stock_code", k)
    return _described(top, "total_quantity").filter(F.col("stock_code").isNotNull())


def top_products_by_invoices(lines: DataFrame, k: int = 10) -> DataFrame:
    """Codes on the most distinct completed invoices, exact counts.

    A two-level aggregate: first per (code, invoice), which spreads even a
    hot code over many tasks and carries the smallest description along,
    then per code.  Descriptions cover all of a code's lines, cancelled
    ones included, as ``description_map`` does.
    """
    per_invoice = lines.groupBy("stock_code", "invoice").agg(
        F.min("description").alias("description"),
        F.max(_completed(F.col("invoice"))).alias("completed"))
    grouped = (per_invoice.groupBy("stock_code")
               .agg(F.count_if(F.col("completed")).alias("invoice_count"),
                    F.min("description").alias("description"))
               .filter(F.col("invoice_count") > 0))
    return _described(_top(grouped, "invoice_count", "stock_code", k), "invoice_count")


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """Codes with the largest gross revenue, with their descriptions, in one aggregate."""
    grouped = line_revenue(lines).groupBy("stock_code").agg(
        F.sum("revenue").alias("total_revenue"), F.min("description").alias("description"))
    return _described(_top(grouped, "total_revenue", "stock_code", k), "total_revenue")


def top_countries_by_orders(lines: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the most distinct invoices, cancellations included."""
    grouped = (lines.filter(F.col("country").isNotNull())
               .groupBy("country").agg(F.count_distinct("invoice").alias("order_count")))
    return _top(grouped, "order_count", "country", k)


def top_countries_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    grouped = (line_revenue(lines).filter(F.col("country").isNotNull())
               .groupBy("country").agg(F.sum("revenue").alias("total_revenue")))
    return _top(grouped, "total_revenue", "country", k)


def top_customers_by_spend(lines: DataFrame, k: int = 10) -> DataFrame:
    """Known customers with the largest gross spend; expects ``silver_known_customers``."""
    grouped = (line_revenue(lines).filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.sum("revenue").alias("total_spend")))
    return _top(grouped, "total_spend", "customer_id", k)


def top_customers_by_invoices(lines: DataFrame, k: int = 5) -> DataFrame:
    grouped = (lines.filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.count_distinct("invoice").alias("invoice_count")))
    return _top(grouped, "invoice_count", "customer_id", k)


# log2 of the number of buckets of the distinct-count sketches.  2^14
# buckets give a relative standard error near 0.8%; the sketches stay exact
# and small while a group has few distinct values.
SKETCH_LG_K = 14


def _estimate(col, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_top_products_by_invoices(lines: DataFrame, k: int = 10, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """As ``top_products_by_invoices`` with HyperLogLog sketch estimates.

    Each partition ships one sketch per code instead of every
    (code, invoice) pair, so the second shuffle of the exact count goes
    away; the description rides along in the same aggregate.
    """
    completed_invoice = F.when(_completed(F.col("invoice")), F.col("invoice"))
    grouped = (lines.filter(F.col("stock_code").isNotNull()).groupBy("stock_code")
               .agg(_estimate(completed_invoice, lg_k).alias("invoice_count"),
                    F.min("description").alias("description"))
               .filter(F.col("invoice_count") > 0))
    return _described(_top(grouped, "invoice_count", "stock_code", k), "invoice_count")


def approx_top_countries_by_orders(lines: DataFrame, k: int = 10, lg_k: int = SKETCH_LG_K) -> DataFrame:
    grouped = (lines.filter(F.col("country").isNotNull())
               .groupBy("country").agg(_estimate(F.col("invoice"), lg_k).alias("order_count")))
    return _top(grouped, "order_count", "country", k)


def yearly_sales(lines: DataFrame) -> DataFrame:
    """Gross revenue per calendar year of dated lines."""
    return (line_revenue(lines).filter(F.col("invoice_date").isNotNull())
            .groupBy(F.year("invoice_date").alias("year"))
            .agg(F.sum("revenue").alias("sales")).orderBy("year"))


def _years(lines: DataFrame, years) -> DataFrame:
    cond = F.lit(False)
    for y in years:
        cond = cond | year_range(y)
    return line_revenue(lines).filter(cond)


def monthly_sales(lines: DataFrame, years=(2010, 2011)) -> DataFrame:
    """Gross revenue per (year, month) of the given years; the date range reaches the scan."""
    return (_years(lines, years)
            .groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
            .agg(F.sum("revenue").alias("sales")).orderBy("year", "month"))


def quarterly_sales(lines: DataFrame, years=(2010, 2011)) -> DataFrame:
    return (_years(lines, years)
            .groupBy(F.year("invoice_date").alias("year"), F.quarter("invoice_date").alias("quarter"))
            .agg(F.sum("revenue").alias("sales")).orderBy("year", "quarter"))


# Column order used to preview lines: time first, then every other column.
PREVIEW_ORDER = ["invoice_date", "invoice", "stock_code", "description", "quantity",
                 "price", "customer_id", "country"]


def preview_lines(lines: DataFrame, n: int = 20, order_by=PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` lines in a stated order (NULLs first), as a top-k."""
    return lines.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n).select(*lines.columns)


def last_lines(sheets: list[DataFrame], n: int = 10) -> DataFrame:
    """The last ``n`` raw lines in stored order, last first.

    Stored order is sheet, then file, then the row's position inside its
    Parquet file (the ``_metadata.row_index`` column), so the result does not
    depend on how Spark splits files into tasks.  Only the last files are read, as many as
    hold ``n`` lines.
    """
    parts, missing = [], n
    for number, sheet in reversed(list(enumerate(sheets, start=1))):
        for place, path in reversed(list(enumerate(sorted(sheet.inputFiles())))):
            if missing > 0:
                # Spark lists local files as file:///..., but names them file:/... in rows.
                part = sheet.filter(F.col("_metadata.file_path") == path.replace("file:///", "file:/"))
                missing -= part.count()
                parts.append(part.select(F.lit(number).alias("sheet"), F.col("_metadata.row_index").alias("row_index"),
                                         *sheet.columns, F.lit(place).alias("_file")))
    tagged = reduce(DataFrame.unionByName, parts)
    return tagged.orderBy(F.desc("sheet"), F.desc("_file"), F.desc("row_index")).limit(n).drop("_file")
