"""Each catalogue query equals its DuckDB SQL on the small and the odd data folders."""

import duckdb
import pytest

from tillcast.plans import catalog, catalog_sql
from helpers import as_multiset

TABLES = ["retail_sheet1", "retail_sheet2", "prediction_log", "daily_actuals", "scoring_requests", "model_runs"]
NAMES = sorted(n[:-4].lower() for n in dir(catalog_sql) if n.endswith("_SQL") and hasattr(catalog, n[:-4].lower()))


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir):
    return {"small": (small_dir, _duck(small_dir)), "odd": (odd_dir, _duck(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folders, which, name):
    folder, con = folders[which]
    expected = as_multiset(con.execute(getattr(catalog_sql, name.upper() + "_SQL")).fetchall())
    got = as_multiset(getattr(catalog, name)(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_estimated_top_k_within_bounds(spark, folders, which):
    folder, _ = folders[which]
    exact_products = {r["stock_code"]: r["invoice_count"] for r in
                      reports_exact_counts(spark, folder)}
    approx = catalog.approx_top_products_by_invoices(spark, folder).collect()
    assert len(approx) == min(10, len(exact_products))
    tenth = sorted(exact_products.values(), reverse=True)[min(10, len(exact_products)) - 1]
    for r in approx:
        assert abs(r["invoice_count"] - exact_products[r["stock_code"]]) <= 0.05 * exact_products[r["stock_code"]]
    must = {c for c, n in exact_products.items() if n > 1.1 * tenth}
    assert must <= {r["stock_code"] for r in approx}
    countries = {r["country"]: r["order_count"] for r in catalog.approx_top_countries_by_orders(spark, folder).collect()}
    exact_countries = {r["country"]: r["order_count"] for r in catalog.top_countries_by_orders(spark, folder).collect()}
    for c, n in countries.items():
        if c in exact_countries:
            assert abs(n - exact_countries[c]) <= 0.05 * exact_countries[c]


def reports_exact_counts(spark, folder):
    from pyspark.sql import functions as F

    lines = catalog.silver_all_lines(spark, folder)
    completed = lines.filter(F.col("invoice").isNotNull() & ~F.col("invoice").startswith("C")
                             & F.col("stock_code").isNotNull())
    return completed.groupBy("stock_code").agg(F.count_distinct("invoice").alias("invoice_count")).collect()
