"""DuckDB SQL stating what the catalogue's queries return.

Each constant is plain SQL over views named after the raw tables
(``retail_sheet1``, ``retail_sheet2``, ``prediction_log``, ``daily_actuals``,
...).  The tests run it in DuckDB and compare the result with the Spark
query of the same name.  The SQL is written from the rules, step by step,
independently of the DataFrame code.
"""

from __future__ import annotations

_COLS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

_TOKENS = "('', 'nan', 'NaN', 'None', 'none')"

_JUNK = ("('21494', '22719', '22467', '20713', '?', '??', '???', '????', '?missing', "
         "'?? missing', '???missing', '????missing', '? sold as sets?', '?sold as sets?', "
         "'?lost', '???lost', '????damages????', '?display?', '?sold individually?')")


def _text_null(c: str) -> str:
    return f"CASE WHEN trim({c}) IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"


def _num_null(c: str) -> str:
    # The text form of a NaN double is 'nan' in DuckDB, one of the tokens.
    return f"CASE WHEN trim(CAST({c} AS VARCHAR)) IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"


BRONZE = f"""bronze AS (
  SELECT {_COLS} FROM retail_sheet1
  UNION ALL
  SELECT {_COLS} FROM retail_sheet2)"""

NORMALIZED = f"""normalized AS (
  SELECT {_text_null('invoice')}, {_text_null('stock_code')}, {_text_null('description')},
         quantity, invoice_date, {_num_null('price')}, {_num_null('customer_id')}, {_text_null('country')}
  FROM {{src}})"""


def _codes(src: str, name: str) -> str:
    return f"""{name} AS (
  SELECT invoice,
         CASE WHEN regexp_matches(stock_code, '^[0-9]') THEN regexp_extract(stock_code, '([0-9]{{5}})', 1) END AS stock_code,
         description, quantity, invoice_date, price, customer_id, country
  FROM {src})"""


def _descriptions(src: str, name: str) -> str:
    return f"""{name} AS (
  SELECT invoice, stock_code,
         CASE WHEN description IN {_JUNK} THEN NULL ELSE regexp_replace(description, '^\\*', '') END AS description,
         quantity, invoice_date, price, customer_id, country
  FROM {src})"""


def _absolute(src: str, name: str) -> str:
    return f"""{name} AS (
  SELECT invoice, stock_code, description, abs(quantity) AS quantity, invoice_date, abs(price) AS price,
         customer_id, country
  FROM {src})"""


def _impute(src: str, name: str, basis: str | None = None) -> str:
    basis = basis or src
    return f"""{name} AS (
  SELECT invoice, stock_code, description, quantity, invoice_date,
         CASE WHEN price = 0 THEN (SELECT min(price) FROM {basis} WHERE price > 0) ELSE price END AS price,
         customer_id, country
  FROM {src})"""


def _cast(src: str) -> str:
    return f"""SELECT invoice, TRY_CAST(stock_code AS INTEGER) AS stock_code, description, quantity, invoice_date,
       price, TRY_CAST(trunc(customer_id) AS INTEGER) AS customer_id, country
FROM {src}"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _normalized(src: str = "bronze") -> str:
    return NORMALIZED.replace("{src}", src)


_SILVER_PREFIX = [
    BRONZE, _normalized(), _codes("normalized", "coded"),
    "coded_kept AS (SELECT * FROM coded WHERE stock_code IS NOT NULL)",
    _descriptions("coded_kept", "described"),
    "described_kept AS (SELECT * FROM described WHERE description IS NOT NULL)",
    _absolute("described_kept", "absolute"),
    _impute("absolute", "imputed"),
]

SILVER_ALL_CTE = _SILVER_PREFIX + [
    f"filled AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, "
    f"coalesce(customer_id, 0) AS customer_id, country FROM imputed)",
    "deduped AS (SELECT DISTINCT * FROM filled)",
    f"silver AS ({_cast('deduped')})",
]

SILVER_KNOWN_CTE = _SILVER_PREFIX + [
    "known AS (SELECT * FROM imputed WHERE customer_id IS NOT NULL)",
    "known_deduped AS (SELECT DISTINCT * FROM known)",
    f"silver_known AS ({_cast('known_deduped')})",
]

SCORING_CTE = [
    BRONZE, _normalized(), _codes("normalized", "coded"), _descriptions("coded", "described"),
    _absolute("described", "absolute"), _impute("absolute", "imputed"),
    "filled AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, "
    "coalesce(customer_id, 0) AS customer_id, country FROM imputed)",
    f"scoring AS ({_cast('filled')})",
]

UNION_SHEETS_SQL = _with(BRONZE) + "SELECT * FROM bronze"
NORMALIZE_NULL_TOKENS_SQL = _with(BRONZE, _normalized()) + "SELECT * FROM normalized"
CLEAN_STOCK_CODES_SQL = _with(BRONZE, _codes("bronze", "coded")) + "SELECT * FROM coded"
CLEAN_DESCRIPTIONS_SQL = _with(BRONZE, _descriptions("bronze", "described")) + "SELECT * FROM described"
ABSOLUTE_AMOUNTS_SQL = _with(BRONZE, _absolute("bronze", "absolute")) + "SELECT * FROM absolute"
IMPUTE_ZERO_PRICES_SQL = _with(BRONZE, _normalized(), _absolute("normalized", "absolute"),
                               _impute("absolute", "imputed")) + "SELECT * FROM imputed"
FILL_UNKNOWN_CUSTOMERS_SQL = _with(BRONZE) + (
    "SELECT invoice, stock_code, description, quantity, invoice_date, price, "
    "coalesce(customer_id, 0) AS customer_id, country FROM bronze")
DROP_INCOMPLETE_LINES_SQL = _with(BRONZE, _normalized()) + (
    "SELECT * FROM normalized WHERE stock_code IS NOT NULL AND description IS NOT NULL "
    "AND customer_id IS NOT NULL")
DROP_DUPLICATE_LINES_SQL = _with(BRONZE, _codes("bronze", "coded"), _absolute("coded", "absolute")) + (
    "SELECT DISTINCT * FROM absolute")
CAST_LINE_SCHEMA_SQL = _with(BRONZE, _codes("bronze", "coded")) + _cast("coded")

SILVER_ALL_LINES_SQL = _with(*SILVER_ALL_CTE) + "SELECT * FROM silver"
SILVER_KNOWN_CUSTOMERS_SQL = _with(*SILVER_KNOWN_CTE) + "SELECT * FROM silver_known"
CLEAN_FOR_SCORING_SQL = _with(*SCORING_CTE) + "SELECT * FROM scoring"

LINE_REVENUE_SQL = _with(*SILVER_ALL_CTE) + (
    "SELECT *, CAST(quantity AS DOUBLE) * price AS revenue FROM silver")
INVOICE_STATUS_SQL = _with(*SILVER_ALL_CTE) + (
    "SELECT *, CASE WHEN starts_with(invoice, 'C') THEN 'Cancelled' ELSE 'Completed' END AS status FROM silver")
FILTER_REPORT_LINES_SQL = _with(*SILVER_ALL_CTE) + (
    "SELECT * FROM silver WHERE invoice IS NOT NULL AND NOT starts_with(invoice, 'C') "
    "AND invoice_date >= TIMESTAMP '2011-01-01' AND invoice_date < TIMESTAMP '2012-01-01' "
    "AND country IS NOT NULL")

TABLE_SHAPE_SQL = _with(*SILVER_ALL_CTE) + """
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count, 8 AS column_count,
       'invoice:string,stock_code:string,description:string,quantity:int,invoice_date:timestamp_ntz,price:double,customer_id:double,country:string' AS schema
FROM bronze
UNION ALL
SELECT 'silver', CAST(count(*) AS BIGINT), 8,
       'invoice:string,stock_code:int,description:string,quantity:int,invoice_date:timestamp_ntz,price:double,customer_id:int,country:string'
FROM silver"""

_NULL_COUNT_COLS = ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_{c}"
    for c in ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"])
NULL_COUNTS_SQL = _with(BRONZE, _normalized()) + f"SELECT {_NULL_COUNT_COLS} FROM normalized"
TOTAL_NULLS_SQL = _with(BRONZE, _normalized()) + (
    "SELECT CAST(" + " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL)"
        for c in ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                  "customer_id", "country"]) + " AS BIGINT) AS total_nulls FROM normalized")
NULL_PERCENTAGES_SQL = _with(BRONZE, _normalized(), _codes("normalized", "coded"),
                             "coded_kept AS (SELECT * FROM coded WHERE stock_code IS NOT NULL)",
                             _descriptions("coded_kept", "described")) + """
SELECT 'stock_code' AS "column",
       round(100.0 * (SELECT count(*) FROM coded WHERE stock_code IS NULL) / nullif((SELECT count(*) FROM coded), 0), 2) AS null_percent
UNION ALL
SELECT 'description',
       round(100.0 * (SELECT count(*) FROM described WHERE description IS NULL) / nullif((SELECT count(*) FROM described), 0), 2)"""
DUPLICATE_COUNT_SQL = _with(*(SILVER_ALL_CTE + SILVER_KNOWN_CTE[len(_SILVER_PREFIX):])) + """
SELECT 'all' AS silver, CAST((SELECT count(*) FROM filled) - (SELECT count(*) FROM deduped) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'known', CAST((SELECT count(*) FROM known) - (SELECT count(*) FROM known_deduped) AS BIGINT)"""

STATUS_SHARE_SQL = _with(*SILVER_ALL_CTE) + """
SELECT status, CAST(count(*) AS BIGINT) AS line_count, 100.0 * count(*) / (SELECT count(*) FROM silver) AS percent
FROM (SELECT CASE WHEN starts_with(invoice, 'C') THEN 'Cancelled' ELSE 'Completed' END AS status FROM silver)
GROUP BY status"""
DESCRIPTION_MAP_SQL = _with(*SILVER_ALL_CTE) + (
    "SELECT stock_code, min(description) AS description FROM silver GROUP BY stock_code")
PREVIEW_LINES_SQL = _with(*SILVER_ALL_CTE) + (
    "SELECT * FROM silver ORDER BY invoice_date NULLS FIRST, invoice NULLS FIRST, stock_code NULLS FIRST, "
    "description NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST, "
    "country NULLS FIRST LIMIT 20")

_DESC_MAP = "dmap AS (SELECT stock_code, min(description) AS description FROM silver GROUP BY stock_code)"

TOP_PRODUCTS_BY_QUANTITY_SQL = _with(*SILVER_ALL_CTE, _DESC_MAP) + """
SELECT t.stock_code, t.total_quantity, d.description
FROM (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM silver GROUP BY stock_code
      ORDER BY total_quantity DESC, stock_code ASC NULLS LAST LIMIT 10) t
JOIN dmap d ON t.stock_code = d.stock_code
ORDER BY t.total_quantity DESC, t.stock_code"""
TOP_PRODUCTS_BY_INVOICES_SQL = _with(*SILVER_ALL_CTE, _DESC_MAP) + """
SELECT t.stock_code, t.invoice_count, d.description
FROM (SELECT stock_code, CAST(count(DISTINCT invoice) AS BIGINT) AS invoice_count FROM silver
      WHERE invoice IS NOT NULL AND NOT starts_with(invoice, 'C') GROUP BY stock_code
      ORDER BY invoice_count DESC, stock_code ASC NULLS LAST LIMIT 10) t
LEFT JOIN dmap d ON t.stock_code = d.stock_code
ORDER BY t.invoice_count DESC, t.stock_code NULLS LAST"""
TOP_PRODUCTS_BY_REVENUE_SQL = _with(*SILVER_ALL_CTE, _DESC_MAP) + """
SELECT t.stock_code, t.total_revenue, d.description
FROM (SELECT stock_code, sum(CAST(quantity AS DOUBLE) * price) AS total_revenue FROM silver GROUP BY stock_code
      ORDER BY total_revenue DESC, stock_code ASC NULLS LAST LIMIT 10) t
LEFT JOIN dmap d ON t.stock_code = d.stock_code
ORDER BY t.total_revenue DESC, t.stock_code NULLS LAST"""
TOP_COUNTRIES_BY_ORDERS_SQL = _with(*SILVER_ALL_CTE) + """
SELECT country, CAST(count(DISTINCT invoice) AS BIGINT) AS order_count FROM silver WHERE country IS NOT NULL
GROUP BY country ORDER BY order_count DESC, country LIMIT 10"""
TOP_COUNTRIES_BY_REVENUE_SQL = _with(*SILVER_ALL_CTE) + """
SELECT country, sum(CAST(quantity AS DOUBLE) * price) AS total_revenue FROM silver WHERE country IS NOT NULL
GROUP BY country ORDER BY total_revenue DESC, country LIMIT 10"""
TOP_CUSTOMERS_BY_SPEND_SQL = _with(*SILVER_KNOWN_CTE) + """
SELECT customer_id, sum(CAST(quantity AS DOUBLE) * price) AS total_spend FROM silver_known
GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT 10"""
TOP_CUSTOMERS_BY_INVOICES_SQL = _with(*SILVER_KNOWN_CTE) + """
SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS invoice_count FROM silver_known
GROUP BY customer_id ORDER BY invoice_count DESC, customer_id LIMIT 5"""
YEARLY_SALES_SQL = _with(*SILVER_ALL_CTE) + """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, sum(CAST(quantity AS DOUBLE) * price) AS sales
FROM silver WHERE invoice_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
MONTHLY_SALES_SQL = _with(*SILVER_ALL_CTE) + """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       sum(CAST(quantity AS DOUBLE) * price) AS sales
FROM silver WHERE year(invoice_date) IN (2010, 2011) GROUP BY 1, 2 ORDER BY 1, 2"""
QUARTERLY_SALES_SQL = _with(*SILVER_ALL_CTE) + """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(quarter(invoice_date) AS INTEGER) AS quarter,
       sum(CAST(quantity AS DOUBLE) * price) AS sales
FROM silver WHERE year(invoice_date) IN (2010, 2011) GROUP BY 1, 2 ORDER BY 1, 2"""


def _daily(src: str, name: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    keyfilter = f" AND {keys} IS NOT NULL" if keys else ""
    return f"""{name} AS (
  SELECT {k}CAST(invoice_date AS DATE) AS event_date, sum(CAST(quantity AS DOUBLE) * price) AS target
  FROM {src}
  WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL{keyfilter}
  GROUP BY ALL)"""


def _features(src: str, short: int, std: int, long: int, keys: str = "") -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    k = f"{keys}, " if keys else ""
    w = f"OVER ({part}ORDER BY event_date"
    return f"""SELECT * FROM (
  SELECT {k}event_date, target,
    lag(target, 1) {w}) AS lag_1, lag(target, 7) {w}) AS lag_7,
    lag(target, 14) {w}) AS lag_14, lag(target, 28) {w}) AS lag_28,
    avg(target) {w} ROWS BETWEEN {short} PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
    stddev_samp(target) {w} ROWS BETWEEN {std} PRECEDING AND 1 PRECEDING) AS rolling_std_7,
    avg(target) {w} ROWS BETWEEN {long} PRECEDING AND 1 PRECEDING) AS rolling_mean_28,
    CAST(dayofweek(event_date) + 1 AS INTEGER) AS day_of_week,
    CAST(weekofyear(event_date) AS INTEGER) AS week_of_year,
    CAST(month(event_date) AS INTEGER) AS month, CAST(quarter(event_date) AS INTEGER) AS quarter,
    CAST(CASE WHEN dayofweek(event_date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM {src})
WHERE lag_28 IS NOT NULL AND rolling_std_7 IS NOT NULL AND rolling_mean_7 IS NOT NULL
  AND rolling_mean_28 IS NOT NULL AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL"""


DAILY_REVENUE_SQL = _with(*SILVER_ALL_CTE, _daily("silver", "daily")) + "SELECT * FROM daily ORDER BY event_date"
DAILY_REVENUE_BY_COUNTRY_SQL = _with(*SILVER_ALL_CTE, _daily("silver", "daily", "country")) + (
    "SELECT country, event_date, target FROM daily ORDER BY country, event_date")
LAG_FEATURES_SQL = _with(*SILVER_ALL_CTE, _daily("silver", "daily")) + """
SELECT event_date, target, lag(target, 1) OVER w AS lag_1, lag(target, 7) OVER w AS lag_7,
       lag(target, 14) OVER w AS lag_14, lag(target, 28) OVER w AS lag_28
FROM daily WINDOW w AS (ORDER BY event_date)"""
ROLLING_MEANS_SQL = _with(*SILVER_ALL_CTE, _daily("silver", "daily")) + """
SELECT 'train' AS profile, event_date,
       avg(target) OVER (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
       avg(target) OVER (ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_mean_28
FROM daily
UNION ALL
SELECT 'score', event_date,
       avg(target) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       avg(target) OVER (ORDER BY event_date ROWS BETWEEN 27 PRECEDING AND 1 PRECEDING)
FROM daily"""
ROLLING_STD_SQL = _with(*SILVER_ALL_CTE, _daily("silver", "daily")) + """
SELECT 'train' AS profile, event_date,
       stddev_samp(target) OVER (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7
FROM daily
UNION ALL
SELECT 'score', event_date,
       stddev_samp(target) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
FROM daily"""
CALENDAR_FEATURES_SQL = _with(*SILVER_ALL_CTE, _daily("silver", "daily")) + """
SELECT event_date, CAST(dayofweek(event_date) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(event_date) AS INTEGER) AS week_of_year, CAST(month(event_date) AS INTEGER) AS month,
       CAST(quarter(event_date) AS INTEGER) AS quarter,
       CAST(CASE WHEN dayofweek(event_date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM daily"""

FEATURES_TRAIN_CTE = SILVER_ALL_CTE + [_daily("silver", "daily"),
                                       "features AS (" + _features("daily", 7, 7, 28) + ")"]
FEATURES_SCORE_CTE = SCORING_CTE + [_daily("scoring", "daily"),
                                    "features AS (" + _features("daily", 6, 6, 27) + ")"]
FEATURES_COUNTRY_CTE = SILVER_ALL_CTE + [_daily("silver", "daily", "country"),
                                         "features AS (" + _features("daily", 7, 7, 28, "country") + ")"]

FEATURE_TABLE_TRAIN_SQL = _with(*FEATURES_TRAIN_CTE) + "SELECT * FROM features"
FEATURE_TABLE_SCORE_SQL = _with(*FEATURES_SCORE_CTE) + "SELECT * FROM features"
FEATURE_TABLE_BY_COUNTRY_SQL = _with(*FEATURES_COUNTRY_CTE) + "SELECT * FROM features"

_SPLIT = """CASE WHEN r <= floor(n * CAST(0.70 AS DOUBLE)) THEN 'train'
            WHEN r <= floor(n * CAST(0.85 AS DOUBLE)) THEN 'validation' ELSE 'test' END"""
CHRONOLOGICAL_SPLIT_SQL = _with(*FEATURES_TRAIN_CTE) + f"""
SELECT event_date, {_SPLIT} AS split
FROM (SELECT event_date, row_number() OVER (ORDER BY event_date) AS r, count(*) OVER () AS n FROM features)"""
CHRONOLOGICAL_SPLIT_BY_COUNTRY_SQL = _with(*FEATURES_COUNTRY_CTE) + f"""
SELECT country, event_date, {_SPLIT} AS split
FROM (SELECT country, event_date, row_number() OVER (PARTITION BY country ORDER BY event_date) AS r,
             count(*) OVER (PARTITION BY country) AS n FROM features)"""

_DRIFT = """avg(lag_1) AS mean_lag_1, stddev_samp(lag_1) AS std_lag_1, avg(rolling_mean_7) AS mean_rolling_mean_7,
       coalesce(stddev_samp(lag_1) > 100000, false) AS high_variance"""
DRIFT_CHECK_SQL = _with(*FEATURES_SCORE_CTE) + f"SELECT {_DRIFT} FROM features"
DRIFT_CHECK_BY_COUNTRY_SQL = _with(*FEATURES_COUNTRY_CTE) + f"SELECT country, {_DRIFT} FROM features GROUP BY country"

_DATE_RULE = """CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{1,2}}.*)?$')
     THEN TRY_CAST(regexp_extract(trim({c}), '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) END"""

LOG_CTE = [f"""log AS (
  SELECT CAST(timezone('UTC', TRY_CAST(logged_at AS TIMESTAMPTZ)) AS TIMESTAMP) AS logged_at,
         {_DATE_RULE.format(c='event_date')} AS event_date, prediction
  FROM prediction_log)"""]

READ_PREDICTION_LOG_SQL = _with(*LOG_CTE) + "SELECT * FROM log"
MATCH_ACTUALS_SQL = _with(*LOG_CTE) + (
    "SELECT l.event_date, l.prediction, a.actual FROM log l JOIN daily_actuals a ON l.event_date = a.event_date")
PREDICTION_SUMMARY_SQL = _with(*LOG_CTE) + """
SELECT * FROM (
  SELECT CAST(count(*) AS BIGINT) AS total_predictions, max(logged_at) AS last_prediction_at,
         min(event_date) AS date_from, max(event_date) AS date_to,
         round(avg(prediction), 2) AS mean_prediction, round(min(prediction), 2) AS min_prediction,
         round(max(prediction), 2) AS max_prediction, round(stddev_samp(prediction), 2) AS std_prediction
  FROM log)
WHERE total_predictions > 0"""
LIVE_ERROR_METRICS_SQL = _with(*LOG_CTE) + """
SELECT * FROM (
  SELECT CAST(count(*) AS BIGINT) AS n_compared,
         round(sqrt(avg((l.prediction - a.actual) * (l.prediction - a.actual))), 2) AS rmse,
         round(avg(abs(l.prediction - a.actual)), 2) AS mae,
         round(100 * avg(CASE WHEN abs(a.actual) > 1e-8 THEN abs(l.prediction - a.actual) / abs(a.actual) END), 2) AS mape
  FROM log l JOIN daily_actuals a ON l.event_date = a.event_date)
WHERE n_compared > 0"""
_RECENT = """recent AS (
  SELECT logged_at, event_date, prediction FROM (
    SELECT logged_at, event_date, prediction, TRY_CAST(logged_at AS TIMESTAMPTZ) AS ts FROM prediction_log)
  ORDER BY ts DESC NULLS LAST, event_date DESC NULLS LAST, prediction DESC NULLS LAST LIMIT 50)"""
RECENT_PREDICTIONS_SQL = _with(_RECENT) + "SELECT * FROM recent"
PREDICTION_SERIES_SQL = _with(_RECENT) + f"""
SELECT * FROM (SELECT {_DATE_RULE.format(c='event_date')} AS event_date, prediction FROM recent)
WHERE event_date IS NOT NULL ORDER BY event_date, prediction"""

BEST_RUN_PER_SERIES_SQL = """
SELECT series, run_id, run_name, mae, rmse, mape_percent, model_path FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY rmse, started_at NULLS LAST, run_id) AS pick
  FROM model_runs
  WHERE model_name = 'RandomForest' AND status = 'FINISHED' AND rmse IS NOT NULL)
WHERE pick = 1"""

BUILD_SILVER_TABLES_SQL = _with(*(SILVER_ALL_CTE + SILVER_KNOWN_CTE[len(_SILVER_PREFIX):])) + """
SELECT 'all' AS silver, * FROM silver
UNION ALL
SELECT 'known', * FROM silver_known"""

FORECAST_ERROR_BY_MONTH_SQL = _with(*LOG_CTE) + """
SELECT CAST(date_trunc('month', l.event_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_compared,
       round(sqrt(avg((l.prediction - a.actual) * (l.prediction - a.actual))), 2) AS rmse,
       round(avg(abs(l.prediction - a.actual)), 2) AS mae,
       round(100 * avg(CASE WHEN abs(a.actual) > 1e-8 THEN abs(l.prediction - a.actual) / abs(a.actual) END), 2) AS mape
FROM log l JOIN daily_actuals a ON l.event_date = a.event_date
GROUP BY 1 ORDER BY 1"""

_SKEW_COLS = ["target", "lag_1", "lag_7", "lag_14", "lag_28", "rolling_mean_7", "rolling_std_7", "rolling_mean_28",
              "day_of_week", "week_of_year", "month", "quarter", "is_weekend"]
_SCORE_BRANCH = [
    _codes("normalized", "s_coded"), _descriptions("s_coded", "s_described"),
    _absolute("s_described", "s_absolute"), _impute("s_absolute", "s_imputed"),
    "s_filled AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, "
    "coalesce(customer_id, 0) AS customer_id, country FROM s_imputed)",
    f"s_scoring AS ({_cast('s_filled')})",
    _daily("s_scoring", "s_daily"),
    "score_features AS (" + _features("s_daily", 6, 6, 27) + ")",
]
TRAIN_SERVE_FEATURE_SKEW_SQL = _with(
    *SILVER_ALL_CTE, _daily("silver", "daily"), "train_features AS (" + _features("daily", 7, 7, 28) + ")",
    *_SCORE_BRANCH) + "SELECT t.event_date, " + ", ".join(
    f"round(CAST(s.{c} AS DOUBLE) - CAST(t.{c} AS DOUBLE), 6) AS {c}_skew" for c in _SKEW_COLS) + """
FROM train_features t JOIN score_features s ON t.event_date = s.event_date
ORDER BY t.event_date"""

_BOUGHT = "invoice IS NOT NULL AND NOT starts_with(invoice, 'C')"

PRODUCT_COMPANIONS_SQL = _with(*SILVER_ALL_CTE, _DESC_MAP, f"""basket AS (
  SELECT DISTINCT invoice, stock_code FROM silver WHERE {_BOUGHT} AND stock_code IS NOT NULL)""",
    "held AS (SELECT stock_code, count(*) AS invoices FROM basket GROUP BY stock_code)", """pair AS (
  SELECT a.stock_code, b.stock_code AS companion_code, count(*) AS shared_invoices
  FROM basket a JOIN basket b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL)""",
    """best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY shared_invoices DESC, companion_code) AS INT) AS position
  FROM pair)""") + """
SELECT b.stock_code, position, companion_code, d.description AS companion_description, shared_invoices,
       shared_invoices / h.invoices AS confidence,
       shared_invoices / h.invoices / (c.invoices / (SELECT count(DISTINCT invoice) FROM basket)) AS lift
FROM best b JOIN held h ON h.stock_code = b.stock_code JOIN held c ON c.stock_code = companion_code
LEFT JOIN dmap d ON d.stock_code = companion_code WHERE position <= 10"""

TRACE_RETURNS_SQL = _with(*SILVER_KNOWN_CTE, """line AS (
  SELECT *, row_number() OVER () AS id, coalesce(starts_with(invoice, 'C'), false) AS returned FROM silver_known)""", """match AS (
  SELECT r.id, p.invoice, p.invoice_date,
         row_number() OVER (PARTITION BY r.id ORDER BY p.invoice_date DESC, p.invoice NULLS LAST) AS place
  FROM line r JOIN line p ON r.returned AND NOT p.returned AND r.customer_id = p.customer_id
   AND r.stock_code = p.stock_code AND p.quantity >= r.quantity AND p.invoice_date <= r.invoice_date)""") + """
SELECT r.invoice, stock_code, customer_id, quantity, r.invoice_date AS returned_at, m.invoice AS purchase_invoice,
       m.invoice_date AS purchased_at,
       CAST(date_diff('day', CAST(m.invoice_date AS DATE), CAST(r.invoice_date AS DATE)) AS INT) AS days_kept
FROM line r LEFT JOIN match m ON m.id = r.id AND place = 1 WHERE returned"""

CUSTOMER_VALUE_SCORES_SQL = _with(*SILVER_KNOWN_CTE, f"""customer_total AS (
  SELECT customer_id, CAST(max(invoice_date) AS DATE) AS last_purchase, count(DISTINCT invoice) AS invoice_count,
         round(coalesce(sum(CAST(quantity AS DOUBLE) * price), 0), 2) AS total_spend
  FROM silver_known WHERE {_BOUGHT} AND invoice_date IS NOT NULL GROUP BY customer_id)""") + """
SELECT *, """ + ", ".join(
    f"CAST(1 + (5 * (rank() OVER (ORDER BY {c}) - 1)) // count(*) OVER () AS INT) AS {s}" for c, s in (
        ("last_purchase", "recency_score"), ("invoice_count", "frequency_score"), ("total_spend", "spend_score"))) + """
FROM customer_total"""
