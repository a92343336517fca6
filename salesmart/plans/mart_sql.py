"""Reference SQL (DuckDB dialect) for the jobs over the stored mart.

Plain single-machine statements of what each job in ``plans.mart`` returns,
over the mart tables registered as views; tests compare the two.
"""

from __future__ import annotations

from salesmart import preset
from salesmart.operators.reports import AMBIGUOUS_TYPE

_SEG = ["customer_type", "service_key"]

MART_CTES = f"""
WITH customer_types AS (
  SELECT customer_key,
    CASE WHEN count(DISTINCT customer_type) > 1 THEN '{AMBIGUOUS_TYPE}' ELSE min(customer_type) END AS customer_type
  FROM mart_customers GROUP BY customer_key
), joined AS (
  SELECT s.*, d.sale_date, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month
  FROM mart_sales s JOIN mart_dates d ON s.date_key = d.date_key
), daily AS (
  SELECT sale_date AS ds, CAST(sum(quantity) AS BIGINT) AS y, count(*) AS sales FROM joined GROUP BY sale_date
), seg_daily AS (
  SELECT t.customer_type, j.service_key, j.sale_date AS ds, CAST(sum(j.quantity) AS BIGINT) AS y, count(*) AS sales
  FROM joined j JOIN customer_types t ON j.customer_key = t.customer_key
  GROUP BY t.customer_type, j.service_key, j.sale_date
)"""


def series_ctes(daily: str, keys: list[str], name: str) -> str:
    """CTEs ``{name}_filled``, ``{name}_weekly`` and ``{name}_features`` over a daily CTE."""
    k = ", ".join(keys)
    kc = k + ", " if keys else ""
    on = " AND ".join([f"d.{c} = b.{c}" for c in keys] + ["d.ds = b.ds"])
    part = f"PARTITION BY {k} " if keys else ""
    return f""", {name}_bounds AS (
  SELECT {kc}min(ds) AS lo, max(ds) AS hi FROM {daily} {"GROUP BY " + k if keys else ""}
), {name}_spine AS (
  SELECT {kc}CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM {name}_bounds
), {name}_filled AS (
  SELECT {", ".join(f"b.{c}" for c in keys) + ", " if keys else ""}b.ds, coalesce(CAST(d.y AS DOUBLE), 0.0) AS y,
    CAST(coalesce(d.y, 0) = 0 AS INTEGER) AS closed, CAST(coalesce(d.y, 0) > 0 AS INTEGER) AS open,
    CAST(isodow(b.ds) >= 6 AS INTEGER) AS weekend
  FROM {name}_spine b LEFT JOIN {daily} d ON {on}
), {name}_weekly AS (
  SELECT {kc}CAST(ds + CAST(7 - isodow(ds) AS INTEGER) AS DATE) AS ds, sum(y) AS y,
    CAST(sum(closed) AS BIGINT) AS closed_days, CAST(sum(open) AS BIGINT) AS open_days,
    CAST(sum(weekend) AS BIGINT) AS weekend_days
  FROM {name}_filled GROUP BY {kc}CAST(ds + CAST(7 - isodow(ds) AS INTEGER) AS DATE)
), {name}_features AS (
  SELECT {kc}ds, y, closed_days, open_days, weekend_days,
    coalesce(lag(y) OVER ({part}ORDER BY ds), 0.0) AS lag_1
  FROM {name}_weekly
), {name}_split AS (
  SELECT *, CAST(row_number() OVER ({part}ORDER BY ds) AS INTEGER) AS position,
    count(*) OVER ({part.strip()}) AS n_weeks
  FROM {name}_features
), {name}_labelled AS (
  SELECT *, CASE WHEN position <= floor(n_weeks * {preset.TRAIN_FRACTION}) THEN 'train' ELSE 'test' END AS split
  FROM {name}_split
)"""


_ALL = MART_CTES + series_ctes("daily", [], "all") + series_ctes("seg_daily", _SEG, "seg")
_SEGC = ", ".join(_SEG)

MONTHLY_SALES_SUMMARY_SQL = (
    MART_CTES
    + """
SELECT year, month, v.service_type, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity,
  sum(liters_used) AS liters, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(cost) AS BIGINT) AS cost,
  CAST(sum(profit) AS BIGINT) AS profit
FROM joined j JOIN mart_services v ON j.service_key = v.service_key
GROUP BY year, month, v.service_type"""
)
SALES_BY_CUSTOMER_TYPE_MONTH_SQL = (
    MART_CTES
    + """
SELECT year, month, t.customer_type, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(profit) AS BIGINT) AS profit,
  count(DISTINCT j.customer_key) AS customers
FROM joined j JOIN customer_types t ON j.customer_key = t.customer_key
GROUP BY year, month, t.customer_type"""
)
TOP_CUSTOMERS_BY_REVENUE_SQL = (
    MART_CTES
    + """
SELECT year, rank, customer_key, revenue, quantity, sales FROM (
  SELECT year, customer_key, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
    count(*) AS sales,
    CAST(row_number() OVER (PARTITION BY year ORDER BY sum(revenue) DESC, customer_key ASC) AS INTEGER) AS rank
  FROM joined GROUP BY year, customer_key
) WHERE rank <= 10"""
)
CUSTOMER_PURCHASE_SPAN_SQL = (
    MART_CTES
    + """
SELECT customer_key, min(sale_date) AS first_date, max(sale_date) AS last_date,
  count(DISTINCT sale_date) AS purchase_days, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(revenue) AS BIGINT) AS revenue
FROM joined GROUP BY customer_key"""
)
DUPLICATE_TRANSACTION_KEYS_SQL = """
SELECT transaction_key, count(*) AS rows, count(*) - 1 AS extra_rows, count(DISTINCT date_key) AS distinct_dates
FROM mart_sales GROUP BY transaction_key HAVING count(*) > 1"""
MART_FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{dim}' AS dimension, CAST({key} AS VARCHAR) AS missing_key, count(*) AS fact_rows,
  CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(revenue) AS BIGINT) AS revenue
FROM mart_sales WHERE {key} NOT IN (SELECT {key} FROM {table}) GROUP BY {key}"""
    for dim, key, table in (
        ("customer", "customer_key", "mart_customers"),
        ("service", "service_key", "mart_services"),
        ("date", "date_key", "mart_dates"),
    )
)
DAILY_DEMAND_SQL = MART_CTES + "\nSELECT ds, y, sales FROM daily"
DAILY_DEMAND_BY_SEGMENT_SQL = MART_CTES + "\nSELECT * FROM seg_daily"
DAILY_SERIES_FILLED_SQL = _ALL + "\nSELECT * FROM all_filled"
SERIES_BOUNDS_SQL = (
    MART_CTES
    + f"""
SELECT {_SEGC}, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS observed_days,
  CAST(max(ds) - min(ds) + 1 AS INTEGER) AS span_days
FROM seg_daily GROUP BY {_SEGC}"""
)
WEEKLY_ROLLUP_SQL = _ALL + "\nSELECT * FROM all_weekly"
WEEKLY_FEATURES_SQL = _ALL + "\nSELECT * FROM all_features"
WEEKLY_FEATURES_BY_SEGMENT_SQL = _ALL + "\nSELECT * FROM seg_features"
CHRONOLOGICAL_SPLIT_SQL = _ALL + f"\nSELECT {_SEGC}, ds, position, split FROM seg_labelled"
LAST_OBSERVATION_SQL = (
    _ALL + f"\nSELECT {_SEGC}, count(*) AS weeks, max(ds) AS last_week, arg_max(y, ds) AS last_y FROM seg_features GROUP BY {_SEGC}"
)
_FUT = ", ".join(f"CAST({v} AS BIGINT) AS {c}" for c, v in preset.FUTURE_REGRESSORS.items())
FUTURE_REGRESSORS_SQL = (
    _ALL
    + f"""
SELECT {_SEGC}, ds, FALSE AS is_future, y, closed_days, open_days, weekend_days, lag_1 FROM seg_features
UNION ALL
SELECT {_SEGC}, CAST(last_week + CAST(7 * i AS INTEGER) AS DATE) AS ds, TRUE AS is_future, CAST(NULL AS DOUBLE) AS y, {_FUT},
  last_y AS lag_1
FROM (SELECT {_SEGC}, max(ds) AS last_week, arg_max(y, ds) AS last_y FROM seg_features GROUP BY {_SEGC}),
  range(1, {preset.HORIZON_WEEKS + 1}) AS r(i)"""
)
NAIVE_BACKTEST_ERRORS_SQL = (
    _ALL
    + f"""
SELECT {_SEGC}, count(*) AS test_weeks, avg(abs(y - lag_1)) AS mae,
  avg(CASE WHEN y + 1 <> 0 THEN abs(y - lag_1) / (y + 1) END) * 100 AS mape
FROM seg_labelled WHERE split = 'test' GROUP BY {_SEGC}"""
)
WEEKDAY_DEMAND_PROFILE_SQL = (
    _ALL
    + """
SELECT CAST(isodow(ds) AS INTEGER) AS weekday, strftime(min(ds), '%A') AS day_name, count(*) AS days,
  avg(y) AS mean_y, sum(open) / count(*) AS open_share
FROM all_filled GROUP BY isodow(ds)"""
)
CUSTOMER_RETENTION_MONTHLY_SQL = (
    MART_CTES
    + """, active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM joined
), firsts AS (
  SELECT customer_key, min(month) AS first_month FROM active GROUP BY 1
)
SELECT a.month, count(*) AS active_customers, count(*) FILTER (WHERE a.month = f.first_month) AS new_customers,
  count(*) FILTER (WHERE p.customer_key IS NOT NULL) AS returning_customers
FROM active a JOIN firsts f ON a.customer_key = f.customer_key
LEFT JOIN active p ON p.customer_key = a.customer_key AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = a.month
GROUP BY a.month"""
)
CUSTOMERS_DUE_FOR_REFILL_SQL = (
    MART_CTES
    + """, days AS (
  SELECT DISTINCT customer_key, sale_date FROM joined WHERE quantity > 0
), gaps AS (
  SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_key ORDER BY sale_date) AS gap FROM days
), rhythm AS (
  SELECT customer_key, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS typical_gap_days, max(sale_date) AS last_date
  FROM gaps GROUP BY customer_key HAVING count(*) > 1
), named AS (
  SELECT customer_key, list_sort(list(DISTINCT customer_name)) AS customer_names FROM mart_customers GROUP BY customer_key
)
SELECT r.customer_key, coalesce(customer_names, []) AS customer_names, purchase_days, typical_gap_days, last_date,
  last_date + CAST(ceil(typical_gap_days) AS INTEGER) AS due_date,
  CAST((SELECT max(sale_date) FROM joined) - (last_date + CAST(ceil(typical_gap_days) AS INTEGER)) AS INTEGER) AS days_overdue
FROM rhythm r LEFT JOIN named n ON r.customer_key = n.customer_key"""
)
