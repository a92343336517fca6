"""Reference SQL (DuckDB dialect) for the ledger jobs.

Each constant states, as one plain single-machine query over the landing
tables registered as views, what the matching job in ``plans.ledger``
returns. Tests run both and compare. The queries are written for clarity,
not scale: windows over whole groups, no care for skew.
"""

from __future__ import annotations

from salesmart import preset
from salesmart.functions.dates import LAST_21ST_CENTURY_YY
from salesmart.functions.text import WHITE_SPACE_CLASS

_EDGE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '{_EDGE}', '', 'g')"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_REQ = ", ".join(_q(h) for h in preset.REQUIRED_HEADERS)
_ALIAS_CASE = " ".join(f"WHEN {_q(a)} THEN {_q(f)}" for a, f in preset.HEADER_ALIASES.items())
_POS = ",\n    ".join(
    f"coalesce(list_position(conformed, {_q(h)}), 0) AS p_{f}" for h, f in preset.LEDGER_FIELDS
)
_CELLS = ",\n    ".join(f"coalesce(r.cells[e.p_{f}], '') AS {f}" for f in preset.FIELD_NAMES)
_RAW = ", ".join(preset.FIELD_NAMES)


def _money(x: str) -> str:
    s = _strip(f"replace(replace(replace(lower(coalesce({x}, '')), 'rp', ''), '.', ''), ',', '')")
    return f"(CASE WHEN {s} = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def _date(x: str) -> str:
    s = _strip(x)
    pat = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})'"
    yy = f"CAST(regexp_extract({s}, {pat}, 3) AS INTEGER)"
    year = f"(CASE WHEN {yy} <= {LAST_21ST_CENTURY_YY} THEN 2000 + {yy} ELSE 1900 + {yy} END)"
    text = (
        f"lpad(regexp_extract({s}, {pat}, 1), 2, '0') || '/' || lpad(regexp_extract({s}, {pat}, 2), 2, '0')"
        f" || '/' || CAST({year} AS VARCHAR)"
    )
    return f"(CASE WHEN regexp_full_match({s}, {pat}) THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END)"


def _whole(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def _decimal(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END)"


def _normalize(x: str) -> str:
    return f"lower({_strip(f'coalesce({x}, __EMPTY__)')})".replace("__EMPTY__", "''")


def _ctype(x: str) -> str:
    n = _normalize(x)
    return f"(CASE WHEN {n} = '' THEN {_q(preset.UNKNOWN_TYPE)} ELSE {n} END)"


LEDGER_CTES = f"""
WITH stripped_exports AS (
  SELECT *, list_transform(headers, lambda h: coalesce({_strip('h')}, '')) AS stripped
  FROM sheet_exports
), conformed_exports AS (
  SELECT *, list_transform(stripped, lambda h: CASE h {_ALIAS_CASE} ELSE h END) AS conformed
  FROM stripped_exports
), header_report AS (
  SELECT export_id, depot_code, timezone('UTC', exported_at) AS exported_at, conformed,
    CAST(len(list_filter(stripped, lambda h: h IN ({", ".join(_q(a) for a in preset.HEADER_ALIASES)}))) AS INTEGER) AS aliases_used,
    list_sort(list_distinct(list_filter(conformed, lambda h: len(list_filter(conformed, lambda x: x = h)) > 1))) AS duplicate_headers,
    list_sort(list_distinct(list_filter(conformed, lambda h: h NOT IN ({_REQ})))) AS extra_headers,
    list_filter([{_REQ}], lambda r: NOT list_contains(conformed, r)) AS missing_headers,
    len(list_filter([{_REQ}], lambda r: NOT list_contains(conformed, r))) = 0 AS accepted,
    {_POS}
  FROM conformed_exports
), conformed AS (
  SELECT r.export_id, r.row_num, e.depot_code, e.exported_at,
    {_CELLS}
  FROM sheet_rows r JOIN header_report e ON r.export_id = e.export_id
  WHERE e.accepted
), typed AS (
  SELECT *,
    {_date('sale_date')} AS t_sale_date,
    {_whole('quantity')} AS t_quantity,
    {_decimal('liters_used')} AS t_liters_used,
    {", ".join(f"{_money(m)} AS t_{m}" for m in preset.MONEY_FIELDS)},
    {_strip('sale_date')} <> '' AND {_strip('customer_name')} <> '' AS kept
  FROM conformed
), flagged AS (
  SELECT *,
    CASE WHEN {_strip('sale_date')} = '' THEN 'blank' WHEN t_sale_date IS NOT NULL THEN 'ok' ELSE 'bad' END AS date_status,
    ({" AND ".join(f"t_{m} IS NOT NULL" for m in preset.MONEY_FIELDS)}) AS money_ok
  FROM typed
), bad AS (
  SELECT *, date_status <> 'ok' AS bad_date, t_quantity IS NULL AS bad_quantity,
    t_liters_used IS NULL AS bad_liters, NOT money_ok AS bad_money
  FROM flagged
), rejected AS (
  SELECT export_id, depot_code, 'missing_header' AS reason, CAST(0 AS BIGINT) AS bad_rows,
    CAST(NULL AS INTEGER) AS first_bad_row
  FROM header_report WHERE NOT accepted
  UNION ALL
  SELECT b.export_id, e.depot_code,
    CASE WHEN bool_or(bad_date) THEN 'bad_date' WHEN bool_or(bad_quantity) THEN 'bad_quantity'
         WHEN bool_or(bad_liters) THEN 'bad_liters' ELSE 'bad_money' END AS reason,
    count(*) FILTER (WHERE bad_date OR bad_quantity OR bad_liters OR bad_money) AS bad_rows,
    min(b.row_num) FILTER (WHERE bad_date OR bad_quantity OR bad_liters OR bad_money) AS first_bad_row
  FROM bad b JOIN header_report e ON b.export_id = e.export_id
  WHERE kept
  GROUP BY b.export_id, e.depot_code
  HAVING count(*) FILTER (WHERE bad_date OR bad_quantity OR bad_liters OR bad_money) > 0
), kept_rows AS (
  SELECT * FROM bad WHERE kept AND export_id NOT IN (SELECT export_id FROM rejected)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_RAW} ORDER BY exported_at, export_id, row_num) AS copy_rank
  FROM kept_rows
), validated AS (
  SELECT export_id, row_num, depot_code, exported_at, t_sale_date AS sale_date,
    {_normalize('customer_name')} AS customer_name,
    {_ctype('customer_type')} AS customer_type,
    {_normalize('service_type')} AS service_type,
    t_quantity AS quantity, t_liters_used AS liters_used,
    {", ".join(f"t_{m} AS {m}" for m in preset.MONEY_FIELDS)}
  FROM ranked WHERE copy_rank = 1
), sequenced AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sale_date, customer_name
    ORDER BY exported_at, export_id, row_num) - 1 AS INTEGER) AS seq
  FROM validated
), fact AS (
  SELECT sale_date, customer_name, seq,
    md5(strftime(sale_date, '%Y-%m-%d') || ' 00:00:00_' || customer_name || '_' || service_type || '_' || CAST(seq AS VARCHAR)) AS transaction_key,
    CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key,
    {_q(preset.CUSTOMER_KEY_PREFIX)} || substr(md5(customer_name || '_' || customer_type), 1, {preset.KEY_HEX_DIGITS}) AS customer_key,
    {_q(preset.SERVICE_KEY_PREFIX)} || substr(md5(service_type), 1, {preset.KEY_HEX_DIGITS}) AS service_key,
    quantity, liters_used, {", ".join(preset.MONEY_FIELDS)}
  FROM sequenced
), dim_date AS (
  SELECT CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key, sale_date,
    CAST(day(sale_date) AS INTEGER) AS day, strftime(sale_date, '%A') AS day_name,
    CAST(month(sale_date) AS INTEGER) AS month, strftime(sale_date, '%B') AS month_name,
    CAST(year(sale_date) AS INTEGER) AS year
  FROM (SELECT DISTINCT sale_date FROM validated)
), dim_customer AS (
  SELECT {_q(preset.CUSTOMER_KEY_PREFIX)} || substr(md5(customer_name || '_' || customer_type), 1, {preset.KEY_HEX_DIGITS}) AS customer_key,
    customer_name, customer_type
  FROM (SELECT DISTINCT customer_name, customer_type FROM validated)
), dim_service AS (
  SELECT {_q(preset.SERVICE_KEY_PREFIX)} || substr(md5(service_type), 1, {preset.KEY_HEX_DIGITS}) AS service_key, service_type
  FROM (SELECT DISTINCT service_type FROM validated)
)
"""

_FACT_COLS = ", ".join(preset.FACT_COLUMNS)

EXPORT_HEADER_REPORT_SQL = (
    LEDGER_CTES
    + "SELECT export_id, aliases_used, duplicate_headers, extra_headers, missing_headers, accepted FROM header_report"
)
CONFORM_LEDGER_SQL = LEDGER_CTES + "SELECT * FROM conformed"
PARSE_LEDGER_DATES_SQL = (
    LEDGER_CTES + "SELECT export_id, row_num, sale_date, t_sale_date AS parsed_date, date_status AS status FROM flagged"
)
PARSE_LEDGER_MONEY_SQL = (
    LEDGER_CTES
    + "SELECT export_id, row_num, "
    + ", ".join(f"t_{m} AS {m}" for m in preset.MONEY_FIELDS)
    + ", money_ok FROM flagged"
)
NORMALIZE_LEDGER_TEXT_SQL = (
    LEDGER_CTES
    + f"SELECT export_id, row_num, {_normalize('customer_name')} AS customer_name, "
    + f"{_ctype('customer_type')} AS customer_type, {_normalize('service_type')} AS service_type FROM conformed"
)
REJECT_BAD_EXPORTS_SQL = LEDGER_CTES + "SELECT * FROM rejected"
VALIDATED_LEDGER_SQL = (
    LEDGER_CTES
    + "SELECT export_id, row_num, depot_code, sale_date, customer_name, customer_type, service_type, "
    + "quantity, liters_used, "
    + ", ".join(preset.MONEY_FIELDS)
    + " FROM validated"
)
DUPLICATE_LEDGER_ROWS_SQL = (
    LEDGER_CTES
    + "SELECT c.export_id, c.row_num, k.export_id AS kept_export_id, k.row_num AS kept_row_num "
    + "FROM ranked c JOIN ranked k ON "
    + " AND ".join(f"c.{f} = k.{f}" for f in preset.FIELD_NAMES)
    + " WHERE c.copy_rank > 1 AND k.copy_rank = 1"
)
OCCURRENCE_INDEX_SQL = LEDGER_CTES + "SELECT export_id, row_num, sale_date, customer_name, seq FROM sequenced"
BUILD_DIM_DATE_SQL = LEDGER_CTES + "SELECT * FROM dim_date"
BUILD_DIM_CUSTOMER_SQL = LEDGER_CTES + "SELECT * FROM dim_customer"
BUILD_DIM_SERVICE_SQL = LEDGER_CTES + "SELECT * FROM dim_service"
BUILD_FACT_SALES_SQL = LEDGER_CTES + f"SELECT {_FACT_COLS} FROM fact"
PREVIEW_FACT_SQL = (
    LEDGER_CTES
    + f"SELECT CAST(row_number() OVER (ORDER BY sale_date, customer_name, seq) AS INTEGER) AS position, {_FACT_COLS} "
    + "FROM (SELECT * FROM fact ORDER BY sale_date, customer_name, seq LIMIT 5)"
)
CUSTOMER_KEY_COLLISIONS_SQL = (
    LEDGER_CTES
    + "SELECT customer_key, count(*) AS customers, list_sort(list(customer_name || '_' || customer_type)) AS members "
    + "FROM dim_customer GROUP BY customer_key HAVING count(*) >= 2"
)
_NULL_SOURCES = {
    "transaction_key": "FALSE",
    "date_key": "date_status <> 'ok'",
    "customer_key": "FALSE",
    "service_key": "FALSE",
    "quantity": "t_quantity IS NULL",
    "liters_used": "t_liters_used IS NULL",
    **{m: f"t_{m} IS NULL" for m in preset.MONEY_FIELDS},
}
FACT_NULL_PROFILE_SQL = LEDGER_CTES + " UNION ALL ".join(
    f"SELECT {_q(c)} AS column_name, count(*) FILTER (WHERE {cond}) AS nulls FROM bad WHERE kept"
    for c, cond in _NULL_SOURCES.items()
)
_ACCEPTED = "(SELECT * FROM bad WHERE export_id NOT IN (SELECT export_id FROM rejected))"
STAGE_ROW_COUNTS_SQL = LEDGER_CTES + " UNION ALL ".join(
    f"SELECT {_q(stage)} AS stage, count(*) AS rows FROM {source}"
    for stage, source in {
        "exports": "sheet_exports",
        "rejected_exports": "rejected",
        "raw": "sheet_rows",
        "conformed": "conformed",
        "accepted": _ACCEPTED,
        "kept": f"{_ACCEPTED} WHERE kept",
        "validated": "validated",
        "dim_date": "dim_date",
        "dim_customer": "dim_customer",
        "dim_service": "dim_service",
        "fact_sales": "fact",
    }.items()
)
CUSTOMER_NAME_VARIANTS_SQL = (
    LEDGER_CTES
    + f"SELECT {_normalize('customer_name')} AS customer_name, list_sort(list(DISTINCT customer_name)) AS spellings, "
    + "CAST(count(DISTINCT customer_name) AS BIGINT) AS spelling_count, count(*) AS rows "
    + f"FROM {_ACCEPTED} WHERE kept GROUP BY 1 HAVING count(DISTINCT customer_name) >= 2"
)
LEDGER_DAILY_DEMAND_SQL = (
    LEDGER_CTES + "SELECT sale_date AS ds, CAST(sum(quantity) AS BIGINT) AS y, count(*) AS sales FROM validated GROUP BY 1"
)
_DEPOT_DAILY = (
    "depot_daily AS (SELECT depot_code, sale_date AS ds, CAST(sum(quantity) AS BIGINT) AS y, count(*) AS sales, "
    "CAST(sum(revenue) AS BIGINT) AS revenue FROM validated GROUP BY 1, 2)"
)
DEPOT_DAILY_DEMAND_SQL = LEDGER_CTES + f", {_DEPOT_DAILY} SELECT * FROM depot_daily"


def _ledger_series_sql() -> tuple[str, str]:
    from salesmart.plans.mart_sql import series_ctes

    depot = (
        LEDGER_CTES
        + f", {_DEPOT_DAILY}"
        + series_ctes("depot_daily", ["depot_code"], "depot")
        + " SELECT * FROM depot_features"
    )
    ledger = (
        LEDGER_CTES
        + ", fact_daily AS (SELECT d.sale_date AS ds, CAST(sum(f.quantity) AS BIGINT) AS y FROM fact f "
        + "JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1)"
        + series_ctes("fact_daily", [], "all")
        + " SELECT * FROM all_features"
    )
    return depot, ledger


DEPOT_WEEKLY_FEATURES_SQL, LEDGER_WEEKLY_FEATURES_SQL = _ledger_series_sql()
LEDGER_TOTAL_MISMATCHES_SQL = (
    LEDGER_CTES
    + """SELECT depot_code, 'revenue' AS kind, count(*) AS rows, CAST(sum(revenue - quantity * unit_price) AS BIGINT) AS difference
FROM validated WHERE revenue <> quantity * unit_price GROUP BY depot_code
UNION ALL
SELECT depot_code, 'profit' AS kind, count(*) AS rows, CAST(sum(profit - (revenue - cost)) AS BIGINT) AS difference
FROM validated WHERE profit <> revenue - cost GROUP BY depot_code"""
)
LATE_LEDGER_ROWS_SQL = (
    LEDGER_CTES
    + f"""SELECT depot_code, CAST(date_trunc('month', CAST(exported_at AS DATE)) AS DATE) AS export_month,
  count(*) AS late_rows, min(sale_date) AS oldest_sale_date,
  CAST(max(CAST(exported_at AS DATE) - sale_date) AS INTEGER) AS max_delay_days
FROM validated WHERE CAST(exported_at AS DATE) - sale_date > {preset.LATE_AFTER_DAYS}
GROUP BY 1, 2"""
)
UPSERT_CONFLICTS_SQL = (
    LEDGER_CTES
    + f""", stored AS (
  SELECT transaction_key, count(*) AS stored_rows, count(DISTINCT ({_FACT_COLS.replace("transaction_key, ", "")})) AS variants,
    any_value(({_FACT_COLS.replace("transaction_key, ", "")})) AS one
  FROM mart_sales GROUP BY transaction_key
)
SELECT f.transaction_key, s.stored_rows,
  s.variants = 1 AND ({", ".join("CAST(f." + c + " AS " + ("BIGINT" if c == "date_key" else "VARCHAR" if c.endswith("_key") else "DOUBLE" if c == "liters_used" else "BIGINT") + ")" for c in preset.FACT_COLUMNS[1:])}) = s.one AS same_values
FROM fact f JOIN stored s ON f.transaction_key = s.transaction_key"""
)
DEPOT_SERVICE_MIX_SQL = (
    LEDGER_CTES
    + """, mix AS (
  SELECT depot_code, CAST(date_trunc('month', sale_date) AS DATE) AS month, service_type,
    CAST(sum(quantity) AS BIGINT) AS gallons, count(*) AS sales
  FROM validated GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(gallons) OVER (PARTITION BY depot_code, month) = 0 THEN NULL
  ELSE CAST(gallons AS DOUBLE) / sum(gallons) OVER (PARTITION BY depot_code, month) END AS gallon_share
FROM mix"""
)
_SHEET = r"depot_code, regexp_replace(file_name, '_v2\.csv$', '.csv')"
RESENT_EXPORT_CHANGES_SQL = (
    LEDGER_CTES
    + f""", deliveries AS (
  SELECT export_id, lag(export_id) OVER (PARTITION BY {_SHEET} ORDER BY exported_at, export_id) AS previous_export_id
  FROM sheet_exports WHERE export_id IN (SELECT export_id FROM header_report WHERE accepted)
), roles AS (
  SELECT d.*, {_RAW}, 0 AS before, 1 AS after FROM deliveries d JOIN conformed c ON c.export_id = d.export_id
  WHERE previous_export_id IS NOT NULL
  UNION ALL
  SELECT d.*, {_RAW}, 1, 0 FROM deliveries d JOIN conformed c ON c.export_id = d.previous_export_id
)
SELECT export_id, previous_export_id, {_RAW}, CAST(sum(before) AS BIGINT) AS copies_before, CAST(sum(after) AS BIGINT) AS copies_after
FROM roles GROUP BY ALL HAVING sum(before) <> sum(after)"""
)
CUSTOMERS_SPLIT_BY_BLANK_TYPE_SQL = (
    LEDGER_CTES
    + f""", split AS (
  SELECT customer_name, count(*) FILTER (WHERE customer_type = {_q(preset.UNKNOWN_TYPE)}) AS unknown_sales,
    CAST(sum(quantity) FILTER (WHERE customer_type = {_q(preset.UNKNOWN_TYPE)}) AS BIGINT) AS unknown_quantity,
    CAST(sum(revenue) FILTER (WHERE customer_type = {_q(preset.UNKNOWN_TYPE)}) AS BIGINT) AS unknown_revenue,
    list_sort(list(DISTINCT customer_type) FILTER (WHERE customer_type <> {_q(preset.UNKNOWN_TYPE)})) AS known_types
  FROM validated GROUP BY customer_name
)
SELECT customer_name,
  {_q(preset.CUSTOMER_KEY_PREFIX)} || substr(md5(customer_name || '_' || {_q(preset.UNKNOWN_TYPE)}), 1, {preset.KEY_HEX_DIGITS}) AS unknown_key,
  unknown_sales, unknown_quantity, unknown_revenue, known_types,
  CASE WHEN len(known_types) = 1
    THEN {_q(preset.CUSTOMER_KEY_PREFIX)} || substr(md5(customer_name || '_' || known_types[1]), 1, {preset.KEY_HEX_DIGITS}) END AS likely_key
FROM split WHERE unknown_sales > 0 AND len(known_types) > 0"""
)
MISDATED_SALES_SQL = (
    LEDGER_CTES
    + """, candidates AS (
  SELECT v.*, (SELECT max(d) FROM (SELECT CAST(try_strptime(
      CAST(year(v.exported_at) + 1 - k AS VARCHAR) || strftime(v.sale_date, '-%m-%d'), '%Y-%m-%d') AS DATE) AS d FROM range(10) t(k))
    WHERE d <= CAST(v.exported_at AS DATE) + 1) AS likely_date
  FROM validated v
)
SELECT export_id, row_num, depot_code, sale_date, likely_date, quantity FROM candidates WHERE sale_date <> likely_date"""
)
