"""Reference SQL (DuckDB dialect) for the refresh jobs' returned fact tables."""

from __future__ import annotations

from salesmart import preset
from salesmart.plans.ledger_sql import _SHEET, BUILD_FACT_SALES_SQL, LEDGER_CTES

_STORED = ", ".join(preset.FACT_COLUMNS)

# A full refresh returns exactly the ledger's fact.
REFRESH_MART_SQL = BUILD_FACT_SALES_SQL

# The merged fact: every new sale, plus every stored sale whose key no new sale has.
REFRESH_MART_INCREMENTAL_SQL = (
    LEDGER_CTES
    + f"""SELECT transaction_key, CAST(date_key AS BIGINT) AS date_key, customer_key, service_key, quantity,
  liters_used, unit_price, revenue, cost, profit FROM fact
UNION ALL
SELECT {_STORED} FROM mart_sales WHERE transaction_key NOT IN (SELECT transaction_key FROM fact)"""
)

# The ledger's fact, if it held only the latest accepted delivery of each worksheet month.
_REPLACED = f"""SELECT export_id FROM sheet_exports WHERE export_id NOT IN (SELECT export_id FROM rejected)
  QUALIFY row_number() OVER (PARTITION BY {_SHEET} ORDER BY exported_at DESC, export_id DESC) > 1"""
APPLY_RESENT_EXPORTS_SQL = BUILD_FACT_SALES_SQL.replace("SELECT * FROM bad WHERE", f"SELECT * FROM bad WHERE export_id NOT IN ({_REPLACED}) AND")
