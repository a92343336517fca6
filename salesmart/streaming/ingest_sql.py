"""Reference SQL (DuckDB dialect) for the streaming loads' final tables.

Once the whole stream is processed, the fact equals the batch fact and the
daily totals equal the batch daily demand of the validated ledger.
"""

from salesmart.plans.ledger_sql import BUILD_FACT_SALES_SQL, LEDGER_DAILY_DEMAND_SQL

STREAM_LEDGER_INGEST_SQL = BUILD_FACT_SALES_SQL
STREAM_DAILY_DEMAND_SQL = LEDGER_DAILY_DEMAND_SQL
