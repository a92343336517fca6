"""Ledger preset: the worksheet layout, key formats and model settings.

Operators take column names and settings as arguments; this module holds the
values a refill-depot ledger uses, so that nothing about the sheet layout is
hard-wired inside an operator.
"""

from __future__ import annotations

# Required worksheet headers, in the order the ledger defines them, paired with
# the snake-case field each one becomes.
LEDGER_FIELDS: tuple[tuple[str, str], ...] = (
    ("Tanggal", "sale_date"),
    ("Nama Pelanggan", "customer_name"),
    ("Jenis Pelanggan", "customer_type"),
    ("Jenis Layanan", "service_type"),
    ("Jumlah Galon", "quantity"),
    ("Stok Terpakai (Liter)", "liters_used"),
    ("Harga Satuan", "unit_price"),
    ("Total Pembayaran", "revenue"),
    ("Total Modal", "cost"),
    ("Laba Total", "profit"),
)

REQUIRED_HEADERS: tuple[str, ...] = tuple(h for h, _ in LEDGER_FIELDS)
FIELD_NAMES: tuple[str, ...] = tuple(f for _, f in LEDGER_FIELDS)

# Short header forms typed in some sheets, mapped to the full header.
HEADER_ALIASES: dict[str, str] = {
    "Pembayaran": "Total Pembayaran",
    "Modal": "Total Modal",
    "Laba": "Laba Total",
}

TEXT_FIELDS: tuple[str, ...] = ("customer_name", "customer_type", "service_type")
MONEY_FIELDS: tuple[str, ...] = ("unit_price", "revenue", "cost", "profit")

# Replacement for a blank customer type.
UNKNOWN_TYPE = "unknown"

# Dimension key formats: prefix plus the leading hex digits of an MD5.
CUSTOMER_KEY_PREFIX = "PLG_"
SERVICE_KEY_PREFIX = "LYN_"
KEY_HEX_DIGITS = 8

# Ledger order: the order rows were typed, used for copies and sequence numbers.
LEDGER_ORDER: tuple[str, ...] = ("exported_at", "export_id", "row_num")

# Fact columns in their published order.
FACT_COLUMNS: tuple[str, ...] = (
    "transaction_key",
    "date_key",
    "customer_key",
    "service_key",
    "quantity",
    "liters_used",
    "unit_price",
    "revenue",
    "cost",
    "profit",
)

# Weekly regressors the demand model uses, in model order.
REGRESSORS: tuple[str, ...] = ("closed_days", "open_days", "weekend_days", "lag_1")

# Forecast settings.
HORIZON_WEEKS = 8
TRAIN_FRACTION = 0.8
INTERVAL_WIDTH = 0.8
# Regressor values assumed for future weeks: no closed day, seven open days,
# two weekend days.
FUTURE_REGRESSORS: dict[str, int] = {"closed_days": 0, "open_days": 7, "weekend_days": 2}
# A sale typed into a sheet exported more than this many days later is late.
LATE_AFTER_DAYS = 35
