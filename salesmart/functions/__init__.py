"""Column functions: pure ``Column -> Column`` expressions that run inside whole-stage codegen."""

from salesmart.functions.dates import (
    calendar_parts,
    date_key,
    day_month_year_date,
    is_weekend,
    week_ending_sunday,
)
from salesmart.functions.keys import customer_key, service_key, transaction_key
from salesmart.functions.money import decimal_number, rupiah, whole_number
from salesmart.functions.numeric import restore_target, round_half_even, zero_non_finite
from salesmart.functions.text import normalize_text, strip_edges

__all__ = [
    "calendar_parts",
    "customer_key",
    "date_key",
    "day_month_year_date",
    "decimal_number",
    "is_weekend",
    "normalize_text",
    "restore_target",
    "round_half_even",
    "rupiah",
    "service_key",
    "strip_edges",
    "transaction_key",
    "week_ending_sunday",
    "whole_number",
    "zero_non_finite",
]
