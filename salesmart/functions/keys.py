"""Deterministic hashed keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart import preset


def customer_key(name: Column, ctype: Column, digits: int = preset.KEY_HEX_DIGITS) -> Column:
    """``PLG_`` plus the leading hex digits of MD5(``name_type``).

    Eight digits are 32 bits, so large ledgers collide; the collision report
    lists them and a wider key can be asked for.
    """
    text = F.concat(name, F.lit("_"), ctype)
    return F.concat(F.lit(preset.CUSTOMER_KEY_PREFIX), F.substring(F.md5(text), 1, digits))


def service_key(service: Column, digits: int = preset.KEY_HEX_DIGITS) -> Column:
    """``LYN_`` plus the leading hex digits of MD5(service)."""
    return F.concat(F.lit(preset.SERVICE_KEY_PREFIX), F.substring(F.md5(service), 1, digits))


def transaction_key(sale_date: Column, name: Column, service: Column, seq: Column) -> Column:
    """Full MD5 of ``YYYY-MM-DD 00:00:00_name_service_seq``."""
    text = F.concat(
        sale_date.cast("date").cast("string"),
        F.lit(" 00:00:00_"),
        name,
        F.lit("_"),
        service,
        F.lit("_"),
        seq.cast("string"),
    )
    return F.md5(text)
