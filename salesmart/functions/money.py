"""Number parsing for hand-typed rupiah, quantity and liter cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import parse_matching, strip_edges

SIGNED_DIGITS = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def bare_amount(text: Column) -> Column:
    """Currency text in lower case without any ``rp``, ``.`` and ``,``."""
    s = F.lower(F.coalesce(text, F.lit("")))
    for mark in ("rp", ".", ","):
        s = F.replace(s, F.lit(mark), F.lit(""))
    return s


def bare_rupiah(bare: Column) -> Column:
    """Whole rupiah from what ``bare_amount`` gave, null for junk.

    As a column of its own that text is made once, not for each use in here.
    """
    whole = parse_matching(bare, SIGNED_DIGITS, lambda c: c.try_cast("bigint"))
    return F.coalesce(whole, F.when(strip_edges(bare) == "", F.lit(0).cast("bigint")))


def rupiah(text: Column) -> Column:
    """Whole rupiah from currency text, null for junk.

    Lower-case, delete every ``rp``, ``.`` and ``,`` (separators are deleted,
    not read, so ``Rp1.500,50`` is 150050), then strip edge white space. Empty
    gives 0; otherwise an optionally signed run of digits that fits 64 bits.
    """
    return bare_rupiah(bare_amount(text))


def whole_number(text: Column) -> Column:
    """An optionally signed whole number fitting 64 bits, else null (blank too)."""
    return parse_matching(text, SIGNED_DIGITS, lambda c: c.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """A plain decimal number such as ``38`` or ``38.0``, else null (blank too)."""
    return parse_matching(text, DECIMAL, lambda c: c.try_cast("double"))
