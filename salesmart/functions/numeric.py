"""Numeric helpers for series and model output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, by scaling and ``rint``.

    ``round`` rounds ties away from zero and ``bround`` works in decimal, so
    neither matches rounding the scaled double to even.
    """
    scale = float(10**digits)
    return F.rint(c * scale) / scale


def zero_non_finite(c: Column) -> Column:
    """Null, NaN and infinite values become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def restore_target(c: Column) -> Column:
    """Undo ``log1p``: ``exp(c) - 1``, floored at 0 (a null stays null)."""
    v = F.expm1(c)
    return F.when(v < 0, F.lit(0.0)).otherwise(v)
