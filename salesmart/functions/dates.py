"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import parse_known, parse_matching

DAY_MONTH_YEAR = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"
# Two-digit years up to this value are read as 20xx, later ones as 19xx.
LAST_21ST_CENTURY_YY = 68


def _date_of_parts(text: Column) -> Column:
    """The date of a bare ``d/m/yy``: its parts are put in ISO order and cast."""
    yy = F.right(text, F.lit(2))
    century = F.when(yy <= str(LAST_21ST_CENTURY_YY), "20").otherwise("19")
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.concat(century, yy, F.lit("-"), month, F.lit("-"), F.substring_index(text, "/", 1)).try_cast("date")


def day_month_year_date(text: Column) -> Column:
    """Parse ``d/m/yy`` (leading zeros optional) into a date, else null.

    The text is stripped of edge white space first. Years 00-68 are 2000-2068
    and 69-99 are 1969-1999. Impossible days such as 31/02 give null. It behaves
    the same under any ANSI setting or parser policy.
    """
    return parse_matching(text, DAY_MONTH_YEAR, _date_of_parts)


def known_date(text: Column) -> Column:
    """What ``day_month_year_date`` gives, for texts known to be dates."""
    return parse_known(text, _date_of_parts)


def date_key(d: Column) -> Column:
    """The date as the integer ``yyyyMMdd``."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Day, full English day name, month, full English month name, year."""
    return {
        "day": F.dayofmonth(d),
        "day_name": F.date_format(d, "EEEE"),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "year": F.year(d),
    }


def week_ending_sunday(d: Column) -> Column:
    """Label of the Monday-to-Sunday week holding ``d``: its Sunday."""
    return F.date_add(d, 6 - F.weekday(d))


def is_weekend(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(d) >= 5).cast("int")
