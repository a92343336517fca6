"""Text cleaning for hand-typed sheet cells."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space range, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# The same characters as a plain set, for trimming without a regex.
WHITE_SPACE_CHARS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing is kept.

    ``trim`` with no character set only removes ASCII spaces, while typed
    cells also carry tabs and no-break spaces; trimming the explicit set
    avoids running a regex on every cell.
    """
    return F.trim(c, F.lit(WHITE_SPACE_CHARS))


def parse_matching(c: Column, pattern: str, parse: Callable[[Column], Column]) -> Column:
    """``parse`` of ``c`` without edge white space if that matches ``pattern``, else null.

    Most typed cells match as they are, so only the others are stripped, which
    takes longer than parsing them.
    """
    bare = strip_edges(c)
    return F.when(c.rlike(rf"\A(?:{pattern})\z"), parse(c)).when(bare.rlike(rf"\A(?:{pattern})\z"), parse(bare))


def parse_known(c: Column, parse: Callable[[Column], Column]) -> Column:
    """``parse`` of ``c``, stripped only if that fails: for texts already known to be well-formed."""
    return F.coalesce(parse(c), parse(strip_edges(c)))


def is_blank(c: Column) -> Column:
    """Whether nothing but white space is in ``c``; reads it only up to the first other character."""
    return F.ltrim(c, F.lit(WHITE_SPACE_CHARS)) == ""


def normalize_text(c: Column) -> Column:
    """Strip edge white space and lower-case; a missing value becomes ``''``."""
    return F.lower(strip_edges(F.coalesce(c, F.lit(""))))


def default_blank(c: Column, value: str) -> Column:
    """Replace an empty string by ``value``."""
    return F.when(c == "", F.lit(value)).otherwise(c)
