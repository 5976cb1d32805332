"""Column expressions for text cleanup and strict number parsing.

All of these are JVM-side expressions, so they stay inside whole-stage
codegen. Spark's ANSI casts either throw or accept forms the register does
not ('1d', 'NaN'), so numbers are checked against a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII whitespace, the
# information separators, NEL, no-break space and the Unicode spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
    "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"
_INNER_SPACE = _SPACE + "+"
_OUTER_SPACE = rf"^{_SPACE}|{_SPACE}\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integers that a double holds exactly.
_SHORT_INTEGER = r"^[+-]?[0-9]{1,15}\z"
# Numbers too short to leave a double's range, and what all other numbers have in them.
_SHORT_DECIMAL = r"^[+-]?([0-9]{1,99}\.?[0-9]{0,99}|\.[0-9]{1,99})([eE][+-]?[0-9]{1,2})?\z"
_UNUSUAL_DECIMAL = rf"{_OUTER_SPACE}|[0-9]{{100}}|[eE][+-]?[0-9]{{3}}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove all leading and trailing whitespace (tabs included).

    `btrim` compares both ends with every whitespace character, so text that
    begins and ends with visible ASCII is told by its order and kept as it is.
    """
    v = col_of(c).cast("string")
    last = F.substring(v, -1, 1)
    return F.when((v >= "!") & (v < "\x7f") & (last >= "!") & (last < "\x7f"), v).otherwise(_trim(v))


def _trim(v: Column) -> Column:
    return F.btrim(v, F.lit(WHITESPACE))


def collapse_spaces(c: str | Column) -> Column:
    """Collapse every whitespace run to one space and trim both ends."""
    return _trim(F.regexp_replace(col_of(c), _INNER_SPACE, " "))


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or whitespace-only text, else the text unchanged."""
    v = col_of(c)
    return F.when(strip(v) != "", v)


def parse_integer(c: str | Column) -> Column:
    """Integer of text that is an optional sign and digits after trimming.

    '1.0', '2024.0', '9x' and out-of-range numbers give NULL.
    """
    v = col_of(c)
    text = _trim(v)
    return F.when(v.rlike(_INTEGER_TEXT), v.try_cast("bigint")).when(
        v.rlike(_OUTER_SPACE) & text.rlike(_INTEGER_TEXT), text.try_cast("bigint")
    )


_DOUBLE_MAX = 1.7976931348623157e308


def parse_double(c: str | Column) -> Column:
    """Double of a finite decimal or exponent number, else NULL.

    A number too large for a double is not finite. Only text with outer
    whitespace or very many digits is trimmed and held against the range.
    """
    v = col_of(c)
    text = _trim(v)
    d = text.try_cast("double")
    return F.when(v.rlike(_SHORT_DECIMAL), v.try_cast("double")).when(
        v.rlike(_UNUSUAL_DECIMAL) & text.rlike(_DECIMAL_TEXT) & (F.abs(d) <= _DOUBLE_MAX), d
    )


def parse_whole(c: str | Column) -> Column:
    """Whole-number value of numeric text ('1.0' is 1); fractions give NULL."""
    v = col_of(c)
    d = parse_double(v)
    return F.when(v.rlike(_SHORT_INTEGER), v.try_cast("bigint")).when(v.rlike("[0-9]") & (d == F.floor(d)), d.cast("bigint"))


def is_integer_text(trimmed: str | Column) -> Column:
    """Trimmed text is an optional sign and digits."""
    return col_of(trimmed).rlike(_INTEGER_TEXT)


def is_decimal_text(trimmed: str | Column) -> Column:
    """Trimmed text is a finite decimal or exponent number."""
    return parse_double(trimmed).isNotNull()


def normalize_state(c: str | Column = "state_code") -> Column:
    """Trimmed, upper-cased state code; NULL stays NULL."""
    return F.upper(strip(c))


def upper_trim(c: str | Column) -> Column:
    return F.upper(strip(c))
