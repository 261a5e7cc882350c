"""Native column expressions for text cleaning.

Everything here builds Catalyst expressions, so it runs inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the strip rule: every character with the Unicode
# White_Space property plus the four information separators U+001C..U+001F
# (the set Python's str.strip() removes).
UNICODE_WS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_WS = " \t\n\x0b\x0c\r"

# Missing-value tokens of a CSV read (the pandas defaults): a value exactly
# equal to one of these is read as missing.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col, F.lit(UNICODE_WS))


def strip_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space; NULL stays NULL."""
    return F.btrim(col, F.lit(ASCII_WS))


def nullify(col: Column, tokens=NA_TOKENS) -> Column:
    """NULL when the value is exactly one of the missing-value tokens."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def is_integer_text(col: Column) -> Column:
    """An optional sign and ASCII digits, after stripping ASCII white space."""
    return strip_ascii(col).rlike(INTEGER_PATTERN)


def is_number_text(col: Column) -> Column:
    """A decimal number with an optional exponent, after stripping ASCII white space."""
    return strip_ascii(col).rlike(NUMBER_PATTERN)


def parse_count(col: Column) -> Column:
    """Integer text as bigint: optional sign, digits, optional trailing '.0'.

    Anything else, or a value out of the bigint range, gives NULL.
    """
    s = strip_ascii(col)
    return F.when(
        s.rlike(r"^[+-]?[0-9]+(\.0)?$"),
        F.regexp_replace(s, r"\.0$", "").try_cast("bigint"),
    )


def fill_count(col: Column) -> Column:
    """Count column of the cleaning job: missing is 0, unparseable is NULL."""
    return F.when(col.isNull(), F.lit(0).cast("bigint")).otherwise(parse_count(col))
