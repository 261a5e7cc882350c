"""Native parsers for the typed values of fight records: event dates, clock
times and 'landed of attempted' strike counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fightlake.functions.text import strip_ascii, strip_unicode

# English month names and their three-letter abbreviations, lower case.
MONTHS = {
    "january": 1,
    "february": 2,
    "march": 3,
    "april": 4,
    "may": 5,
    "june": 6,
    "july": 7,
    "august": 8,
    "september": 9,
    "october": 10,
    "november": 11,
    "december": 12,
    "jan": 1,
    "feb": 2,
    "mar": 3,
    "apr": 4,
    "jun": 6,
    "jul": 7,
    "aug": 8,
    "sep": 9,
    "oct": 10,
    "nov": 11,
    "dec": 12,
}


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])


_NAMED_DATE = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def parse_event_date(col: Column) -> Column:
    """Event date text to a midnight timestamp_ntz.

    Accepted, after stripping ASCII white space: 'March 02, 2024' (full month
    name), 'Mar 2, 2024' (three-letter abbreviation), '2024-03-02'. Month
    names ignore case. Impossible dates and any other text give NULL.
    """
    s = strip_ascii(col)
    # Once the whole text matches a form, a split yields its parts.
    named = F.split(s, ", | ", 3)
    iso = F.split(s, "-", 3)
    named_ts = F.try_make_timestamp_ntz(
        F.get(named, 2).try_cast("int"),
        F.try_element_at(_month_map(), F.lower(F.get(named, 0))),
        F.get(named, 1).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    iso_ts = F.try_make_timestamp_ntz(
        F.get(iso, 0).try_cast("int"),
        F.get(iso, 1).try_cast("int"),
        F.get(iso, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return (
        F.when(s.rlike(_NAMED_DATE), named_ts)
        .when(s.rlike(_ISO_DATE), iso_ts)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def _signed_int(part: Column) -> Column:
    p = strip_unicode(part)
    return F.when(p.rlike(r"^[+-]?[0-9]+$"), p.try_cast("bigint"))


def clock_seconds(col: Column) -> Column:
    """Clock text 'm:ss' to seconds: 60 * m + s, signs applied, no range check.

    NULL or colon-free text is 0 (absent); anything with a colon that is not
    exactly two signed integer parts is NULL (malformed).
    """
    parts = F.split(col, ":", -1)
    m = _signed_int(F.get(parts, 0))
    s = _signed_int(F.get(parts, 1))
    value = F.when(F.size(parts) == 2, F.try_add(F.try_multiply(m, F.lit(60).cast("bigint")), s))
    return (
        F.when(col.isNull() | ~col.contains(":"), F.lit(0).cast("bigint"))
        .otherwise(value)
        .cast("bigint")
    )


_STRIKES = r"^([0-9]+) +of +([0-9]+)$"


def strike_landed(col: Column) -> Column:
    """'landed of attempted' text: the landed count, NULL for other shapes."""
    s = strip_unicode(col)
    return F.when(s.rlike(_STRIKES), F.regexp_extract(s, _STRIKES, 1).try_cast("bigint"))


def strike_attempted(col: Column) -> Column:
    """'landed of attempted' text: the attempted count, NULL for other shapes."""
    s = strip_unicode(col)
    return F.when(s.rlike(_STRIKES), F.regexp_extract(s, _STRIKES, 2).try_cast("bigint"))


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
