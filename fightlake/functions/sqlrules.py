"""The value rules of this library written as DuckDB SQL expressions.

They state, in plain SQL over the stored tables, what several jobs return;
tests run that SQL in DuckDB and compare it with the Spark result. Each
helper takes an SQL expression and returns an SQL expression.
"""

from __future__ import annotations

from fightlake.functions.text import ASCII_WS, NA_TOKENS, UNICODE_WS
from fightlake.functions.values import MONTHS


def _chars(chars: str) -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in chars) + ")"


UNICODE_WS_SQL = _chars(UNICODE_WS)
ASCII_WS_SQL = _chars(ASCII_WS)
NA_TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"


def strip_u(e: str) -> str:
    return f"trim({e}, {UNICODE_WS_SQL})"


def strip_a(e: str) -> str:
    return f"trim({e}, {ASCII_WS_SQL})"


def nullify(e: str) -> str:
    return f"(CASE WHEN {e} IN {NA_TOKENS_SQL} THEN NULL ELSE {e} END)"


def url_key(e: str) -> str:
    base = f"split_part({e}, '#', 1)"
    return (
        f"(CASE WHEN strpos({base}, '?') > 0 THEN split_part({base}, '?', 1) || '?' || "
        f"array_to_string(list_sort(string_split(substr({base}, strpos({base}, '?') + 1), '&')), '&') "
        f"ELSE {base} END)"
    )


def parse_count(e: str) -> str:
    s = strip_a(e)
    return (
        rf"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.0)?') "
        rf"THEN TRY_CAST(regexp_replace({s}, '\.0$', '') AS BIGINT) END)"
    )


def fill_count(e: str) -> str:
    return f"(CASE WHEN {e} IS NULL THEN 0 ELSE {parse_count(e)} END)"


def _month(word: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in MONTHS.items())
    return f"(CASE lower({word}) {cases} END)"


def event_date(e: str) -> str:
    s = strip_a(e)
    named = "([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})"
    iso = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
    named_text = (
        f"printf('%s-%02d-%02d', regexp_extract({s}, '{named}', 3), "
        f"{_month(f'regexp_extract({s}, {chr(39)}{named}{chr(39)}, 1)')}, "
        f"CAST(regexp_extract({s}, '{named}', 2) AS INTEGER))"
    )
    return (
        f"(CASE WHEN regexp_full_match({s}, '{named}') THEN CAST(TRY_CAST({named_text} AS DATE) AS TIMESTAMP) "
        f"WHEN regexp_full_match({s}, '{iso}') THEN CAST(TRY_CAST({s} AS DATE) AS TIMESTAMP) END)"
    )


def clock_seconds(e: str) -> str:
    parts = f"string_split({e}, ':')"
    p1, p2 = strip_u(f"{parts}[1]"), strip_u(f"{parts}[2]")
    ok = f"len({parts}) = 2 AND regexp_full_match({p1}, '[+-]?[0-9]+') AND regexp_full_match({p2}, '[+-]?[0-9]+')"
    return (
        f"(CASE WHEN {e} IS NULL OR strpos({e}, ':') = 0 THEN 0 "
        f"WHEN {ok} THEN TRY_CAST({p1} AS BIGINT) * 60 + TRY_CAST({p2} AS BIGINT) END)"
    )


def strike(e: str, group: int) -> str:
    s = strip_u(e)
    pat = "([0-9]+) +of +([0-9]+)"
    return f"(CASE WHEN regexp_full_match({s}, '{pat}') THEN TRY_CAST(regexp_extract({s}, '{pat}', {group}) AS BIGINT) END)"


def name(e: str) -> str:
    """A fighter name stripped, NULL when empty."""
    return f"NULLIF({strip_u(e)}, '')"
