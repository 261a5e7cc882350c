"""Normal form of a fighter name, for finding names written several ways.

Spark has no Unicode normalization or full case folding, so this one step
is a vectorized pandas UDF. Callers apply it to distinct values only.
"""

from __future__ import annotations

import re
import unicodedata

# White space as the strip rule defines it (Unicode White_Space plus
# U+001C..U+001F), which is what Python's str.strip() and str.split() use.
_INNER_WS = re.compile(r"\s+")


def normal_name(value: str | None) -> str | None:
    """NFC, strip, collapse inner white space to one space, full case folding."""
    if value is None:
        return None
    s = unicodedata.normalize("NFC", value).strip()
    s = _INNER_WS.sub(" ", s)
    return s.casefold()


def normal_name_series(values):
    """Vectorized `normal_name` over a pandas Series."""
    return values.map(normal_name, na_action="ignore")
