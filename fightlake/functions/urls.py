"""URL keys and relative-reference resolution as native column expressions.

A crawl visits each URL once, ignoring the fragment and the order of query
parameters; `url_key` is that identity. `resolve_url` follows RFC 3986
section 5 so link following needs no Python: split with the RFC's own
regular expression, merge paths, and remove dot segments with a higher-order
`aggregate` over the path segments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing ASCII white space and C0 control characters, removed
# from a link before it is resolved.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# RFC 3986 appendix B, with a strict scheme.
_PARTS = r"(?s)^(([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def url_key(url: Column) -> Column:
    """Identity of a URL for a crawl.

    The text before the first '#'; when it has a '?', the query is split on
    '&', the parts sorted in byte order and joined again by '&'. Case and
    percent-encoding are kept as written.
    """
    base = F.substring_index(url, "#", 1)
    head = F.substring_index(base, "?", 1)
    query = F.regexp_extract(base, r"(?s)^[^?]*\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&", -1)), "&")
    return F.when(base.contains("?"), F.concat(head, F.lit("?"), sorted_query)).otherwise(base)


def strip_link(link: Column) -> Column:
    """Remove surrounding ASCII white space and control characters."""
    return F.regexp_replace(link, _EDGE_CONTROLS, "")


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4: drop '.' segments and let '..' remove the one before."""
    padded = F.when(path.rlike(r"(^|/)\.\.?$"), F.concat(path, F.lit("/"))).otherwise(path)
    rooted = padded.startswith("/")
    segments = F.split(padded, "/", -1)
    segments = F.when(rooted, F.slice(segments, 2, F.greatest(F.size(segments) - 1, F.lit(0)))).otherwise(
        segments
    )
    kept = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(seg == ".", acc)
        .when(
            seg == "..",
            F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc),
        )
        .otherwise(F.array_append(acc, seg)),
    )
    return F.concat(F.when(rooted, F.lit("/")).otherwise(F.lit("")), F.array_join(kept, "/"))


def _part(col: Column, group: int) -> Column:
    return F.regexp_extract(col, _PARTS, group)


def resolve_url(link: Column, base: Column) -> Column:
    """Resolve `link` (already stripped) against the absolute URL `base`.

    An absolute link stays as it is; a network-path link takes the base
    scheme; a root-relative link takes the base scheme and host; a
    path-relative link merges with the base path. Dot segments of relative
    links are removed; the link's query and fragment are kept.
    """
    has_scheme = link.rlike(_SCHEME)
    has_authority = link.startswith("//")
    r_path = _part(link, 5)
    r_has_query = link.rlike(r"(?s)^[^#]*\?")
    r_query = _part(link, 7)
    r_has_frag = link.contains("#")
    r_frag = _part(link, 9)

    b_scheme = _part(base, 2)
    b_has_auth = base.rlike(r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*:)?//")
    b_auth = _part(base, 4)
    b_path = _part(base, 5)
    b_has_query = base.rlike(r"(?s)^[^#]*\?")
    b_query = _part(base, 7)

    merged = F.when(b_has_auth & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(F.regexp_extract(b_path, r"(?s)^(.*/)", 1), r_path)
    )
    full = F.when(r_path.startswith("/"), r_path).otherwise(merged)
    path = F.when(r_path == "", b_path).otherwise(remove_dot_segments(full))
    query_part = (
        F.when(r_has_query, F.concat(F.lit("?"), r_query))
        .when((r_path == "") & b_has_query, F.concat(F.lit("?"), b_query))
        .otherwise(F.lit(""))
    )
    frag_part = F.when(r_has_frag, F.concat(F.lit("#"), r_frag)).otherwise(F.lit(""))
    authority = F.when(b_has_auth, F.concat(F.lit("//"), b_auth)).otherwise(F.lit(""))
    relative = F.concat(b_scheme, F.lit(":"), authority, path, query_part, frag_part)
    return (
        F.when(link.isNull() | base.isNull(), F.lit(None).cast("string"))
        .when(has_scheme, link)
        .when(has_authority, F.concat(b_scheme, F.lit(":"), link))
        .otherwise(relative)
    )


def url_path(url: Column) -> Column:
    """Path component of a URL (no query or fragment)."""
    return _part(url, 5)
