"""URL canonicalisation as native column expressions.

Stored URLs are join keys between crawls, so every store URL is put into one
canonical form: absolute, lower-case scheme, host and port as written, no
fragment or ``;params``, only the allowed query keys, and no ``/ref...``
tracking tail.  Everything here is a Catalyst expression (regular
expressions and higher-order array functions), so it runs inside
whole-stage code generation with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.profile import DEFAULT_PROFILE

# scheme ':'? '//' authority? path ('?' query)? ('#' fragment)?
_URL_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"
# Everything up to the end of the host of an absolute URL.
_HOST_PREFIX = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"
# A '/ref' followed by at least one character, to the end.
_TRACKING_TAIL = r"(?s)/ref.+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_part(url: str | Column, index: int) -> Column:
    """Part of a URL: 1 scheme, 2 authority, 3 path, 4 query, 5 fragment ('' if absent)."""
    return F.regexp_extract(_col(url), _URL_PARTS, index)


def strip_tracking(url: str | Column) -> Column:
    """Cut the URL before the first ``/ref`` (followed by anything) after its host."""
    u = _col(url)
    prefix = F.regexp_extract(u, _HOST_PREFIX, 1)
    rest = F.substring(u, F.length(prefix) + 1, F.lit(2147483647))
    return F.concat(prefix, F.regexp_replace(rest, _TRACKING_TAIL, ""))


def allowlist_query(query: str | Column,
                    keys: Sequence[str] = DEFAULT_PROFILE.allowed_params) -> Column:
    """Keep ``key=value`` pieces whose key is allowed, in order; NULL if none remain.

    A piece splits at its first ``=``; pieces without ``=`` are dropped.
    Repeats, values and percent-encoding are kept as they are.
    """
    pieces = F.split(_col(query), "&")
    allowed = F.array(*[F.lit(k) for k in keys])

    def keep(piece: Column) -> Column:
        return (F.instr(piece, "=") > 0) & F.array_contains(
            allowed, F.substring_index(piece, "=", 1))

    kept = F.array_join(F.filter(pieces, keep), "&")
    return F.when(_col(query).isNull(), F.lit(None)).otherwise(F.nullif(kept, F.lit("")))


def url_query(url: str | Column) -> Column:
    """Text after the first '?' up to the first '#', NULL without '?'."""
    u = _col(url)
    return F.when(F.instr(u, "?") > 0, url_part(u, 4))


def canonical_url(url: str | Column, base: str | None = None) -> Column:
    """Canonical form of a possibly relative store URL (see module docstring).

    Scheme and authority come from the URL, else from ``base``, else the
    profile's defaults (``https`` and the home host).  A relative path without
    a leading '/' gets one; an empty path stays empty.
    """
    u = _col(url)
    profile = DEFAULT_PROFILE
    base = base or profile.home_base
    b_scheme, b_host, b_path = _split_literal(base)
    scheme = F.lower(F.coalesce(F.nullif(url_part(u, 1), F.lit("")),
                                F.lit(b_scheme or "https")))
    host = F.coalesce(F.nullif(url_part(u, 2), F.lit("")), F.lit(b_host or profile.home_host))
    raw_path = F.coalesce(F.nullif(url_part(u, 3), F.lit("")), F.lit(b_path))
    path = F.regexp_replace(raw_path, r"(?s);[^/]*$", "")
    path = F.when((path != "") & ~path.startswith("/"), F.concat(F.lit("/"), path)).otherwise(path)
    kept = allowlist_query(url_part(u, 4))
    query = F.when(kept.isNotNull(), F.concat(F.lit("?"), kept)).otherwise(F.lit(""))
    assembled = F.concat(scheme, F.lit("://"), host, path, query)
    return F.when(u.isNull(), F.lit(None)).otherwise(strip_tracking(assembled))


def _split_literal(base: str) -> tuple[str, str, str]:
    import re

    m = re.match(_URL_PARTS.replace("(?s)", ""), base, re.S)
    if not m:
        return "", "", ""
    return (m.group(1) or ""), (m.group(2) or ""), (m.group(3) or "")


def search_url(isbn: str | Column, base: str | None = None) -> Column:
    """Foreign-store book search URL for an ISBN, inserted unchanged.

    ``concat`` keeps a NULL ISBN NULL (``format_string`` would print 'null').
    """
    profile = DEFAULT_PROFILE
    prefix, suffix = profile.search_template(base)
    return F.concat(F.lit(prefix), _col(isbn), F.lit(suffix))


def is_redirect(url: str | Column) -> Column:
    """Sponsored-redirect URLs, which the crawler never visits (case-sensitive)."""
    return _col(url).contains(DEFAULT_PROFILE.redirect_marker)


def skip_redirects(requests: DataFrame, column: str = "url") -> DataFrame:
    """Requests without sponsored-redirect URLs, which are never fetched."""
    return requests.filter(~is_redirect(column))
