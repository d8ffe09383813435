"""URL expressions and the three profiles for finding URLs in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from noticeflow.functions.dates import strip_ws

# URL profiles for free text; every URL starts with http:// or https://.  "White space" is
# Unicode white space plus the separators U+001C-U+001F, as str.isspace() counts them.
# resolver: stops at white space, quotes, any bracket, | \ ^ `, controls and U+007F-U+00FF.
RESOLVER_URL = r"(?U)https?://[^\s'\"<>()\[\]{}|\\^`\x00-\x1f\x7f-\xff]+"
# pdf: stops at white space, quotes, angle and square brackets.
PDF_URL = r"(?U)https?://[^\s\x1c-\x1f\"'<>\[\]]+"
# scan: host characters, then a path without dots, queries, fragments or quotes.
SCAN_URL = r"(?U)https?://[\p{L}\p{Nd}.\-]+(?:/[^\s\x1c-\x1f.?#\"']*)?"

_SCHEME_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def http_url(c: Column) -> Column:
    """The stripped value if it starts with ``http://`` or ``https://``, else NULL."""
    s = strip_ws(c)
    return F.when(s.startswith("http://") | s.startswith("https://"), s)


def origin(u: Column) -> Column:
    """``scheme://authority`` of a URL, port kept; NULL when there is none."""
    return F.nullif(F.regexp_extract(u, _SCHEME_AUTHORITY, 1), F.lit(""))


def url_path(u: Column) -> Column:
    """The path of a URL: after the authority, before ``?`` or ``#``."""
    no_query = F.regexp_replace(u, r"[?#].*$", "")
    return F.regexp_replace(no_query, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")


def url_name(u: Column) -> Column:
    """The last path segment of a URL (may be ``''``)."""
    return F.regexp_extract(url_path(u), r"([^/]*)$", 1)


def path_ext(u: Column) -> Column:
    """Lower-cased extension of the URL path's last segment, ``''`` if none."""
    return F.lower(F.regexp_extract(url_name(u), r"\.([^.]*)$", 1))


def percent_decode(c: Column) -> Column:
    """Decode ``%XX`` escapes only: ``+`` stays ``+`` and a stray ``%`` stays ``%``."""
    escaped = F.regexp_replace(F.replace(c, F.lit("+"), F.lit("%2B")), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), c)


def match_name(c: Column) -> Column:
    """Name used to match files to links: stripped, lower-cased, then percent-decoded."""
    return percent_decode(F.lower(strip_ws(c)))


def _trim_trailing(arr: Column, chars_class: str) -> Column:
    return F.transform(arr, lambda u: F.regexp_replace(u, f"{chars_class}+$", ""))


def resolver_urls(text: Column) -> Column:
    """Distinct URLs of the resolver profile, trailing ``.,;:!?)`` removed, longer than 10."""
    found = _trim_trailing(F.regexp_extract_all(text, F.lit(RESOLVER_URL), 0), r"[.,;:!?)]")
    return F.array_distinct(F.filter(found, lambda u: F.length(u) > 10))


def pdf_urls(text: Column) -> Column:
    """URLs of the pdf profile in first-seen order, trailing ``.,;)`` removed, each once."""
    found = _trim_trailing(F.regexp_extract_all(text, F.lit(PDF_URL), 0), r"[.,;)]")
    return F.array_distinct(found)


def scan_urls(text: Column) -> Column:
    """URLs of the scan profile (extensions, queries and ports are lost), first-seen order."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(SCAN_URL), 0))


def quote_path(path: Column) -> Column:
    """Percent-encode a store path for a URL: ``/`` kept, space as ``%20``, unreserved characters kept."""
    encoded = F.url_encode(path)
    for raw, fixed in [("+", "%20"), ("%2F", "/"), ("*", "%2A"), ("%7E", "~")]:
        encoded = F.replace(encoded, F.lit(raw), F.lit(fixed))
    return encoded
