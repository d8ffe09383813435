"""Native column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the expressions run inside whole-stage code generation on the executors.
"""

from noticeflow.functions.dates import date_part, portal_date, strip_ws, utc_minute, utc_or_iso
from noticeflow.functions.names import (
    file_ext,
    file_stem,
    last_segment,
    parent_name,
    safe_name,
    safe_segment,
    seq_prefix,
    slug,
)
from noticeflow.functions.text import (
    bid_number,
    is_blank,
    is_solicitation,
    keyword_count,
    number_tokens,
    pointer_columns,
    rfp_number,
)
from noticeflow.functions.urls import (
    http_url,
    match_name,
    origin,
    path_ext,
    pdf_urls,
    percent_decode,
    quote_path,
    resolver_urls,
    scan_urls,
    url_name,
    url_path,
)

__all__ = [
    "bid_number",
    "date_part",
    "file_ext",
    "file_stem",
    "http_url",
    "is_blank",
    "is_solicitation",
    "keyword_count",
    "last_segment",
    "match_name",
    "number_tokens",
    "origin",
    "parent_name",
    "path_ext",
    "pdf_urls",
    "percent_decode",
    "pointer_columns",
    "portal_date",
    "quote_path",
    "resolver_urls",
    "rfp_number",
    "safe_name",
    "safe_segment",
    "scan_urls",
    "seq_prefix",
    "slug",
    "strip_ws",
    "url_name",
    "url_path",
    "utc_minute",
    "utc_or_iso",
]
