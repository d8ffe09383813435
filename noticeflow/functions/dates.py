"""Portal date conversions as native column expressions.

The portal sends dates as ``/Date(<epoch ms>[+-hhmm])/``.  The collected
record keeps a UTC minute text (``yyyy-MM-dd HH:mm UTC``); the tables keep a
date and a UTC timestamp parsed from that text.  All expressions assume the
session time zone is UTC (see ``noticeflow.runtime.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The portal's date wrapper: epoch milliseconds with an optional offset.
PORTAL_DATE_PATTERN = r"^/Date\((\d+)([+-]\d+)?\)/\z"
# The first ISO calendar date inside a text.
ISO_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
# Minute-precision timestamp text; single-digit fields are accepted.
MINUTE_FORMAT = "yyyy-M-d H:m"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of every kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")


def portal_date(c: Column) -> Column:
    """``/Date(ms[+-hhmm])/`` -> ``yyyy-MM-dd HH:mm UTC``.

    The offset is ignored and seconds are dropped.  NULL and ``''`` become
    NULL; any other text, a negative epoch included, passes through unchanged.
    """
    millis = F.regexp_extract(c, PORTAL_DATE_PATTERN, 1).try_cast("long")
    rendered = F.concat(
        F.date_format(F.timestamp_millis(millis), "yyyy-MM-dd HH:mm"), F.lit(" UTC")
    )
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(c.rlike(PORTAL_DATE_PATTERN) & millis.isNotNull(), rendered)
        .otherwise(c)
    )


def date_part(c: Column) -> Column:
    """The first ``yyyy-MM-dd`` inside the text as a date; NULL if none or invalid."""
    found = F.nullif(F.regexp_extract(c, ISO_DATE_PATTERN, 1), F.lit(""))
    return F.try_to_date(found, "yyyy-MM-dd")


def utc_minute(c: Column) -> Column:
    """Parse a UTC minute text (``yyyy-MM-dd HH:mm``, with or without `` UTC``); NULL on failure."""
    cleaned = strip_ws(F.replace(c, F.lit(" UTC"), F.lit("")))
    return F.try_to_timestamp(F.nullif(cleaned, F.lit("")), F.lit(MINUTE_FORMAT))


def utc_or_iso(c: Column) -> Column:
    """A minute text if it ends in ``UTC``, else an ISO 8601 timestamp; NULL on failure."""
    return F.when(c.endswith("UTC"), utc_minute(c)).otherwise(
        F.try_to_timestamp(F.nullif(strip_ws(c), F.lit("")))
    )
