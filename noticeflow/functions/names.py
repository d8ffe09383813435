"""File and folder name expressions: safe names, store segments, slugs and sequence prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not allowed in file names on common file systems.
UNSAFE_NAME_CHARS = r'[<>:"/\\|?*]'
# The same plus control characters, for blob-store path segments.
UNSAFE_SEGMENT_CHARS = r'[<>:"/\\|?*\x00-\x1f]'


def safe_name(c: Column, max_len: int) -> Column:
    """Replace each unsafe character by ``_``, then cut to ``max_len`` characters."""
    return F.substring(F.regexp_replace(c, UNSAFE_NAME_CHARS, "_"), 1, max_len)


def safe_segment(c: Column, max_len: int = 200) -> Column:
    """A store path segment: unsafe and control characters -> ``_``, runs collapsed, ends trimmed."""
    s = F.regexp_replace(c, UNSAFE_SEGMENT_CHARS, "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.substring(s, 1, max_len)


def slug(c: Column, max_len: int) -> Column:
    """Everything but word characters and ``-`` becomes ``_``; cut to ``max_len``."""
    return F.substring(F.regexp_replace(c, r"(?U)[^\w-]", "_"), 1, max_len)


def seq_prefix(n: Column) -> Column:
    """A 1-based index padded to at least three digits (``lpad`` would truncate 1000)."""
    return F.format_string("%03d", n)


def file_stem(name: Column) -> Column:
    """A file name without its last extension (a leading dot is not an extension)."""
    return F.regexp_replace(name, r"(?<=.)\.[^.]*$", "")


def file_ext(name: Column) -> Column:
    """Lower-cased text after the last dot of a file name, ``''`` if there is no dot."""
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def last_segment(path: Column) -> Column:
    """The last ``/``-separated segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_name(path: Column) -> Column:
    """The name of a path's parent folder."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
