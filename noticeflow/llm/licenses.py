"""Finds licence texts and notices by canonical digest lookup.

A text is brought into canonical form: small letters, no copyright lines, no punctuation, one spelling of
equivalent words.  The digest of an entire unit - the whole text, a paragraph or a line - is then joined with
the digests of known licence texts.  Nothing is matched in part, so a sentence about a licence is no licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known texts by SPDX id: the short notices that stand in files, and licences short enough to be repeated whole.
KNOWN_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "FSFAP",
        "Copying and distribution of this file, with or without modification, are permitted in any medium without "
        "royalty provided the copyright notice and this notice are preserved. This file is offered as-is, without "
        "any warranty.",
    ),
]

# Spellings that mean the same in a licence; the second is kept.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("per cent", "percent"),
    ("acknowledgement", "acknowledgment"), ("organisation", "organization"), ("favour", "favor"), ("judgement", "judgment"),
    ("merchantibility", "merchantability"), ("copyright owner", "copyright holder"), ("version v", "version "),
]

# The most known texts that are broadcast; more are joined by a shuffle.
BROADCAST_TEXTS = 10_000


def plain_lines(text: Column) -> Column:
    """Small letters and digits with single spaces, line by line; copyright lines become empty."""
    lines = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright|\(c\)|©)[^\n]*$", "")
    return F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " ")


def canonical(unit: Column) -> Column:
    """The canonical form of one unit of plain lines: on one line, with one spelling of equivalent words."""
    form = F.regexp_replace(unit, r"\s+", " ")
    for spelling, kept in EQUIVALENT:
        form = F.replace(form, F.lit(spelling), F.lit(kept))
    return F.trim(form)


def known_digests(spark: SparkSession, known: DataFrame | None = None) -> DataFrame:
    """Digests and lengths of known licence texts: ``known`` with ``license_id`` and ``text``, or ``KNOWN_TEXTS``."""
    known = known if known is not None else spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    form = canonical(plain_lines(F.col("text")))
    known = known.select("license_id", form.alias("form")).filter(F.col("form") != "")
    return known.select("license_id", F.sha2("form", 256).alias("digest"), F.length("form").alias("length")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each licence and kind of unit in a document: ``doc_id``, ``license_id``, ``unit``.

    ``unit`` is ``text`` when the whole text is the licence, else ``paragraph`` (of several lines) or
    ``line``.  NULL and empty texts, and texts without a known licence, give no rows; repeated rows give
    theirs each.  Other columns are ignored.
    """
    digests = known_digests(docs.sparkSession, known)
    n_known, longest = digests.agg(F.count("*"), F.max("length")).first()
    if n_known <= BROADCAST_TEXTS:
        digests = F.broadcast(digests)
    # No longer unit can be a known text: equivalent spellings shorten a text by less than a fifth.
    longest = int(1.2 * (longest or 0)) + 10
    plain = F.col("plain")

    def units(kind: str, parts: Column) -> Column:
        short = F.filter(parts, lambda part: F.length(part) <= longest)
        return F.transform(short, lambda part: F.concat(F.lit(kind + " "), F.sha2(canonical(part), 256)))

    def spaced(text: Column) -> Column:
        return F.regexp_replace(text, r"\s+", " ")

    letters = F.length(F.replace(F.replace(plain, F.lit(" "), F.lit("")), F.lit("\n"), F.lit("")))
    whole = F.when(letters <= longest, units("text", F.array(spaced(plain))))
    lines = F.when(plain.contains("\n"), units("line", F.split(plain, "\n")))
    several = F.filter(F.split(plain, r"\n\s*\n"), lambda p: F.trim(p).contains("\n"))
    paragraphs = F.when(plain.rlike(r"\n[ \n]*\n"), units("paragraph", F.transform(several, spaced)))
    found = F.concat(*[F.coalesce(x, F.array().cast("array<string>")) for x in (whole, lines, paragraphs)])
    return (
        docs.filter(F.col("text").isNotNull())
        .select("doc_id", plain_lines(F.col("text")).alias("plain"))
        .select("doc_id", F.explode(F.array_distinct(found)).alias("found"))
        .select("doc_id", F.substring_index("found", " ", 1).alias("unit"), F.substring_index("found", " ", -1).alias("digest"))
        .join(digests, "digest").select("doc_id", "license_id", "unit")
    )
