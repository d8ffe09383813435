"""Finds benchmark passages in documents with Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of each benchmark item.  A scan looks at the last
two words of the place where a pattern could end.  The shift table tells how many words to skip from
there, most often eight or nine.  Where it says none, the bucket of patterns that end in these two words is
compared with the document directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.runtime import cut_lineage

WINDOW = 10

# Text of benchmark items that is searched for in one pass; a larger benchmark takes several passes.
PASS_BYTES = 16_000_000

# Words are runs of ASCII letters, digits and any bytes beyond ASCII; capitals A-Z are made small.
_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class Patterns:
    """Patterns of one length: how far to skip behind a pair of words, and patterns by their last pair."""

    length: int
    shift: dict[tuple[bytes, bytes], int] = field(default_factory=dict)
    buckets: dict[tuple[bytes, bytes], dict[tuple[bytes, ...], set[int]]] = field(default_factory=dict)

    def add(self, pattern: tuple[bytes, ...], item: int) -> None:
        padded = (b"", *pattern)  # so that a pattern of one word has a pair too
        for end in range(1, self.length + 1):
            pair = (padded[end - 1] if self.length > 1 else b"", padded[end])
            if end > 1 or self.length == 1:
                self.shift[pair] = min(self.shift.get(pair, self.length), self.length - end)
        self.buckets.setdefault(pair, {}).setdefault(pattern, set()).add(item)

    def search(self, words: list[bytes], hit: bytearray, items: set[int]) -> None:
        """Mark the words inside occurrences and collect their items."""
        length, shift, n = self.length, self.shift, len(words)
        furthest = max(1, length - 1)
        at = length - 1
        while at < n:
            pair = (words[at - 1] if length > 1 else b"", words[at])
            skip = shift.get(pair, furthest)
            if skip:
                at += skip
                continue
            begin = at - length + 1
            found = self.buckets[pair].get(tuple(words[begin : at + 1]))
            if found:
                hit[begin : at + 1] = b"\1" * length
                items |= found
            at += 1


def compile_patterns(items: list[tuple[int, str | None]], window: int = WINDOW, least: int = 1) -> list[Patterns]:
    """All windows of the items; an item of fewer words is one window if it has ``least`` words."""
    by_length: dict[int, Patterns] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length >= max(1, least):
            patterns = by_length.setdefault(length, Patterns(length))
            for at in range(len(words) - length + 1):
                patterns.add(tuple(words[at : at + length]), item)
    return [by_length[k] for k in sorted(by_length)]


def _search_pass(found: DataFrame, patterns: list[Patterns]) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(patterns)  # of at most about PASS_BYTES of items

    @F.pandas_udf("n_words long, hit binary, items array<long>")
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, hits, known in batches:
            rows = []
            for text, before, items in zip(texts, hits, known, strict=True):
                words = words_of(text)
                hit, own = bytearray(before or len(words)), set(items if items is not None else ())
                for p in shared.value:
                    p.search(words, hit, own)
                rows.append((len(words), bytes(hit) if own else None, sorted(own)))
            yield pd.DataFrame(rows, columns=["n_words", "hit", "items"])

    return found.withColumn("found", search("text", "found.hit", "found.items"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least: int = 1, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_hit`` and the ids of the ``items`` that occur in it.

    ``benchmark`` has ``item_id`` and ``text``.  A word is hit if it lies inside an occurrence of a
    window.  NULL and empty texts have no words, on either side; an empty benchmark hits nothing;
    repeated rows are each searched.  Other columns are ignored.  The patterns are broadcast in parts of
    about ``pass_bytes``: a larger benchmark is searched in several passes, each of which adds to what the earlier ones found.
    """
    found = _searched(docs.select("doc_id", "text"), benchmark, window, least, pass_bytes)
    hit = F.length(F.hex("found.hit")) - F.length(F.replace(F.hex("found.hit"), F.lit("01"), F.lit("1")))
    return found.select("doc_id", "found.n_words", F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"), "found.items")


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, least: int, pass_bytes: int) -> DataFrame:
    texts = benchmark.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / pass_bytes))
    found = docs.withColumn("found", F.lit(None).cast("struct<n_words: bigint, hit: binary, items: array<bigint>>"))
    for k in range(passes):
        part = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        found = _search_pass(found, compile_patterns([tuple(r) for r in part.collect()], window, least))
        if passes > 1:
            found = cut_lineage(found)
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no full window of a benchmark item occurs, with their columns as they are.

    Items shorter than a window are not looked for here: a phrase of a few words also occurs in
    documents that have nothing to do with the benchmark.
    """
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    found = _searched(packed, benchmark, window, window, PASS_BYTES)
    return found.filter(F.size("found.items") == 0).select("row.*")
