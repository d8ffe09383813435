"""Quality rules: what a text consists of, compared with what texts of known languages consist of.

Two histograms describe a text: its characters by class, and how often it uses the most common words of each
language.  The references are the same histograms over all documents of a language.  A text whose
Jensen-Shannon distance to every language is large - tables, symbol noise, lists of rare words - is not kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.runtime import cut_lineage

# The most common words of a language describe it; each makes up at least this share of all its words.
COMMON_WORDS, LEAST_SHARE = 12, 0.005

# Words are counted by groups of their hashes first; most groups must be rarer than a common word.
WORD_GROUPS = 4096

# Texts of fewer words say too little about their distribution, and fail anyway.
LEAST_WORDS = 50

# The largest distance (0 to 1) to the nearest language that a kept text may have, by histogram.
MOST_DISTANCE = {"characters": 0.25, "words": 0.7}

# Bits for the place of a word; a row of 2 GB, the largest there is, holds no longer array of words.
PLACE_BITS = 27

_WHITE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[{characters}]+", "")).cast("long")


def _windows(words: Column) -> Column:
    """A 64-bit hash for each three neighbouring words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _placed(window: Column, place: Column) -> Column:
    """One number that sorts by the leading bits of a window's hash and then by its place in the text."""
    return F.shiftleft(F.shiftright(window, PLACE_BITS), PLACE_BITS).bitwiseOR(place.cast("long"))


def _place(placed: Column) -> Column:
    return placed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")


def _same(windows: Column, placed: Column, neighbour: Column) -> Column:
    """Whether two neighbours in that order are the same window; False beyond either end."""
    alike = F.shiftright(placed, PLACE_BITS) == F.shiftright(neighbour, PLACE_BITS)
    return F.coalesce(alike & (F.get(windows, _place(placed)) == F.get(windows, _place(neighbour))), F.lit(False))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITE}]+"), "")


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The most common words of each language, from all documents that name theirs.

    Only words of letters count.  A language whose words are all rare, or not parted by spaces, has none.

    The group of a common word is at least as common, so only the words of such groups are counted one by one:
    a corpus has far too many different words to shuffle them all.
    """
    if "lang" not in docs.columns:
        return {}
    words = docs.filter(F.col("lang").isNotNull()).select("lang", F.explode(_words(F.col("text"))).alias("word"))
    words = words.withColumn("group", F.pmod(F.xxhash64("word"), F.lit(WORD_GROUPS)))
    groups = cut_lineage(words.groupBy("lang", "group").count())
    totals = groups.groupBy("lang").agg(F.sum("count").alias("total"))
    is_common = F.col("count") >= LEAST_SHARE * F.col("total")
    # At most 1 / LEAST_SHARE groups per language.
    common_groups = groups.join(F.broadcast(totals), "lang").filter(is_common).drop("count")
    counts = words.join(F.broadcast(common_groups), ["lang", "group"]).groupBy("lang", "word", "total").count()
    often = counts.filter(is_common & F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    found: dict[str, list[str]] = {}
    # At most 1 / LEAST_SHARE rows per language.
    for r in sorted(often.collect(), key=lambda r: (-r["count"], r["word"])):
        own = found.setdefault(r["lang"], [])
        if len(own) < COMMON_WORDS:
            own.append(r["word"])
    return found


def text_statistics(docs: DataFrame, common: list[str] | None = None) -> DataFrame:
    """Counts of every whole text, one row per row of ``docs``; a NULL text counts as an empty one.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are the base
    counts, ``characters`` and ``common`` (uses of each of the given words) the two histograms.  ``lang`` is kept for the references.
    """
    common = common or []
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    text, words, windows = F.col("text"), F.col("words"), F.col("windows")
    split = docs.select("doc_id", lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", _words(F.col("text"))
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE}]"))
    size = F.length(text).cast("long")
    counted = split.select(
        "doc_id", "lang", F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (size - _without(text, _SYMBOLS)).alias("n_symbols"),
        lines.alias("lines"), size.alias("size"), (F.octet_length(text) - size).alias("wide"),
        (size - _without(text, r".,;:!?'\"()-")).alias("marks"), (size - _without(text, "0-9")).alias("digits"),
        F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(common)), "  "), F.lit(" ")).alias("used"),
        _windows(words).alias("windows"),
    )
    # Most short texts repeat nothing, which their distinct windows tell without sorting.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    counted = counted.withColumn("sorted", F.when(repeats, F.sort_array(F.transform(windows, _placed))))
    ordered = F.col("sorted")
    again = F.filter(ordered, lambda x, i: _same(windows, x, F.get(ordered, i - 1)) | _same(windows, x, F.get(ordered, i + 1)))
    counted = counted.withColumn("again", F.sort_array(F.transform(again, _place)))
    places = F.col("again")
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a["covered"] + F.least(p - a["last"], F.lit(3))).alias("covered"), p.alias("last")),
    )["covered"]
    in_words = [(F.length("used") - F.length(F.replace("used", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in common]
    letters = F.col("word_chars") - F.col("wide") - F.col("marks") - F.col("digits") - F.col("n_symbols")
    characters = [F.greatest(letters, F.lit(0)), "wide", "marks", "digits", "n_symbols", F.col("size") - F.col("word_chars")]
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in characters]).alias("characters"),
        F.array(*[c.cast("double") for c in in_words]).cast("array<double>").alias("common"),
    )


def language_references(statistics: DataFrame, n_common: int) -> DataFrame:
    """Per language, the mean histograms of its documents that have enough words: one row each."""
    def shares(name: str, size: int) -> Column:
        total = F.sum(F.aggregate(name, F.lit(0.0), lambda a, x: a + x))
        return F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))) / F.when(total > 0, total), F.lit(0.0)) for i in range(size)])

    long_enough = statistics.filter(F.col("lang").isNotNull() & (F.col("n_words") >= LEAST_WORDS))
    return long_enough.groupBy("lang").agg(shares("characters", 6).alias("characters"), shares("common", n_common).cast("array<double>").alias("common"))


def _distance(histogram: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram of ``total`` counts to fixed shares; 1 if it is empty."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(histogram, F.array(*map(F.lit, reference)), lambda n, q: part(n / total, q) + part(q, n / total))
    divergence = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2
    return F.when(total > 0, F.sqrt(F.greatest(divergence, F.lit(0.0)))).otherwise(1.0)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Per document the base counts, ``base_failed``, ``distance_characters``, ``distance_words`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated three-word windows.  Other
    documents are kept if some language is near in both histograms, or in characters if it has no common words.  Without any language to compare
    with (no document has ``lang``), only the base rules decide.  NULL and empty texts have no words and
    fail; repeated rows are each judged; other columns are ignored.
    """
    totals = {f"n_{name}": F.aggregate(name, F.lit(0.0), lambda a, x: a + x) for name in ("characters", "common")}
    of_language = common_words(docs)
    common = sorted({w for words in of_language.values() for w in words})
    statistics = cut_lineage(text_statistics(docs, common).withColumns(totals))
    references = language_references(statistics, len(common)).collect()  # one row per language
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    distances = [
        F.struct(_distance(F.col("characters"), F.col("n_characters"), r["characters"]).alias("characters"), _distance(F.col("common"), F.col("n_common"), r["common"]).alias("words") if r["lang"] in of_language else F.lit(None).cast("double").alias("words"))
        for r in references
    ]
    none = F.array().cast("array<struct<characters:double,words:double>>")
    judged = statistics.withColumn("distances", F.array(*distances) if distances else none)  # used several times, computed once
    near = F.exists("distances", lambda d: (d["characters"] <= MOST_DISTANCE["characters"]) & F.coalesce(d["words"] <= MOST_DISTANCE["words"], F.lit(True)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (near if distances else F.lit(True))).alias("kept"),
        F.array_min(F.transform("distances", lambda d: d["characters"])).alias("distance_characters"),
        F.array_min(F.transform("distances", lambda d: d["words"])).alias("distance_words"),
    )
