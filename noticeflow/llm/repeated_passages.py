"""Removal of passages that stand elsewhere in the corpus too, by relative Lempel-Ziv parsing.

A passage is repeated if 35 or more consecutive words of it also stand elsewhere, in the same document or another.

1. The corpus is its own reference.  It is cut into blocks so that equal runs of 35 words meet: such a run belongs to the
   least of its five-word hashes, its anchor, wherever it stands.
2. Each block is indexed and its texts are factored against the index: from a run that stands elsewhere, the factor
   goes on as long as its source does.  Where a factor ends, the next run is looked up anew, so none
   that crosses the boundary is missed.
3. The factors are joined to the documents as spans and cut out.

Anchors that very many texts share would make some blocks too large.  Runs with such an anchor are dealt by their own
hash, and the most frequent runs are known to repeat, so they go to every task in a list of bounded length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.words import WordCodes, run_hashes, running_least, text_parts

WINDOW = 35  # words
ANCHOR = 5

# An anchor or a run is frequent if it occurs so often; the most frequent ones, up to the second number, go to every task.
FREQUENT, FREQUENT_LISTED = 1000, 1_000_000

# Characters of text that one reference block holds on average.
BLOCK_CHARS = 2_000_000

_NONE = np.empty(0, np.int64)
_PIECES = "doc_id long, text_key long, block_key long, start long, runs binary"
_SPANS = "doc_id long, text_key long, start long, stop long"


def _listed(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values a sorted table has."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Runs:
    """All runs of 35 words of some texts: their hashes, anchors, texts and places."""

    def __init__(self, texts: list[bytes], coder: WordCodes):
        codes, self.n_words = coder(texts)
        first = np.cumsum(self.n_words) - self.n_words
        n = np.maximum(0, self.n_words - WINDOW + 1)
        self.text = np.repeat(np.arange(len(texts)), n)
        self.start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = self.start + first[self.text]  # runs across two texts are left out
        self.hash = self.anchor = _NONE
        if len(at):
            self.hash = run_hashes(codes, WINDOW)[at].view(np.int64)
            self.anchor = running_least(run_hashes(codes, ANCHOR), WINDOW - ANCHOR + 1)[at].view(np.int64)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """The batches in parts of even size, with their texts in UTF-8."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        for part in text_parts(np.fromiter(map(len, texts), np.int64, len(texts))):
            yield batch.iloc[part], texts[part]


def _changes(*values: np.ndarray) -> np.ndarray:
    """Where stretches of equal values begin."""
    if not len(values[0]):
        return _NONE
    differ = np.any([v[1:] != v[:-1] for v in values], axis=0)
    return np.flatnonzero(np.append(True, differ))


def _frequent(docs: DataFrame, values: Callable[[Runs], np.ndarray], least: int) -> np.ndarray:
    """The values that ``values`` gives at least so often over all texts, sorted."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = WordCodes()
        for _, texts in _parts(batches):
            value, n = np.unique(values(Runs(texts, coder)), return_counts=True)
            yield pd.DataFrame({"value": value, "n": n})

    counts = docs.select("text").mapInPandas(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    most = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "value").limit(FREQUENT_LISTED)
    return np.sort(most.select("value").toPandas()["value"].to_numpy(np.int64))


def factor_block(block: pd.DataFrame) -> pd.DataFrame:
    """Spans of words in a block's texts that its index has elsewhere too."""
    runs = np.frombuffer(b"".join(block["runs"]), np.int64)
    ends = np.cumsum(block["runs"].str.len().to_numpy() // 8)
    order = np.argsort(runs, kind="stable")
    first = _changes(runs[order])
    last = np.append(first, len(runs))[1:] - 1
    # The source of a run is its next occurrence; that of the last one is the first.
    source = np.empty(len(runs), np.int64)
    source[order[:-1]] = order[1:]
    source[order[last]] = order[first]
    repeated = np.flatnonzero(source != np.arange(len(runs)))
    spans, at = [], 0
    piece_of = np.searchsorted(ends, repeated, side="right")
    begins = np.append(0, ends[:-1])
    for i, piece in zip(repeated.tolist(), piece_of.tolist(), strict=True):
        if i < at:  # inside the factor before
            continue
        end, other = int(ends[piece]), int(source[i])
        length = min(end - i, len(runs) - other)
        differ = runs[i : i + length] != runs[other : other + length]
        at = i + (int(differ.argmax()) if differ.any() else length)
        start = i - int(begins[piece])
        if spans and spans[-1][0] == piece and spans[-1][2] >= start:
            spans[-1][2] = start + at - i
        else:
            spans.append([piece, start, start + at - i])
    found = np.array(spans, np.int64).reshape(-1, 3)
    out = block.iloc[found[:, 0]][["doc_id", "text_key", "start"]].reset_index(drop=True)
    out["stop"] = out["start"] + found[:, 2] + WINDOW - 1
    out["start"] += found[:, 1]
    return out


def _without(words: list[bytes], spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """The number of words, how many of them lie in the spans, and the others joined by spaces."""
    kept, at = [], 0
    for start, stop in sorted(spans):
        kept += words[at:start]
        at = max(at, stop)
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def _text_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def repeated_spans(docs: DataFrame, crowded: np.ndarray, known: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_key`` and the words ``start`` to ``stop`` (exclusive) of repeated passages.

    Runs with a ``crowded`` anchor are dealt by themselves; those in ``known`` are left to the caller.
    """
    spark = docs.sparkSession
    lists = spark.sparkContext.broadcast((crowded, known))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, (crowded, known) = WordCodes(), lists.value
        for rows, texts in _parts(batches):
            runs = Runs(texts, coder)
            left = np.flatnonzero(~_listed(runs.hash, known))
            own, anchor, text, start = runs.hash[left], runs.anchor[left], runs.text[left], runs.start[left]
            key = np.where(_listed(anchor, crowded), own, anchor)
            # A piece is a stretch of neighbouring runs of one text with one key.
            first = _changes(key, text, start - np.arange(len(start)))
            data, ends = own.tobytes(), np.append(first, len(own))[1:]
            out = rows[["doc_id", "text_key"]].iloc[text[first]].reset_index(drop=True)
            out["block_key"], out["start"] = key[first], start[first]
            out["runs"] = [data[8 * i : 8 * j] for i, j in zip(first.tolist(), ends.tolist(), strict=True)]
            yield out.astype({"doc_id": "Int64"})

    blocks = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    pieces = _text_key(docs).mapInPandas(cut, _PIECES).withColumn("block", F.pmod("block_key", F.lit(blocks))).drop("block_key")
    return pieces.groupBy("block").applyInPandas(factor_block, _SPANS)


def without_repeated_passages(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``n_words``, how many are repeated (``n_removed``) and the ``kept`` text.

    Kept words are joined by single spaces.  Every occurrence of a repeated passage goes, the first one too.  Repeated
    rows repeat each other's passages.  NULL texts, empty ones and those under 35 words lose nothing; other columns are ignored.
    """
    crowded = _frequent(docs, lambda runs: runs.anchor[_changes(runs.anchor, runs.text)], frequent)
    known = _NONE
    if len(crowded):
        listed = docs.sparkSession.sparkContext.broadcast(crowded)
        known = _frequent(docs, lambda runs: runs.hash[_listed(runs.anchor, listed.value)], frequent)
    lists = docs.sparkSession.sparkContext.broadcast(known)

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, known = WordCodes(), lists.value
        for rows, texts in _parts(batches):
            gone = [[] if s is None else list(zip(s, e, strict=True)) for s, e in zip(rows["starts"], rows["stops"], strict=True)]
            if len(known):
                runs = Runs(texts, coder)
                at = np.flatnonzero(_listed(runs.hash, known))
                first = _changes(runs.text[at], runs.start[at] - np.arange(len(at)))
                last = np.append(first, len(at))[1:] - 1
                for i, start, stop in zip(runs.text[at[first]], runs.start[at[first]], runs.start[at[last]] + WINDOW, strict=True):
                    gone[i].append((start, stop))
            out = [_without(text.split(), spans) for text, spans in zip(texts, gone, strict=True)]
            out = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
            out.insert(0, "doc_id", rows["doc_id"].astype("Int64").to_numpy())
            yield out

    spans = repeated_spans(docs, crowded, known).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "spans")
    joined = _text_key(docs).join(spans, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")), "left")
    joined = joined.select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    return joined.mapInPandas(cut_out, "doc_id long, n_words long, n_removed long, kept string")
