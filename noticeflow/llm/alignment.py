"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

A byte-level vocabulary (A) and a sentence-piece model (B) cut every text into tokens.  Where tokens of both end
at the same byte, a group ends: the smallest runs of A and B tokens that stand for the same bytes.  The last two
tokens of a group are linked.

The ends of both are two ascending lists, and merging them finds the groups.  Merge-path partitioning cuts that
merge into pieces of equal work, however the texts are sized: a binary search on each diagonal tells how many ends of
A and of B come before it.  Each piece finds its shared ends by itself, and an end that falls on a cut is stitched.

Links tell how the vocabularies translate into each other, so they are counted over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.bpe import SPLIT, TokenAutomaton
from noticeflow.runtime import cut_lineage, work_path

# Ends that one piece merges.
PIECE = 1 << 16

# Characters of the texts that are aligned together.
BATCH_CHARS = 1 << 20

# Link counts that every task gets, the most frequent first; texts with other links look these up by a join.
FREQUENT = 1_000_000

# The splitting pattern of A needs a stack as deep as a run of white space is long; longer runs go through the automaton.
LONGEST_WHITE_RUN = 100_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Cuts of the merge of two ascending arrays into pieces of ``size``: how much of each comes before every cut.

    Of two equal values, that of ``a`` comes first.
    """
    cut = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, cut - len(b)), np.minimum(cut, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # With `middle` values of a before the cut, the next of a still belongs there if the last of b is larger.
        other = np.clip(cut - middle - 1, 0, max(0, len(b) - 1))
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[other])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low, cut - low


def shared_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two strictly ascending arrays share stand in each of them."""
    if not len(a) or not len(b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cuts_a, cuts_b = merge_pieces(a, b, size)
    in_a, in_b = [], []
    for i, i_end, j, j_end in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False):
        if i and j < len(b) and a[i - 1] == b[j]:  # the cut fell between two equal ends
            in_a.append([i - 1])
            in_b.append([j])
        _, own_a, own_b = np.intersect1d(a[i:i_end], b[j:j_end], assume_unique=True, return_indices=True)
        in_a.append(own_a + i)
        in_b.append(own_b + j)
    return np.concatenate(in_a).astype(np.int64), np.concatenate(in_b).astype(np.int64)


class TokenizerPair:
    """Both tokenizers with the bytes of their tokens; each worker loads its own from the files' contents."""

    def __init__(self, merges: list[tuple[int, int, int]], labels: list[bytes], model: bytes):
        self.arguments = merges, labels, model
        ranks = {label: i for i, label in enumerate(labels) if label}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = labels
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in side], np.int64) for side in (self.bytes_a, self.bytes_b))
        # Ids as they are written inside a group and at the end of one side of it.
        self.written = [f"{i}{mark}" for side, last in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(side)) for mark in (",", last)]

    @classmethod
    def from_files(cls, vocabulary: str, model: str) -> TokenizerPair:
        """A from a byte-level ``tokenizers`` JSON file whose ids follow the order of its merges, B from a sentence-piece model."""
        automaton = TokenAutomaton.from_file(vocabulary)
        made = [ab for _, _, ab in automaton.merges]
        if made != sorted(made):
            raise ValueError(f"token ids of {vocabulary} don't follow the order of its merges")
        special = set(automaton.special.values())
        labels = [b"" if i in special else label for i, label in enumerate(automaton.labels)]
        with open(model, "rb") as file:
            return cls(automaton.merges, labels, file.read())

    def __reduce__(self):
        return TokenizerPair, self.arguments

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both; none where either doesn't give the text's bytes back."""
        if not text:
            return [], []
        whole = " " + text
        if len(text) > LONGEST_WHITE_RUN and re.search(r"\s{%d}" % LONGEST_WHITE_RUN, text):
            a = TokenAutomaton(self.arguments[0], self.bytes_a, {}).encode(whole)
        else:
            a = self.a.encode_ordinary(whole)
        b, expected = self.b.encode(text), whole.encode()
        same = b"".join([self.bytes_b[i] for i in b]) == expected and b"".join([self.bytes_a[i] for i in a]) == expected
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """Token numbers, groups and links of each text."""
        encoded = [self._encode(t) for t in texts]
        n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
        a, b = (np.array([i for e in encoded for i in e[side]], np.int64) for side in (0, 1))
        # Both sides of a text have the same bytes, so the texts can be merged as if they were one.
        last_a, last_b = shared_ends(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))
        links = a[last_a] << 32 | b[last_b]
        stop_a, stop_b = np.cumsum(n_a), np.cumsum(n_b)
        stop = np.searchsorted(last_a, stop_a)
        written = self._written(a, b, last_a, last_b)
        groups, found, at, first = [], [], 0, 0
        for i, (to, end) in enumerate(zip(stop.tolist(), (stop_a + stop_b).tolist(), strict=True)):
            groups.append("".join(written[at:end])[:-1])
            found.append(links[first:to])
            at, first = end, to
        return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": [len(f) for f in found], "groups": groups, "links": found})

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """All ids as text, group by group, with A's before B's."""
        codes = np.empty(len(a) + len(b), np.int64)
        for ids, last, other, start, before in ((a, last_a, last_b, 0, True), (b, last_b, last_a, 2 * len(self.bytes_a), False)):
            marks = np.zeros(len(ids), np.int64)
            marks[last] = 1
            group = np.cumsum(marks) - marks
            # Before the tokens of A stand B's of earlier groups, before those of B also A's of their own.
            passed = np.append(0, other + 1)[group if before else group + 1]
            codes[np.arange(len(ids)) + passed] = start + 2 * ids + marks
        return [self.written[c] for c in codes.tolist()]


def align(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Per document: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, the ``groups`` and their ``links``.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``.  A link is ``a << 32 | b`` of the tokens that end a group.  A is
    applied to a space and the text, since B adds one.  Texts that are NULL or empty, and those whose bytes either
    tokenizer changes, have no tokens.  Repeated rows are aligned each for itself; other columns are ignored.
    """
    pair = docs.sparkSession.sparkContext.broadcast(TokenizerPair.from_files(vocabulary, model))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = (batch["text"].str.len().fillna(0).cumsum() // BATCH_CHARS).to_numpy()
            for _, rows in batch.groupby(part):
                out = pair.value.align([t if isinstance(t, str) else None for t in rows["text"]])
                out.insert(0, "doc_id", rows["doc_id"].astype("Int64").to_numpy())
                yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(aligned, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, how often the corpus has it (``n``), and whether no other link of its B token is more frequent (``best``)."""
    counts = cut_lineage(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")))
    token = F.col("link").bitwiseAND(0xFFFFFFFF).alias("b")
    most = counts.groupBy(token).agg(F.max("n").alias("most"))
    return cut_lineage(counts.select("link", "n", token).join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best")))


def with_link_counts(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` (links that are the best of their B token) and ``count_sum``.

    The texts are encoded once: what ``align`` found is written to the shared work folder and read again.
    """
    spark = aligned.sparkSession
    path = work_path(spark, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = link_counts(rows)
    all_known = counts.count() <= frequent
    top = counts if all_known else counts.orderBy(F.desc("n"), "link").limit(frequent)
    known = top.toPandas().sort_values("link")
    table = spark.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("link", "n", "best")))

    @F.pandas_udf("n_best long, count_sum long, rest array<long>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        link, n, best = table.value
        for arrays in batches:
            found = []
            for links in arrays:
                at = np.minimum(np.searchsorted(link, links), max(0, len(link) - 1))
                hit = link[at] == links if len(link) else np.zeros(len(links), bool)
                found.append((int(best[at[hit]].sum()), int(n[at[hit]].sum()), links[~hit]))
            yield pd.DataFrame(found, columns=["n_best", "count_sum", "rest"])

    out = rows.withColumn("n_links", F.size("links").cast("long")).withColumn("found", look_up("links")).drop("links")
    if all_known:
        return out.select(*[c for c in out.columns if c not in ("row", "found")], "found.n_best", "found.count_sum")
    out = cut_lineage(out)
    rest = out.select("row", F.explode("found.rest").alias("link")).join(counts, "link")
    rest = rest.groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
    out = out.join(rest, "row", "left")
    return out.select(
        *[c for c in out.columns if c not in ("row", "found", "more_best", "more")],
        (F.col("found.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )
