"""Byte-pair encoding and decoding with a deterministic tokenization automaton.

The merge rules are compiled into an automaton over tokens whose paths are exactly the correct
tokenizations.  It starts with one state and an arc for every byte.  Each rule ``(a, b) -> ab`` then
adds one gadget: wherever ``a`` may be read, ``ab`` may be read too and leads where ``b`` led, and the
state behind ``a`` is replaced by a copy without the arc ``b``.  After the last rule a state is
fully determined by the last token read, and its missing arcs are those that rules removed.

A word is encoded by reading it from left to right with the longest arc that its state has,
stepping back where no arc fits.  Decoding emits the byte label of each arc.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How a byte-level tokenizer splits a text into words before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Entries each worker remembers of words and of arcs before it starts afresh.
REMEMBERED = 250_000

# Bytes by which the arcs that may come next are looked up.
BEGINNING = 5


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """The compiled merge rules of one vocabulary file, with its special tokens."""

    def __init__(self, merges: list[tuple[int, int, int]], labels: list[bytes], special: dict[str, int]):
        self.merges, self.labels, self.special = merges, labels, special
        self._compile()

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        """Read a ``tokenizers`` JSON file of the byte-level kind."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, byte_of = spec["model"]["vocab"], _byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            labels[i] = bytes(byte_of[c] for c in token)
        for token, i in special.items():
            labels[i] = token.encode()
        merges = []
        for rule in spec["model"]["merges"]:
            a, b = rule.split(" ") if isinstance(rule, str) else rule
            merges.append((vocab[a], vocab[b], vocab[a + b]))
        return cls(merges, labels, special)

    def __reduce__(self):
        return TokenAutomaton, (self.merges, self.labels, self.special)

    def _compile(self) -> None:
        never = len(self.merges)
        made = {c for _, _, c in self.merges}
        special = set(self.special.values())
        # What a token inherits: arcs that lead into its left part, and arcs missing behind its right part.
        self.starts = {i: ((i, never),) for i, x in enumerate(self.labels) if i not in made and i not in special and x}
        self.ends = dict(self.starts)
        self.removed: dict[tuple[int, int], int] = {}
        for rule, (a, b, ab) in enumerate(self.merges):
            if ab not in self.starts:
                self.starts[ab] = ((ab, never), (a, rule), *self.starts[a][1:])
                self.ends[ab] = ((ab, never), (b, rule), *self.ends[b][1:])
            self.removed[a, b] = rule
        self.arcs = {self.labels[i]: i for i in self.starts}
        # For each beginning of up to five bytes, the arcs that may follow it, longest first: their lengths,
        # and the arc itself where the beginning already tells it.
        self.beginnings: dict[bytes, list[tuple[int, int | None]]] = {}
        for label in self.arcs:
            self.beginnings.setdefault(label[:BEGINNING], [])
        longer: dict[bytes, set[int]] = {}
        for label in self.arcs:
            if len(label) > BEGINNING:
                longer.setdefault(label[:BEGINNING], set()).add(len(label))
        for start, found in self.beginnings.items():
            found += [(size, None) for size in sorted(longer.get(start, ()), reverse=True)]
            found += [(size, self.arcs[start[:size]]) for size in range(len(start), 0, -1) if start[:size] in self.arcs]
        self.next_arcs = dict(self.beginnings)
        self.known: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.pieces_before: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(SPLIT).findall
        self.white_runs = regex.compile(r"\s{2,}").finditer
        self.special_split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.decimal = [str(i) for i in range(len(self.labels))]

    def has_arc(self, last: int, token: int) -> bool:
        """Whether the state behind ``last`` has an arc ``token``."""
        found = self.known.get(last << 20 | token)
        if found is None:
            found = not any(
                (rule := self.removed.get((x, y))) is not None and rule < copied and rule <= added
                for x, copied in self.ends[last]
                for y, added in self.starts[token]
            )
            if len(self.known) >= 4 * REMEMBERED:
                self.known.clear()
            self.known[last << 20 | token] = found
        return found

    def _arcs_from(self, start: bytes) -> list[tuple[int, int | None]]:
        """The arcs that may follow a beginning which no longer arc has, remembered for the next time."""
        if len(self.next_arcs) >= 2 * REMEMBERED:
            self.next_arcs = dict(self.beginnings)
        shorter = start
        while (found := self.beginnings.get(shorter)) is None:
            shorter = shorter[:-1]
        self.next_arcs[start] = found
        return found

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The token ids of one word, by transitions of the automaton."""
        arcs, next_arcs, known, n = self.arcs, self.next_arcs, self.known, len(word)
        path: list[int] = []
        dead: set[int] = set()
        at, last, longest = 0, -1, n
        while at < n:
            start = word[at : at + BEGINNING]
            for size, token in next_arcs.get(start) or self._arcs_from(start):
                end = at + size
                if end > n or size > longest or end in dead:
                    continue
                if token is None and (token := arcs.get(word[at:end])) is None:
                    continue
                if last >= 0:
                    free = known.get(last << 20 | token)
                    if not (self.has_arc(last, token) if free is None else free):
                        continue
                path.append(token)
                at, last, longest = end, token, n
                break
            else:  # no arc leads on from here: take a shorter one before
                dead.add(at)
                longest = len(self.labels[path.pop()])
                at -= longest
                longest -= 1
                last = path[-1] if path else -1
        return tuple(path)

    def encode(self, text: str | None) -> list[int]:
        """The token ids of a whole text; none for a missing or empty one."""
        ids: list[int] = []
        at = 0
        for found in self.special_split.finditer(text or ""):
            self._encode_plain(text[at : found.start()], ids)
            ids.append(self.special[found.group()])
            at = found.end()
        self._encode_plain(text[at:] if at else text or "", ids)
        return ids

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        """Encode a text without special tokens.

        Where white space is single, a space always begins a word, so the pieces between spaces are
        encoded each for itself and remembered.  Of a longer run, only the last character can belong
        to the next word, and only if it is a space.
        """
        at = 0
        for run in self.white_runs(text):
            self._encode_spaced(text[at : run.start()], ids)
            at = run.end()
            if at < len(text):
                at -= 1
            ids += self._encode_piece(text[run.start() : at])
            if at < len(text) and text[at] != " ":
                ids += self._encode_piece(text[at])
                at += 1
        self._encode_spaced(text[at:] if at else text, ids)

    def _encode_spaced(self, text: str, ids: list[int]) -> None:
        first, *rest = text.split(" ")
        if first:
            ids += self._encode_piece(first)
        pieces, before, extend = self.pieces, self.pieces_before, ids.extend
        for piece in rest:
            tokens = pieces.get(piece)
            if tokens is None:
                tokens = before.get(piece)
                if tokens is None:
                    tokens = self._encode_piece(" " + piece)
                if len(piece) < 64:
                    pieces[piece] = tokens
            extend(tokens)
        if len(pieces) >= REMEMBERED:  # those in use return from here
            self.pieces, self.pieces_before = {}, pieces

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        """The token ids of a piece, word by word; a word behind a space is remembered as the piece that it would be alone."""
        words, pieces, before, tokens = self.words, self.pieces, self.pieces_before, ()
        for word in self.split(piece):
            spaced = word[0] == " " and len(word) > 1
            name, known = (word[1:], pieces) if spaced else (word, words)
            found = known.get(name)
            if found is None and spaced:
                found = before.get(name)
            if found is None:
                found = self.encode_word(word.encode())
                if len(word) < 64:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    known[name] = found
            tokens = tokens + found if tokens else found
        return tokens

    def decode(self, ids) -> str:
        """The text that token ids stand for; bytes that are no UTF-8 become U+FFFD."""
        labels = self.labels
        return b"".join([labels[i] for i in ids]).decode("utf-8", "replace")


def encoder(spark: SparkSession, vocabulary: str):
    """A column function from texts to arrays of token ids.

    The automaton is broadcast; its size depends on the vocabulary file alone.
    """
    automaton = spark.sparkContext.broadcast(TokenAutomaton.from_file(vocabulary))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array(automaton.value.encode(t), dtype=np.int32) for t in texts], dtype=object)

    return encode


def decoder(spark: SparkSession, vocabulary: str):
    """A column function from arrays of token ids to texts; a missing array gives an empty text."""
    automaton = spark.sparkContext.broadcast(TokenAutomaton.from_file(vocabulary))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield pd.Series([automaton.value.decode(ids if ids is not None else ()) for ids in arrays], dtype=object)

    return decode


def encode_documents(docs: DataFrame, vocabulary: str, text: str | Column = "text") -> DataFrame:
    """``doc_id`` and the token ids (``ids``) of every whole text; NULL and empty texts have none.

    Repeated rows are encoded each for itself, and other columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", encoder(docs.sparkSession, vocabulary)(text).alias("ids"))


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the text decoded from them.

    Both digests are lower-case SHA-256: ``ids_sha256`` of the decimal ids joined by commas,
    ``decoded_sha256`` of the decoded text in UTF-8.  The ids stay inside the task that made them.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(TokenAutomaton.from_file(vocabulary))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            coder, rows = automaton.value, []
            for text in texts:
                ids = coder.encode(text)
                decimal = coder.decimal
                listed = ",".join([decimal[i] for i in ids]).encode()
                decoded = coder.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("r")).select("doc_id", "r.*")
