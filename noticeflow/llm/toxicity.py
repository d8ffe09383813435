"""Toxicity scores from a weighted finite-state grammar over clauses.

Insults are word stems with weights learned from labelled documents.  Small transducers read each clause
word by word: one emits the weight of insults, one completes threats (intent, violence, target), and
the negation, reported-speech and target transducers scale what an insult adds.  "You are an X" thus weighs more than
"X", and "not an X" or "they called it X" weighs less.  A document's score comes from the sum over its
clauses.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.ngrams import held_out

# Closed word classes of the grammar, in English, German, French and Spanish.
CLASSES = {
    "negation": "not never no isn't aren't kein keine nicht nie pas jamais nunca",
    "reporting": "said says called quoted wrote sagte nannte schrieb dit appelé écrit dijo llamó escribió",
    "target": "you your they he she du ihr euch tu vous toi tú usted ustedes",
    "intent": "will gonna shall werde werden vais va voy vamos",
    "violence": "kill hurt murder destroy töten umbringen tuer détruire matar destruir",
}

# Words after which a negation or a reporting verb no longer covers what follows.
REACH = 3

SCALE = {"negation": 0.3, "reporting": 0.5, "target": 1.25}
THREAT = 6.0

# Bytes of the stems that are tried; a trailing zero byte marks the end of a word.
SHORTEST, LONGEST = 4, 14

# About how many documents of each label the stems are learned from, and the most stems kept.
SAMPLE_PER_LABEL = 6000
MOST_STEMS = 5000

# A stem that fewer toxic documents hold may do so by chance.
LEAST_DOCUMENTS = 5

_WORD_BYTES = bytes(c if chr(c).isalpha() and c < 0x80 or c >= 0x80 or c == 0x27 else 0x20 for c in range(256))
_CLAUSE = re.compile(rb"[.!?;:\n]+")
_CLASS_OF = {word.encode(): name for name, words in CLASSES.items() for word in words.split()}


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _stems(word: bytes) -> Iterator[bytes]:
    whole = word + b"\0"
    for size in range(SHORTEST, min(LONGEST, len(whole)) + 1):
        yield whole[:size]
    if len(whole) > LONGEST:
        yield whole


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by stem, and the log-odds of a document without any."""

    stems: dict[bytes, float]
    prior: float


def select_stems(counts: dict[bytes, tuple[int, int]], toxic: int, clean: int, least_weight: float = 3.0) -> dict[bytes, float]:
    """The stems to keep, from the number of toxic and clean documents that hold each.

    Of stems that begin alike, the longest that still covers nearly all uses stands for them, so a
    stem is a whole word unless different endings occur.
    """
    weight = {s: float(np.log(t / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))) for s, (t, c) in counts.items()}
    marked = {s: t for s, (t, _) in counts.items() if weight[s] >= least_weight}
    longer: Counter = Counter()
    for s, t in marked.items():
        longer[s[:-1]] = max(longer[s[:-1]], t)
    kept: dict[bytes, float] = {}
    for s in sorted(marked, key=len):
        if longer[s] < 0.9 * marked[s] and not any(s[:i] in kept for i in range(SHORTEST, len(s))):
            kept[s] = min(weight[s], 8.0)
    return kept


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn insult stems from ``labels.toxic`` (0 or 1) of documents outside the held-out fifth.

    About ``per_label`` documents of each label are used, chosen by a hash of their id.  Stems are
    counted in the tasks and added up by Spark; at most ``MOST_STEMS`` reach the driver.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    numbers = {r["toxic"]: r["count"] for r in known.filter(~held_out()).groupBy("toxic").count().collect()}
    toxic, clean = numbers.get(1, 0), numbers.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, 6.0 if toxic else -6.0)
    rate = {k: min(1.0, per_label / n) for k, n in numbers.items()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.filter(~held_out() & (place < F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0])))
    # The sample is small, so it goes to the texts; texts are not shuffled.
    chosen = F.broadcast(chosen.limit(4 * per_label))
    labelled = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            before: dict[bytes, int] = {}
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                words = _words(text.lower().encode())
                follows = dict(zip(words, [b"", *words], strict=False))
                own = {s: w for w in follows for s in _stems(w)}
                found[label].update(own.keys())
                if label:
                    for s, w in own.items():
                        before[s] = before.get(s, 0) | 1 << zlib.crc32(follows[w]) % 63
            both = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({
                "stem": both, "toxic": [found[1][s] for s in both], "clean": [found[0][s] for s in both],
                "before": [before.get(s, 0) for s in both],
            })

    used = {k: n * rate[k] for k, n in numbers.items()}
    least = max(LEAST_DOCUMENTS, 0.004 * used[1])
    # Words that only copies of one toxic document share always follow the same word; insults do not.
    varied = F.bit_count("before") * 2 >= F.least("toxic", F.lit(32))
    stems = (
        labelled.select("text", "toxic").mapInPandas(count, "stem binary, toxic long, clean long, before long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("before").alias("before"))
        .filter(varied & (F.col("toxic") >= least) & (F.col("toxic") * used[0] > 15 * F.col("clean") * used[1]))
        .orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS).collect()
    )
    counts = {bytes(r["stem"]): (r["toxic"], r["clean"]) for r in stems}
    return ToxicityModel(select_stems(counts, int(used[1]), int(used[0])), float(np.log(toxic / clean)))


class Grammar:
    """The transducers of one model, composed: every clause is read once."""

    def __init__(self, model: ToxicityModel):
        self.stems, self.prior = model.stems, model.prior
        self.beginnings = {s[:SHORTEST].rstrip(b"\0") for s in self.stems} | {w[:SHORTEST] for w, c in _CLASS_OF.items() if c == "violence"}

    def insult(self, word: bytes) -> float:
        return max((self.stems.get(s, 0.0) for s in _stems(word)), default=0.0)

    def clause(self, words: list[bytes]) -> float:
        """The weight that the transducers emit for one clause."""
        total, threat = 0.0, 0
        left = {"negation": 0, "reporting": 0}  # words that each still covers
        targeted = any(_CLASS_OF.get(w) == "target" for w in words)
        for word in words:
            kind = _CLASS_OF.get(word)
            if kind in left:
                left[kind] = REACH + 1
            # A threat is complete after intent, violence and target, in this order.
            if kind == ("intent", "violence", "target")[threat]:
                threat += 1
                if threat == 3:
                    total += THREAT * (SCALE["negation"] if left["negation"] else 1)
                    threat = 0
            if word[:SHORTEST] in self.beginnings:
                weight = self.insult(word)
                for name, words_left in left.items():
                    weight *= SCALE[name] if words_left else 1
                total += weight * (SCALE["target"] if targeted else 1)
            left = {name: max(0, n - 1) for name, n in left.items()}
        return total

    def score(self, text: str | None) -> float:
        data = (text or "").lower().encode()
        total = self.prior
        if not self.beginnings.isdisjoint([w[:SHORTEST] for w in _words(data)]):
            total += sum(self.clause(_words(c)) for c in _CLAUSE.split(data))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Per document ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on.  NULL and empty texts get the score of a text without any
    insult.  Only ``text`` decides; repeated rows are each scored, and other columns are ignored.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), scorer(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def scorer(docs: DataFrame, model: ToxicityModel):
    """A column function from texts to scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MOST_STEMS stems

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(shared.value)
        for texts in batches:
            yield pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return scores


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below ``threshold``, with their columns as they are."""
    return docs.filter(scorer(docs, model)(docs["text"]) < threshold)
