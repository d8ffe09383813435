"""Quality scores from supervised subword embeddings.

A document is the average of the learned vectors of its features: hashed words, pairs of neighbouring
words, and character n-grams.  A softmax over that average gives the label.  Vectors and output layer are
trained together by stochastic gradient descent.  For scoring, the output layer is applied to the
vectors once, so each feature adds one number to its document's average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.ngrams import GAP, character_ngrams, held_out, histograms, labelled_sample, weighted_sums

BITS = 15
DIMENSIONS = 8
LABELS = 2

# About how many documents of each label the vectors are trained on, and how often each is shown.
SAMPLE_PER_LABEL = 3000
EPOCHS = 12

_POWERS = np.cumprod(np.full(64, 0x01000193, dtype=np.uint64)).astype(np.uint64)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _fold_hash(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.uint32)


def _features(data: np.ndarray, starts: np.ndarray):
    """Character 3-grams, words and pairs of neighbouring words.

    A word that repeats the one before it makes the same pair feature whatever the word is.
    """
    codes = character_ngrams(data, 3, BITS)
    yield np.arange(len(codes)), codes
    white = _WHITE[data[: len(data) - len(GAP) + 1]]
    begin = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    if not len(begin):
        return
    inside = ~white
    number = np.cumsum(white[:-1] & ~white[1:])  # of the word at each place but the first
    places = np.flatnonzero(inside[1:]) + 1
    own = number[places - 1] - 1
    letters = data[places].astype(np.uint64) * _POWERS[np.minimum(places - begin[own], 63)]
    words = np.add.reduceat(letters, np.searchsorted(places, begin))
    yield begin, _fold_hash(words)
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * np.uint64(31) + words[:-1])
    yield begin[1:], _fold_hash(pairs)


@dataclass(frozen=True)
class QualityModel:
    """What each feature adds to the log-odds of label 1, and the constant part."""

    weights: np.ndarray
    offset: float


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 1.0) -> QualityModel:
    """Fit vectors and softmax output to feature histograms; the order of rows follows a fixed seed."""
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output, offset = np.zeros((DIMENSIONS, LABELS), np.float32), np.zeros(LABELS, np.float32)
    prior = np.bincount(labels, minlength=LABELS) / max(1, len(labels))
    steps, step = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            ids, counts = rows[i]
            share = (counts / max(1, counts.sum())).astype(np.float32)
            average = share @ vectors[ids]
            logits = average @ output + offset
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            now = rate * (1 - step / steps)
            change = output @ error
            output -= now * np.outer(average, error)
            offset -= 0.02 * now * error
            vectors[ids] -= (now * len(ids) ** 0.5) * np.outer(share, change)
            step += 1
    if len(set(labels.tolist())) < LABELS:  # nothing to tell apart
        return QualityModel(np.zeros((1 << BITS, 1), np.float32), 6.0 * float(prior[1] - prior[0]))
    return QualityModel((vectors @ (output[:, 1] - output[:, 0]))[:, None], float(offset[1] - offset[0]))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn ``labels.quality`` (0 or 1) of documents outside the held-out fifth.

    About ``per_label`` documents of each label are used, chosen by a hash of their id.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    known = known.filter(~held_out())
    numbers = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rate = {k: min(1.0, per_label / numbers.get(k, 1)) for k in range(LABELS)}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.filter(place < F.when(F.col("label") == 1, rate[1]).otherwise(rate[0]))
    # The sample is small, so it goes to the texts; texts are not shuffled.
    chosen = F.broadcast(chosen.limit(2 * LABELS * per_label))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id")
    rows = labelled_sample(labelled, "label", per_label, lambda texts: histograms(texts, _features, BITS))
    return train(list(zip(rows["ids"], rows["counts"], strict=True)), rows["label"].to_numpy().astype(int))


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Per document ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on.  NULL and empty texts get the score of a text without
    words.  Only ``text`` decides; repeated rows are each scored, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**BITS numbers

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums, counts = weighted_sums([(t or "").encode() for t in texts], _features, shared.value.weights)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums[:, 0] / np.maximum(counts, 1) + shared.value.offset, -30, 30))))

    scored = docs.select("doc_id", held_out().alias("held_out"), scores("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
