"""Language identification in two steps: the language family first, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed character trigrams.  The
machines of the second step are trained on one family only, so they learn what separates close
languages rather than what separates any two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.ngrams import character_ngrams, held_out, histograms, labelled_sample, weighted_sums

# Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indo-aryan": ["hi", "ur", "bn", "mr", "ne"],
}

UNDETERMINED = "und"
BITS = 13

# About how many documents of each language the machines are trained on.
SAMPLE_PER_LANGUAGE = 600

_PLAIN = bytes(c if chr(c).isalpha() or c >= 0x80 else 0x20 for c in range(256))
_LETTER = regex.compile(r"\p{L}")


def _trigrams(data: np.ndarray, starts: np.ndarray):
    codes = character_ngrams(data, 3, BITS)
    # Runs of spaces, which digits, marks and line breaks become, say nothing about the language.
    places = np.flatnonzero((data[: len(codes)] != 32) | (data[1 : len(codes) + 1] != 32))
    yield places, codes[places]


def _letters(text: str | None) -> bytes:
    return (text or "").lower().encode().translate(_PLAIN)


def _fold(texts: list[bytes]):
    return histograms([_letters(t.decode()) for t in texts], _trigrams, BITS)


@dataclass(frozen=True)
class Machine:
    """A separating plane: positive on the side of ``yes``."""

    yes: str
    no: str
    column: int


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]
    weights: np.ndarray
    offsets: np.ndarray


def _train(x: np.ndarray, y: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine: hinge loss, both sides weighing alike."""
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    mean_w, mean_b = np.zeros_like(w), 0.0
    for step in range(steps):
        rate = 20.0 / np.sqrt(1 + step)
        inside = (y * (x @ w + b) < 1) * share * y
        w += rate * (inside @ x - penalty * w)
        b += 0.1 * rate * inside.sum()
        mean_w += w / steps
        mean_b += b / steps
    return mean_w, mean_b


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of documents outside the held-out fifth.

    About ``per_language`` documents of each language are used, chosen by a hash of their id.
    """
    rows = labelled_sample(docs.filter(~held_out()), "lang", per_language, _fold)
    x = np.zeros((len(rows), 1 << BITS), np.float32)
    for i, (ids, counts) in enumerate(zip(rows["ids"], rows["counts"], strict=True)):
        x[i, ids] = counts / max(1, counts.sum())
    labels = rows["label"].to_numpy()
    languages = sorted(set(labels))
    of = {lang: name for name, members in FAMILIES.items() for lang in members}
    families: dict[str, list[str]] = {}
    for lang in languages:
        families.setdefault(of.get(lang, lang), []).append(lang)
    family = np.array([of.get(lang, lang) for lang in labels])
    weights, offsets = [], []

    def machine(of_row: np.ndarray, yes: str, no: str) -> Machine:
        own = (of_row == yes) | (of_row == no)
        w, b = _train(x[own], np.where(of_row[own] == yes, 1, -1).astype(np.float32))
        weights.append(w)
        offsets.append(b)
        return Machine(yes, no, len(weights) - 1)

    between = [machine(family, a, b) for a, b in combinations(families, 2)]
    within = {f: [machine(labels, a, b) for a, b in combinations(members, 2)] for f, members in families.items()}
    return LanguageModel(families, between, within, np.array(weights, np.float32).reshape(-1, 1 << BITS).T, np.array(offsets))


def _vote(machines: list[Machine], options: list[str], margins: np.ndarray) -> tuple[str, float]:
    """The option with most votes (then the larger margins, then its name), and its smallest margin."""
    won = {o: [0, 0.0, np.inf] for o in options}
    for m in machines:
        margin = margins[m.column]
        for side, value in ((m.yes, margin), (m.no, -margin)):
            won[side] = [won[side][0] + (value > 0), won[side][1] + value, min(won[side][2], value)]
    best = max(sorted(won), key=lambda o: won[o][:2])
    return best, won[best][2]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    The score, from 0 to 1, comes from the narrowest margin that the language won by.  A text that is
    NULL or has no letter, and every text when no language was learned, is ``und`` with score 0.
    Only ``text`` decides; repeated rows are each predicted, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights for each pair of languages

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            out = pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
            if m.families:
                sums, counts = weighted_sums([_letters(t) for t in texts], _trigrams, m.weights)
                margins = sums / np.maximum(counts, 1)[:, None] + m.offsets
                for i, text in enumerate(texts):
                    if text and _LETTER.search(text):
                        family, first = _vote(m.between, list(m.families), margins[i])
                        lang, second = _vote(m.within[family], m.families[family], margins[i])
                        out.iat[i, 0] = lang
                        out.iat[i, 1] = 1 / (1 + np.exp(-3 * np.clip(min(first, second), -10, 10)))
            yield out

    return docs.select("doc_id", held_out().alias("held_out"), languages("text").alias("r")).select("doc_id", "held_out", "r.*")
