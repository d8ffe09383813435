"""Removal of repeated passages against counting all word runs; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from noticeflow.llm.repeated_passages import WINDOW, without_repeated_passages


def expected(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = Counter(tuple(w[i : i + WINDOW]) for w in words for i in range(len(w) - WINDOW + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - WINDOW + 1) if runs[tuple(w[i : i + WINDOW])] > 1 for k in range(i, i + WINDOW)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("frequent", [1000, 3])
def test_removed_words_are_those_in_repeated_runs(spark, frequent):
    """With the low limit, common anchors and runs go through their lists."""
    rng = random.Random(4)
    vocabulary = ["wen", "ist", "é", "漢", "x\xa0y", "a", "b"] + [f"w{i}" for i in range(60)]

    def some(n):
        return rng.choices(vocabulary, k=n)

    shared, line, texts = some(60), some(12), [None, "", " \t\n", "one", "same " * 200, "ab" * 50_000]
    for i in range(120):
        cut = rng.randint(0, 30)
        middle = shared[cut : cut + rng.choice([20, 34, 35, 60])] if i % 2 else line
        texts.append(rng.choice([" ", "\n"]).join([*some(rng.randint(0, 40)), *middle, *some(rng.randint(0, 40))]))
    texts += texts[-20:]
    rows = [(None if i % 50 == 3 else i, t, "x") for i, t in enumerate(texts)]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(60)  # some tasks have short texts only
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs, frequent).collect())
    assert got == Counter((r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows]), strict=True))
    assert without_repeated_passages(docs.limit(0)).count() == 0
