"""The search for the most similar word set against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from noticeflow.operators import similar
from noticeflow.operators.similar import closest_sets


@pytest.mark.parametrize("block_words", [similar.BLOCK_WORDS, 300])
def test_equals_comparing_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(similar, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    # Made-up words; the first ones stand in nearly every set.
    words = [f"w{i:02d}" for i in range(60)]
    weights = [30 / (i + 1) for i in range(60)]
    sets = sorted({tuple(sorted(set(rng.choices(words, weights, k=rng.randint(1, 14))))) for _ in range(400)})
    asked, known = sets[::2], sets[::3]
    value = {k: rng.randint(0, 5) * 1000 + i for i, k in enumerate(known)}
    got = closest_sets(
        spark.createDataFrame([(list(a),) for a in asked], "words array<string>"),
        spark.createDataFrame([(list(k), (v,)) for k, v in value.items()], "words array<string>, value struct<v: long>"),
    )
    expected = {}
    for a in asked:
        scores = [(len(set(a) & set(k)) / len(set(a) | set(k)), v) for k, v in value.items() if k != a and set(a) & set(k)]
        if scores:
            expected[a] = max(scores)
    assert {tuple(r.words): (r.similarity, r.value.v) for r in got.collect()} == expected


def test_no_known_sets(spark):
    asked = spark.createDataFrame([(["a"],)], "words array<string>")
    known = spark.createDataFrame([], "words array<string>, value struct<v: long>")
    assert closest_sets(asked, known).count() == 0


def test_common_words_make_no_row_per_pair(spark, monkeypatch):
    # Made-up sets: two of three words are in all of them, so every set is equally similar to every other one.
    asked = spark.range(400).selectExpr("array('all', 'every', concat('x', id)) AS words")
    known = spark.range(300).selectExpr("array('all', 'every', concat('y', id)) AS words", "struct(id AS v) AS value")
    kept, cut = [], similar.cut_lineage

    def counted(df):
        out = cut(df)
        kept.append(out.count())
        return out

    monkeypatch.setattr(similar, "cut_lineage", counted)
    rows = closest_sets(asked, known).collect()
    assert len(rows) == 400 and {(r.similarity, r.value.v) for r in rows} == {(0.5, 299)}
    assert max(kept) == 400
