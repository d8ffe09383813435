"""Training-data operators on small built tables, against plain versions, round trips and held-out labels.

All texts, tokens and insults are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from noticeflow.llm import (
    bpe, decontamination, language, licenses, near_duplicates, quality_model, quality_rules, secrets, token_counts, toxicity,
)
from noticeflow.llm.queries import vocabulary_file
from noticeflow.runtime import cut_lineage

ODD = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (5, "é漢🎉 <|endoftext|> it's 12"), (6, "ab" * 50_000)]


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty and long texts, repeated rows, and columns named like results."""
    extra = [(i, t, "x", None, 0.5, "y") for i, t in ODD]
    return spark.createDataFrame(extra, "doc_id long, text string, found string, lang string, score double, digest string")


@pytest.fixture(scope="module")
def labelled(spark):
    """Two invented languages; label 0 marks noise, and insults mark toxic texts."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang = ("en", "fr")[i % 2]
        syllables = (["the", "ing", "ash", "wo"], ["eau", "que", "oi", "lé"])[i % 2]
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60)]
        quality, toxic = int(i % 5 != 0), int(i % 3 == 0)
        if not quality:
            words = [w + " |&" for w in words]
        if toxic:
            words[rng.randrange(60)] = words[rng.randrange(60)] = "blurgwit"
        rows.append((i, " ".join(words), lang, quality, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_every_operator_returns_odd_rows(odd):
    vocabulary, none = vocabulary_file(), odd.limit(0)
    labels = odd.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    benchmark = odd.select(F.col("doc_id").alias("item_id"), "text")
    per_row = [
        lambda d: bpe.round_trip_digests(d, vocabulary),
        lambda d: decontamination.find_benchmark_passages(d, benchmark),
        lambda d: language.predict(d, language.fit(odd)),
        quality_rules.apply_rules,
        lambda d: quality_model.score(d, quality_model.fit(odd, labels)),
        near_duplicates.duplicate_classes,
        lambda d: toxicity.score(d, toxicity.fit(odd, labels)),
    ]
    for operator in per_row:
        assert operator(odd).count() == len(ODD)
        assert operator(none).count() == 0
    assert licenses.find_licenses(odd).count() == 0
    assert token_counts.length_histogram(odd, vocabulary).agg(F.sum("n_docs")).first()[0] == len(ODD)


def test_encoding_equals_the_library_and_decodes(spark):
    rng = random.Random(2)
    pieces = ["the", " a", "'s", "  ", "\n", "\t", "12", "é", "漢", "🎉", "!?", "ing", "\x85", "<|endoftext|>", "Zq"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(3000)]
    library = Tokenizer.from_file(vocabulary_file())
    own = bpe.TokenAutomaton.from_file(vocabulary_file())
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids) == text


def test_a_word_is_remembered_once():
    own = bpe.TokenAutomaton.from_file(vocabulary_file())
    text = " ".join(a + b + c for a in "bcdfghjklm" for b in "aeiou" for c in "npqrstvwxz")
    ids = own.encode(text)
    assert len(own.words) + len(own.pieces) + len(own.pieces_before) == 500
    assert own.encode(text) == ids and own.decode(ids) == text


def test_context_limits_match_plain_sums(spark):
    lengths = [0, 3, 3, 5, 2000, 2000, 5000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, n_docs long")
    for r in token_counts.context_limits(histogram).collect():
        k = r.context_limit
        assert r.n_docs_longer == sum(n > k for n in lengths)
        assert r.n_tokens_kept == sum(min(n, k) for n in lengths)
        assert r.share_whole == pytest.approx(sum(n <= k for n in lengths) / len(lengths))


def test_benchmark_passages_match_a_plain_search():
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 14)))) for i in range(30)]
    patterns = decontamination.compile_patterns(items)
    for _ in range(300):
        words = [w.encode() for w in rng.choices("abc", k=rng.randint(0, 60))]
        hit, found = bytearray(len(words)), set()
        for p in patterns:
            p.search(words, hit, found)
        want, want_items = set(), set()
        for i, text in items:
            own = text.encode().split()
            size = min(10, len(own))
            for a in range(len(own) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == own[a : a + size]:
                        want |= set(range(b, b + size))
                        want_items.add(i)
        assert ({i for i, x in enumerate(hit) if x}, found) == (want, want_items)


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(80)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(80)] = f"x{rng.randrange(10_000)}"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(76)} for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (near_duplicates.NODE_SIZE, 4):  # the second branches clusters further
        monkeypatch.setattr(near_duplicates, "NODE_SIZE", size)
        found = {r.doc_id: r.component_id for r in near_duplicates.duplicate_classes(docs).collect()}
        assert found == dict(enumerate(label))


def test_pairs_at_the_threshold_are_found_in_a_large_sparse_cluster(spark, monkeypatch):
    """Made-up texts that share a passage, far too many for one node; each is similar to its partner only."""
    rng = random.Random(7)
    passage = [f"p{k}" for k in range(120)]
    texts = []
    for i in range(300):
        own = [f"w{i}_{k}" for k in range(80)]
        texts += [" ".join(passage + own), " ".join(passage + own[:54] + [f"v{i}_{k}" for k in range(26)])]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 20)
    monkeypatch.setattr(near_duplicates, "LEAF_SIZE", 20)
    found = {r.doc_id: r.component_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {d: min(ids[i - i % 2], ids[i - i % 2 + 1]) for i, d in enumerate(ids)}


def test_secrets_are_masked_and_look_alikes_stay(spark):
    trees = secrets.train_forest(secrets.made_up_findings(spark, 3000))
    token = "9f8a7c6d5e4b3a2910f8e7d6c5b4a39281706f5e"
    text = f'the token = "{token}" and card 4539148803436467 in commit {token[::-1]}'
    docs = spark.createDataFrame([(1, text, 3), (2, None, 0)], "doc_id long, text string, n_chars long")
    masked = secrets.mask_secrets(docs, trees).orderBy("doc_id").collect()
    assert masked[0].text == text.replace(token, secrets.MASK) and masked[0].n_chars == len(masked[0].text)
    assert masked[1].text is None
    assert secrets.find_secrets(docs, trees).count() == 1


def test_license_notices_match_in_any_writing(spark):
    rows = [(1, "LICENSED under the apache licence (version 2.0)"), (2, "Copyright 2020 X\nReleased under the MIT License\nmore"), (3, "about the MIT License")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, "Apache-2.0", "text"), (2, "MIT", "line")]


def test_rule_counts_match_plain_python(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "b", "cc", " ", " ", "\n", "\t", "#", "é"], k=rng.randint(0, 80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), text.count("#"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))


def test_common_words_are_exact_without_storing_every_word(spark, monkeypatch):
    """Made-up texts: a few common words among thousands that occur once, and words with marks."""
    stored = []
    monkeypatch.setattr(quality_rules, "cut_lineage", lambda df: stored.append(cut_lineage(df)) or stored[-1])
    rows = [(f"the\tof {i}x  and, the\nw{i} \x0b{'a b' if i % 50 else 'q r s'}\r", "en") for i in range(5000)]
    rows += [("le la", "fr"), ("", "fr"), (None, "fr"), ("the", None), ("1 2", "xx")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for groups in (1, 64, quality_rules.WORD_GROUPS):
        monkeypatch.setattr(quality_rules, "WORD_GROUPS", groups)
        assert quality_rules.common_words(docs) == {"en": ["the", "of", "a", "b"], "fr": ["la", "le"]}
        assert stored.pop().count() <= 3 * groups


def test_clean_texts_of_any_language_are_kept(spark):
    """Made-up prose: Greek with common words, and a language whose words are all rare."""
    rng = random.Random(8)
    rows = []
    for i in range(40):
        greek = [rng.choice(["και", "το", "να", "της", *("".join(rng.choices("αβγδεζηθ", k=6)) for _ in range(4))]) for _ in range(90)]
        rare = ["".join(rng.choices("кмнопрст", k=7)) for _ in range(90)]
        rows += [(2 * i, " ".join(greek), "el"), (2 * i + 1, " ".join(rare), "xx")]
    rows.append((80, " ".join(f"{i}|&" for i in range(90)), None))
    kept = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).filter("kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))


def test_held_out_labels_are_predicted(labelled):
    labels = labelled.select("doc_id", "quality", "toxic")
    docs = labelled.drop("quality", "toxic")
    for found, column, label in (
        (language.predict(docs, language.fit(docs)), "lang_pred", "lang"),
        (quality_model.score(docs, quality_model.fit(docs, labels)), "predicted", "quality"),
        (toxicity.score(docs, toxicity.fit(docs, labels)), "predicted", "toxic"),
    ):
        right = found.filter("held_out").join(labelled.select("doc_id", label), "doc_id")
        assert right.agg(F.avg((F.col(column) == F.col(label)).cast("double"))).first()[0] > 0.95


def test_vocabulary_comes_from_the_environment():
    assert vocabulary_file().startswith(os.environ["TOKENIZER_DIR"])


def test_short_passwords_are_found_behind_their_key(spark):
    """Credentials and placeholders made up for the test."""
    trees = secrets.train_forest(secrets.made_up_findings(spark))
    lines = {
        'login: x password = "Summer2024!" y Summer2024': 'login: x password = "[SECRET]" y Summer2024',
        "db_password: hunter$2zk, next": "db_password: [SECRET], next",
        'passphrase = "correct horse battery staple"': 'passphrase = "[SECRET]"',
    }
    same = ["The password: it was lost", "password = None", 'secret = "your secret here"', 'password = "${DB_PASS}"', "token = get_token()"]
    texts = [*lines, *same]
    masked = secrets.mask_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), trees)
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [*lines.values(), *same]


def test_context_limits_equal_sums_over_all_lengths(spark):
    texts = ["word " * n for n in (0, 1, 1, 3, 700, 2000)] + [None]
    library = Tokenizer.from_file(vocabulary_file())
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = {r.context_limit: r for r in token_counts.context_limits(token_counts.length_histogram(docs, vocabulary_file())).collect()}
    assert set(rows) == {*lengths, *token_counts.CONTEXT_SIZES}
    for limit, r in rows.items():
        assert r.n_docs == lengths.count(limit) and r.n_docs_longer == sum(n > limit for n in lengths)
        assert r.n_tokens_kept == sum(min(n, limit) for n in lengths) and r.n_tokens_total == sum(lengths)
