"""Token alignment against a byte-by-byte version; all texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from noticeflow.llm import alignment
from noticeflow.llm.bpe import TokenAutomaton
from noticeflow.llm.queries import piece_model_file, vocabulary_file

TEXTS = [None, "", " ", "a", "  two  spaces ", "\ttab\r\n", "<|endoftext|> <s> </s>", "▁x é漢字 🎉\x00", "it's 12 o'clock", "word " * 3000, " " * 120_000 + "x"]


def test_shared_ends_are_found_for_any_piece_size():
    rng = random.Random(3)
    for _ in range(200):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randint(1, 30)))) for _ in "ab")
        i, j = alignment.shared_ends(a, b, rng.randint(1, 9))
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def expected(text, library, pieces, labels):
    """Ids of both tokenizers by group, from the ends of all tokens."""
    if not text:
        return [], [], []
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    sides = []
    for ids, token in ((a, lambda i: labels[i]), (b, lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())):
        if b"".join(token(i) for i in ids) != (" " + text).encode():
            return [], [], []
        sides.append(np.cumsum([len(token(i)) for i in ids]).tolist())
    groups, i, j = [], 0, 0
    for end in sorted(set(sides[0]) & set(sides[1])):
        to_i, to_j = sides[0].index(end) + 1, sides[1].index(end) + 1
        groups.append((a[i:to_i], b[j:to_j]))
        i, j = to_i, to_j
    return a, b, groups


@pytest.mark.parametrize("frequent", [1_000_000, 20])
def test_alignment_equals_a_plain_version(spark, frequent):
    """With few listed links, most counts come from the join."""
    library = Tokenizer.from_file(vocabulary_file())
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model_file())
    labels = TokenAutomaton.from_file(vocabulary_file()).labels
    want = [expected(t, library, pieces, labels) for t in TEXTS]
    links = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    best = {}
    for (_, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    aligned = alignment.align(docs, vocabulary_file(), piece_model_file())
    rows = {r.doc_id: r for r in alignment.with_link_counts(aligned, frequent).collect()}
    assert len(rows) == len(TEXTS) and os.environ["TOKENIZER_DIR"]
    for i, (a, b, groups) in enumerate(want):
        own = [(x[-1], y[-1]) for x, y in groups]
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(groups)), repr(TEXTS[i])[:50]
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert r.count_sum == sum(links[p] for p in own) and r.n_best == sum(links[p] == best[p[1]] for p in own)
    none = docs.limit(0)
    assert alignment.with_link_counts(alignment.align(none, vocabulary_file(), piece_model_file())).count() == 0
