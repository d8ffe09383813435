"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles; two are linked if the sets have a Jaccard similarity of 0.75 or more.

1. Documents with equal sets are one class.  Only classes go on.
2. Independent trees branch the classes by selected minwise tokens: a node picks one or two of the 128 random orders, and
   a class goes to the child of its first shingle in each.  Only nodes that are too large branch again.  A pair at the
   threshold keeps one common child on average, so it is lost slowly with depth, while documents that share
   one passage part on the way.
3. Small nodes are compared exhaustively on sketches of the tokens.  What is alike forms a cluster, which is compared
   exhaustively on full sets.  A cluster too large for one task is first compared in random groups, and then block by
   block wherever these left it unconnected.
4. The confirmed links give the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticeflow.operators.components import connected
from noticeflow.runtime import few, stored

SHINGLE = 5
SIMILARITY = 75  # per cent

# Random orders of all shingles; each gives a set one minwise token.
TOKENS = 128

# A node has one child order, and every third node a second one: 1 / 0.75 on average.  A pair at the threshold is still
# together with a probability of 0.81 after one level of a tree, 0.60 after three and 0.3 after ten.
TREES = 16
BRANCHES = TREES + TREES // 3

# Classes of a node that are compared with each other; a larger node branches.
LEAF_SIZE = 250

# A node this deep is taken for one cluster, whatever it holds.
DEPTH = 24

# Tokens that sketches of two alike sets have in common, by four bits each: 98 on average at the threshold, 78 at 0.58.
ALIKE = 78

# A large node in which this share is like one of its members is a cluster; branching would not part it.
DENSE = 0.75

# Classes that one task compares exhaustively.
NODE_SIZE = 3000

# Shingles that count as much as one more class, so that a task with long texts holds fewer of them.
WEIGHT = 2000

# Classes of a large cluster that all of its random groups hold, so that what is alike is connected across groups.
SHARED = 16

# Short rows that take as much room as one class with its tokens.
CLASS_ROWS = 8

REMEMBERED = 250_000

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)
_ADDED = _RANDOM.integers(0, 1 << 63, TOKENS, dtype=np.uint64)


class Shingler:
    """Turns texts into sorted arrays of 64-bit shingle hashes; word hashes are remembered."""

    def __init__(self):
        self.words: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().translate(_LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        known = self.words
        for word in {w for w in words if w not in known}:
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(known) > REMEMBERED:
            known.clear()
        size = min(SHINGLE, len(codes))
        shingles = np.full(len(codes) - size + 1, size, np.uint64)
        for i in range(size):
            shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(shingles)]
            shingles ^= shingles >> np.uint64(29)
        return np.unique(shingles)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each random order of all shingles, 32 bits of the first that the set has."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        mixed = shingles[None, at : at + 2048] * _FACTORS[:, None]
        mixed += _ADDED[:, None]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(least, mixed.min(axis=1), out=least)
    return least.astype(np.uint32).view(np.int32)


def sketch(tokens: np.ndarray) -> bytes:
    """Four bits of each token, two tokens a byte."""
    bits = (tokens & 15).astype(np.uint8)
    return (bits[::2] | bits[1::2] << 4).tobytes()


def _describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for texts in batches:
        rows = []
        for text in texts:
            own = shingler(text)
            if len(own):
                tokens = minwise_tokens(own)
                rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), tokens, sketch(tokens)))
            else:
                rows.append((0, None, None, None))
        yield pd.DataFrame(rows, columns=["n_shingles", "digest", "tokens", "sketch"])


def _bytes(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), TOKENS // 2)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sketches in each row have enough tokens in common."""
    differ = a ^ b
    return np.count_nonzero((differ & 15) == 0, axis=1) + np.count_nonzero(differ < 16, axis=1) >= ALIKE


def compare_leaves(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``a``, ``b`` that connect what is alike in each node; ``rows`` (``node``, ``digest``, ``sketch``) are sorted by node
    and digest.

    All pairs of a node are compared, those at the same distance from each other at once.  A class is linked with
    the first one that it is connected with, so a node gives fewer links than it has rows.
    """
    node, sketches, digests = rows["node"].to_numpy(), _bytes(rows["sketch"]), rows["digest"].to_numpy()
    found = []
    for apart in range(1, len(node)):
        first = np.flatnonzero(node[apart:] == node[:-apart])
        if not len(first):
            break
        first = first[_alike(sketches[first], sketches[first + apart])]
        found.append((first, first + apart))
    label = np.arange(len(node))
    if found:
        a, b = (np.concatenate(side) for side in zip(*found, strict=True))
        while (label[a] != label[b]).any():
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            label = label[label]
    linked = np.flatnonzero(label != np.arange(len(node)))
    return pd.DataFrame({"a": digests[linked], "b": digests[label[linked]]})


def _leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``compare_leaves`` over sorted batches, several at once; the last node of a part may go on in the next."""
    parts: list[pd.DataFrame] = []
    for batch in batches:
        parts.append(batch)
        if sum(map(len, parts)) >= 20_000:
            rows = pd.concat(parts)
            open_node = (rows["node"] == rows["node"].iat[-1]).to_numpy()
            yield compare_leaves(rows[~open_node])
            parts = [rows[open_node]]
    if parts:
        yield compare_leaves(pd.concat(parts))


def _like_pivot(own: pd.Series, pivot: pd.Series) -> pd.Series:
    return pd.Series(_alike(_bytes(own), _bytes(pivot)))


def _children(node: Column, tokens: Column) -> Column:
    """The one or two children of a node that a class with these tokens goes to."""

    def child(which: int) -> Column:
        order = F.pmod(F.xxhash64(node, F.lit(which)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(node, order, F.get(tokens, order))

    return F.when(F.pmod(F.xxhash64(node), F.lit(3)) == 0, F.array(child(1), child(2))).otherwise(F.array(child(1)))


def _fewer(links: DataFrame) -> DataFrame:
    """The same connections with about one link an item.

    ``a`` is linked with the least item of each of its nodes, at most one a branch.  It keeps the least of these
    only, and so do the others, so a large group does not take one link an item for each tree.
    """
    met = links.groupBy(F.col("a").alias("own")).agg(F.collect_set("b").alias("met"))
    least = met.select(F.explode(F.array_union(F.array("own"), "met")).alias("a"), F.array_min("met").alias("b"))
    return least.filter(F.col("a") != F.col("b")).distinct()


def _candidates(classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect classes (``digest``, ``tokens``, ``sketch``) which are alike by their sketches.

    Each level of the trees meets the classes that are left once, to fetch sketches and children.  Small nodes of all
    levels are compared together at the end.
    """
    like_pivot = F.pandas_udf(_like_pivot, "boolean")
    roots = F.transform(F.slice("tokens", 1, BRANCHES), lambda token, order: F.xxhash64(order, token))
    rows = classes.select("digest", F.explode(roots).alias("node"))
    children = F.when(F.col("n") > LEAF_SIZE, _children(F.col("node"), F.col("tokens"))).alias("children")
    small, found, n_rows = [], [], classes.count() * BRANCHES
    for depth in range(1, DEPTH + 1):
        # Most nodes hold one class only; sketches go with the others alone.
        sizes = stored(rows.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1"), n_rows)
        n_rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        shared = rows.join(few(sizes), "node").join(classes.select("digest", "tokens", "sketch"), "digest")
        shared = stored(shared.select("node", "digest", "n", "sketch", children), max(n_rows, CLASS_ROWS * classes.count()))
        small.append(shared.filter(F.col("n") <= LEAF_SIZE).select("node", "digest", "sketch"))
        n_large = sizes.filter(F.col("n") > LEAF_SIZE).count()
        if not n_large:
            break
        large = shared.filter(F.col("n") > LEAF_SIZE)
        one = F.min(F.struct(F.xxhash64("digest", "node"), "digest", "sketch"))
        pivots = large.groupBy("node").agg(one.alias("p"), F.min("digest").alias("least"))
        pivots = stored(pivots.select("node", "least", F.col("p.sketch").alias("pivot")), n_large)
        like = large.join(few(pivots), "node").select("node", "least", like_pivot("sketch", "pivot").alias("like"))
        share = like.groupBy("node").agg(F.first("least").alias("least"), F.avg(F.col("like").cast("int")).alias("share"))
        dense = stored(share.select("node", "least", ((F.col("share") >= DENSE) | F.lit(depth == DEPTH)).alias("dense")), n_large)
        large = large.join(few(dense), "node")
        found.append(large.filter("dense AND digest != least").select(F.col("digest").alias("a"), F.col("least").alias("b")))
        large = large.filter("NOT dense")
        rows = large.select("digest", F.explode("children").alias("node"))
        left = stored(large.select("digest").distinct(), n_rows)
        classes = stored(classes.join(few(left), "digest", "left_semi"), CLASS_ROWS * classes.count())
        n_rows *= 2  # children of a node at most
    leaves = reduce(DataFrame.union, small).repartition("node").sortWithinPartitions("node", "digest")
    return _fewer(reduce(DataFrame.union, found, leaves.mapInPandas(_leaves, "a binary, b binary")))


def compare_node(node: pd.DataFrame) -> pd.DataFrame:
    """All links that connect the classes (``digest``, ``text``, ``label``) of one node, as ``a`` and ``b``.

    Every pair with a common shingle is compared on full sets, except inside what is already connected, by an
    equal ``label`` or by earlier links.  Each label that was connected with others gives one link, to the least class of all.
    """
    shingler = Shingler()
    digests, sets = node["digest"].tolist(), [shingler(t) for t in node["text"]]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    owners = owner[order]
    begin = np.searchsorted(codes[order], np.arange(codes.max() + 2))
    ends = np.cumsum(sizes)
    before = pd.factorize(node["label"])[0]
    label, hub = before.copy(), None
    for i, size in enumerate(sizes):
        if i == SHARED:
            hub = np.bincount(label).argmax()
            hub = int(np.flatnonzero(label == hub)[0])
        # Two classes connected with the hub need no comparison; any other class is compared with all.
        if hub is not None and label[i] == label[hub]:
            continue
        own = codes[ends[i] - size : ends[i]]
        shared = np.concatenate([owners[begin[c] : begin[c + 1]] for c in own])
        common = np.bincount(shared, minlength=len(sets))
        similar = 100 * common >= SIMILARITY * (size + sizes - common)
        for j in np.flatnonzero(similar & (label != label[i])):
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
    least, own = {}, {}
    for digest, group, old in zip(digests, label.tolist(), before.tolist(), strict=True):
        least[group] = min(digest, least.get(group, digest))
        own[old] = group, min(digest, own.get(old, (group, digest))[1])
    links = [(digest, least[group]) for group, digest in own.values() if digest != least[group]]
    return pd.DataFrame(links, columns=["a", "b"])


def _grouped(members: DataFrame) -> DataFrame:
    """``node``, ``digest`` and ``label``: small clusters as they are, large ones dealt into random groups.

    ``members`` has ``digest``, ``cluster`` and ``size`` (the sum of weights), which is NULL for small clusters.
    """
    groups = F.ceil(F.col("size") / F.lit(max(1, NODE_SIZE - SHARED))).cast("long")
    everywhere = F.pmod(F.xxhash64(F.lit("shared"), "digest"), F.col("size")) < SHARED
    own = F.array(F.pmod(F.xxhash64("digest"), groups))
    group = F.when(F.col("size").isNull(), F.array(F.lit(0).cast("long"))).when(everywhere, F.sequence(F.lit(0).cast("long"), groups - 1)).otherwise(own)
    dealt = members.select("digest", "cluster", F.explode(group).alias("group"))
    return dealt.select(F.concat_ws("/", F.hex("cluster"), "group").alias("node"), "digest", F.col("digest").alias("label"))


def _unconnected(large: DataFrame, labels: DataFrame) -> DataFrame:
    """``node``, ``digest`` and ``label`` so that any two classes of a large cluster with different labels meet.

    A label with many classes has blocks of its own, all others of the cluster share blocks.  Each two blocks
    are a node, except those of one label, so a cluster that is connected already costs nothing more.
    """
    half = max(1, NODE_SIZE // 2)
    rows = large.select("digest", "cluster", "weight").join(labels.withColumnRenamed("item", "digest"), "digest", "left")
    rows = stored(rows.withColumn("label", F.coalesce("label", "digest")))
    wide = rows.groupBy("cluster", "label").agg(F.sum("weight").alias("n")).filter(F.col("n") > half).select("label", F.col("label").alias("own"))
    rows = rows.join(few(wide), "label", "left").withColumn("own", F.coalesce(F.hex("own"), F.lit("")))
    parts = rows.groupBy("cluster", "own").agg(F.ceil(F.sum("weight") / half).cast("long").alias("parts"))
    rows = rows.join(few(parts), ["cluster", "own"]).withColumn("block", F.concat_ws("/", "own", F.pmod(F.xxhash64("digest"), F.col("parts"))))
    blocks = parts.select("cluster", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("k"))
    blocks = stored(blocks.select("cluster", "own", F.concat_ws("/", "own", "k").alias("block")))
    other = blocks.select("cluster", F.col("own").alias("other_own"), F.col("block").alias("other"))
    pairs = blocks.join(other, "cluster").filter((F.col("own") != F.col("other_own")) | (F.col("own") == ""))
    node = F.concat_ws("+", F.hex("cluster"), F.least("block", "other"), F.greatest("block", "other"))
    return rows.join(pairs.select("cluster", "block", node.alias("node")), ["cluster", "block"]).select("node", "digest", "label")


def _links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect all similar classes of each cluster; ``members`` has ``digest``, ``cluster`` and ``weight``."""

    def compare(nodes: DataFrame) -> DataFrame:
        rows = texts.join(nodes, "digest").select("node", "digest", "text", "label")
        return stored(rows.groupBy("node").applyInPandas(compare_node, "a binary, b binary"))

    sizes = stored(members.groupBy("cluster").agg(F.ceil(F.sum("weight")).alias("size")).filter(F.col("size") > NODE_SIZE), members.count())
    # Large clusters are few, so their members need not gather in one task to learn the size.
    members = members.join(few(sizes), "cluster", "left")
    links = compare(_grouped(members))
    if sizes.isEmpty():
        return links
    return links.union(compare(_unconnected(members.filter(F.col("size").isNotNull()), connected(links))))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included; ``kept`` marks the
    document with that id.  Texts of fewer than five words are one shingle; NULL texts and texts without
    words are linked with nothing.  Repeated rows have equal results.
    """
    text_key = F.xxhash64("text")
    describe = F.pandas_udf(_describe, "n_shingles long, digest binary, tokens array<int>, sketch binary")
    described = docs.select("doc_id", text_key.alias("text_key"), describe("text").alias("d")).select("doc_id", "text_key", "d.*")
    described = stored(described)
    n_rows = described.count()
    # All rows of a class have the same tokens, so any will do.
    first = F.min(F.struct("doc_id", "text_key"))
    classes = described.filter("n_shingles > 0").groupBy("digest").agg(
        first.alias("first"), F.min("doc_id").alias("least_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch"),
    )
    classes = stored(classes, CLASS_ROWS * n_rows)
    clusters = connected(_candidates(classes), n_rows)
    members = classes.drop("tokens", "sketch").join(clusters.select(F.col("item").alias("digest"), F.col("label").alias("cluster")), "digest")
    members = stored(members, n_rows)
    places = members.select("digest", "first.doc_id", "first.text_key")
    texts = docs.select("doc_id", text_key.alias("text_key"), "text").alias("t").join(
        few(places).alias("p"), F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("t.text_key") == F.col("p.text_key"))
    )
    texts = texts.groupBy("p.digest").agg(F.first("t.text").alias("text"))  # a repeated row counts once
    weight = 1 + F.col("n_shingles") / WEIGHT
    labels = connected(_links(members.select("digest", "cluster", weight.alias("weight")), texts))
    joined = classes.select("digest", "least_id").join(labels.withColumnRenamed("item", "digest"), "digest", "left")
    joined = joined.withColumn("label", F.coalesce("label", "digest"))
    components = joined.groupBy("label").agg(F.min("least_id").alias("component_id"))
    of_class = joined.join(components, "label").select("digest", "component_id")
    found = described.drop("tokens", "sketch").join(of_class, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with its columns as they are; repeated rows stay once."""
    classes = stored(duplicate_classes(docs))
    gone = few(classes.filter(~F.col("kept")).select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct())
    kept = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_key"]), "left_anti")
    repeated = classes.filter("kept").groupBy("doc_id", "text_key").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
