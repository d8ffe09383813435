"""The most similar of many word sets, by Jaccard similarity."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.runtime import cut_lineage

# Words of all sets in a block; a task compares one block with another.
BLOCK_WORDS = 500_000


def letter_words(text: Column) -> Column:
    """The distinct runs of letters in the lower-cased text, sorted; NULL has none."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+)"))))


def _blocks(sets: DataFrame, least: int = 1) -> int:
    """Blocks that ``sets`` are dealt into, so that each holds about ``BLOCK_WORDS`` words at most."""
    words = sets.agg(F.sum(F.size("words"))).first()[0] or 0
    return max(least, math.ceil(words / BLOCK_WORDS))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("words"), F.lit(blocks)).cast("int")


def _closest(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """For each asked set the most similar other known set of one block; ties go to the smallest ``place``.

    The known sets that hold a word are listed once per word, so an asked set counts its common words with all of
    them by its own lists.
    """
    rows = []
    if len(asked) and len(known):
        known = known.sort_values("place")
        sizes = known["words"].map(len).to_numpy()
        codes, vocabulary = pd.factorize(np.concatenate(known["words"].tolist()))
        owners = np.repeat(np.arange(len(known)), sizes)[np.argsort(codes, kind="stable")]
        holders = dict(zip(vocabulary, np.split(owners, np.cumsum(np.bincount(codes))[:-1]), strict=True))
        places, block = known["place"].to_numpy(), known["known_block"].iat[0]
        for words in asked["words"]:
            held = [holders[w] for w in words if w in holders]
            if held:
                common = np.bincount(np.concatenate(held), minlength=len(known))
                union = len(words) + sizes - common
                similarity = np.where(common == union, 0, common / union)  # an equal set is not another one
                best = similarity.argmax()
                if similarity[best] > 0:
                    rows.append((words, similarity[best], block, places[best]))
    return pd.DataFrame(rows, columns=["words", "similarity", "known_block", "place"])


def closest_sets(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For each set in ``asked`` the most similar other set in ``known``.

    Both have distinct, sorted, non-empty ``words``; ``known`` also has ``value``, a struct.  Of equally similar sets the one with
    the greatest ``value`` is taken.  Returns ``words``, ``similarity`` and ``value``; sets that share no word with
    another known set are left out.

    Both sides are dealt into blocks, and each two blocks are compared in one task.  A pair costs a few additions and
    is never a row, so words that stand in most sets need no special care and memory is bounded by the blocks.
    """
    asked = cut_lineage(asked.select("words"))
    known_blocks, asked_blocks = _blocks(known), _blocks(asked, 2 * asked.sparkSession.sparkContext.defaultParallelism)
    order = Window.partitionBy("known_block").orderBy(F.col("value").desc())
    known = known.select("words", "value", _block(known_blocks).alias("known_block"))
    known = cut_lineage(known.withColumn("place", F.row_number().over(order)))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = asked.select("words", _block(asked_blocks).alias("asked_block"), every(known_blocks).alias("known_block"))
    right = known.select("words", "place", "known_block", every(asked_blocks).alias("asked_block"))
    pair, tasks = ["asked_block", "known_block"], asked_blocks * known_blocks
    near = left.repartition(tasks, *pair).groupBy(*pair).cogroup(right.repartition(tasks, *pair).groupBy(*pair)).applyInPandas(
        _closest, "words array<string>, similarity double, known_block int, place int"
    )
    found = cut_lineage(near).join(known.select("known_block", "place", "value"), ["known_block", "place"])
    best = found.groupBy("words").agg(F.max(F.struct("similarity", "value")).alias("best"))
    return best.select("words", "best.similarity", "best.value")
