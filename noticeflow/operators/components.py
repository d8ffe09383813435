"""Connected components of a graph of links, in rounds that halve the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.runtime import few, stored


def connected(links: DataFrame, rows: int | None = None) -> DataFrame:
    """``item`` and ``label`` (the smallest item it is connected with) for all items of links ``a``, ``b``.

    Each round, an item takes the smallest label among its neighbours, and then the label of that label, so
    the number of rounds grows with the logarithm of the longest path.  An item with very many neighbours only
    contributes to a ``min``, which is reduced before the shuffle.  ``rows`` is about how many links there are at most,
    if that is known.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ways)), rows)
    n = both.count()
    labels = both.groupBy(F.col("a").alias("item")).agg(F.min("b").alias("least"))
    labels = stored(labels.select("item", F.least("item", "least").alias("label")), n)
    while True:
        known = few(labels)
        near = both.join(known, both["b"] == known["item"]).select(F.col("a").alias("item"), "label")
        far = known.select(F.col("item").alias("label"), F.col("label").alias("further"))
        far = labels.join(far, "label").select("item", F.col("further").alias("label"))
        old = labels.select("item", "label", F.col("label").alias("before"))
        new = old.unionByName(near.unionByName(far), allowMissingColumns=True)
        new = stored(new.groupBy("item").agg(F.min("label").alias("label"), F.max("before").alias("before")), n)
        labels = new.select("item", "label")
        if new.filter(F.col("label") != F.col("before")).isEmpty():
            return labels
