"""Exact token counts of a corpus for every context limit.

Documents are aggregated by their encoded length.  That histogram answers everything: sums over the
lengths beyond a limit give how many documents it cuts and how many tokens remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.llm.bpe import TokenAutomaton
from noticeflow.runtime import cut_lineage

# Lengths are first summed over spans of this many, so that no task sees the whole histogram.
SPAN = 1024

# Context sizes of common models, answered whether or not a document has just that length.
CONTEXT_SIZES = tuple(1 << k for k in range(9, 21))


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``n_tokens`` and the number of documents (``n_docs``) of each encoded length that occurs.

    Encoding is the costly part, so the histogram, one row per length, is written once for all that reads it.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(TokenAutomaton.from_file(vocabulary))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(automaton.value.encode(t)) for t in texts], dtype="int64")

    return cut_lineage(docs.select(lengths("text").alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def context_limits(histogram: DataFrame, sizes: Sequence[int] = CONTEXT_SIZES) -> DataFrame:
    """What each context limit means for the corpus, for every length that occurs and all ``sizes`` as the limit.

    Columns: ``context_limit``, ``n_docs`` of just that length, ``n_docs_longer``, ``n_tokens_kept`` (all
    texts cut at the limit), ``n_tokens_total`` of the corpus, and ``share_whole``, the share of
    documents that fit whole, so the limit is that quantile of the lengths.  NULL and empty texts
    count as documents of length 0; an empty corpus gives no rows.
    """
    asked = histogram.sparkSession.createDataFrame([(int(s), 0) for s in sizes], "n_tokens long, n_docs long")
    histogram = histogram.unionByName(asked).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    histogram = histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN))
    tokens = F.sum(F.col("n_tokens") * F.col("n_docs"))
    spans = histogram.groupBy("span").agg(F.sum("n_docs").alias("docs"), tokens.alias("tokens"))
    up_to = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = spans.select(
        "span",
        F.coalesce(F.sum("docs").over(up_to), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(up_to), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(everything).alias("docs_all"),
        F.sum("tokens").over(everything).alias("tokens_all"),
    )
    within = Window.partitionBy("span").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.col("docs_before") + F.sum("n_docs").over(within)
    kept = F.col("tokens_before") + F.sum(F.col("n_tokens") * F.col("n_docs")).over(within)
    longer = F.col("docs_all") - F.col("whole")
    return (
        histogram.join(spans.filter("docs_all > 0"), "span").withColumn("whole", whole).withColumn("kept", kept)
        .select(
            F.col("n_tokens").alias("context_limit"), "n_docs", longer.alias("n_docs_longer"),
            (F.col("kept") + longer * F.col("n_tokens")).alias("n_tokens_kept"),
            F.col("tokens_all").alias("n_tokens_total"), (F.col("whole") / F.col("docs_all")).alias("share_whole"),
        )
    )
