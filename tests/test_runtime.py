"""Steps that are written to the work area."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from noticeflow.operators.components import connected
from noticeflow.runtime import stored


def _shuffle_files(spark) -> set[str]:
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def _left_behind(spark, before: set[str]) -> set[str]:
    """Shuffle files that are still there a moment later; Spark removes them in the background."""
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    return left


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    assert sorted(map(tuple, rows.collect())) == [(k, 100) for k in range(10)]
    assert not _left_behind(spark, before)


def test_components_keep_few_shuffle_files(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    before = _shuffle_files(spark)
    labels = connected(links)
    assert {r.label for r in labels.collect()} == {0} and labels.count() == 201
    # The last count has a shuffle of its own; those of the rounds are gone.
    names = {f.rsplit("/", 1)[1].split("_")[1] for f in _left_behind(spark, before)}
    assert len(names) <= 2


def test_components_of_few_links_are_written_in_few_files(spark):
    """One small file for each shuffle partition and round would take longer than the rounds."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for k, v in zip(before, ("300", "false"), strict=True):
            spark.conf.set(k, v)
        labels = connected(spark.range(2000).select(F.col("id").alias("a"), (F.col("id") - F.col("id") % 10).alias("b")))
        assert len(labels.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.item, r.label) for r in labels.collect()} == {(i, i - i % 10) for i in range(2000)}
