"""Ordering operators: dense row numbers at scale, first row per key, top-n samples.

``number_rows`` never funnels all rows through one task: rows are range
partitioned on the full sort order, numbered inside each partition, and the
partition offsets come from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.runtime import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order_by: list[str | Column],
    start: int | Column = 1,
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... over the total order ``order_by``.

    The order must be total (end it with a unique column) for the numbers to
    be reproducible.  The range-partitioned, sorted rows are checkpointed to
    the shared folder first, so a recomputation after an executor loss sees
    the same partitions in the same order.  The offsets table has one row per
    partition, a proven size bound, so it is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_as_col(c) for c in order_by]
    ranged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("_nr_pid", F.spark_partition_id()).withColumn(
        "_nr_idx",
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    )
    counts = tagged.groupBy("_nr_pid").agg(F.count(F.lit(1)).alias("_nr_count"))
    offsets = counts.select(
        "_nr_pid",
        F.coalesce(
            F.sum("_nr_count").over(
                Window.orderBy("_nr_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_nr_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_nr_pid").withColumn(
        name, (start_col + F.col("_nr_offset") + F.col("_nr_idx")).cast("long")
    )
    return numbered.drop("_nr_pid", "_nr_idx", "_nr_offset")


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[str | Column], largest: bool = False
) -> DataFrame:
    """Keep the row of each key that is smallest (or ``largest``) under ``order_by``.

    ``order_by`` holds plain expressions compared left to right, NULL lowest;
    end it with a unique column to make the choice deterministic.
    Implemented as an aggregate of ``min(struct(order..., row))`` so that a
    hot key is reduced map-side instead of landing whole in one window task.
    """
    order = [_as_col(c) for c in order_by]
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )
    pick = F.max if largest else F.min
    best = df.groupBy(*keys).agg(pick(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def sample_rows(df: DataFrame, predicate: Column, order_by: list[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows matching ``predicate`` under ``order_by`` (a top-n report)."""
    return df.filter(predicate).orderBy(*[_as_col(c) for c in order_by]).limit(n)
