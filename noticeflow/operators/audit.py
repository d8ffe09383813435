"""Audits and reports over the notice and document tables.

Each report is one aggregate (a single scan with ``count_if`` columns rather
than one query per count) or a grouped count; all reduce map-side, so skewed
groups cost no more than even ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noticeflow.functions import is_uuid
from noticeflow.source import Source


def audit_ids(df: DataFrame) -> DataFrame:
    """Total rows and rows with a UUID in each id column (NULL is not a UUID)."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(is_uuid(F.col("notice_id")), F.lit(False))).alias("uuid_notice_id"),
        F.count_if(F.coalesce(is_uuid(F.col("global_notice_id")), F.lit(False))).alias("uuid_global_id"),
    )


def count_by_source(df: DataFrame) -> DataFrame:
    """Rows per ``source_name`` (NULL is a group), largest first, ranked from 1.

    The ranking window runs over one row per source, a small table.
    """
    counts = df.groupBy("source_name").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("source_name").asc_nulls_last())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "source_name", "rows")


def find_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with their count; NULL key parts are not counted."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.filter(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def id_range(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Minimum, maximum and count of ids, the next id to allocate and whether ids are dense."""
    agg = df.agg(
        F.min(id_col).alias("min_id"), F.max(id_col).alias("max_id"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "min_id",
        "max_id",
        "n",
        (F.coalesce(F.col("max_id"), F.lit(0)) + 1).alias("next_id"),
        (F.col("n") == F.col("max_id") - F.col("min_id") + 1).alias("dense"),
    )


def side_by_side(*parts: DataFrame) -> DataFrame:
    """The columns of several one-row results in one row, without a join.

    Each part is padded to all columns with NULLs, the parts are unioned, and
    one aggregate over those few rows takes each column's value from the part
    that has it.  Column names must differ between parts.
    """
    fields = [(c, p.schema[c].dataType) for p in parts for c in p.columns]
    padded = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(t).alias(c) for c, t in fields])
        for p in parts
    ]
    unioned = padded[0]
    for p in padded[1:]:
        unioned = unioned.unionByName(p)
    return unioned.agg(*[F.max(c).alias(c) for c, _ in fields])


def _metric(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("metric"), value.cast("long").alias("value"))


def verify_counts(
    spark: SparkSession,
    staging_notices: DataFrame,
    staging_docs: DataFrame,
    prod_notices: DataFrame,
    prod_docs: DataFrame,
    source_name: str | None,
    source: Source,
) -> DataFrame:
    """The eight verification counts of a promotion, one row per metric.

    Four single-row aggregates (one scan per table), unpivoted.  The prefix
    check tests only rows of the source, against its key taken literally.
    """

    def of_source(c: str = "source_name") -> Column:
        if source_name is None:
            return F.lit(True)
        return F.coalesce(F.col(c) == F.lit(source_name), F.lit(False))

    sn = staging_notices.agg(F.count_if(of_source()).alias("v"))
    sd = staging_docs.agg(F.count_if(of_source()).alias("v"))
    pn = prod_notices.agg(
        F.count_if(of_source()).alias("src"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(
            of_source() & ~F.coalesce(F.col("global_notice_id").startswith(source.key_prefix()), F.lit(False))
        ).alias("unprefixed"),
    )
    pd = prod_docs.agg(
        F.count_if(of_source()).alias("src"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(
            of_source() & F.coalesce(F.col("blob_url").contains(source.upstream_marker), F.lit(False))
        ).alias("leaked"),
    )
    rows = (
        sn.select(F.array(_metric("staging_notices", F.col("v"))).alias("m"))
        .unionByName(sd.select(F.array(_metric("staging_docs", F.col("v"))).alias("m")))
        .unionByName(
            pn.select(
                F.array(
                    _metric("prod_notices_source", F.col("src")),
                    _metric("prod_notices_total", F.col("total")),
                    _metric("unprefixed_ids", F.col("unprefixed")),
                ).alias("m")
            )
        )
        .unionByName(
            pd.select(
                F.array(
                    _metric("prod_docs_source", F.col("src")),
                    _metric("prod_docs_total", F.col("total")),
                    _metric("leaked_urls", F.col("leaked")),
                ).alias("m")
            )
        )
    )
    return rows.select(F.explode("m").alias("x")).select("x.metric", "x.value")
