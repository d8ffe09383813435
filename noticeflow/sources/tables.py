"""Table scans and writes.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Reads go
through ``spark.read.parquet`` so Catalyst prunes columns and pushes filters
into the scan; jobs select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.runtime import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of the collection."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_source(df: DataFrame, source_name: str | None) -> DataFrame:
    """Rows of one source (all rows when ``source_name`` is None).

    Equality never holds for a NULL ``source_name``, as in SQL.
    """
    if source_name is None:
        return df
    return df.filter(F.col("source_name") == F.lit(source_name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet to a new ``path``; an existing one is an error, never replaced.

    Callers write each new table version to a new path and switch readers to it.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, source_name: str | None
) -> DataFrame:
    """Read a table written partitioned by ``source_name``; the filter prunes partitions."""
    return read_source(spark.read.parquet(path), source_name)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path`` (append-only tables such as the blob store)."""
    df.write.mode("append").parquet(path)

