"""Shared helpers of the named jobs.

Every job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads
the collection's tables from ``data_dir`` and returns its result lazily.
Jobs that stamp rows take ``now``; the default is a fixed as-of time so that
a rerun gives the same table, and a scheduler passes its run time instead.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from noticeflow.runtime import work_path
from noticeflow.sources.tables import read_table, write_table
from noticeflow.source import STATE_FINANCE, Source

# As-of time used when a caller does not pass one (the end of the collection window).
DEFAULT_NOW = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_TODAY = date(2026, 7, 1)
DEFAULT_SOURCE: Source = STATE_FINANCE


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Scan a table, pruned to ``columns`` when given."""
    df = read_table(spark, data_dir, name)
    return df.select(*columns) if columns else df


def run_now(now: datetime | None) -> datetime:
    return now or DEFAULT_NOW


def write_reports(spark: SparkSession, job: str, out_dir: str | None, **reports: DataFrame) -> None:
    """Write a job's side reports, one table each, under ``out_dir`` (else the shared work area)."""
    out = out_dir or work_path(spark, job)
    for name, report in reports.items():
        write_table(report, f"{out}/{name}")
