"""Side reports of the jobs and records of bid folders, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from noticeflow.functions.documents import extract
from noticeflow.jobs import tables


def _read(spark, path) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(str(path)).collect()]


def test_csv_keeps_cells_of_spaces():
    assert extract("csv", b"a,,\" \"\nb") == ("a\n \nb", "ok")
