"""Plan checks: no cartesian products, Python only in the page and file-body jobs, and no
single-partition window over rows that are not aggregated first."""

from __future__ import annotations

import re

import pytest
PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|PythonUDF")


def unaggregated_global_windows(plan: str) -> list[str]:
    """Windows without a partition spec whose input reaches a scan before any aggregate."""
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        body = line.lstrip(" :+-")
        if body.startswith("Window [") and body.count("], [") == 1:
            below = next((x for x in lines[i + 1:] if "Aggregate" in x or "Scan" in x), "")
            if "Aggregate" not in below:
                bad.append(body[:120])
    return bad


def test_checks_catch_bad_plans(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(10)
    global_window = rows.withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unaggregated_global_windows(global_window._jdf.queryExecution().sparkPlan().toString())
    per_key = rows.withColumn("n", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unaggregated_global_windows(per_key._jdf.queryExecution().sparkPlan().toString())
    crossed = rows.crossJoin(spark.range(3))._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in crossed or "BroadcastNestedLoopJoin" in crossed
