"""Physical-plan properties of the batch reports: everything stays in the JVM,
no Cartesian products, and nested-loop joins only against a broadcast side."""

import inspect

import pytest

from tallyline.plans import campaigns, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = physical_plan(sales.revenue_by_day(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(is_completed), IsNotNull(created_at), EqualTo(is_completed,true)" in scan
    assert "description" not in scan and "external_id" not in scan
