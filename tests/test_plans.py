"""Plan checks: no row-at-a-time Python, no cartesian product, filters and
columns pushed to the cell-table scan."""

import os

from gridload.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_consumption_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    b = jobs._batch(spark, folder)
    plan = _plan(b.load("consumption").rows)
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_region_scan_is_pruned(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.data_region(spark, folder))
    assert "PushedFilters: [IsNotNull(row), IsNotNull(col), In(sheet" in plan
    assert "ReadSchema: struct<file:string,modified:timestamp,sheet:string,row:int,col:int,kind:string,text:string>" in plan
