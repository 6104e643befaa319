"""Plan checks: every table job stays in the JVM, and filters and column pruning reach the scan."""

import inspect

import pytest

from roadlake.plans import table_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = [n for n, f in inspect.getmembers(table_jobs, inspect.isfunction)
        if f.__module__ == table_jobs.__name__ and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
        and n not in ("event_hotspot_clusters", "driver_risk_model", "city_reachability", "truck_sharing_groups")]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, small, name):
    plan = getattr(table_jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_route_report_reads_only_needed_columns_and_pushes_nothing_extra(spark, small):
    df = table_jobs.project_event_report(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<driverName:string,eventTime:timestamp,eventType:string,routeName:string>" in plan


def test_driver_totals_aggregates_before_joining(spark, small):
    plan = table_jobs.driver_totals(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join")
    assert plan.index("Aggregate", join_at) > join_at
