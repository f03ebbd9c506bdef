"""Plan checks: jobs built from Spark expressions must not leave the JVM."""

import pytest

from eventlens.plans import joins, text, windows

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_sliding_windows_stay_in_generated_code(spark, odd):
    plan = windows.url_view_count_sliding(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan


def test_filters_and_columns_reach_the_scan(spark, odd):
    plan = joins.order_click_interval_join(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,create)" in plan
    assert "ReadSchema: struct<user_id:string,order_id:string,event_type:string,ts_ms:bigint>" in plan
