"""Physical plans: pruned scans, pushed filters, no Python and no nested-loop joins on the hot path."""

from __future__ import annotations

import re

from geoenrich.plans import features, reports, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str) -> list[set[str]]:
    return [{c.split("#")[0] for c in m.group(1).split(",")}
            for m in re.finditer(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_clean_reads_only_needed_columns(spark, sf001):
    plan = _plan(features.clean_frame(spark, sf001))
    assert _scanned_columns(plan) == [{"type", "coords", "subdistrict", "district", "province", "timestamp"}]
    assert "PushedFilters: [IsNotNull(subdistrict), IsNotNull(district), IsNotNull(province)" in plan


def test_features_plan_has_no_python_and_no_nested_loops(spark, sf001):
    plan = _plan(features.features_frame(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "Generate explode" in plan


def test_features_shuffles_without_broadcasts(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = features.features_frame(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
        executed = _plan(features.features_frame(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    # Rain stats and PM2.5 rows meet on the integer (cell, day) keys; the reports and the result of
    # that join are each shuffled once more, on the key of the report join.
    lines = executed.splitlines()
    assert len([line for line in lines if "Exchange hashpartitioning(grid_lat" in line]) == 2
    assert len([line for line in lines if "Exchange hashpartitioning(cell_day" in line]) == 2
    # The collapse of identical reports exchanges on all nine clean columns, once.
    collapse = [line for line in executed.splitlines()
                if "Exchange hashpartitioning(" in line and "type_array" in line]
    assert len(collapse) == 1


def test_other_plans_have_no_python(spark, sf001):
    for df in (reports.label_cooccurrence(spark, sf001), weather.backfill_rainfall(spark, sf001),
               weather.pm25_city_daily(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
