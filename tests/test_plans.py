"""Plan shape: filters and column pruning reach the scan; config is never joined."""

import re

from fleetplan import jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str):
    return re.findall(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: \[([^\]]*)\]", plan)


def test_kept_row_filters_reach_the_registry_scan(spark, small_dir):
    found = scans(executed_plan(jobs.ingest_asset_registry(spark, small_dir)))
    assert found
    for _, pushed in found:
        assert "IsNotNull(server_name)" in pushed and "EqualTo(server_name_kind,text)" in pushed


def test_projection_prunes_the_scan(spark, small_dir):
    found = scans(executed_plan(jobs.hardware_abstraction_labels(spark, small_dir)))
    assert found
    for columns, _ in found:
        assert len(columns.split(",")) <= 6


def test_reports_inline_the_catalog(spark, small_dir):
    plan = executed_plan(jobs.consolidation_report(spark, small_dir))
    assert "target_catalog.parquet" not in plan
    assert "placement_rules.parquet" not in plan
    assert "Python" not in plan
