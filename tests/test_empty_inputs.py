"""Every job runs on empty sheet tables and gives the empty-input results."""

import inspect
import tempfile

import pytest

from fleetplan import jobs
from fleetplan.config import DEFAULT_CATALOG, DEFAULT_RULES
from fleetplan.sources.tables import SCHEMAS, table_path

SHEETS = ["asset_registry", "prod_master", "hv_guests", "hv_hosts", "server_survey"]


def job_functions():
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="fleetplan-empty-")
    for name in SHEETS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(folder, name))
    spark.createDataFrame(DEFAULT_CATALOG, SCHEMAS["target_catalog"]).write.parquet(table_path(folder, "target_catalog"))
    spark.createDataFrame(DEFAULT_RULES, SCHEMAS["placement_rules"]).write.parquet(table_path(folder, "placement_rules"))
    return folder


@pytest.mark.parametrize("name", job_functions())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name == "total_cores":
        assert [(r.total_cores, r.servers) for r in rows] == [(0.0, 0)]
    elif name == "publish_reports":
        assert {r.report: r.rows for r in rows}["targets"] == len(DEFAULT_CATALOG)
    elif name == "rule_hit_counts":
        assert sorted((r.rule_id, r.matched, r.decided) for r in rows) == [(i, 0, 0) for i in range(6)]
    elif name in ("target_catalog_report", "rules_report"):
        assert len(rows) == 6
    elif name == "approx_distinct_hosts_by_source":
        assert rows == []
    elif name == "column_width_profile":
        # an empty table gives each text column the length of its name
        assert rows and all(r.width == len(r.column_name) for r in rows)
    else:
        assert rows == [], name
