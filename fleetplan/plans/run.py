"""The whole capacity planning job as one restartable run.

Stages, each written to the run folder before the next starts:

    landed_registry, landed_prod_master, landed_hypervisor, landed_survey
        (kept and rejected rows in one table; ``reject_reason`` is NULL when kept)
    inventory -> servers -> assignments -> the nine published reports

A stage whose output is logged as complete is read back instead of rerun,
so a run that stops at any point resumes where it stopped, and a rerun on
the same folder gives the same rows and datasets. Reading each stage back
from storage also cuts the lineage, so a lost executor recomputes at most one
stage. Rules and the catalog are read from their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.operators.classify import load_catalog, load_rules
from fleetplan.plans import audit, classify as classify_plan, reconcile, reports
from fleetplan.sources import landing
from fleetplan.sources.sink import StageLog, publish, read_published
from fleetplan.sources.tables import Tables

REPORT_NAMES = [
    "servers", "targets", "rules", "target_count", "consolidation",
    "purpose_size_target", "tier_purpose_target", "tier_target", "model_target",
]

SERVERS_REPORT_COLUMNS = [
    "system_name", "data_center", "app_tier", "server_purpose", "present_state_cores",
    "present_state_ram_gb", "consolidate", "rules", "target",
]
# All that the nine reports read of the assignments.
REPORT_INPUT_COLUMNS = [*SERVERS_REPORT_COLUMNS, "survey_server_model"]


# Sort keys of each published report; total rows sort after the body.
REPORT_ORDER = {
    "servers": ["system_name"],
    "targets": [],
    "rules": ["rule_id"],
    "target_count": ["is_total", "target"],
    "consolidation": ["data_center", "app_tier", "consolidate", "target"],
    "purpose_size_target": ["is_total", "server_purpose", "present_state_cores", "present_state_ram_gb"],
    "tier_purpose_target": ["is_total", "app_tier", "server_purpose"],
    "tier_target": ["is_total", "app_tier"],
    "model_target": ["is_total", "survey_server_model"],
}


def sorted_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """A report ordered by its keys, NULLs last, as a range-partitioned sort."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]) if keys else df


def planning_reports(assignments: DataFrame, catalog_df: DataFrame, rules_df: DataFrame) -> dict[str, DataFrame]:
    """The nine planning reports, by dataset name, each ordered by its keys."""
    catalog = load_catalog(catalog_df)
    reports_by_name = {
        "servers": assignments.select(*SERVERS_REPORT_COLUMNS),
        "targets": catalog_df.select("target", "cores", "memory_gb"),
        "rules": rules_df.select("rule_id", "predicate", "target"),
        "target_count": reports.target_count(assignments),
        "consolidation": reports.consolidation_report(assignments, catalog),
        "purpose_size_target": reports.purpose_size_by_target(assignments, catalog),
        "tier_purpose_target": reports.tier_purpose_by_target(assignments, catalog),
        "tier_target": reports.tier_by_target(assignments, catalog),
        "model_target": reports.model_by_target(assignments, catalog),
    }
    return {name: sorted_report(df, REPORT_ORDER[name]) for name, df in reports_by_name.items()}


def publish_reports(spark: SparkSession, assignments: DataFrame, tables: Tables, root: str) -> DataFrame:
    """Publish the nine reports under ``root``; returns (report, rows)."""
    return publish(spark, root, planning_reports(assignments, tables.target_catalog, tables.placement_rules))


def write_speeds(spark: SparkSession, speeds: DataFrame, root: str, strict: bool = False) -> int:
    """Write the cleaned CPU speeds in place of the earlier table; returns the rows written.

    A strict run fails if any speed cannot be read. It checks them before it
    writes, so the earlier table stays as it was.
    """
    if strict:
        audit.require_readable_speeds(audit.unreadable_speeds(speeds))
    return publish(spark, root, {"cpu_speeds": speeds}).first()["rows"]


def capacity_planning_run(spark: SparkSession, data_dir: str, run_root: str) -> DataFrame:
    """Land, reconcile, classify and publish; returns the consolidation report.

    ``run_root`` holds the stage outputs and the published reports. Reusing
    it resumes (or repeats without change) an earlier run over the same input.
    """
    tables = Tables(spark, data_dir)
    stages = StageLog(spark, f"{run_root}/stages")

    landed = stages.run_many(
        {
            "landed_registry": lambda: reconcile.landed_registry(tables),
            "landed_prod_master": lambda: reconcile.landed_prod_master(tables),
            "landed_hypervisor": lambda: reconcile.landed_hypervisor(tables),
            "landed_survey": lambda: reconcile.landed_survey(tables),
        }
    )
    registry, hypervisor, survey = landed["landed_registry"], landed["landed_hypervisor"], landed["landed_survey"]

    inventory = stages.run(
        "inventory",
        lambda: reconcile.build_inventory(
            landing.kept(registry), landing.kept(hypervisor), landing.kept(registry).select("server_name")
        ),
    )
    servers = stages.run("servers", lambda: reconcile.build_servers(landing.kept(survey), inventory))
    rules = load_rules(tables.placement_rules)
    assignments = stages.run("assignments", lambda: classify_plan.classify(servers, rules))

    report_root = f"{run_root}/reports"
    stages.run(
        "published",
        lambda: publish_reports(spark, assignments, tables, report_root),
    )
    return read_published(spark, report_root, "consolidation")
