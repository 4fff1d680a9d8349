"""Planning reports over the assignments (classified servers).

Every report is an aggregation with map-side combining, so a group holding a
large share of the servers (one data center, one target) adds one partial
row per task to the shuffle. Catalog capacities are inlined as literal map
lookups (see ``operators.classify``); no report joins fact rows to the
catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import COMPACT_COLUMNS
from fleetplan.functions.text import string_columns
from fleetplan.operators.classify import CatalogEntry, catalog_value, pivot_column_name
from fleetplan.operators.crosstab import crosstab, totals

GROUP_KEYS = ["data_center", "app_tier", "consolidate", "target"]

CORES = "present_state_cores"
RAM = "present_state_ram_gb"


def _cores0():
    return F.coalesce(F.col(CORES), F.lit(0.0))


def machines_needed(policy, cores_sum, count, catalog: list[CatalogEntry]):
    """Machines for a group: shared servers need ceil(cores / machine cores),
    dedicated ones a machine each. NULL when the target has no capacity."""
    per_machine = catalog_value(catalog, "cores")
    shared = F.ceil(F.try_divide(cores_sum, per_machine)).cast("bigint")
    return F.when(policy == F.lit("Many"), shared).otherwise(count.cast("bigint"))


def consolidation_report(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """Servers, cores and machines per data center, tier, policy and target."""
    g = assignments.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("count"), F.sum(_cores0()).alias(CORES)
    )
    return g.select(
        *GROUP_KEYS,
        "count",
        CORES,
        machines_needed(F.col("consolidate"), F.col(CORES), F.col("count"), catalog).alias(
            "consolidated_count"
        ),
    )


def machines_by_target(report: DataFrame) -> DataFrame:
    """Machines per target with the groups, servers and cores behind them."""
    return report.groupBy("target").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("count").cast("bigint").alias("servers"),
        F.sum(CORES).alias("cores"),
        F.sum("consolidated_count").cast("bigint").alias("machines"),
    )


def target_count(assignments: DataFrame) -> DataFrame:
    """Servers per target, with a total row."""
    return totals(assignments, ["target"], {"servers": F.count(F.lit(1))})


def group_summary(assignments: DataFrame) -> DataFrame:
    """Count and core sum per group, with a grand total over all rows."""
    return totals(
        assignments, GROUP_KEYS, {"count": F.count(F.lit(1)), CORES: F.sum(_cores0())}
    )


def cores_by_group(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("data_center", "app_tier", "target").agg(F.sum(_cores0()).alias(CORES))


def total_cores(assignments: DataFrame) -> DataFrame:
    """One row: total cores (0 for no servers) and the server count."""
    return assignments.agg(
        F.coalesce(F.sum(_cores0()), F.lit(0.0)).alias("total_cores"),
        F.count(F.lit(1)).alias("servers"),
    )


def capacity_order(catalog: list[CatalogEntry]) -> list[CatalogEntry]:
    """Catalog entries from the smallest machine to the largest, classes without capacity last."""
    def key(e: CatalogEntry):
        return (e.cores is None, e.cores or 0.0, e.memory_gb is None, e.memory_gb or 0.0, e.target)

    return sorted(catalog, key=key)


def target_crosstab(assignments: DataFrame, row_keys: list[str], catalog: list[CatalogEntry]) -> DataFrame:
    """Server counts by ``row_keys`` and target, one column per catalog target.

    Columns run from the smallest machine class to the largest, so the
    schema does not depend on the catalog table's row order.
    """
    targets = [e.target for e in capacity_order(catalog)]
    return crosstab(assignments, row_keys, "target", targets, [pivot_column_name(t) for t in targets])


def tier_by_target(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    return target_crosstab(assignments, ["app_tier"], catalog)


def tier_purpose_by_target(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    return target_crosstab(assignments, ["app_tier", "server_purpose"], catalog)


def purpose_size_by_target(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    known = assignments.filter(F.col(CORES).isNotNull() & F.col(RAM).isNotNull())
    return target_crosstab(known, ["server_purpose", CORES, RAM], catalog)


def model_by_target(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    return target_crosstab(assignments, ["survey_server_model"], catalog)


def model_counts(servers: DataFrame) -> DataFrame:
    """Named servers per server model, with a total row."""
    return totals(servers, ["server_model"], {"servers": F.count("system_name")})


def max_specint_by_model(servers: DataFrame) -> DataFrame:
    return servers.groupBy("server_model").agg(F.max("specint").alias("max_specint"))


def distinct_configs(servers: DataFrame) -> DataFrame:
    return servers.groupBy("server_model", "cpu_speed").agg(F.count(F.lit(1)).alias("servers"))


def distinct_cpu_speeds(servers: DataFrame) -> DataFrame:
    return servers.groupBy("cpu_speed").agg(F.count(F.lit(1)).alias("servers"))


def target_utilization(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """Share of one target machine each server's cores and memory would fill."""
    return assignments.select(
        "system_name",
        "target",
        CORES,
        RAM,
        F.try_divide(F.col(CORES), catalog_value(catalog, "cores")).alias("pct_cores"),
        F.try_divide(F.col(RAM), catalog_value(catalog, "memory_gb")).alias("pct_memory"),
    )


def servers_over_capacity(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """Servers larger than one machine of their target in cores or memory."""
    cores_over = F.coalesce(F.col(CORES) > catalog_value(catalog, "cores"), F.lit(False))
    memory_over = F.coalesce(F.col(RAM) > catalog_value(catalog, "memory_gb"), F.lit(False))
    return (
        assignments.filter(F.col("target") != F.lit(""))
        .select("system_name", "target", CORES, RAM, cores_over.alias("cores_over"), memory_over.alias("memory_over"))
        .filter(F.col("cores_over") | F.col("memory_over"))
    )


def unmatched_servers(assignments: DataFrame) -> DataFrame:
    """Servers no rule places, with the reason: a missing size or a rule gap."""
    reason = F.when(F.col(CORES).isNull() | F.col(RAM).isNull(), F.lit("missing_size")).otherwise(
        F.lit("rule_gap")
    )
    return assignments.filter(F.col("target") == F.lit("")).select(
        "system_name", "data_center", "app_tier", "consolidate", CORES, RAM, reason.alias("reason")
    )


def consolidation_headroom(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """Planned capacity against the demand of shared servers, per data center and target.

    Machines are planned per tier (as in the consolidation report) and summed
    across tiers; capacity is machines times one machine's cores and memory.
    The plan counts cores only, so memory may fall short.
    """
    shared = assignments.filter((F.col("consolidate") == F.lit("Many")) & (F.col("target") != F.lit("")))
    per_tier = shared.groupBy("data_center", "app_tier", "target").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_cores0()).alias("_cores"),
        F.sum(F.coalesce(F.col(RAM), F.lit(0.0))).alias("_ram"),
    )
    per_tier = per_tier.withColumn(
        "_machines", F.ceil(F.try_divide(F.col("_cores"), catalog_value(catalog, "cores"))).cast("bigint")
    )
    g = per_tier.groupBy("data_center", "target").agg(
        F.sum("_n").cast("bigint").alias("servers"),
        F.sum("_cores").alias("demand_cores"),
        F.sum("_machines").cast("bigint").alias("machines"),
        F.sum("_ram").alias("demand_ram_gb"),
    )
    capacity_cores = F.col("machines") * catalog_value(catalog, "cores")
    capacity_ram = F.col("machines") * catalog_value(catalog, "memory_gb")
    return g.select(
        "data_center",
        "target",
        "servers",
        "demand_cores",
        "machines",
        capacity_cores.alias("capacity_cores"),
        (capacity_cores - F.col("demand_cores")).alias("spare_cores"),
        "demand_ram_gb",
        capacity_ram.alias("capacity_ram_gb"),
        (capacity_ram >= F.col("demand_ram_gb")).alias("ram_covered"),
    )


def approx_cores_quantiles_by_target(assignments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of cores per target.

    ``accuracy`` bounds the rank error to 1/accuracy of the rows; the sketch
    merges map-side, so its size does not grow with the target's row count.
    """
    q = F.percentile_approx(CORES, [0.5, 0.95], accuracy)
    return assignments.groupBy("target").agg(F.count(F.lit(1)).alias("servers"), q.alias("_q")).select(
        "target", "servers", F.col("_q")[0].alias("p50_cores"), F.col("_q")[1].alias("p95_cores")
    )


def compact_view(assignments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The narrow server view: only the shown columns that exist, in order."""
    columns = COMPACT_COLUMNS if columns is None else columns
    return assignments.select(*[c for c in columns if c in assignments.columns])


def column_width_profile(assignments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: widest value or header (in characters) and whether hidden.

    One aggregation computes every column's maximum length; ``stack`` turns
    the single wide row into one row per column.
    """
    shown = set(COMPACT_COLUMNS if columns is None else columns)
    names = string_columns(assignments)
    widths = assignments.agg(
        *[F.greatest(F.max(F.length(F.col(n))), F.lit(len(n))).cast("bigint").alias(f"_w{i}") for i, n in enumerate(names)]
    )
    rows = ", ".join(f"'{n}', _w{i}, {str(n not in shown).lower()}" for i, n in enumerate(names))
    return widths.select(
        F.expr(f"stack({len(names)}, {rows}) as (column_name, width, hidden)")
    ).select("column_name", F.col("width").cast("bigint"), F.col("hidden").cast("boolean"))


def capacity_by_data_center(report: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """Per data center: servers, unplaced servers, machines, capacity and spare cores.

    Read from the consolidation report, so it sums the per-group plans:
    capacity is each group's machines times one machine's cores, and demand
    counts the cores of placed servers only.
    """
    placed = F.col("target") != F.lit("")
    capacity = F.col("consolidated_count") * catalog_value(catalog, "cores")
    g = report.groupBy("data_center").agg(
        F.sum("count").cast("bigint").alias("servers"),
        F.coalesce(F.sum(F.when(~placed, F.col("count"))), F.lit(0)).cast("bigint").alias("unplaced_servers"),
        F.coalesce(F.sum("consolidated_count"), F.lit(0)).cast("bigint").alias("machines"),
        F.coalesce(F.sum(F.when(placed, F.col(CORES))), F.lit(0.0)).alias("demand_cores"),
        F.coalesce(F.sum(capacity), F.lit(0.0)).alias("capacity_cores"),
    )
    return g.withColumn("spare_cores", F.col("capacity_cores") - F.col("demand_cores"))
