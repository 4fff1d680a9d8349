"""Reconciliation audits: where the sources agree, disagree or overlap.

These reports explain the reconciled tables: which hosts the hypervisor
de-duplication removed, which names collide once normalised, which survey
values the inventory contradicts, and how well each source covers the survey.
Host keys are counted with aggregations that combine map-side before the
shuffle, so placeholder names ('TBD') that cover a large share of rows do not
concentrate in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.functions.text import host_key
from fleetplan.operators.dedupe import repeated_keys
from fleetplan.operators.joins import anti_join_keys

CONFLICT_COLUMNS = ["environment", "os", "comments"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def hypervisor_dropped_hosts(union: DataFrame) -> DataFrame:
    """Host names listed on two or more hypervisor rows, with counts per sheet."""
    return (
        union.filter(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(F.col("sheet") == "guests", 1)).alias("guest_rows"),
            F.count(F.when(F.col("sheet") == "hosts", 1)).alias("host_rows"),
        )
        .filter(F.col("listings") > 1)
    )


def inventory_duplicate_keys(inventory: DataFrame) -> DataFrame:
    """Inventory host names on more than one row; ``extra_rows`` is rows - 1."""
    return repeated_keys(inventory, "hostname", "rows").withColumn("extra_rows", F.col("rows") - 1)


def host_names(registry: DataFrame, prod: DataFrame, hypervisor: DataFrame, survey: DataFrame) -> DataFrame:
    """(source, name) for every host name each source lists, NULL names left out.

    A name may come more than once, so replayed rows need no collapsing first.
    """
    return _union(
        [
            registry.select(F.lit("registry").alias("source"), F.col("server_name").alias("name")),
            prod.select(F.lit("prod_master").alias("source"), F.col("server_name").alias("name")),
            hypervisor.select(F.lit("hypervisor").alias("source"), F.col("hostname").alias("name")),
            survey.select(F.lit("survey").alias("source"), F.col("system_name").alias("name")),
        ]
    ).filter(F.col("name").isNotNull())


def host_key_collisions(names: DataFrame) -> DataFrame:
    """Host keys (trimmed, lower-cased) written in two or more ways.

    Distinct (key, spelling, source) triples are formed first, so the lists
    collected per key are bounded by its spellings, not by its rows.
    """
    triples = names.select(host_key("name").alias("host_key"), F.col("name").alias("spelling"), "source").distinct()
    return (
        triples.groupBy("host_key")
        .agg(
            F.sort_array(F.collect_set("spelling")).alias("spelling_list"),
            F.sort_array(F.collect_set("source")).alias("sources"),
        )
        .select("host_key", F.size("spelling_list").cast("bigint").alias("spellings"), "spelling_list", "sources")
        .filter(F.col("spellings") >= 2)
    )


def approx_distinct_hosts(names: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct host keys per source (HyperLogLog++, ``rsd`` relative error)."""
    return names.groupBy("source").agg(
        F.approx_count_distinct(host_key("name"), rsd).cast("double").alias("approx_hosts")
    )


def source_value_conflicts(pairs: DataFrame) -> DataFrame:
    """Shared columns where the survey and a matched inventory row disagree.

    Values count only when both are non-empty, and differences in case or
    surrounding spaces alone are not conflicts.
    """
    def disagree(c):
        s, i = F.col(c), F.col("_inv_" + c)
        present = s.isNotNull() & (s != "") & i.isNotNull() & (i != "")
        return present & (host_key(s) != host_key(i))

    cols = [c for c in CONFLICT_COLUMNS if c in pairs.columns and "_inv_" + c in pairs.columns]
    entries = F.array(
        *[
            F.when(disagree(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("survey_value"), F.col("_inv_" + c).alias("inventory_value")))
            for c in cols
        ]
    )
    return (
        pairs.select("system_name", "source_file", "source_row", F.explode(entries).alias("_c"))
        .filter(F.col("_c").isNotNull())
        .select("system_name", "source_file", "source_row", "_c.column_name", "_c.survey_value", "_c.inventory_value")
    )


def prod_master_not_in_survey(prod_kept: DataFrame, survey: DataFrame) -> DataFrame:
    """Production master hosts (trimmed, lower-cased) missing from the survey."""
    prod = prod_kept.select(host_key("server_name").alias("host_key"), "environment")
    per_env = prod.groupBy("host_key", "environment").agg(F.count(F.lit(1)).alias("_n"))
    per_host = per_env.groupBy("host_key").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sort_array(F.collect_set("environment")).alias("environments"),
    )
    survey_keys = survey.select(host_key("system_name").alias("_k"))
    return anti_join_keys(per_host, "host_key", survey_keys, "_k")


def host_source_coverage(
    survey: DataFrame,
    registry_kept: DataFrame,
    hypervisor_kept: DataFrame,
    prod_kept: DataFrame,
) -> DataFrame:
    """Per survey name: which sources list it and how many inventory rows match.

    All other sources' names are counted once per spelling. The inventory has a
    row for each registry row, and one for each hypervisor host that the registry
    lacks, so the counts give its rows without building it.
    """
    def rows(df, name_col, source):
        counts = [F.lit(int(source == s)).alias(s) for s in ("r", "h", "p")]
        return df.select(F.col(name_col).alias("spelling"), *counts)

    listed = _union(
        [rows(registry_kept, "server_name", "r"), rows(hypervisor_kept, "hostname", "h"), rows(prod_kept, "server_name", "p")]
    ).filter(F.col("spelling").isNotNull())
    per_spelling = listed.groupBy("spelling").agg(*[F.sum(s).alias(s) for s in ("r", "h", "p")])
    per_name = per_spelling.groupBy(F.lower("spelling").alias("name")).agg(
        (F.max("r") > 0).alias("in_registry"), (F.max("h") > 0).alias("in_hypervisor"),
        (F.max("p") > 0).alias("in_prod_master"),
        F.sum(F.when(F.col("r") > 0, F.col("r")).otherwise(F.col("h"))).alias("inventory_rows"),
    )
    names = survey.groupBy("system_name").agg(F.count(F.lit(1)).alias("survey_rows"))
    joined = names.join(per_name, names.system_name == per_name.name, "left")
    return joined.select(
        "system_name",
        "survey_rows",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce("in_hypervisor", F.lit(False)).alias("in_hypervisor"),
        F.coalesce("in_prod_master", F.lit(False)).alias("in_prod_master"),
        F.coalesce("inventory_rows", F.lit(0)).cast("bigint").alias("inventory_rows"),
    )


def is_unreadable() -> Column:
    """The row has a CPU speed, but none in megahertz."""
    return F.col("cpu_speed").isNotNull() & F.col("cpu_speed_mhz").isNull()


def unreadable_speeds(speeds: DataFrame) -> DataFrame:
    """Spellings that cannot be read as megahertz, with their row counts."""
    return speeds.filter(is_unreadable()).groupBy("cpu_speed").agg(F.count(F.lit(1)).alias("rows"))


class UnreadableSpeeds(ValueError):
    """Some CPU speeds cannot be read as megahertz."""


def require_readable_speeds(unreadable: DataFrame) -> None:
    """Fail when any (cpu_speed, rows) is listed as unreadable; the message names the most frequent ones."""
    found = unreadable.orderBy(F.desc("rows"), "cpu_speed").head(5)
    if found:
        examples = ", ".join(f"{r['cpu_speed']!r} ({r['rows']} rows)" for r in found)
        raise UnreadableSpeeds(f"unreadable CPU speeds, most frequent first: {examples}")


def size_fallbacks(merged: DataFrame) -> DataFrame:
    """Resolved cores, memory, environment and model with the source of each size."""
    def first_source(cols_sources):
        out = F.lit(None).cast("string")
        for c, s in reversed(cols_sources):
            out = F.when(F.col(c).isNotNull(), F.lit(s)).otherwise(out)
        return out

    cores = [("present_state_cores", "survey"), ("cpu", "hypervisor"), ("num_cores", "registry")]
    ram = [("present_state_ram_gb", "survey"), ("memory_gb", "hypervisor"), ("ram_gb", "registry")]
    return merged.select(
        "system_name",
        "source_file",
        "source_row",
        F.coalesce(*[F.col(c) for c, _ in cores]).alias("present_state_cores"),
        first_source(cores).alias("cores_source"),
        F.coalesce(*[F.col(c) for c, _ in ram]).alias("present_state_ram_gb"),
        first_source(ram).alias("ram_source"),
        F.coalesce("environment", "environment_dup").alias("environment"),
        F.coalesce("server_model", "hardware_model_description").alias("server_model"),
    )


def duplicate_names(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Names on two or more rows, with the columns whose values differ among them.

    A column differs when its smallest and largest value differ, or when some
    but not all of the rows leave it NULL. One aggregation per name, combined
    map-side, so a name on many rows adds one partial row per task.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_n{i}")]
    grouped = rows.groupBy(key).agg(*aggs).filter(F.col("rows") > 1)
    differs = [
        F.when(
            ~F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))
            | ((F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") < F.col("rows"))),
            F.lit(c),
        )
        for i, c in enumerate(columns)
    ]
    return grouped.select(
        key, "rows", F.sort_array(F.filter(F.array(*differs), lambda x: x.isNotNull())).alias("differing_columns")
    )


def stale_landings(rows: DataFrame) -> DataFrame:
    """Per (source_file, loaded_at): sheet rows landed, rows a later landing replaced.

    A batch is stale when every one of its sheet rows was landed again later,
    so retention can drop it. Copies within a batch count once. The window
    runs over (source_file, source_row), a key with no hot values.
    """
    key = ["source_file", "source_row"]
    per_row = rows.select(*key, "loaded_at").distinct()
    latest = F.max("loaded_at").over(Window.partitionBy(*key))
    marked = per_row.withColumn("_replaced", F.col("loaded_at") < latest)
    grouped = marked.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_replaced"), 1)).alias("replaced_rows"),
    )
    return grouped.withColumn("stale", F.col("replaced_rows") == F.col("rows"))
