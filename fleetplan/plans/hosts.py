"""One record per host over all sheets, and the reports that build on it.

A host is listed in up to five sheets, often more than once and in several
spellings. ``host_rows`` stacks all listings under one key, and ``host_master``
picks every value from its own best row in a single aggregation. Its partial
step leaves one row per host and task, so a placeholder name that covers
a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.functions.text import host_key, sentence_case
from fleetplan.operators.classify import CatalogEntry, Rule, apply_rules
from fleetplan.operators.joins import never_broadcast
from fleetplan.plans import reconcile
from fleetplan.plans.reports import machines_needed
from fleetplan.sources import landing
from fleetplan.sources.tables import Tables

# Each value's columns, best first, as (source, column).
SURVIVORS = {
    "data_center": [("survey", "data_center")],
    "server_purpose": [("survey", "server_purpose")],
    "environment": [("survey", "environment"), ("registry", "environment"), ("hypervisor", "environment")],
    "server_model": [("registry", "server_model"), ("registry", "hardware_model_description")],
    "cores": [("survey", "present_state_cores"), ("hypervisor", "cpu"), ("registry", "num_cores")],
    "ram_gb": [("survey", "present_state_ram_gb"), ("hypervisor", "memory_gb"), ("registry", "ram_gb")],
}
NUMBERS = ("cores", "ram_gb")
SOURCES = ["hypervisor", "prod_master", "registry", "survey"]
# Of rows that give the same column, the greatest of these wins.
RECENCY = ["extracted_at", "source_file", "source_row", "sheet"]


def _candidate(source: str, value: str) -> Column:
    """The row's best value with its column's place in the order and the row's recency, or NULL."""
    kind = "double" if value in NUMBERS else "string"
    columns = SURVIVORS[value]
    found = [
        F.when(F.col(column).isNotNull(), F.struct(F.lit(-place).alias("place"), *RECENCY, F.col(column).cast(kind).alias("value")))
        for place, (of, column) in enumerate(columns)
        if of == source
    ]
    kinds = "place int, extracted_at timestamp, source_file string, source_row bigint, sheet string"
    empty = F.lit(None).cast(f"struct<{', '.join(k.replace(' ', ':') for k in kinds.split(', '))}, value:{kind}>")
    return F.coalesce(*found, empty).alias(value)


def _listings(rows: DataFrame, source: str, name: str, sheet: Column) -> DataFrame:
    named = rows.withColumn("sheet", sheet)
    return named.select(
        host_key(name).alias("host_key"), F.lit(source).alias("source"), "sheet", "extracted_at", *(_candidate(source, v) for v in SURVIVORS)
    )


def host_rows(tables: Tables) -> DataFrame:
    """Every listing of a host, replays collapsed: key, source, sheet, and a candidate for each value."""
    hypervisor = reconcile.hypervisor_union(tables).filter(F.col("hostname").isNotNull())
    parts = [
        _listings(landing.kept(reconcile.landed_survey(tables)), "survey", "system_name", F.lit("survey")),
        _listings(reconcile.kept_registry(tables), "registry", "server_name", F.lit("registry")),
        _listings(reconcile.kept_prod_master(tables), "prod_master", "server_name", F.lit("prod_master")),
        _listings(hypervisor, "hypervisor", "hostname", F.col("sheet")),
    ]
    return reduce(DataFrame.unionByName, parts)


def host_master(rows: DataFrame) -> DataFrame:
    """One record per host: where it is listed, and each value from the best column's latest row."""
    listed = [F.max(F.col("source") == s).alias(f"in_{s}") for s in SOURCES]
    merged = rows.groupBy("host_key").agg(
        F.count(F.lit(1)).alias("listings"), F.max(F.col("sheet") == "hosts").alias("is_hypervisor_host"),
        *listed, *(F.max(v).alias(v) for v in SURVIVORS),
    )
    sources = F.array_compact(F.array(*(F.when(F.col(f"in_{s}"), F.lit(s)) for s in SOURCES)))
    return merged.select(
        "host_key", sources.alias("sources"), "listings", "is_hypervisor_host", *(F.col(v)["value"].alias(v) for v in SURVIVORS)
    )


def surveyed() -> Column:
    return F.array_contains("sources", "survey")


def hypervisor_release_plan(union: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per virtualisation host: its guests, those the survey lists, and whether it can be given up.

    ``union`` holds the guest and host sheets, ``hosts`` the host master. A host
    is free once the survey lists all its guests, for those move to new machines.
    """
    guests = union.filter("sheet = 'guests' and parent_esx is not null")
    # One row per parent and guest; guests without a name count by their rows.
    pairs = guests.groupBy(host_key("parent_esx").alias("parent"), host_key("hostname").alias("guest")).agg(F.count(F.lit(1)).alias("rows"))
    known = hosts.filter(surveyed()).select(F.col("host_key").alias("moved"))
    counted = pairs.join(known, F.col("guest") == F.col("moved"), "left")
    per_parent = counted.groupBy(F.col("parent").alias("host_key")).agg(
        F.sum(F.when(F.col("guest").isNull(), F.col("rows")).otherwise(1)).alias("guests"), F.count("moved").alias("surveyed_guests")
    )
    size = hosts.select("host_key", "is_hypervisor_host", "cores", "ram_gb")
    both = per_parent.join(size, "host_key", "full").filter(F.col("guests").isNotNull() | F.col("is_hypervisor_host"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return both.select(
        "host_key", F.coalesce("is_hypervisor_host", F.lit(False)).alias("listed"),
        count("guests").alias("guests"), count("surveyed_guests").alias("surveyed_guests"),
        (count("guests") == count("surveyed_guests")).alias("released"), "cores", "ram_gb",
    )


def application_hosts(registry_kept: DataFrame, prod_kept: DataFrame) -> DataFrame:
    """Distinct (application, host_key) pairs; the registry lists applications separated by commas."""
    named = registry_kept.select(host_key("server_name").alias("host_key"), F.explode(F.split("applications", ",")).alias("application"))
    single = prod_kept.select(host_key("server_name").alias("host_key"), "application")
    pairs = named.unionByName(single).withColumn("application", host_key("application"))
    return pairs.filter(F.col("application") != "").distinct()


def application_footprint(pairs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per application: its hosts, how many are surveyed, their size and data centers; each host counts once."""
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c)
    return pairs.join(never_broadcast(hosts), "host_key").groupBy("application").agg(
        F.count(F.lit(1)).alias("hosts"), F.count(F.when(surveyed(), 1)).alias("surveyed_hosts"), total("cores"), total("ram_gb"),
        F.sort_array(F.collect_set(host_key("data_center"))).alias("data_centers"),
    )


def application_overlaps(pairs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Pairs of applications on the same surveyed hosts, with the hosts and cores that they share.

    The work follows the number of applications per host, squared, which the result needs as well.
    An application also pairs with itself at first, which counts its hosts.
    """
    surveyed_hosts = hosts.filter(surveyed()).select("host_key", F.coalesce("cores", F.lit(0.0)).alias("cores"))
    per_host = pairs.join(never_broadcast(surveyed_hosts), "host_key").groupBy("host_key", "cores").agg(
        F.sort_array(F.collect_list("application")).alias("applications")
    )
    a = per_host.select("cores", "applications", F.posexplode("applications").alias("place", "application_a"))
    from_a_on = F.slice("applications", F.col("place") + 1, F.size("applications"))
    shared = a.select("application_a", F.explode(from_a_on).alias("application_b"), "cores").groupBy("application_a", "application_b").agg(
        F.count(F.lit(1)).alias("shared_hosts"), F.sum("cores").alias("shared_cores")
    )
    own = F.max(F.when(F.col("application_a") == F.col("application_b"), F.col("shared_hosts")))
    counted = shared.withColumns({f"hosts_{x}": own.over(Window.partitionBy(f"application_{x}")) for x in "ab"})
    return counted.filter("application_a < application_b").select(
        "application_a", "application_b", "shared_hosts", "hosts_a", "hosts_b", "shared_cores"
    )


def estate_plan(hosts: DataFrame, rules: list[Rule], catalog: list[CatalogEntry]) -> DataFrame:
    """Machines if every known host moved, surveyed or not.

    Hypervisor hosts that the survey lacks are left out: their guests are counted.
    """
    moving = hosts.filter(~F.col("is_hypervisor_host") | surveyed())
    servers = moving.select(
        surveyed().alias("surveyed"), reconcile.consolidation_policy(sentence_case(F.coalesce("server_purpose", F.lit("")))).alias("consolidate"),
        F.col("cores").alias("present_state_cores"), F.col("ram_gb").alias("present_state_ram_gb"),
    )
    groups = apply_rules(servers, rules).groupBy("surveyed", "consolidate", "target").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(F.coalesce("present_state_cores", F.lit(0.0))).alias("cores")
    )
    return groups.withColumn("machines", machines_needed(F.col("consolidate"), F.col("cores"), F.col("hosts"), catalog))


# What each source writes for a host that retires.
RETIRING = {"migration_method": ("survey", "retire"), "state": ("registry", "decommissioned"), "status": ("prod_master", "retired")}


def retirement_review(tables: Tables, hosts: DataFrame) -> DataFrame:
    """Surveyed hosts that some source marks as retired, and whether another one disagrees."""
    rows = {
        "migration_method": (landing.kept(reconcile.landed_survey(tables)), "system_name"),
        "state": (reconcile.kept_registry(tables), "server_name"),
        "status": (reconcile.kept_prod_master(tables), "server_name"),
    }
    parts = []
    for column, (sheet, name) in rows.items():
        said = sheet.select(host_key(name).alias("host_key"), *RECENCY[:3], host_key(column).alias("value")).filter("value != ''")
        parts.append(said.select("host_key", F.lit(column).alias("said_by"), F.struct(*RECENCY[:3], "value").alias("said")))
    latest = reduce(DataFrame.unionByName, parts).groupBy("host_key").agg(
        *(F.max(F.when(F.col("said_by") == c, F.col("said")))["value"].alias(c) for c in RETIRING)
    )
    retires = [F.coalesce(F.col(c) == word, F.lit(False)) for c, (_, word) in RETIRING.items()]
    stays = [F.coalesce(F.col(c) != word, F.lit(False)) for c, (_, word) in RETIRING.items()]
    either = lambda flags: reduce(Column.__or__, flags)
    marked = latest.filter(either(retires)).withColumn("disputed", either(stays))
    return marked.join(hosts.filter(surveyed()).select("host_key", "cores", "ram_gb"), "host_key").select(
        "host_key", *RETIRING, "disputed", "cores", "ram_gb"
    )


def host_history(rows: DataFrame) -> DataFrame:
    """Periods in which none of a host's values changed, by the time its sheets were exported.

    All listings of one moment are merged first, so a host has as many steps as files that list it.
    """
    values = list(SURVIVORS)
    moments = rows.groupBy("host_key", "extracted_at").agg(*(F.max(v).alias(v) for v in values))
    in_time = Window.partitionBy("host_key").orderBy("extracted_at")
    then = moments.select("host_key", "extracted_at", *(F.max(v).over(in_time)["value"].alias(v) for v in values))
    before = F.lag(F.struct(*values)).over(in_time)
    changed = then.withColumn("same", before.isNotNull() & before.eqNullSafe(F.struct(*values))).filter(~F.col("same"))
    return changed.select("host_key", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(in_time).alias("valid_to"), *values)
