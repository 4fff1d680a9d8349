"""First-fit-decreasing packing of servers onto machines, by cores and memory.

Servers are taken by cores descending, then memory descending; each goes
into the earliest-opened machine with enough cores and memory left, or opens
a new one. A server too large for one machine in either measure gets a
machine of its own.

Identical servers are interchangeable, so the job first counts servers per
distinct (group, cores, memory) with a map-side combined aggregation; one
group's packing then works on its size classes, not its rows. Within a class,
first fit places servers machine by machine in opening order, filling each
as far as it goes before moving on (a machine that cannot take one more
server of a size cannot take any later one of the same size), so a whole
class is placed with a few divisions. Machines are kept as runs of equal
remaining capacity in opening order, which keeps the state small. The result
equals packing the servers one at a time.

``move_list`` names every server's machine. Packing says which numbers of a size
class go onto which machines; servers get their numbers block by block, so a
size that most servers share is never numbered in one task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.operators.classify import CatalogEntry, catalog_value
from fleetplan.session import shared_dir, ship_package

INF = float("inf")


def _fit(rem: float, size: float) -> float:
    """How many items of ``size`` fit into ``rem`` (inf for a zero size)."""
    if size <= 0:
        return INF if rem >= 0 else 0
    k = math.floor(rem / size)
    while k > 0 and rem - k * size < 0:
        k -= 1
    while rem - (k + 1) * size >= 0:
        k += 1
    return max(k, 0)


def first_fit_decreasing(
    sizes: list[tuple[float, float, int]], cap_cores: float, cap_mem: float, placed: list[tuple] | None = None
) -> int:
    """Machines used by first-fit decreasing for ``(cores, memory, count)`` classes.

    Sizes below zero count as zero. ``placed`` receives where servers go, as
    (cores, memory, first, machine, per_machine, alone): from number ``first`` of
    their class on, ``per_machine`` each onto the machines from ``machine`` on.
    Machines of servers that are too large to share are numbered apart.
    """
    placed = [] if placed is None else placed
    classes = sorted(((max(c, 0.0), max(m, 0.0), n) for c, m, n in sizes if n > 0), key=lambda x: (-x[0], -x[1]))
    runs: list[list] = []  # [remaining cores, remaining memory, machines], in opening order
    solo = 0
    for c, m, k in classes:
        if c > cap_cores or m > cap_mem:
            placed.append((c, m, 0, solo, 1, True))
            solo += k
            continue
        i = before = 0  # runs and machines passed
        n = k
        while k > 0 and i < len(runs):
            rc, rm, count = runs[i]
            fit = min(_fit(rc, c), _fit(rm, m))
            if fit <= 0:
                i += 1
                before += count
                continue
            placed.append((c, m, n - k, before, k if fit == INF else fit, False))
            if fit == INF:
                # Zero-size servers all join the first machine with room.
                k = 0
                break
            if k >= fit * count:
                runs[i] = [rc - fit * c, rm - fit * m, count]
                k -= fit * count
                i += 1
                before += count
                continue
            full, rest = divmod(k, fit)
            pieces = []
            if full:
                pieces.append([rc - fit * c, rm - fit * m, full])
            if rest:
                pieces.append([rc - rest * c, rm - rest * m, 1])
            left = count - full - (1 if rest else 0)
            if left:
                pieces.append([rc, rm, left])
            runs[i : i + 1] = pieces
            k = 0
        if k > 0:
            per = min(_fit(cap_cores, c), _fit(cap_mem, m))
            placed.append((c, m, n - k, before, k if per == INF else per, False))
            if per == INF:
                runs.append([cap_cores, cap_mem, 1])
            else:
                full, rest = divmod(k, per)
                if full:
                    runs.append([cap_cores - per * c, cap_mem - per * m, full])
                if rest:
                    runs.append([cap_cores - rest * c, cap_mem - rest * m, 1])
        runs = _merge_runs(runs)
    return int(sum(r[2] for r in runs) + solo)


def _merge_runs(runs: list[list]) -> list[list]:
    merged: list[list] = []
    for r in runs:
        if merged and merged[-1][0] == r[0] and merged[-1][1] == r[1]:
            merged[-1][2] += r[2]
        else:
            merged.append(list(r))
    return merged


GROUP = ["data_center", "app_tier", "target"]
RESULT_SCHEMA = "data_center string, app_tier string, target string, servers bigint, machines bigint, lower_bound bigint"


def _pack_group(pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[0]
    cap_c, cap_m = first["_cap_cores"], first["_cap_mem"]
    servers = int(pdf["_n"].sum())
    if pd.isna(cap_c) or pd.isna(cap_m):
        machines = None
        lower = None
    else:
        sizes = list(zip(pdf["_c"].astype(float), pdf["_m"].astype(float), pdf["_n"].astype(int)))
        machines = first_fit_decreasing(sizes, float(cap_c), float(cap_m))
        total = float((pdf["_c"].clip(lower=0) * pdf["_n"]).sum())
        lower = math.ceil(total / cap_c) if cap_c > 0 else None
    return pd.DataFrame(
        {
            "data_center": [first["data_center"]],
            "app_tier": [first["app_tier"]],
            "target": [first["target"]],
            "servers": [servers],
            "machines": pd.array([machines], dtype="Int64"),
            "lower_bound": pd.array([lower], dtype="Int64"),
        }
    )


def pack_servers(servers: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """Machines per (data_center, app_tier, target) by first-fit decreasing.

    NULL sizes count as zero. ``lower_bound`` is ceil(total cores / machine cores).
    """
    ship_package(servers.sparkSession)
    classes = (
        servers.select(
            *GROUP,
            F.coalesce(F.col("present_state_cores"), F.lit(0.0)).alias("_c"),
            F.coalesce(F.col("present_state_ram_gb"), F.lit(0.0)).alias("_m"),
        )
        .groupBy(*GROUP, "_c", "_m")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_cap_cores", catalog_value(catalog, "cores"))
        .withColumn("_cap_mem", catalog_value(catalog, "memory_gb"))
    )
    return classes.groupBy(*GROUP).applyInPandas(_pack_group, RESULT_SCHEMA)


def bin_packed_machines(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """Packing of the shared servers that have a target."""
    shared = assignments.filter((F.col("consolidate") == F.lit("Many")) & (F.col("target") != F.lit("")))
    return pack_servers(shared, catalog)


MOVE_COLUMNS = [
    "system_name", "data_center", "app_tier", "consolidate", "target", "present_state_cores", "present_state_ram_gb",
]
MOVE_GROUP = ["part", "consolidate", "target"]  # part: a group's name, never NULL
PLACE_SCHEMA = (
    "part string, consolidate string, target string, cores double, memory double, "
    "places array<struct<first: bigint, machine: bigint, per: bigint, alone: boolean>>"
)


def _place_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Where the numbered servers of each size class of one group go."""
    top = pdf.iloc[0]
    share = top["consolidate"] == "Many" and not (pd.isna(top["cap_cores"]) or pd.isna(top["cap_mem"]))
    capacity = (float(top["cap_cores"]), float(top["cap_mem"])) if share else (-1.0, -1.0)  # nothing fits: all alone
    placed: list[tuple] = []
    first_fit_decreasing(list(zip(pdf["cores"], pdf["memory"], pdf["n"].astype(int), strict=True)), *capacity, placed)
    places: dict[tuple, list] = {}
    for cores, memory, first, machine, per, alone in placed:
        places.setdefault((cores, memory), []).append({"first": first, "machine": machine, "per": per, "alone": alone})
    rows = [(*(top[c] for c in MOVE_GROUP), *size, found) for size, found in places.items()]
    return pd.DataFrame(rows, columns=[*MOVE_GROUP, "cores", "memory", "places"])


def move_list(assignments: DataFrame, catalog: list[CatalogEntry]) -> DataFrame:
    """``MOVE_COLUMNS`` of every server, and the ``machine`` that it moves to.

    Shared servers are packed as in ``bin_packed_machines``; the others have a
    machine each. Servers without a target have no machine. NULL sizes count as zero.
    """
    spark = assignments.sparkSession
    ship_package(spark)
    shared_dir(spark)
    size = lambda c: F.greatest(F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    # Written out, so that a row stays in its block however often a task runs.
    servers = assignments.select(*MOVE_COLUMNS).checkpoint()
    placed = (
        servers.filter("target != ''")
        .withColumn("part", F.to_json(F.array(*GROUP, "consolidate")))  # apart whatever characters the values hold
        .withColumn("cores", size(F.col("present_state_cores")))
        .withColumn("memory", size(F.col("present_state_ram_gb")))
        .withColumn("block", F.spark_partition_id())
    )
    key = [*MOVE_GROUP, "cores", "memory"]
    blocks = placed.groupBy(*key, "block").agg(F.count("*").alias("n")).checkpoint()
    earlier = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    sizes = blocks.groupBy(*key).agg(F.sum("n").alias("n"))
    sizes = sizes.withColumn("cap_cores", catalog_value(catalog, "cores")).withColumn("cap_mem", catalog_value(catalog, "memory_gb"))
    places = sizes.groupBy(*MOVE_GROUP).applyInPandas(_place_group, PLACE_SCHEMA)
    places = blocks.drop("n").join(places, key)

    within = Window.partitionBy(*key, "block").orderBy("system_name")
    numbered = placed.withColumn("number", F.row_number().over(within) - 1).join(places, [*key, "block"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("earlier"))
    place = F.element_at(F.filter("places", lambda p: p["first"] <= F.col("number")), -1)
    numbered = numbered.withColumn("place", place)
    on = F.col("place.machine") + F.floor((F.col("number") - F.col("place.first")) / F.col("place.per"))
    kind = F.when(F.col("place.alone"), "own").otherwise("shared")
    name = F.concat_ws(" ", "part", kind, (on + 1).cast("string"))
    unplaced = servers.filter("target = '' OR target IS NULL").withColumn("machine", F.lit(None).cast("string"))
    return numbered.select(*MOVE_COLUMNS, name.alias("machine")).unionByName(unplaced)
