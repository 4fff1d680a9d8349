"""The machine plan under other assumptions: measured use, fewer rules, earlier dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.operators.classify import CatalogEntry, Rule, apply_rules
from fleetplan.operators.dedupe import REPLAY_KEY
from fleetplan.operators.joins import join_unique_right
from fleetplan.plans import reconcile
from fleetplan.plans.classify import classify
from fleetplan.plans.reports import CORES, GROUP_KEYS, RAM, machines_needed
from fleetplan.sources import landing
from fleetplan.sources.tables import LANDING_COLUMNS, Tables


def _sum_of(flag: Column, value: str) -> Column:
    """Sum over flagged rows: 0 without such rows, NULL if they have no value."""
    rows = F.count(F.when(flag, 1))
    return F.when(rows == 0, F.lit(0)).otherwise(F.sum(F.when(flag, F.col(value)))).cast("bigint")


def peak_use_plan(assignments: DataFrame, rules: list[Rule], catalog: list[CatalogEntry]) -> DataFrame:
    """Servers and machines per data center and target, by installed sizes and by peak use.

    Both sizes of a server are classified in the same pass. A missing peak is
    the installed size.
    """
    used = F.ceil(F.col(CORES) * F.col("max_cpu_pct") / 100).cast("double")
    peak_cores = F.when(F.col("max_cpu_pct").isNull(), F.col(CORES)).otherwise(used)
    peak_ram = F.coalesce("max_ram_used_gb", RAM)
    size = lambda peak, cores, ram: F.struct(F.lit(peak).alias("peak"), cores.alias(CORES), ram.alias(RAM))
    sizes = F.array(size(False, F.col(CORES), F.col(RAM)), size(True, peak_cores, peak_ram))
    servers = assignments.select("data_center", "app_tier", "consolidate", F.inline(sizes))
    groups = apply_rules(servers, rules).groupBy("peak", *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("servers"), F.sum(F.coalesce(CORES, F.lit(0.0))).alias("cores")
    )
    planned = groups.withColumn("machines", machines_needed(F.col("consolidate"), F.col("cores"), F.col("servers"), catalog))
    peak = F.col("peak")
    return planned.groupBy("data_center", "target").agg(
        _sum_of(~peak, "servers").alias("servers"), _sum_of(~peak, "machines").alias("machines"),
        _sum_of(peak, "servers").alias("peak_servers"), _sum_of(peak, "machines").alias("peak_machines"),
    )


def rule_change_impact(assignments: DataFrame, rules: list[Rule], catalog: list[CatalogEntry]) -> DataFrame:
    """Per rule and target: servers and machines today, and if that rule were dropped.

    Servers are first counted by the rules that they match. The other plans are
    made from these counts, so their cost doesn't depend on the number of servers.
    """
    matched = assignments.groupBy("data_center", "app_tier", "consolidate", "rules").agg(
        F.count(F.lit(1)).alias("servers"), F.sum(F.coalesce(CORES, F.lit(0.0))).alias("cores")
    )
    ids = F.split("rules", ", ")
    target_of = F.create_map(F.lit(""), F.lit(""), *(F.lit(x) for r in rules for x in (str(r.rule_id), r.target)))
    last = lambda left: F.coalesce(F.try_element_at(target_of, F.try_element_at(left, F.lit(-1))), F.lit(""))
    plan = lambda r, new, left: F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(new).alias("new"), last(left).alias("target"))
    plans = [plan(r, new, F.array_remove(ids, str(r.rule_id)) if new else ids) for r in rules for new in (False, True)]
    if not plans:
        plans = [F.lit(None).cast("struct<rule_id:int, new:boolean, target:string>")]
    groups = matched.select("data_center", "app_tier", "consolidate", "servers", "cores", F.inline(F.array(*plans))).filter("rule_id is not null")
    groups = groups.groupBy("rule_id", "new", *GROUP_KEYS).agg(F.sum("servers").alias("servers"), F.sum("cores").alias("cores"))
    planned = groups.withColumn("machines", machines_needed(F.col("consolidate"), F.col("cores"), F.col("servers"), catalog))
    new = F.col("new")
    return planned.groupBy("rule_id", "target").agg(
        _sum_of(~new, "servers").alias("servers"), _sum_of(~new, "machines").alias("machines"),
        _sum_of(new, "servers").alias("new_servers"), _sum_of(new, "machines").alias("new_machines"),
    )


# ---------------------------------------------------------------- history
#
# Months are numbered in order. Every server of the history carries the months
# [_from, _to) in which it looks as it does; the counts of all months then
# follow from the changes at both ends, without planning any month by itself.


def landed_months(tables: Tables) -> list[str]:
    """Months, like '2026-03', in which a sheet row landed; a short list whatever the tables' size."""
    sheets = [tables.server_survey, tables.asset_registry, tables.hv_guests, tables.hv_hosts]
    months = [s.select(F.date_format("loaded_at", "yyyy-MM").alias("month")).distinct() for s in sheets]
    return sorted(r.month for r in reduce(DataFrame.union, months).distinct().collect())


def _hosts_listed_once(union: DataFrame, month: Column, end: int) -> DataFrame:
    """The first row of each hypervisor host, valid until the month in which another one lands."""
    values = [c for c in union.columns if c != "hostname"]
    by_month = union.withColumn("_first", month).groupBy("hostname", "_first").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*values)).alias("_row")
    )
    order = Window.partitionBy("hostname").orderBy("_first")
    second = by_month.withColumn("_second", F.coalesce(F.lead("_first").over(order), F.lit(end)))
    first = second.withColumn("_place", F.row_number().over(order)).filter("_place = 1 and _rows = 1")
    return first.select("hostname", "_first", "_second", "_row.*")


def inventory_history(tables: Tables, month: Column, end: int) -> DataFrame:
    """Inventory rows as they looked over time, each with its months [_from, _to)."""
    registry = reconcile.kept_registry(tables).withColumn("_landed", month)
    union = reconcile.hypervisor_union(tables).filter(F.col("hostname").isNotNull())
    reg, hv = reconcile.inventory_sides(registry, _hosts_listed_once(union, month, end))
    own = [c for c in hv.columns if c not in ("_hv_host", "_first", "_second")]

    joined = join_unique_right(reg, hv, "server_name", "_hv_host", "left", REPLAY_KEY, reconcile.registry_names(tables))
    span = lambda start, stop, both: F.struct(start.alias("_from"), stop.alias("_to"), F.lit(both).alias("_both"))
    landed, first, second = F.col("_landed"), F.col("_first"), F.col("_second")
    never = F.coalesce(first, F.lit(end))
    spans = F.array(
        span(landed, never, False), span(F.greatest(landed, first), second, True),
        span(F.greatest(landed, F.coalesce(second, F.lit(end))), F.lit(end), False),
    )
    matched = joined.select("*", F.inline(spans)).filter("_from < _to")
    matched = matched.withColumns({c: F.when(F.col("_both"), F.col(c)) for c in own})

    since = registry.groupBy(F.col("server_name").alias("_named")).agg(F.min("_landed").alias("_taken"))
    alone = hv.join(since, F.col("_hv_host") == F.col("_named"), "left").withColumns(
        {"_from": first, "_to": F.least(second, F.coalesce("_taken", F.lit(end)))}
    )
    rows = matched.drop("_landed", "_first", "_second", "_both").unionByName(
        alone.filter("_from < _to").drop("_first", "_second", "_named", "_taken"), allowMissingColumns=True
    )
    return reconcile.as_inventory(rows)


def servers_history(tables: Tables, months: list[str]) -> DataFrame:
    """The clean server table over time, each row with its months [_from, _to)."""
    end = len(months)
    month = (F.array_position(F.array(*map(F.lit, months)), F.date_format("loaded_at", "yyyy-MM")) - 1).cast("int")
    landed = landing.kept(reconcile.landed_survey(tables)).withColumn("_since", month)
    survey = landed.drop(*LANDING_COLUMNS)
    inventory = inventory_history(tables, month, end)

    pairs = reconcile.survey_inventory_pairs(survey, inventory).withColumn("_from", F.greatest("_since", "_from"))
    merged = reconcile.patched(pairs.filter("_from < _to"), survey.columns)

    # A survey row stands alone in the months in which no inventory row has its name.
    taken = inventory.groupBy(F.col("hostname").alias("_named")).agg(F.collect_set(F.struct("_from", "_to")).alias("_taken"))
    open_months = F.expr(
        f"filter(sequence(_since, {end - 1}), m -> not exists(_taken, t -> t._from <= m and m < t._to))"
    )
    spans = F.when(F.col("_taken").isNull(), F.array(F.struct(F.col("_since").alias("_from"), F.lit(end).alias("_to")))).otherwise(
        F.transform(open_months, lambda m: F.struct(m.alias("_from"), (m + 1).alias("_to")))
    )
    alone = survey.join(taken, F.col("system_name") == F.col("_named"), "left").select(*survey.columns, F.inline(spans))
    return reconcile.clean_servers(merged.unionByName(alone, allowMissingColumns=True).drop("_since"))


def plan_history(tables: Tables, rules: list[Rule], catalog: list[CatalogEntry]) -> DataFrame:
    """Servers, cores and machines per target at the end of each month in which sheet rows landed."""
    months = landed_months(tables)
    schema = "month string, target string, servers bigint, cores double, machines bigint, machines_change bigint"
    if not months:
        return tables.spark.createDataFrame([], schema)
    assigned = classify(servers_history(tables, months), rules)
    # Sums that grow and shrink again must stay exact.
    cores = F.coalesce(F.col(CORES), F.lit(0.0)).cast("decimal(28,6)")
    change = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("n"), (cores * sign).alias("cores"))
    changes = assigned.select(*GROUP_KEYS, F.inline(F.array(change("_from", 1), change("_to", -1)))).filter(F.col("at") < len(months))
    changes = changes.groupBy(*GROUP_KEYS, "at").agg(F.sum("n").alias("n"), F.sum("cores").alias("cores"))
    later = changes.select("*", F.explode(F.sequence(F.col("at"), F.lit(len(months) - 1))).alias("m"))
    groups = later.groupBy(*GROUP_KEYS, "m").agg(F.sum("n").alias("servers"), F.sum("cores").cast("double").alias("cores")).filter("servers > 0")
    planned = groups.withColumn("machines", machines_needed(F.col("consolidate"), F.col("cores"), F.col("servers"), catalog))
    by_target = planned.groupBy("m", "target").agg(
        F.sum("servers").alias("servers"), F.sum("cores").alias("cores"), F.sum("machines").cast("bigint").alias("machines")
    )
    order = Window.partitionBy("target").orderBy("m")
    before = F.when(F.lag("m").over(order) == F.col("m") - 1, F.lag("machines").over(order)).otherwise(F.lit(0))
    return by_target.select(
        F.get(F.array(*map(F.lit, months)), F.col("m")).alias("month"), "target", "servers", "cores", "machines",
        (F.col("machines") - before).alias("machines_change"),
    )
