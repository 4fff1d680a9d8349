"""Plans under other assumptions, each against a plan made from scratch."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetplan import estate_jobs, jobs
from fleetplan.operators.classify import load_catalog, load_rules
from fleetplan.plans import classify, hosts, reconcile, reports, scenarios
from fleetplan.sources.tables import SCHEMAS, Tables

from .compare import spark_rows

SHEETS = ["server_survey", "asset_registry", "hv_guests", "hv_hosts"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def narrowed(spark, data_dir, condition):
    """The tables with only the sheet rows that fulfil a condition."""
    t = Tables(spark, data_dir)
    for name in SHEETS:
        t._read[name] = getattr(t, name).filter(condition)
    return t


def machines(t):
    rules, catalog = load_rules(t.placement_rules), load_catalog(t.target_catalog)
    report = reports.consolidation_report(classify.classify(reconcile.servers(t), rules), catalog)
    return {r.target: (r.servers, r.cores, r.machines) for r in reports.machines_by_target(report).collect()}


def test_history_equals_a_plan_for_each_month(spark, data_dir):
    found = defaultdict(dict)
    for r in estate_jobs.plan_history_by_month(spark, data_dir).collect():
        found[r.month][r.target] = r
    t = Tables(spark, data_dir)
    months = scenarios.landed_months(t)
    before = {}
    for month in months:
        expected = machines(narrowed(spark, data_dir, F.date_format("loaded_at", "yyyy-MM") <= month))
        assert {k: (r.servers, r.cores, r.machines) for k, r in found[month].items()} == expected
        for target, r in found[month].items():
            earlier = before.get(target, (0, 0, 0))[2]
            assert r.machines_change == (None if None in (r.machines, earlier) else r.machines - earlier)
        before = expected
    assert set(found) <= set(months)


def sheet(spark, table, rows):
    """A sheet table from dicts; the rest of its columns is NULL."""
    schema = SCHEMAS[table]
    names = [c.split()[0] for c in schema.split(", ")]
    made = [tuple(r.get(n) for n in names) for r in rows]
    text = ", ".join(f"{c.split()[0]} string" if "timestamp" in c else c for c in schema.split(", "))
    df = spark.createDataFrame(made, text)
    return df.select(*[F.col(n).cast(dict(c.split() for c in schema.split(", "))[n]).alias(n) for n in names])


def test_history_when_hosts_come_go_and_return(spark, small_dir):
    # made-up sheets: a guest becomes ambiguous, then the registry lists it, so the server's size changes twice
    at = lambda month, row: {"source_file": f"f{month}", "source_row": row, "extracted_at": f"2026-0{month}-01", "loaded_at": f"2026-0{month}-02"}
    t = Tables(spark, small_dir)
    t._read["server_survey"] = sheet(spark, "server_survey", [{"system_name": "a", "data_center": "x", "app_tier": "y", "present_state_ram_gb": 9.0, **at(1, 2)}])
    t._read["hv_guests"] = sheet(spark, "hv_guests", [{"hostname": "a", "cpu": 40.0, **at(2, 2)}, {"hostname": "a", "cpu": 44.0, **at(3, 3)}])
    t._read["hv_hosts"] = sheet(spark, "hv_hosts", [{"hostname": "b", "cpu": 8.0, **at(5, 2)}])
    t._read["asset_registry"] = sheet(spark, "asset_registry", [{"server_name": "a", "server_name_kind": "text", "num_cores": 60.0, **at(4, 2)}])
    got = scenarios.plan_history(t, load_rules(t.placement_rules), load_catalog(t.target_catalog)).collect()
    assert sorted((r.month, r.target, r.cores, r.machines, r.machines_change) for r in got) == [
        ("2026-01", "", 0.0, None, None), ("2026-02", "DL360-10-low", 40.0, 1, 1), ("2026-03", "", 0.0, None, None),
        ("2026-04", "DL580-10-low", 60.0, 1, 1), ("2026-05", "DL580-10-low", 60.0, 1, 0),
    ]


def plan(assigned, rules, catalog, keys):
    """Servers and machines per key from the consolidation report of newly classified servers."""
    report = reports.consolidation_report(classify.classify(assigned.drop("rules", "target"), rules), catalog)
    return {tuple(r[k] for k in keys): (r.n, r.m) for r in report.groupBy(*keys).agg(F.sum("count").alias("n"), F.sum("consolidated_count").alias("m")).collect()}


def test_peak_plan_equals_a_plan_with_peak_sizes(spark, data_dir):
    t = Tables(spark, data_dir)
    rules, catalog = load_rules(t.placement_rules), load_catalog(t.target_catalog)
    assigned = jobs.assignments_table(spark, data_dir)
    peak = assigned.withColumns({
        "present_state_cores": F.expr("if(max_cpu_pct is null, present_state_cores, ceil(present_state_cores * max_cpu_pct / 100))").cast("double"),
        "present_state_ram_gb": F.coalesce("max_ram_used_gb", "present_state_ram_gb"),
    })
    keys = ["data_center", "target"]
    installed, used = plan(assigned, rules, catalog, keys), plan(peak, rules, catalog, keys)
    expected = {k: (*installed.get(k, (0, 0)), *used.get(k, (0, 0))) for k in installed | used}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in estate_jobs.peak_use_plan(spark, data_dir).collect()} == expected


def test_rule_impact_equals_plans_without_each_rule(spark, data_dir):
    t = Tables(spark, data_dir)
    rules, catalog = load_rules(t.placement_rules), load_catalog(t.target_catalog)
    assigned = jobs.assignments_table(spark, data_dir).select("data_center", "app_tier", "consolidate", "present_state_cores", "present_state_ram_gb", "target").persist()
    today, expected = plan(assigned, rules, catalog, ["target"]), {}
    for rule in rules:
        new = plan(assigned, [r for r in rules if r is not rule], catalog, ["target"])
        expected |= {(rule.rule_id, *k): (*today.get(k, (0, 0)), *new.get(k, (0, 0))) for k in today | new}
    assigned.unpersist()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in estate_jobs.rule_change_impact(spark, data_dir).collect()} == expected


def test_host_periods_follow_the_master_at_every_moment(spark, data_dir):
    t = Tables(spark, data_dir)
    rows = hosts.host_rows(t).persist()
    values = list(hosts.SURVIVORS)
    periods = defaultdict(list)
    for r in hosts.host_history(rows).collect():
        periods[r.host_key].append(r)
    moments = sorted(r[0] for r in rows.select("extracted_at").distinct().collect())
    for moment in moments[:: max(len(moments) // 6, 1)] + moments[-1:]:
        for m in hosts.host_master(rows.filter(F.col("extracted_at") <= moment)).collect():
            now = [p for p in periods[m.host_key] if p.valid_from <= moment and (p.valid_to is None or moment < p.valid_to)]
            assert len(now) == 1 and [now[0][v] for v in values] == [m[v] for v in values]
    for found in periods.values():
        found.sort(key=lambda p: p.valid_from)
        assert [p.valid_to for p in found] == [p.valid_from for p in found[1:]] + [None]
        assert all([a[v] for v in values] != [b[v] for v in values] for a, b in zip(found, found[1:]))
    rows.unpersist()


def test_host_master_laws(spark, data_dir):
    t = Tables(spark, data_dir)
    master = estate_jobs.host_master(spark, data_dir)
    inputs = [jobs.ingest_server_survey, jobs.ingest_asset_registry, jobs.ingest_prod_master]
    named = sum(q(spark, data_dir).count() for q in inputs) + jobs.hypervisor_union(spark, data_dir).filter("hostname is not null").count()
    assert master.agg(F.sum("listings")).first()[0] == named
    # other spellings and repeated rows change no plan
    spelled = Tables(spark, data_dir)
    for name, key in (("server_survey", "system_name"), ("asset_registry", "server_name"), ("prod_master", "server_name"), ("hv_guests", "hostname")):
        table = getattr(t, name).withColumn(key, F.concat(F.lit(" "), F.upper(key)))
        spelled._read[name] = table.unionByName(table)
    rules, catalog = load_rules(t.placement_rules), load_catalog(t.target_catalog)
    again = hosts.estate_plan(hosts.host_master(hosts.host_rows(spelled)), rules, catalog)
    assert spark_rows(again)[1] == spark_rows(estate_jobs.estate_plan(spark, data_dir))[1]
    assert all(math.isfinite(r.cores) for r in again.collect())


def test_release_plan_with_nameless_and_shared_guests(spark, small_dir):
    # made-up sheets: h1 has a surveyed guest twice, h2 shares it and has one without a name, h3 is empty, h4 is not listed
    at = lambda row: {"source_file": "f", "source_row": row, "extracted_at": "2026-01-01", "loaded_at": "2026-01-02"}
    t = Tables(spark, small_dir)
    t._read["server_survey"] = sheet(spark, "server_survey", [{"system_name": " G1", **at(2)}])
    guests = [("g1", "H1"), ("G1 ", "h1"), ("g1", "h2"), (None, "h2"), (None, "h2"), ("g9", "h4"), ("g1", None)]
    t._read["hv_guests"] = sheet(spark, "hv_guests", [{"hostname": h, "parent_esx": p, **at(k)} for k, (h, p) in enumerate(guests)] * 2)
    t._read["hv_hosts"] = sheet(spark, "hv_hosts", [{"hostname": h, "cpu": 64.0, **at(k)} for k, h in enumerate(["h1", "h2", "h3"])])
    empty = {"asset_registry", "prod_master"}
    for name in empty:
        t._read[name] = sheet(spark, name, [{**at(1)}]).limit(0)
    plan_rows = hosts.hypervisor_release_plan(reconcile.hypervisor_union(t), hosts.host_master(hosts.host_rows(t))).collect()
    assert Counter(tuple(r) for r in plan_rows) == Counter([
        ("h1", True, 1, 1, True, 64.0, None), ("h2", True, 3, 1, False, 64.0, None),
        ("h3", True, 0, 0, True, 64.0, None), ("h4", False, 1, 0, False, None, None),
    ])


def joins_on_the_driver(found):
    return found._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin")


def test_footprint_gathers_no_table_on_the_driver(spark, small_dir):
    assert joins_on_the_driver(estate_jobs.application_footprint(spark, small_dir)) == 0


def test_overlaps_gather_no_table_on_the_driver_and_read_hosts_once(spark, small_dir):
    found = estate_jobs.application_overlaps(spark, small_dir)
    assert joins_on_the_driver(found) == 0
    assert found._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 1


def test_applications_that_share_surveyed_hosts(spark):
    pairs = [("x", "h1"), ("y", "h1"), ("z", "h1"), ("x", "h2"), ("y", "h2"), ("z", "h3"), ("x", "h4"), ("y", "h4")]
    known = [("h1", ["survey"], 2.0), ("h2", ["registry", "survey"], None), ("h3", ["survey"], 5.0), ("h4", ["registry"], 8.0)]
    found = hosts.application_overlaps(
        spark.createDataFrame(pairs, "application string, host_key string"),
        spark.createDataFrame(known, "host_key string, sources array<string>, cores double"),
    )
    assert sorted(map(tuple, found.collect())) == [("x", "y", 2, 2, 2, 2.0), ("x", "z", 1, 2, 2, 2.0), ("y", "z", 1, 2, 2, 2.0)]
