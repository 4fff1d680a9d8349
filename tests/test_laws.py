"""Laws the reports must keep, checked on the landed test tables."""

import os

import pytest
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.operators.classify import load_catalog, pivot_column_name

from .compare import spark_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


def test_crosstab_totals_equal_cell_sums(spark, small_dir):
    catalog = load_catalog(jobs.Tables(spark, small_dir).target_catalog)
    cells = [pivot_column_name(e.target) for e in catalog]
    for name in ["tier_by_target", "tier_purpose_by_target", "purpose_size_by_target", "model_by_target"]:
        rows = getattr(jobs, name)(spark, small_dir).collect()
        body = [r for r in rows if not r.is_total]
        total = [r for r in rows if r.is_total]
        assert len(total) == 1
        for r in rows:
            assert r.total == sum(r[c] or 0 for c in cells)
        for c in cells + ["total"]:
            assert (total[0][c] or 0) == sum(r[c] or 0 for r in body)


def test_machines_by_target_covers_every_server(spark, small_dir):
    servers = jobs.classify_servers(spark, small_dir).count()
    by_target = jobs.machines_by_target(spark, small_dir).agg(F.sum("servers")).collect()[0][0]
    assert servers == by_target


def test_rule_hit_counts_balance(spark, small_dir):
    assignments = jobs.classify_servers(spark, small_dir)
    unmatched = assignments.filter(F.col("rules") == "").count()
    decided = jobs.rule_hit_counts(spark, small_dir).agg(F.sum("decided")).collect()[0][0]
    assert decided + unmatched == assignments.count()


def test_dropped_and_kept_hosts_partition_the_union(spark, odd_dir):
    union = {r.hostname for r in jobs.hypervisor_union(spark, odd_dir).filter("hostname is not null").collect()}
    dropped = {r.hostname for r in jobs.hypervisor_dropped_hosts(spark, odd_dir).collect()}
    kept = [r.hostname for r in jobs.ingest_hypervisor_inventory(spark, odd_dir).collect()]
    assert len(kept) == len(set(kept))
    assert not dropped & set(kept)
    assert dropped | set(kept) == union


def test_union_keeps_every_landed_row(spark, odd_dir):
    t = jobs.Tables(spark, odd_dir)
    guests = t.hv_guests.dropDuplicates(["source_file", "source_row"]).count()
    hosts = t.hv_hosts.dropDuplicates(["source_file", "source_row"]).count()
    assert jobs.hypervisor_union(spark, odd_dir).count() == guests + hosts


def test_normalized_keys_enrich_at_least_as_many(spark, odd_dir):
    exact = jobs.reconcile_servers(spark, odd_dir)
    loose = jobs.reconcile_servers_normalized_keys(spark, odd_dir)
    assert loose.filter("server_model != ''").count() >= exact.filter("server_model != ''").count()


def test_headroom_never_short_of_cores(spark, small_dir):
    assert jobs.consolidation_headroom(spark, small_dir).filter("spare_cores < 0").count() == 0


def test_results_survive_repartitioning(spark, small_dir):
    base = jobs.consolidation_report(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = jobs.consolidation_report(spark, small_dir)
        assert spark_rows(base)[1] == spark_rows(again)[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_compact_view_and_width_profile(spark, small_dir):
    view = jobs.servers_compact_view(spark, small_dir)
    assert view.count() == jobs.classify_servers(spark, small_dir).count()
    assert "survey_server_model" not in view.columns and "server_model" in view.columns
    assignments = jobs.assignments_table(spark, small_dir)
    rows = assignments.collect()
    profile = {r.column_name: r for r in jobs.column_width_profile(spark, small_dir).collect()}
    text_cols = [f.name for f in assignments.schema.fields if f.dataType.simpleString() == "string"]
    assert set(profile) == set(text_cols)
    for c in text_cols:
        widest = max([len(r[c]) for r in rows if r[c] is not None] + [len(c)])
        assert profile[c].width == widest
        assert profile[c].hidden == (c not in view.columns)


def test_approximations_within_bounds(spark, small_dir):
    approx = {r.source: r.approx_hosts for r in jobs.approx_distinct_hosts_by_source(spark, small_dir).collect()}
    t = jobs.Tables(spark, small_dir)
    names = jobs._host_names(t).select("source", jobs.host_key("name").alias("k")).distinct()
    exact = {r.source: r["count"] for r in names.groupBy("source").count().collect()}
    assert set(approx) == set(exact)
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.05 * n
    assignments = jobs.classify_servers(spark, small_dir).collect()
    for r in jobs.approx_cores_quantiles_by_target(spark, small_dir).collect():
        values = sorted(a.present_state_cores for a in assignments if a.target == r.target and a.present_state_cores is not None)
        assert r.servers == sum(1 for a in assignments if a.target == r.target)
        if not values:
            assert r.p50_cores is None and r.p95_cores is None
            continue
        n = len(values)
        for q, got in [(0.5, r.p50_cores), (0.95, r.p95_cores)]:
            lo = min(max(-(-int((q - 0.01) * n * 1e9) // int(1e9)), 1), n)
            hi = min(max(-(-int((q + 0.01) * n * 1e9) // int(1e9)), 1), n)
            assert got in values[lo - 1 : hi]


def test_crosstab_columns_follow_capacity(spark, small_dir, odd_dir):
    expected = [
        "app_tier", "is_total", "dl360_10_low", "dl360_10_high", "dl580_10_low", "dl580_10_high",
        "oversize", "unassigned", "total",
    ]
    assert jobs.tier_by_target(spark, small_dir).columns == expected
    assert jobs.tier_by_target(spark, odd_dir).columns == expected


def test_stale_landings_on_relanded_files(spark):
    from datetime import datetime

    from fleetplan.plans.audit import stale_landings

    jan, feb = datetime(2026, 1, 5), datetime(2026, 2, 5)
    # made-up landings: file a lands rows 2-3 in January and again in February,
    # file b lands rows 2-3 in January and only row 2 again in February,
    # and a replay repeats a January row of file a
    rows = [("a", 2, jan), ("a", 3, jan), ("a", 3, jan), ("a", 2, feb), ("a", 3, feb),
            ("b", 2, jan), ("b", 3, jan), ("b", 2, feb)]
    df = spark.createDataFrame(rows, "source_file string, source_row bigint, loaded_at timestamp")
    got = {(r.source_file, r.loaded_at.month): (r.rows, r.replaced_rows, r.stale) for r in stale_landings(df).collect()}
    assert got == {
        ("a", 1): (2, 2, True), ("a", 2): (2, 0, False),
        ("b", 1): (2, 1, False), ("b", 2): (1, 0, False),
    }
