"""Streams, upserts, publishing and the whole run: exact round trips and reruns."""

import os
import tempfile

from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.plans import run
from fleetplan.sources import upsert
from fleetplan.sources.tables import SCHEMAS, table_path

from .compare import spark_rows


def fresh():
    return tempfile.mkdtemp(prefix="fleetplan-run-")


def test_upsert_applies_batches_once(spark, small_dir):
    root = fresh()
    raw = spark.read.parquet(table_path(small_dir, "asset_registry"))
    batches = sorted(r.loaded_at for r in raw.select("loaded_at").distinct().collect())
    first = raw.filter(F.col("loaded_at") <= batches[len(batches) // 2])
    assert upsert.upsert_batches(spark, first, root) > 0
    # rerunning a batch that is applied changes nothing
    assert upsert.upsert_batches(spark, first, root) == 0
    upsert.upsert_batches(spark, raw, root)
    assert upsert.upsert_batches(spark, raw, root) == 0
    merged = upsert.read_merged(spark, root, ["source_file", "source_row"])
    want = raw.dropDuplicates(["source_file", "source_row"])
    assert merged.count() == want.count()
    cols = ["source_file", "source_row", "server_name", "loaded_at"]
    assert spark_rows(merged.select(*cols))[1] == spark_rows(want.select(*cols))[1]


def test_upsert_later_batch_replaces_row(spark):
    root = fresh()
    schema = "k string, v string, loaded_at timestamp"
    early = spark.createDataFrame([("a", "old", None), ("b", "keep", None)], schema).withColumn(
        "loaded_at", F.lit("2026-01-01 00:00:00").cast("timestamp")
    )
    late = spark.createDataFrame([("a", "new", None)], schema).withColumn(
        "loaded_at", F.lit("2026-02-01 00:00:00").cast("timestamp")
    )
    upsert.upsert_batches(spark, late, root)
    upsert.upsert_batches(spark, early, root)
    got = {r.k: r.v for r in upsert.read_merged(spark, root, ["k"]).collect()}
    assert got == {"a": "new", "b": "keep"}


def test_upsert_keeps_rows_that_arrive_late_in_a_batch(spark):
    root = fresh()
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string").withColumn(
        "loaded_at", F.lit("2026-01-01 00:00:00").cast("timestamp")
    )
    upsert.upsert_batches(spark, rows.filter("k = 'a'"), root)
    for _ in range(2):
        upsert.upsert_batches(spark, rows, root)
        assert {r.k: r.v for r in upsert.read_merged(spark, root, ["k"]).collect()} == {"a": "1", "b": "2"}


def test_stored_results_follow_changed_tables(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    for name in SCHEMAS:
        getattr(jobs.Tables(spark, small_dir), name).write.parquet(f"{folder}/{name}.parquet")
    jobs.capacity_planning_run(spark, folder).count()
    jobs.survey_stream_classify(spark, folder).count()
    half = jobs.Tables(spark, small_dir).server_survey.filter("source_row % 2 = 0")
    rules = jobs.Tables(spark, small_dir).placement_rules.filter("rule_id != 1")
    for name, table in (("server_survey", half), ("placement_rules", rules)):
        table.write.parquet(str(tmp_path / name))
        os.rename(f"{folder}/{name}.parquet", str(tmp_path / f"old_{name}"))
        os.rename(str(tmp_path / name), f"{folder}/{name}.parquet")
    now, want = jobs.capacity_planning_run(spark, folder), jobs.consolidation_report(spark, folder)
    assert spark_rows(now)[1] == spark_rows(want)[1]
    assert jobs.survey_stream_classify(spark, folder).count() == jobs.assign_target(spark, folder).count()


def test_reports_stage_only_the_columns_they_read(spark, small_dir, tmp_path):
    root = str(tmp_path)
    jobs.publish_reports(spark, small_dir, root)
    staged = spark.read.parquet(f"{root}/staging/assignments")
    assert set(staged.columns) - {"version"} == set(run.REPORT_INPUT_COLUMNS)
