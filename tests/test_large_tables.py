"""Tables of many tasks take other paths than small ones, to the same rows."""

import pytest
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.operators import dedupe
from fleetplan.plans import reconcile
from fleetplan.sources import upsert
from fleetplan.sources.tables import Tables
from tests.compare import spark_rows


@pytest.fixture
def as_large(monkeypatch):
    """Every table that comes from files counts as large."""
    monkeypatch.setattr(dedupe, "FILE_BYTES_PER_TASK", 16)
    monkeypatch.setattr(reconcile, "ONE_TASK_BYTES", 0)


def _stored(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder))
    return spark.read.schema(schema).parquet(str(folder))


def test_only_repeated_rows_are_set_apart(spark, tmp_path, as_large):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), (None, 1, "z"), (None, 1, "z"), ("b", None, "v")]
    df = _stored(spark, tmp_path / "t", rows, "source_file string, source_row bigint, v string")
    alone, repeated = dedupe.split_repeated(df, dedupe.REPLAY_KEY)
    assert sorted(r.v for r in alone.collect()) == ["v", "y"]
    assert sorted(r.v for r in repeated.collect()) == ["x", "x", "z", "z"]
    assert sorted(r.v for r in dedupe.collapse_replays(df).collect()) == ["v", "x", "y", "z"]
    assert dedupe.split_repeated(df, dedupe.REPLAY_KEY, most=1)[0] is None


def test_rows_of_hosts_outside_the_survey_stay_out_of_the_join(spark, small_dir, as_large):
    tables = Tables(spark, small_dir)
    surveyed = tables.server_survey.select(F.col("system_name").alias("hostname")).distinct()
    everything, some = reconcile.inventory(tables), reconcile.inventory_for_survey(tables)
    assert some.count() < everything.count()
    assert spark_rows(some.join(surveyed, "hostname", "left_semi")) == spark_rows(everything.join(surveyed, "hostname", "left_semi"))


@pytest.mark.parametrize("query", ["classify_servers", "survey_patch_merge", "inventory_for_survey_hosts", "ingest_asset_registry"])
def test_large_tables_give_the_same_rows(spark, small_dir, monkeypatch, query):
    expected = spark_rows(getattr(jobs, query)(spark, small_dir))
    monkeypatch.setattr(dedupe, "FILE_BYTES_PER_TASK", 16)
    monkeypatch.setattr(reconcile, "ONE_TASK_BYTES", 0)
    assert spark_rows(getattr(jobs, query)(spark, small_dir)) == expected


def test_batches_are_written_without_a_shuffle_and_older_folders_still_count(spark, tmp_path, as_large):
    root, schema = str(tmp_path / "landed"), "k bigint, v string, loaded_at bigint"
    old = spark.createDataFrame([(1, "old", 1), (2, "kept", 1)], schema).withColumn(upsert.BATCH, F.lit(1).cast("bigint"))
    old.write.partitionBy(upsert.BATCH).parquet(f"{root}/data/{upsert.ATTEMPT}=a1")
    spark.createDataFrame([(1, "a1", None)], upsert.LOG_SCHEMA).write.parquet(f"{root}/_batches")
    incoming = _stored(spark, tmp_path / "in", [(1, "new", 2), (3, "added", 3)], schema).coalesce(1)
    assert upsert.upsert_batches(spark, incoming, root) == 2
    assert sorted((r.k, r.v) for r in upsert.read_merged(spark, root, ["k"]).collect()) == [(1, "new"), (2, "kept"), (3, "added")]
    new = spark.read.parquet(f"{root}/data/{upsert.ATTEMPT}=b*")
    assert len(new.select(F.input_file_name()).distinct().collect()) == 1
