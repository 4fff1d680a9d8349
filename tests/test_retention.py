"""Cleanup leaves readers their rows at every moment, and touches nothing that others wrote."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.plans import run
from fleetplan.sources import retention, upsert
from fleetplan.sources.tables import Tables

from .compare import spark_rows


def fresh():
    return tempfile.mkdtemp(prefix="fleetplan-clean-")


def test_compaction_keeps_rows_at_every_stop(spark, small_dir, monkeypatch):
    root, key = fresh(), jobs.KEY
    raw = Tables(spark, small_dir).asset_registry
    half = raw.filter("source_row % 2 = 0")
    upsert.upsert_batches(spark, half, root)
    upsert.upsert_batches(spark, raw, root)
    expected = spark_rows(upsert.read_merged(spark, root, key))[1]

    with monkeypatch.context() as patch:  # a stop after the copy is logged, before the batches are retired
        patch.setattr(upsert, "RETIRED_SCHEMA", "landing_attempt string, merged_into string, broken")
        with pytest.raises(Exception):
            upsert.compact(spark, root, key)
    assert spark_rows(upsert.read_merged(spark, root, key))[1] == expected
    for _ in range(2):
        assert retention.compact_batches(spark, root, key) == 1
        assert spark_rows(upsert.read_merged(spark, root, key))[1] == expected
        assert spark.read.parquet(f"{root}/data").count() == raw.select(*key).distinct().count()
    assert upsert.upsert_batches(spark, raw, root) == 0  # applied batches are still known
    later = raw.limit(1).withColumn("loaded_at", F.lit("2027-01-01").cast("timestamp")).withColumn("comments", F.lit("newer"))
    assert upsert.upsert_batches(spark, later, root) == 1
    assert upsert.read_merged(spark, root, key).filter("comments = 'newer'").count() == 1
