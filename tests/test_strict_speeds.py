"""A strict run stops exactly when some CPU speed cannot be read."""

import pytest
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.plans import audit


def test_strict_run_stops_on_unreadable_speeds(spark, small_dir, tmp_path):
    assert not jobs.unreadable_cpu_speeds(spark, small_dir).isEmpty()
    with pytest.raises(ValueError, match="unreadable CPU speeds"):
        jobs.capacity_planning_run(spark, small_dir, strict_cpu_speeds=True)

    registry = spark.read.parquet(f"{small_dir}/asset_registry.parquet")
    readable = registry.filter(F.col("cpu_speed").isNull() | F.col("cpu_speed").isin("2600", "2.40GHz"))
    readable.write.parquet(f"{tmp_path}/asset_registry.parquet")
    unreadable = jobs.unreadable_cpu_speeds(spark, str(tmp_path))
    assert unreadable.isEmpty()
    audit.require_readable_speeds(unreadable)
