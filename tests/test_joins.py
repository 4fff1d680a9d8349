"""Skew-safe join rewrites equal Spark's plain joins, hot keys and NULLs included."""

from pyspark.sql import functions as F

from fleetplan.operators.dedupe import collapse_replays, rows_with_single_key, spread_by_size, with_key_counts
from fleetplan.operators.joins import (
    anti_join_keys,
    hot_keys,
    full_join_unique_right,
    join_unique_right,
    left_join_skewed_right,
    semi_join_keys,
)

from .compare import spark_rows


def skewed_rows(spark, n=3000):
    # made-up keyed rows: a third share the placeholder key, some keys are NULL
    rows = []
    for i in range(n):
        if i % 3 == 0:
            k = "TBD"
        elif i % 17 == 0:
            k = None
        else:
            k = f"host{i % 400}"
        rows.append((k, i))
    return spark.createDataFrame(rows, "k string, v int")


def test_full_join_unique_right(spark):
    left = skewed_rows(spark)
    right = spark.createDataFrame(
        [(f"host{i}", i * 10) for i in range(350, 450)] + [("TBD", -1), (None, -2)], "rk string, w int"
    )
    got = full_join_unique_right(left, right, "k", "rk")
    want = left.join(right, F.col("k") == F.col("rk"), "full")
    assert spark_rows(got.select("k", "v", "rk", "w"))[1] == spark_rows(want.select("k", "v", "rk", "w"))[1]


def test_left_join_skewed_right(spark):
    right = skewed_rows(spark).withColumnRenamed("k", "rk")
    left = spark.createDataFrame([(f"host{i}", i) for i in range(380, 420)] + [("TBD", 0), (None, 1)], "k string, x int")
    got = left_join_skewed_right(left, right, "k", "rk")
    want = left.join(right, F.col("k") == F.col("rk"), "left")
    cols = ["k", "x", "rk", "v"]
    assert spark_rows(got.select(*cols))[1] == spark_rows(want.select(*cols))[1]


def test_semi_and_anti(spark):
    df = skewed_rows(spark)
    keys = spark.createDataFrame([("TBD",), ("host1",), (None,)], "key string")
    semi = semi_join_keys(df, "k", keys, "key")
    anti = anti_join_keys(df, "k", keys, "key")
    assert spark_rows(semi)[1] == spark_rows(df.join(keys, F.col("k") == F.col("key"), "left_semi"))[1]
    assert spark_rows(anti)[1] == spark_rows(df.join(keys, F.col("k") == F.col("key"), "left_anti"))[1]


def test_key_counts_and_replays(spark):
    df = skewed_rows(spark)
    counted = {r.k: r.key_rows for r in with_key_counts(df, "k").select("k", "key_rows").distinct().collect()}
    assert counted["TBD"] == 1000 and counted[None] is None
    doubled = df.withColumn("source_file", F.lit("f")).withColumn("source_row", F.col("v").cast("bigint"))
    assert collapse_replays(doubled.unionByName(doubled)).count() == df.count()


def test_hot_keys_are_spread(spark):
    left, seen = skewed_rows(spark), F.spark_partition_id()
    right = spark.createDataFrame([("TBD", -1), ("host1", 1)], "rk string, w int")
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for how in ("left", "inner", "left_semi", "left_anti"):
            got = join_unique_right(left, right, "k", "rk", how, one_task_bytes=0)
            want = left.join(right, F.col("k") == F.col("rk"), how)
            assert spark_rows(got)[1] == spark_rows(want)[1]
        joined = join_unique_right(left, right, "k", "rk", "inner", ["v"], one_task_bytes=0).filter("k = 'TBD'")
        tasks = [r["count"] for r in joined.groupBy(seen.alias("task")).count().collect()]
        assert sum(tasks) == 1000 and max(tasks) < 300
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_hot_keys_are_copied_by_their_share(spark):
    # made-up keys: one on a third of the rows, one on a fiftieth, and 2,000 rare ones
    name = "CASE WHEN id % 3 = 0 THEN 'TBD' WHEN id % 50 = 1 THEN 'unknown' ELSE concat('host', id % 2000) END"
    left = spark.range(60_000).selectExpr(f"{name} AS k", "id AS v")
    shares = hot_keys(left.select("k"))
    assert set(shares) == {"TBD", "unknown"} and abs(shares["TBD"] - 1 / 3) < 1e-9
    right = left.select(F.col("k").alias("rk")).distinct()
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        copies = join_unique_right(left, right, "k", "rk", "inner", one_task_bytes=0)
        plan = copies._jdf.queryExecution().optimizedPlan().toString()
        assert "explode(sequence(" in plan and "TBD" in plan and "host" not in plan.replace("concat(host", "")
        assert copies.count() == 60_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_small_tables_are_joined_as_they_are(spark):
    left = spark.range(1000).selectExpr("id % 3 AS k", "id AS v")
    joined = join_unique_right(left, spark.range(3).toDF("rk"), "k", "rk", "left")
    assert "explode" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_rows_with_single_key(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("b", 3, "y"), (None, 4, "z")], "k string, v int, w string")
    assert [tuple(r) for r in rows_with_single_key(df, "k").collect()] == [("a", 1, None)]


def test_parts_of_a_table_follow_its_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20_000).selectExpr("'f' AS source_file", "id % 15000 AS source_row", "uuid() AS v").coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path)
    parts = [spread_by_size(rows, ["source_row"], size).rdd.getNumPartitions() for size in (10_000, 20_000)]
    assert parts[0] > 40 and abs(parts[0] / parts[1] - 2) < 0.1
    small = spread_by_size(rows, ["source_row"])
    assert small.count() == 20_000 and "REPARTITION_BY_COL" in small._jdf.queryExecution().executedPlan().toString()
    assert collapse_replays(rows).count() == 15_000
    made = spark.createDataFrame([(1,)], "source_row int")  # no files, no estimate
    assert spread_by_size(made, ["source_row"]).collect() == made.collect()
