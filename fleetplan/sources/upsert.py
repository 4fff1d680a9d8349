"""Keyed upsert of arriving batches into a persistent landed table.

Storage is append-only and merged on read: each batch lands once under its
own folder, and a batch log records which batches are applied. The table's
current content is, per key, the row from the latest applied batch. So

* applying a batch again changes nothing (the log holds a checksum of its rows),
* rows that arrive late under a batch's id give it another checksum, so they
  are added to what the batch already holds,
* a run that stops before logging leaves only unlogged folders, which are
  never read, and the next run applies those batches again in new folders,
* all pending batches land in one Spark job instead of one job per batch.

``compact`` replaces all batches by one merged copy. The copy is written and
logged first, and only then does a row in a second log retire the batches
that it holds; a stop in between leaves rows that merge to the same table.

Reading merges with one shuffle of the rows whose key occurs more than once. The batch log holds one row per
landed batch (metadata, not data), so joins against it are left to Spark's
size-checked broadcast choice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fleetplan.operators.dedupe import split_repeated
from fleetplan.session import shared_dir
from fleetplan.sources.written import note_written

BATCH = "landing_batch"
ATTEMPT = "landing_attempt"
CHECKSUM = "landing_checksum"
RETIRED_SCHEMA = "landing_attempt string, merged_into string"
LOG_SCHEMA = "landing_batch bigint, landing_attempt string, landing_checksum decimal(38,0)"


def _log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_batches")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _retired(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(RETIRED_SCHEMA).parquet(f"{root}/_retired")
    except AnalysisException:
        return spark.createDataFrame([], RETIRED_SCHEMA)


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    """The (batch, attempt) pairs whose rows belong to the table."""
    log = _log(spark, root).select(BATCH, ATTEMPT).distinct()
    return log.join(_retired(spark, root), ATTEMPT, "left_anti")


def live_attempts(spark: SparkSession, root: str) -> set[str]:
    """The folders that readers merge, by their attempt."""
    return {r[ATTEMPT] for r in applied_batches(spark, root).select(ATTEMPT).distinct().collect()}


def upsert_batches(
    spark: SparkSession,
    incoming: DataFrame,
    root: str,
    batch_col: str = "loaded_at",
) -> int:
    """Apply every batch of ``incoming`` not yet applied as it is; returns how many were.

    Rows with equal ``batch_col`` form one batch; later batches win per key.
    """
    if dict(incoming.dtypes)[batch_col].startswith("timestamp"):
        batch_id = F.unix_micros(F.col(batch_col).cast("timestamp"))
    else:
        batch_id = F.col(batch_col).cast("bigint")
    shared_dir(spark)  # makes sure that checkpoints have a folder
    tagged = incoming.withColumn(BATCH, F.coalesce(batch_id, F.lit(-1)))  # undated rows come first
    checksum = F.sum(F.xxhash64(*incoming.columns).cast("decimal(38,0)")).alias(CHECKSUM)
    arrived = tagged.groupBy(BATCH).agg(checksum)
    new = arrived.join(_log(spark, root).select(BATCH, CHECKSUM), [BATCH, CHECKSUM], "left_anti").checkpoint()
    # The few batch ids go to the rows, which are written where they were read.
    pending = tagged.join(F.broadcast(new.select(BATCH)), BATCH, "left_semi")
    attempt = "b" + uuid.uuid4().hex
    path = f"{root}/data/{ATTEMPT}={attempt}"
    pending.write.parquet(path)
    note_written(spark, path)
    count = new.count()
    if count:
        logged = new.select(BATCH, F.lit(attempt).alias(ATTEMPT), CHECKSUM)
        logged.coalesce(1).write.mode("append").parquet(f"{root}/_batches")
    return count


def read_merged(
    spark: SparkSession, root: str, key: Sequence[str], schema: StructType | None = None, order_col: str = BATCH
) -> DataFrame:
    """Per key, the row of the latest applied batch (copies within a batch collapse).

    With no batch applied yet the table is empty; ``schema`` gives its columns.
    """
    rows = _latest_rows(spark, root, key, order_col)
    if rows is None:
        if schema is None:
            raise KeyError(f"no batches applied under {root}")
        return spark.createDataFrame([], schema)
    return rows.drop(BATCH)


def _latest_rows(spark: SparkSession, root: str, key: Sequence[str], order_col: str = BATCH) -> DataFrame | None:
    log = applied_batches(spark, root)
    read = spark.read.option("basePath", f"{root}/data")
    folders = {in_path: [] for in_path in (False, True)}
    for attempt in sorted(live_attempts(spark, root)):
        folders[attempt.startswith("a")].append(f"{root}/data/{ATTEMPT}={attempt}")
    # Files hold the batch as a column; older folders, named a..., have it in their path.
    found = [read.parquet(*paths) for paths in folders.values() if paths]
    if not found:
        return None
    data = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    rows = data.withColumn(BATCH, F.col(BATCH).cast("bigint")).join(log, [BATCH, ATTEMPT], "left_semi")
    latest = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    alone, repeated = split_repeated(rows, key)
    merged = repeated.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") == 1).drop("_rank")
    return (merged if alone is None else alone.unionByName(merged)).drop(ATTEMPT)


def compact(spark: SparkSession, root: str, key: Sequence[str]) -> None:
    """Merge all applied batches into one copy with large files; does nothing if there is just one copy."""
    old = live_attempts(spark, root)
    if not old or (len(old) == 1 and next(iter(old)).startswith("m")):
        return
    merged = "m" + uuid.uuid4().hex
    path = f"{root}/data/{ATTEMPT}={merged}"
    _latest_rows(spark, root, key).write.parquet(path)
    note_written(spark, path)
    log = applied_batches(spark, root).select(BATCH, F.lit(merged).alias(ATTEMPT), F.lit(None).cast("decimal(38,0)").alias(CHECKSUM))
    log.distinct().coalesce(1).write.mode("append").parquet(f"{root}/_batches")
    retired = spark.createDataFrame([(a, merged) for a in sorted(old)], RETIRED_SCHEMA)
    retired.coalesce(1).write.mode("append").parquet(f"{root}/_retired")
