"""Clearing outdated report versions and compacting the landed registry table.

Only folders that this process wrote itself are ever removed; anything else is
left and named in the log, for its owner to decide. Readers keep their results at
every moment: a version goes only after a newer one is published, and batches of
a landed table only after their merged copy is.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetplan.sources import sink, upsert
from fleetplan.sources.written import folders_in, remove_written


def drop_old_versions(spark: SparkSession, root: str, staging: Sequence[str] = ("staging",)) -> dict[str, int]:
    """Leave each published dataset its newest complete version; returns the versions left by name.

    Unfinished versions go as well, and so do the tables under ``staging`` that the reports were made from.
    """
    left = {}
    for name, (newest, _) in sink.latest_versions(spark, root).items():
        folders = folders_in(spark, f"{root}/{name}")
        keep = newest.rstrip("/").rsplit("/", 1)[-1]
        old = [f for f in folders if f.rsplit("/", 1)[-1] != keep]
        left[name] = len(folders) - sum(_remove(spark, f) for f in old)
    for folder in staging:
        for table in folders_in(spark, f"{root}/{folder}"):
            for version in folders_in(spark, table):
                _remove(spark, version)
    return left


def compact_batches(spark: SparkSession, root: str, key: Sequence[str]) -> int:
    """Merge all applied batches of a landed table into one set of large files; returns the sets left."""
    upsert.compact(spark, root, key)
    live = upsert.live_attempts(spark, root)
    folders = folders_in(spark, f"{root}/data")
    old = [f for f in folders if f.rsplit("=", 1)[-1] not in live]
    return len(folders) - sum(_remove(spark, f) for f in old)


def _remove(spark: SparkSession, folder: str) -> bool:
    removed = remove_written(spark, folder)
    if not removed:
        logging.getLogger(__name__).warning("left %s, which another run wrote", folder)
    return removed


def clean_storage(spark: SparkSession, report_root: str, registry_root: str, key: Sequence[str]) -> DataFrame:
    """Clean published reports and the landed registry; (dataset, versions, rows) of what their folders hold now."""
    versions = drop_old_versions(spark, report_root)
    found = [(name, n, spark.read.parquet(f"{report_root}/{name}").count()) for name, n in versions.items()]
    left = compact_batches(spark, registry_root, key)
    if left:
        found.append(("registry", left, spark.read.parquet(f"{registry_root}/data").count()))
    return spark.createDataFrame(found, "dataset string, versions bigint, rows bigint")
