"""De-duplication: collapsing replayed sheet rows and finding repeated keys.

A repeated key may be a hot key (placeholder host names such as 'TBD' can
hold a large share of all rows), so keys are counted with an aggregation, whose
map-side partial step collapses a hot key to one row per task. Where every row
needs its count, a join that spreads hot keys brings it back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.operators.joins import estimated_bytes, join_unique_right
from fleetplan.session import shared_dir

REPLAY_KEY = ("source_file", "source_row")
# Sheet files are compressed: the rows of this many bytes take some hundred MB while a task sorts them.
FILE_BYTES_PER_TASK = 8 << 20
# So many hashes of repeated keys are copied to every executor at most, some ten bytes each.
MOST_REPEATED = 2_000_000


def collapse_replays(df: DataFrame, key: Sequence[str] = REPLAY_KEY) -> DataFrame:
    """Keep one row per sheet row: rows equal in the key are copies of one row.

    Replays are rare, so in a large table only the rows that have copies are
    shuffled. Elsewhere the rows are hash-partitioned on the key first: a map-side
    partial de-duplication would sort every row and remove almost nothing.
    The key (file, row) has no hot values.
    """
    key = list(key)
    alone, repeated = split_repeated(df, key)
    collapsed = spread_by_size(repeated, key).dropDuplicates(key)
    return collapsed if alone is None else alone.unionByName(collapsed)


def split_repeated(df: DataFrame, key: Sequence[str], most: int = MOST_REPEATED) -> tuple[DataFrame | None, DataFrame]:
    """Rows whose key no other row has, and all others; NULLs equal each other.

    The repeated keys are found from hashes of the key alone. Keys that share a
    hash count as repeated, so the second part may hold single rows as well. It
    holds all rows, and the first part is None, for streams, for tables of a few
    tasks and where more than ``most`` keys are repeated.
    """
    if df.isStreaming or not _parts_by_size(df, FILE_BYTES_PER_TASK):
        return None, df
    shared_dir(df.sparkSession)  # makes sure that checkpoints have a folder
    hashed = F.xxhash64(*key)
    hashes = df.select(hashed.alias("__repeated")).groupBy("__repeated").agg(F.count(F.lit(1)).alias("n"))
    repeated = hashes.filter("n > 1").select("__repeated").checkpoint()
    if repeated.count() > most:
        return None, df
    same = hashed == F.col("__repeated")
    return df.join(F.broadcast(repeated), same, "left_anti"), df.join(F.broadcast(repeated), same, "left_semi")


def _parts_by_size(df: DataFrame, bytes_per_task: int) -> int:
    """How many parts a table's files call for; 0 if the session's number of parts will do."""
    parts = estimated_bytes(df) // bytes_per_task + 1
    # Rows that come from no file have no estimate; Spark puts them at the largest number there is.
    return parts if df.sparkSession.sparkContext.defaultParallelism < parts < 1 << 20 else 0


def spread_by_size(df: DataFrame, key: Sequence[str], bytes_per_task: int = FILE_BYTES_PER_TASK) -> DataFrame:
    """Partition rows by their key, into more parts the larger the files are that they come from.

    A fixed number of parts would let each grow with the table until its sort
    no longer fits in memory. Small tables and streams keep the session's number of parts.
    """
    if df.isStreaming:
        return df.repartition(*key)
    parts = _parts_by_size(df, bytes_per_task)
    return df.repartition(parts, *key) if parts else df.repartition(*key)


def key_counts(df: DataFrame, key: str, out: str = "key_rows") -> DataFrame:
    """Rows per non-NULL key, combined map-side before the shuffle."""
    return df.select(key).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def with_key_counts(df: DataFrame, key: str, out: str = "key_rows", spread: Sequence[str] = ()) -> DataFrame:
    """Add how many rows share each row's key; NULL keys get NULL.

    ``spread`` names columns that tell rows with the same key apart.
    """
    counts = key_counts(df, key, out).withColumnRenamed(key, "__counted")
    return join_unique_right(df, counts, key, "__counted", "left", spread).drop("__counted")


def rows_with_single_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key no other row has, in one aggregation without a join."""
    others = [c for c in df.columns if c != key]
    rows = df.filter(F.col(key).isNotNull()).groupBy(key)
    found = rows.agg(F.count(F.lit(1)).alias("__rows"), *[F.first(c).alias(c) for c in others])
    return found.filter(F.col("__rows") == 1).drop("__rows")


def repeated_keys(df: DataFrame, key: str, out: str = "rows") -> DataFrame:
    """Keys that occur on two or more rows, with their row count (NULL excluded)."""
    return (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(out))
        .filter(F.col(out) > 1)
    )
