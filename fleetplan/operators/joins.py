"""Joins that stay balanced when one key holds a large share of the rows.

A placeholder such as 'TBD' can stand in for a third of all names. A join on
the name alone would send all its rows to one task, and adaptive execution
splits such a task only in some plans. Here, the keys of a large table are
counted first, in one pass over the key column. Rows of a key above ``HOT_SHARE``
are dealt over as many shuffle partitions as their share calls for, and each of
these gets its own copy of the row they match: the other side of these joins
holds every key at most once. A table that one task can hold is joined as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Keys on more than this share of the rows are spread; fewer than 1 / HOT_SHARE exist.
HOT_SHARE = 0.001
# Below this many bytes, by Spark's estimate, no key can overload a task.
ONE_TASK_BYTES = 256 << 20


def _distinct_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of a plan's output, from file sizes; nothing is read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def never_broadcast(df: DataFrame) -> DataFrame:
    """Mark one side of a join so that both are shuffled, however small Spark takes them to be.

    Lists that are exploded and values that sheet files hold in a compressed form
    come out many times larger than the estimate from which Spark would decide to
    gather a table on the driver and copy it to every executor.
    """
    return df.hint("merge")


def hot_keys(keys: DataFrame) -> dict[str, float]:
    """Exactly the non-NULL keys on more than ``HOT_SHARE`` of the rows of a one-column table, with their shares."""
    key, seen = keys.columns[0], Observation()
    counts = keys.observe(seen, F.count(F.lit(1)).alias("rows")).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    most = counts.filter(F.col(key).isNotNull()).orderBy(F.desc("n")).limit(int(1 / HOT_SHARE)).collect()
    return {r[key]: r["n"] / seen.get["rows"] for r in most if r["n"] > HOT_SHARE * seen.get["rows"]}


def _partitions_of(key: str, shares: dict[str, float], partitions: int) -> Column:
    """Over how many shuffle partitions a key's rows are dealt: three times its share of them, 1 if it isn't hot."""
    needed = {k: min(partitions, 1 + int(3 * share * partitions)) for k, share in shares.items()}
    table = F.create_map(*(F.lit(x) for pair in needed.items() for x in pair))
    return F.coalesce(F.try_element_at(table, F.col(key)), F.lit(1))


def join_unique_right(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    spread: Sequence[str] = (),
    left_keys: DataFrame | None = None,
    one_task_bytes: int = ONE_TASK_BYTES,
) -> DataFrame:
    """``left.join(right, left_key == right_key, how)`` for a right side that holds each key at most once.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. ``spread`` names
    columns that tell rows with the same key apart (all columns if none are
    given). ``left_keys`` (one column) may hold the left side's keys when a
    cheaper plan than ``left`` yields them in about the same shares.
    """
    keys = left.select(left_key) if left_keys is None else left_keys
    shares = hot_keys(keys) if estimated_bytes(left) > one_task_bytes else {}
    if not shares:
        return left.join(right, F.col(left_key) == F.col(right_key), how)
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.xxhash64(*(spread or left.columns))
    dealt = left.withColumn("__slot", F.pmod(row, _partitions_of(left_key, shares, partitions)).cast("int"))
    slots = F.sequence(F.lit(0), _partitions_of(right_key, shares, partitions) - 1)
    copied = right.withColumn("__copy", F.explode(slots))
    same = (F.col(left_key) == F.col(right_key)) & (F.col("__slot") == F.col("__copy"))
    return dealt.join(copied, same, how).drop("__slot", "__copy")


def full_join_unique_right(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_keys: DataFrame | None = None,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Full outer join where the right side holds each key at most once.

    Equals ``left.join(right, left_key == right_key, 'full')``: matched pairs,
    then unmatched rows of either side with the other side's columns NULL.
    NULL keys match nothing. The left side may be skewed on its key.
    ``left_keys`` (one column) may hold the left side's keys when a cheaper
    plan than ``left`` itself yields the same set, such as a scan that skips
    a de-duplication. ``spread`` is that of ``join_unique_right``.
    """
    probe = "__left_key"
    keys = left.select(left_key) if left_keys is None else left_keys
    matched_or_left = join_unique_right(left, right, left_key, right_key, "left", spread, keys)
    right_only = right.join(
        _distinct_keys(keys, keys.columns[0], probe), F.col(right_key) == F.col(probe), "left_anti"
    )
    return matched_or_left.unionByName(right_only, allowMissingColumns=True)


def left_join_skewed_right(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_keys: DataFrame | None = None
) -> DataFrame:
    """Left outer join where the right side may be skewed on its key.

    Equals ``left.join(right, left_key == right_key, 'left')``. Matched pairs
    come from an inner join (either side's hot partitions can be split), and
    unmatched left rows from an anti join against the right side's distinct
    keys (``right_keys``, one column, when a cheaper plan yields them).
    """
    probe = "__right_key"
    keys = right.select(right_key) if right_keys is None else right_keys
    pairs = left.join(right, F.col(left_key) == F.col(right_key), "inner")
    alone = left.join(
        _distinct_keys(keys, keys.columns[0], probe), F.col(left_key) == F.col(probe), "left_anti"
    )
    return pairs.unionByName(alone, allowMissingColumns=True)


def semi_join_keys(
    df: DataFrame,
    key: str,
    keys: DataFrame,
    keys_key: str,
    spread: Sequence[str] = (),
    df_keys: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``df`` whose key occurs among ``keys`` (each row once)."""
    probe = "__probe_key"
    return join_unique_right(df, _distinct_keys(keys, keys_key, probe), key, probe, "left_semi", spread, df_keys)


def anti_join_keys(df: DataFrame, key: str, keys: DataFrame, keys_key: str) -> DataFrame:
    """Rows of ``df``, which holds each key a few times at most, whose key does not occur among ``keys``."""
    probe = "__probe_key"
    return df.join(
        _distinct_keys(keys, keys_key, probe), F.col(key) == F.col(probe), "left_anti"
    )
