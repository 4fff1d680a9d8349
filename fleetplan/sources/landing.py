"""Landing jobs: collapse replayed sheet rows, validate keys, quarantine rejects.

A sheet row can land more than once when a landing is replayed; such copies
share (source_file, source_row) and collapse to one row. Every landing keeps
its rejected rows with a reason instead of dropping them, so the quarantine
can be audited. Each function returns one DataFrame carrying a
``reject_reason`` column (NULL for kept rows), which lets a writer land kept
and rejected rows in a single pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplan.functions.text import nans_to_nulls
from fleetplan.operators.dedupe import REPLAY_KEY, collapse_replays, key_counts, rows_with_single_key, with_key_counts

REASON = "reject_reason"
NULL_KEY = "null_key"
NUMERIC_KEY = "numeric_key"
AMBIGUOUS_HOST = "ambiguous_host"
LISTINGS = "_listings"


def text_key_reason(key: str, kind: str) -> Column:
    """Why a row lacks a usable text key: a NULL key, or a non-text cell."""
    return (
        F.when(F.col(key).isNull(), F.lit(NULL_KEY))
        .when(~F.col(kind).eqNullSafe("text"), F.lit(NUMERIC_KEY))
    )


def land_keyed_sheet(raw: DataFrame, key: str = "server_name", kind: str = "server_name_kind") -> DataFrame:
    """Collapse replays, NaN to NULL, and mark rows without a usable text key.

    Used for the asset register and the production master list. Names are
    kept as written: placeholders, case and spaces are not touched here.
    """
    return nans_to_nulls(collapse_replays(raw)).withColumn(REASON, text_key_reason(key, kind))


def has_text_key(key: str, kind: str) -> Column:
    """The row's key is present and its cell is text (the test ``text_key_reason`` fails)."""
    return F.col(key).isNotNull() & (F.col(kind) == F.lit("text"))


def kept_keyed_sheet(raw: DataFrame, key: str = "server_name", kind: str = "server_name_kind") -> DataFrame:
    """Only the kept rows of ``land_keyed_sheet``, filtering before the replay collapse.

    Replayed copies share their key cells, so testing the key first keeps
    the same rows; the test then reaches the Parquet scan as pushed filters
    and rejected rows never enter the shuffle.
    """
    return nans_to_nulls(collapse_replays(raw.filter(has_text_key(key, kind))))


def land_survey(raw: DataFrame) -> DataFrame:
    """Collapse replays and turn NaN into NULL; the survey rejects no row."""
    return nans_to_nulls(collapse_replays(raw)).withColumn(REASON, F.lit(None).cast("string"))


def kept(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(landed: DataFrame) -> DataFrame:
    return landed.filter(F.col(REASON).isNotNull())


def hypervisor_union(guests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Guest and host sheets stacked by column name, replays collapsed.

    ``sheet`` says which sheet a row came from; a column one sheet lacks is
    NULL in its rows. NaN sizes become NULL. Rows with a NULL host stay.
    """
    stacked = guests.withColumn("sheet", F.lit("guests")).unionByName(
        hosts.withColumn("sheet", F.lit("hosts")), allowMissingColumns=True
    )
    return nans_to_nulls(collapse_replays(stacked, ("sheet", *REPLAY_KEY)), ["cpu", "memory_gb"])


def land_hypervisor(union: DataFrame, key: str = "hostname") -> DataFrame:
    """Mark hypervisor rows with a NULL host or a host listed more than once.

    A host is ambiguous when it occurs on two or more non-NULL rows of either
    sheet; the comparison is exact. Every row of an ambiguous host is rejected,
    so the kept rows hold each host exactly once.
    """
    counted = with_key_counts(union, key, LISTINGS, ("sheet", *REPLAY_KEY))
    reason = (
        F.when(F.col(key).isNull(), F.lit(NULL_KEY))
        .when(F.col(LISTINGS) > 1, F.lit(AMBIGUOUS_HOST))
    )
    return counted.withColumn(REASON, reason).drop(LISTINGS)


def kept_hypervisor(union: DataFrame, key: str = "hostname") -> DataFrame:
    """Only the kept rows of ``land_hypervisor``: those of hosts on exactly one row."""
    return rows_with_single_key(union, key)


def hosts_listed_once(union: DataFrame, key: str = "hostname") -> DataFrame:
    """Host names the hypervisor table keeps: those on exactly one row."""
    return key_counts(union, key, LISTINGS).filter(F.col(LISTINGS) == 1).select(key)


def quarantine_summary(**landed_tables: DataFrame) -> DataFrame:
    """Rejected rows per (table_name, reason), from landed tables by name."""
    parts = [
        rejected(df).select(F.lit(name).alias("table_name"), F.col(REASON).alias("reason"))
        for name, df in landed_tables.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def landed_file_audit(**sheets: DataFrame) -> DataFrame:
    """Per (table_name, source_file): rows landed, sheet rows, replays, lateness.

    Computed in two aggregations: first per sheet row, then per file. A file
    holding a large share of the rows is combined map-side in the second.
    """
    parts = [
        df.select(F.lit(name).alias("table_name"), *REPLAY_KEY, "extracted_at", "loaded_at")
        for name, df in sheets.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per_row = stacked.groupBy("table_name", *REPLAY_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("extracted_at").alias("_extracted"),
        F.min("loaded_at").alias("_loaded"),
    )
    per_file = per_row.groupBy("table_name", "source_file").agg(
        F.sum("_copies").alias("rows_landed"),
        F.count("source_row").alias("sheet_rows"),
        F.min("_extracted").alias("extracted_at"),
        F.min("_loaded").alias("loaded_at"),
    )
    lag = (F.unix_micros("loaded_at") - F.unix_micros("extracted_at")) / F.lit(3_600_000_000.0)
    return per_file.select(
        "table_name",
        "source_file",
        F.col("rows_landed").cast("bigint"),
        F.col("sheet_rows").cast("bigint"),
        (F.col("rows_landed") - F.col("sheet_rows")).cast("bigint").alias("replayed_rows"),
        "extracted_at",
        "loaded_at",
        lag.alias("lag_hours"),
    )
