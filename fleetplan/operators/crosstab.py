"""Counts with totals, and cross-tabs with row and column totals.

Totals come from GROUPING SETS in the same aggregation as the body, and
``is_total`` is read from ``grouping_id()``, so a real key that happens to be
named 'Total' can never be taken for the total row. Cross-tab columns are
conditional counts over a fixed list of values (the catalog), which gives a
stable schema without a separate pass to discover the pivot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Aggregate per distinct key tuple plus one grand-total row (keys NULL).

    Returns the keys, ``is_total`` and the named measures. An empty input
    gives no rows at all.
    """
    keys = list(keys)
    agg = df.groupingSets([keys, []], *keys).agg(
        *[m.alias(n) for n, m in measures.items()], F.grouping_id().alias("_gid")
    )
    return agg.select(*keys, (F.col("_gid") != 0).alias("is_total"), *measures)


def crosstab(
    df: DataFrame,
    row_keys: Sequence[str],
    column: str,
    values: Sequence[str],
    names: Sequence[str],
    total_name: str = "total",
) -> DataFrame:
    """Row counts by ``row_keys`` and ``column`` with row and column totals.

    One count column per value (named by ``names``), NULL where no row has
    that combination, then ``total`` with the row count of the body row. The
    total row has NULL keys and ``is_total`` true.
    """
    measures = {
        n: F.sum(F.when(F.col(column) == F.lit(v), F.lit(1))).cast("bigint")
        for v, n in zip(values, names)
    }
    measures[total_name] = F.count(F.lit(1))
    return totals(df, row_keys, measures)
