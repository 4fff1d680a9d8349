"""Text and missing-value expressions used while cleaning sheets.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A NaN cell is a missing value: turn it into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def sentence_case(c: Column | str) -> Column:
    """First character upper-cased, every other character lower-cased.

    The whole value is one word: 'CUSTOMER db' becomes 'Customer db'. Leading
    spaces stay, and NULL stays NULL.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def host_key(c: Column | str) -> Column:
    """Host name compared loosely: spaces at both ends removed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def strip_trailing_separator(c: Column | str, sep: str = ", ") -> Column:
    """Remove one trailing list separator from a text value."""
    c = _col(c)
    return F.when(c.endswith(sep), F.substr(c, F.lit(1), F.length(c) - len(sep))).otherwise(c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


# The same cleaning steps as SQL templates over one column ``{c}``, for wide
# tables: a whole projection is then one ``selectExpr`` call instead of
# several driver round trips per column. Each equals the function above it
# in this module.
NAN_TO_NULL_SQL = "nanvl({c}, CAST(NULL AS DOUBLE))"
SENTENCE_CASE_SQL = "concat(upper(substring({c}, 1, 1)), lower(substring({c}, 2)))"
BLANK_SENTENCE_CASE_SQL = SENTENCE_CASE_SQL.format(c="coalesce({c}, '')")
STRIP_SEPARATOR_SQL = "CASE WHEN endswith({c}, ', ') THEN substring({c}, 1, length({c}) - 2) ELSE {c} END"


def map_columns(df: DataFrame, names, fn) -> DataFrame:
    """Apply ``fn`` to the named columns in one projection, keeping order.

    ``fn`` is a function of a Column, or a SQL template over ``{c}``.
    """
    names = set(names)
    if isinstance(fn, str):
        exprs = [
            f"{fn.format(c=f'`{n}`')} AS `{n}`" if n in names else f"`{n}`"
            for n in df.columns
        ]
        return df.selectExpr(*exprs)
    return df.select(*[fn(F.col(n)).alias(n) if n in names else F.col(n) for n in df.columns])


def nans_to_nulls(df: DataFrame, names=None) -> DataFrame:
    """NaN becomes NULL in the given floating columns (all of them by default)."""
    return map_columns(df, floating_columns(df) if names is None else names, NAN_TO_NULL_SQL)


def blank_and_sentence_case(df: DataFrame, names=None) -> DataFrame:
    """NULL text becomes '' and every text value gets sentence case."""
    names = string_columns(df) if names is None else names
    return map_columns(df, names, BLANK_SENTENCE_CASE_SQL)
