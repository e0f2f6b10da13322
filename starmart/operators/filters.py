"""Row filters and column checks with explicit missing-value rules.

SQL comparisons with NULL are unknown, so a plain ``col != v`` silently drops
rows whose value is missing.  The warehouse keeps such rows in several
places; these helpers spell the rule out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows with a NULL in ``column`` stay."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))


def filter_sentinels(df: DataFrame, columns: Iterable[str], placeholder=0) -> DataFrame:
    """Drop rows where any of ``columns`` holds the placeholder; NULLs stay."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.col(c).eqNullSafe(F.lit(placeholder))
    return df.filter(cond)


def filter_not_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose value is in ``values``; NULLs stay."""
    values = list(values)
    return df.filter(~F.coalesce(F.col(column).isin(values), F.lit(False)))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, failing on a name the frame does not have.

    ``DataFrame.drop`` ignores unknown names, which hides a renamed export
    column; this check surfaces it.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns {missing}; have {df.columns}")
    return df.drop(*columns)


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Fail early when a frame lacks columns a later stage needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns`` (all by default)."""
    return df.na.drop("any", subset=list(columns) if columns is not None else None)
