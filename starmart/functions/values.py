"""Small value helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value: Column | str) -> Column:
    """Turn NaN into NULL so that aggregates skip it like a missing value."""
    value = _col(value)
    return F.nanvl(value, F.lit(None).cast("double"))


def case_by_year(year: Column | str, columns: Mapping[int, Column | str]) -> Column:
    """Pick the column that belongs to the row's year; NULL for other years."""
    year = _col(year)
    expr = None
    for y, c in columns.items():
        expr = F.when(year == y, _col(c)) if expr is None else expr.when(year == y, _col(c))
    if expr is None:
        raise ValueError("case_by_year needs at least one year")
    return expr


# Fixed-point type for exact sums: 20 integer and 18 fractional digits.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(value: Column | str) -> Column:
    """Sum as fixed-point decimals, returned as a double.

    A floating-point sum depends on the order rows are added, which changes
    with partitioning; near-equal totals can then swap places in a ranking
    from one run to the next.  Summing decimals is exact, so the result is
    the same under any partitioning.  Where a value or the sum is too large
    for the decimal type, or a value is so small that it would lose its first
    digits, the floating-point sum is returned instead.
    """
    value = _col(value)
    fixed = value.try_cast(EXACT_SUM_TYPE)
    exact = F.when(value.isNull() | (fixed.isNotNull() & ((value == 0) | (F.abs(value) >= 1e-9))), F.lit(1)).otherwise(0)
    return F.when(F.min(exact) == 1, F.coalesce(F.try_sum(fixed).cast("double"), F.sum(value))).otherwise(F.sum(value))
