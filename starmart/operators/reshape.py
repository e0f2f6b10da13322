"""Reshaping: wide-to-long years, carrying snapshots forward, relabelled copies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_years(df: DataFrame, ids: Sequence[str], year_columns: Mapping[int, str],
                  value_name: str = "value", year_name: str = "year") -> DataFrame:
    """One row per input row and year, value taken from that year's column.

    NULL cells are kept as rows with a NULL value (SQL ``UNPIVOT`` would
    drop them).  ``inline`` is a generator applied row by row after the
    scan, so no shuffle is involved.
    """
    stacked = F.inline(F.array(*[
        F.struct(F.lit(int(y)).alias(year_name), F.col(c).alias(value_name))
        for y, c in year_columns.items()
    ]))
    return df.select(*ids, stacked)


def carry_forward(counts: DataFrame, key: str, year: str, value: str,
                  rules: Sequence[tuple[int, int]]) -> DataFrame:
    """Fill the years after each census from its base year.

    ``rules`` holds (base_year, last_year) pairs: a key's value in base_year
    is copied onto every year up to last_year.  The result has one row per
    (key, year); a carried value replaces the key's own value for that year,
    and an own value stands where nothing is carried onto it.  ``counts`` is
    read once: every row yields its own year and the years it is carried to,
    and the choice is one aggregation.
    """
    later = F.array().cast("array<int>")
    for base_year, last_year in rules:
        if last_year > base_year:
            later = F.when(F.col(year) == base_year, F.sequence(F.lit(base_year + 1), F.lit(last_year))).otherwise(later)
    own = F.array(F.struct(F.col(year).cast("int").alias("year"), F.lit(False).alias("carried")))
    carried = F.transform(later, lambda y: F.struct(y.alias("year"), F.lit(True).alias("carried")))
    kind = counts.schema[year].dataType
    spread = counts.select(F.col(key), F.col(value), F.inline(F.concat(own, carried)).alias("_year", "_carried"))
    return spread.groupBy(key, F.col("_year").cast(kind).alias(year)).agg(F.coalesce(
        F.max(F.when(F.col("_carried"), F.col(value))), F.sum(F.when(~F.col("_carried"), F.col(value)))).alias(value))


def append_relabelled_copies(df: DataFrame, year: str, copies: Sequence[int], relabel_from: int,
                             copy_only_year: int | None = None) -> DataFrame:
    """Append one copy of the rows per entry of ``copies``.

    In copy number i, a row whose year equals ``relabel_from`` is relabelled
    ``copies[i]``; other rows keep their year.  When ``copy_only_year`` is
    given only rows of that year are copied.  Duplicates are intended: this
    reproduces a series built by repeated appends.
    """
    source = df if copy_only_year is None else df.filter(F.col(year) == copy_only_year)
    targets = F.array(*[F.lit(int(t)) for t in copies])
    others = [c for c in df.columns if c != year]
    copied = (
        source.select(*others, F.col(year), F.explode(targets).alias("_target"))
        .withColumn(year, F.when(F.col(year) == relabel_from, F.col("_target")).otherwise(F.col(year)))
        .select(*df.columns)
    )
    return df.unionByName(copied)
