"""Catalog I/O: checked extracts, table replacement and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyExtractError(RuntimeError):
    """An extract that must have rows came back empty."""


def require_rows(df: DataFrame, what: str = "extract") -> DataFrame:
    """Return ``df`` unchanged, failing at once when it has no rows.

    ``isEmpty`` reads at most one row, so the check costs a short job, not
    a pass over the data.
    """
    if df.isEmpty():
        raise EmptyExtractError(f"{what} returned no rows")
    return df


def sql_extract(spark: SparkSession, query: str, what: str = "extract") -> DataFrame:
    """Run SQL against the catalog and require a non-empty result."""
    return require_rows(spark.sql(query), what)


def load_audit(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Row and column counts of catalog tables, read back after a load.

    One aggregate per table (a count over the table's files); the results
    are unioned into one small report.
    """
    parts = []
    for name in tables:
        t = spark.table(name)
        parts.append(t.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(t.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
