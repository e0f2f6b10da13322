"""Deduplication and "first row per key" with a declared order.

Spark promises no row order, so "the first row" always names the column that
defines first.  These are aggregations (``min_by``/``max_by`` over a struct),
not windows: the partial aggregate runs before the shuffle, so a key holding
a third of all rows is collapsed map-side instead of landing whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str],
                  columns: Sequence[str] | None = None, last: bool = False) -> DataFrame:
    """Keep one whole row per key: the one with the least (or greatest) order.

    ``order_by`` should make rows unique within a key (add a tie-breaker
    column otherwise).  A NULL key is one group, as in pandas.
    """
    keys = _as_list(keys)
    order_by = _as_list(order_by)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(*[F.col(c) for c in order_by])
    pick = F.max_by if last else F.min_by
    out = df.groupBy(*keys).agg(pick(payload, order).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def distinct_by_copy_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing the key are exact copies.

    Because copies are identical in every column, a distinct over the
    selected columns is the same as one row per key.  It runs as a hash
    aggregate (``dropDuplicates([key])`` would keep ``first()`` of string
    columns, which needs a sort-based aggregate), it is hashed on all
    columns including the key (uniform even when one place or zip holds a
    large share of rows), and since a distinct cannot be column-pruned,
    every consumer of the same selection gets the same plan, so the shuffle
    is computed once and reused.
    """
    if key not in df.columns:
        raise ValueError(f"copy key {key!r} is not among the selected columns {df.columns}")
    return df.distinct()
