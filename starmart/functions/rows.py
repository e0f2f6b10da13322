"""Derive a column from a Python function of a row, for user logic.

The warehouse jobs never need this (everything they do is a built-in
expression or a join); it exists for callers who bring their own
per-row rule.  Rows travel to Python in Arrow batches through a pandas UDF,
not one at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_rows(fn: Callable[[dict[str, Any]], Any], return_type: DataType | str, *columns: str,
               default: Any = None, catch: bool = False) -> Column:
    """A column holding ``fn(row)`` for each row, where ``row`` maps the named
    columns to their values.  With ``catch`` an exception gives ``default``
    instead of failing the task."""

    def one(row: dict[str, Any]) -> Any:
        if not catch:
            return fn(row)
        try:
            return fn(row)
        except Exception:
            return default

    @F.pandas_udf(return_type)
    def run(batch: pd.DataFrame) -> pd.Series:
        records = batch.astype(object).where(batch.notna(), None).to_dict("records")
        return pd.Series([one(r) for r in records], dtype=object)

    return run(F.struct(*[F.col(c) for c in columns]))
