"""Readers for the raw warehouse inputs, stored as Parquet under one root.

``read_raw(spark, root, name)`` reads ``{root}/{name}.parquet`` with the
declared schema.  Reading lazily keeps Catalyst free to prune columns and
push filters into the scan, so each job only pays for what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import RAW_SCHEMAS


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (never inferred)."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}; known: {sorted(RAW_SCHEMAS)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


class RawTables:
    """Attribute access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)
