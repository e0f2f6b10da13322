"""Dense surrogate keys and row ids.

Two ways to number rows 0, 1, 2 ... in a given order:

* ``small_dense_key`` - one global window.  It runs in a single partition,
  so it is only for tables with a known small bound (a dimension keyed by
  zip or indicator name).
* ``dense_row_ids`` - distributed: range-partition by the order, pin the
  partitioning with a reliable checkpoint, count rows per partition
  (one small row per partition), turn the counts into offsets and add each
  row's position inside its partition.  No step holds more than one
  partition's rows, so it scales with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def small_dense_key(df: DataFrame, order_by: Sequence[str | Column], name: str,
                    start: int = 0) -> DataFrame:
    """Prepend ``name`` numbered from ``start`` in ``order_by`` order (small tables)."""
    w = Window.orderBy(*_cols(order_by))
    numbered = df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))
    return numbered.select(name, *[c for c in df.columns])


def dense_row_ids(df: DataFrame, order_by: Sequence[str], name: str = "id", start: int = 0,
                  partitions: int | None = None) -> DataFrame:
    """Prepend ``name`` numbered densely from ``start`` in ``order_by`` order.

    ``order_by`` must be a unique key of ``df`` for the numbering to be
    reproducible.  The range-partitioned, partition-tagged rows are checkpointed to the
    shared checkpoint folder so that the per-partition counts and the rows
    they number come from the same materialisation.
    """
    spark = df.sparkSession
    shared_dir(spark)  # fail early when no shared checkpoint folder is set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = list(order_by)
    tagged = (
        df.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the broadcast is bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within) - 1 + start).cast("long"))
    )
    return numbered.select(name, *[c for c in df.columns])
