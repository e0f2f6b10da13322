"""Medians: exact ones of groups of any size, and those of short arrays.

The median of an even number of values is the mean of the middle two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: So many bins for each doubling of a value.
BINS = 64
ABOVE_ZERO = 1 << 20


def _bin(value: str) -> Column:
    """A whole number that never falls as the value rises."""
    size = F.lit(ABOVE_ZERO) + F.floor(F.log2(F.abs(value)) * BINS)
    return F.when(F.col(value) == 0, F.lit(0)).when(F.col(value) > 0, size).otherwise(-size).cast("long")


def group_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of each group: (``keys``, median, values), where ``values`` is how many count.

    NULL and NaN are left aside; NULL keys are keys like any other.  A group may hold a large
    share of all rows, so equal values are counted before they are shuffled, the counts are dealt
    by group and size of the value, and only the values near the middle are put in order.
    """
    usable = rows.where(F.col(value).isNotNull() & ~F.isnan(value))
    counts = usable.groupBy(F.struct(*keys).alias("_group"), F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_bin", _bin("_value"))
    group = Window.partitionBy("_group")
    upto = F.sum("_size").over(group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bins = counts.groupBy("_group", "_bin").agg(F.sum("_n").alias("_size")).select(
        "_group", "_bin", "_size", (upto - F.col("_size")).alias("_before"), F.sum("_size").over(group).alias("_all"))
    lower, upper = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)  # ranks from 0
    middle = bins.where((F.col("_before") <= upper) & (F.col("_before") + F.col("_size") > lower))
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy("_group", "_bin").orderBy("_value"))
    placed = counts.join(middle, ["_group", "_bin"]).withColumn("_end", end)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") > rank) & (F.col("_end") - F.col("_n") <= rank), F.col("_value")))

    found = placed.groupBy("_group").agg(((at(lower) + at(upper)) / 2).alias("median"), F.max("_all").alias("values"))
    return found.select("_group.*", "median", "values")


def array_median(values: Column) -> Column:
    """The median of a short array without NULLs; NULL if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def median_slope(points: Column) -> Column:
    """The median slope over every two of an array's points (x, y), whose x differ."""
    return array_median(F.flatten(F.transform(points, lambda a: F.transform(
        F.filter(points, lambda b: b["x"] > a["x"]), lambda b: (b["y"] - a["y"]) / (b["x"] - a["x"])))))
