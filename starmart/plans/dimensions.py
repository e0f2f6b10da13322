"""Dimensions with dense surrogate keys.

Both dimensions are bounded by their natural keys (zips of one city,
indicator names), not by the measurement volume, which is what allows the
single-partition window in ``small_dense_key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import decade
from starmart.operators.dedupe import first_per_key
from starmart.operators.keys import dense_row_ids, small_dense_key

LOCATION_KEY_START = 1000
INDICATOR_KEY_START = 50
WAREHOUSE_YEARS = (2010, 2018)


def build_dimension(df: DataFrame, columns: Sequence[str], key_name: str, key_start: int,
                    order_by: Sequence[str], bounded: bool = True) -> DataFrame:
    """A dimension: the attribute ``columns``, one row per value of the first
    of them (its earliest row by ``order_by``), and a dense surrogate key
    ``key_name`` counted from ``key_start`` in ``order_by`` order.

    ``bounded`` dimensions (a known small bound on the natural key) are
    numbered with one window; others with the distributed numbering, which
    needs the shared checkpoint folder.
    """
    natural = columns[0]
    order = [*order_by, natural] if natural not in order_by else list(order_by)
    keep = [c for c in dict.fromkeys([*columns[1:], *order]) if c != natural]
    first = first_per_key(df.select(*dict.fromkeys([natural, *keep])), natural, order, columns=keep)
    number = small_dense_key if bounded else dense_row_ids
    return number(first, order, key_name, key_start).select(key_name, *columns)


def location_dim(zip_neighborhoods: DataFrame, start: int = LOCATION_KEY_START) -> DataFrame:
    """One row per zip from its first line, keyed from ``start`` in line order."""
    return build_dimension(zip_neighborhoods, ["zip", "borough", "neighborhood"], "location_id", start,
                           ["line_no"])


def indicator_dim(staged: DataFrame, start: int = INDICATOR_KEY_START) -> DataFrame:
    """One row per indicator name, keyed by earliest year, then name (binary order)."""
    names = staged.groupBy(F.col("name").alias("air_quality_name")).agg(F.min("year").alias("_first_year"))
    return build_dimension(names, ["air_quality_name"], "air_quality_id", start,
                           ["_first_year", "air_quality_name"])


def date_dim(spark: SparkSession, first_year: int = WAREHOUSE_YEARS[0],
             last_year: int = WAREHOUSE_YEARS[1]) -> DataFrame:
    """The warehouse years with their decade, keyed by the year itself."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select("year", decade("year").cast("int").alias("decade"))


def indicator_first_position(staged: DataFrame) -> DataFrame:
    """Position of each indicator's first row in the totals sorted by
    (year, name, place), numbered from 0, gaps included.

    The first row of a name is in its earliest year, so its position is the
    number of rows in earlier years plus the rows of that year whose name
    sorts before it.  That needs only the (year, name) row counts, a table
    bounded by years x indicators, never a numbering of the totals.
    """
    counts = staged.groupBy("year", "name").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("year", "name").rowsBetween(Window.unboundedPreceding, -1)
    positioned = counts.select("year", "name", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_pos"))
    first = positioned.groupBy("name").agg(F.min_by("_pos", "year").alias("id"))
    return first.select(F.col("id").cast("long").alias("id"), F.col("name").alias("air_quality_name"))
