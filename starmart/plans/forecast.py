"""Where the air is heading, and which measurements are out of line, both told by medians, which single wild values don't move."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedupe import distinct_by_copy_key
from starmart.operators.medians import array_median, group_medians, median_slope
from starmart.plans.dimensions import WAREHOUSE_YEARS
from starmart.plans.warehouse import Warehouse

PLACE_SERIES = ("name", "measure", "measure_info", "geo_place_name")


def level_forecast(wh: Warehouse, years: tuple[int, int] = WAREHOUSE_YEARS, min_years: int = 3) -> DataFrame:
    """Each neighborhood's expected level of every indicator in the year after ``years``.

    The trend is the median slope over every two years, laid through the middle of the levels.
    How good it is shows on the known years: each is forecast from those before it, if there are
    at least ``min_years``, and compared with its level (``mean_error``), as is the guess that
    nothing changes (``naive_error``).  A series has one level a year, so its array stays short.
    """
    levels = wh.neighborhood_levels.filter(F.col("year").between(*years))
    point = F.struct(F.col("year").cast("double").alias("x"), F.col("level").alias("y"))
    series = levels.groupBy("neighborhood", "name").agg(F.array_sort(F.collect_list(point)).alias("points"))
    ahead = F.struct(F.lit(float(years[1] + 1)).alias("x"), F.lit(None).cast("double").alias("y"))
    targets = series.select("neighborhood", "name", "points", F.explode(F.concat("points", F.array(ahead))).alias("target"))
    known = targets.select("neighborhood", "name", "target", F.filter("points", lambda p: p["x"] < F.col("target.x")).alias("points"))
    trends = known.where(F.size("points") >= min_years).withColumn("slope", median_slope(F.col("points")))
    told = trends.withColumn("forecast", array_median(F.transform(
        "points", lambda p: p["y"] + F.col("slope") * (F.col("target.x") - p["x"]))))
    level, last = F.col("target.y"), F.element_at("points", -1)["y"]
    future = F.col("target.x") > years[1]
    return told.groupBy("neighborhood", "name").agg(
        F.max(F.when(future, F.col("slope"))).alias("slope"), F.max(F.when(future, F.col("forecast"))).alias("forecast"),
        F.count_if(~future).alias("tests"), F.avg(F.when(~future, F.abs(F.col("forecast") - level))).alias("mean_error"),
        F.avg(F.when(~future, F.abs(last - level))).alias("naive_error"))


def suspect_measurements(wh: Warehouse, factor: float = 5, least: int = 10) -> DataFrame:
    """Measurements far outside what their indicator and unit usually show at that place.

    ``typical`` is the median of all values there, ``spread`` the median distance from it.  A
    value is suspect if its own distance exceeds ``factor`` times the spread, both rounded to six
    decimals.  Places with fewer than ``least`` values tell too little and are left out.
    """
    rows = distinct_by_copy_key(wh.raw.air_quality.select("unique_id", *PLACE_SERIES, "start_date", "data_value"), "unique_id")
    rows = rows.where(F.col("data_value").isNotNull() & ~F.isnan("data_value"))

    def beside(rows: DataFrame, medians: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(medians[k]) for k in PLACE_SERIES])
        return rows.join(medians, same).select(rows["*"], *[medians[c] for c in medians.columns if c not in PLACE_SERIES])

    typical = group_medians(rows, PLACE_SERIES, "data_value").where(F.col("values") >= least)
    told = beside(rows, typical.withColumnsRenamed({"median": "typical", "values": "measurements"})).withColumn(
        "distance", F.abs(F.col("data_value") - F.col("typical")))
    spread = group_medians(told, PLACE_SERIES, "distance").withColumnRenamed("median", "spread").drop("values")
    far = F.round("distance", 6) > F.round(F.lit(float(factor)) * F.col("spread"), 6)
    return beside(told, spread).where(far).select(
        "unique_id", "name", "geo_place_name", "start_date", "data_value", "typical", "spread", "measurements")
