"""The warehouse KPIs.

Fact measures repeat across a neighborhood's zips and across indicators,
and zips without a station or population are missing from the fact, so
most KPIs read the staged tables and the location dimension directly.
Every KPI is a join of aggregated tables followed by one more aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.stats import correlation
from starmart.plans.warehouse import Warehouse

# Indicator names that stand for traffic unless the caller names others.
TRAFFIC_INDICATORS = (
    "Traffic density index",
    "Vehicle miles traveled (cars)",
    "Vehicle miles traveled (trucks)",
)

FACTORS = ("population", "train_count", "tree_count")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def pollution_yoy(wh: Warehouse, first_year: int = 2015, last_year: int = 2018) -> DataFrame:
    """Citywide level per indicator and year with the change on the year before.

    The level is the mean over known neighborhoods (each counted once).  The
    previous year must be exactly year - 1, otherwise change is NULL; the
    year filter comes after the lag so that 2015 still sees 2014.
    """
    city = wh.neighborhood_levels.groupBy("name", "year").agg(F.avg("level").alias("level"))
    w = Window.partitionBy("name").orderBy("year")
    prev_level = F.lag("level").over(w)
    prev_year = F.lag("year").over(w)
    with_prev = city.select("name", "year", "level",
                            F.when(prev_year == F.col("year") - 1, prev_level).alias("_prev"))
    change = F.col("level") - F.col("_prev")
    return with_prev.filter(F.col("year").between(first_year, last_year)).select(
        "name", F.col("year").cast("int"), "level", change.alias("change"),
        _ratio(change, F.col("_prev")).alias("pct_change"),
    )


def _by_zip_with_borough(df: DataFrame, wh: Warehouse) -> DataFrame:
    return df.join(wh.location_dim.select("zip", "borough"), "zip")


def trees_by_borough(wh: Warehouse) -> DataFrame:
    joined = _by_zip_with_borough(wh.tree_counts, wh)
    return joined.groupBy("borough", "year").agg(F.sum("tree_count").cast("long").alias("tree_count"))


def population_by_borough(wh: Warehouse) -> DataFrame:
    joined = _by_zip_with_borough(wh.population, wh)
    return joined.groupBy("borough", "year").agg(F.sum("population").cast("long").alias("population"))


def stations_by_borough(wh: Warehouse) -> DataFrame:
    joined = _by_zip_with_borough(wh.station_counts, wh)
    return joined.groupBy("borough").agg(F.sum("train_count").cast("long").alias("train_count"))


def traffic_by_borough(wh: Warehouse, indicators: Sequence[str] = TRAFFIC_INDICATORS) -> DataFrame:
    """Mean traffic level per (borough, year, indicator) over its neighborhoods.

    A neighborhood listed under two boroughs counts in both.
    """
    levels = wh.neighborhood_levels.filter(F.col("name").isin(list(indicators)))
    pairs = wh.location_dim.select("neighborhood", "borough").distinct()
    joined = levels.join(pairs, "neighborhood")
    return joined.groupBy("borough", "year", "name").agg(F.avg("level").alias("level")).select(
        "borough", F.col("year").cast("int"), "name", "level")


def healthy_trees_by_zip(wh: Warehouse, healthy: Column | None = None) -> DataFrame:
    """Healthy trees per zip in the recent census, zips with none included (0).

    ``healthy`` is a predicate over the recent-census columns (status,
    health, ...); by default health equals 'Good' exactly.
    """
    predicate = healthy if healthy is not None else (F.col("health") == "Good")
    trees = wh.recent_trees.filter(F.col("zipcode").isNotNull())
    return trees.groupBy(F.col("zipcode").alias("zip")).agg(
        F.count_if(F.coalesce(predicate, F.lit(False))).cast("long").alias("healthy_tree_count"))


def population_by_zip(wh: Warehouse) -> DataFrame:
    joined = _by_zip_with_borough(wh.population.filter(F.col("population").isNotNull()), wh)
    return joined.select("zip", "borough", "year", "population")


def neighborhood_year_profile(wh: Warehouse) -> DataFrame:
    """The fact reduced to one row per (neighborhood, year, indicator).

    The level is the same on every zip of a neighborhood; the zip factors
    are summed, and ``zips`` says how many fact rows were combined.
    """
    loc = wh.location_dim.select("location_id", "neighborhood")
    ind = wh.indicator_dim.select("air_quality_id", F.col("air_quality_name").alias("name"))
    rows = wh.fact.join(loc, "location_id").join(ind, "air_quality_id")
    return rows.groupBy("neighborhood", "year", "name").agg(
        F.max("pollution_level").alias("pollution_level"),
        F.sum("population_count").cast("long").alias("population"),
        F.sum("train_count").cast("long").alias("train_count"),
        F.sum("tree_count").cast("long").alias("tree_count"),
        F.count(F.lit(1)).cast("long").alias("zips"),
    )


def factor_association(wh: Warehouse, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Pearson correlation of each indicator's level with each zip factor.

    Association, not cause: over the neighborhood-year profile rows of the
    indicator; NULL when fewer than two rows or a column is constant.
    """
    profile = neighborhood_year_profile(wh)
    long = profile.select("name", "pollution_level", F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value")) for f in factors
    ])))
    return correlation(long, ["name", "factor"], "pollution_level", "value").select(
        "name", "factor", F.col("n").cast("long"), "correlation")


# Indicator name that stands for greenhouse-gas emissions unless the caller names another.
EMISSIONS_INDICATOR = "Greenhouse gas emissions (CO2e)"


def traffic_emissions_association(wh: Warehouse, traffic: Sequence[str] = TRAFFIC_INDICATORS,
                                  emissions: str = EMISSIONS_INDICATOR) -> DataFrame:
    """How each traffic indicator moves with greenhouse-gas emissions.

    Pairs a neighborhood's traffic level with its emissions level of the same
    year, then gives, per traffic indicator, the number of pairs and their
    Pearson correlation (NULL below two pairs or for a constant column).
    Association, not cause.
    """
    lv = wh.neighborhood_levels
    t = lv.filter(F.col("name").isin(list(traffic))).select(
        "neighborhood", "year", F.col("name").alias("traffic_name"), F.col("level").alias("traffic_level"))
    e = lv.filter(F.col("name") == emissions).select(
        "neighborhood", "year", F.col("level").alias("emissions_level"))
    pairs = t.join(e, ["neighborhood", "year"])
    out = correlation(pairs, ["traffic_name"], "traffic_level", "emissions_level")
    return out.select("traffic_name", F.lit(emissions).alias("emissions_name"),
                      F.col("n").cast("long"), "correlation")
