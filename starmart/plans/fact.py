"""The air-quality fact: a yearly snapshot per location and indicator.

Grain: (location_id, year, air_quality_id).  Pollution is measured per
neighborhood and repeats on each of its zips; the tree, station and
population counts belong to the zip and repeat across indicators, so no
measure may be summed across fact rows.

Every input of the join chain is already aggregated (totals per place and
year, counts per zip and year) and the dimensions are bounded by zips and
indicator names, so the joins move small tables; adaptive execution
broadcasts whichever side it measures to be small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.dimensions import WAREHOUSE_YEARS

FACT_COLUMNS = (
    "location_id", "year", "air_quality_id", "pollution_level",
    "tree_count", "train_count", "population_count",
)
FACT_KEY = ("location_id", "year", "air_quality_id")
MEASURES = ("pollution_level", "tree_count", "train_count", "population_count")


def located_levels(staged: DataFrame, location: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Staged totals at places that equal a location's neighborhood exactly,
    one row per location (zip) of that neighborhood."""
    loc = location.select("location_id", "zip", "borough", "neighborhood")
    return staged.join(loc, staged["geo_place_name"] == loc["neighborhood"]).select(
        "location_id", "zip", "borough", "neighborhood", "year", "name", *extra_keys,
        F.col("data_value").alias("pollution_level"),
    )


def neighborhood_levels(staged: DataFrame, location: DataFrame) -> DataFrame:
    """One level per (neighborhood, name, year): staged totals at places that
    equal some location neighborhood exactly."""
    hoods = location.select(F.col("neighborhood").alias("geo_place_name")).filter(
        F.col("geo_place_name").isNotNull()).distinct()
    known = staged.join(hoods, "geo_place_name", "left_semi")
    return known.select(F.col("geo_place_name").alias("neighborhood"), "name", "year",
                        F.col("data_value").alias("level"))


def build_fact(staged: DataFrame, location: DataFrame, indicator: DataFrame, trees: DataFrame,
               stations: DataFrame, population: DataFrame, keep_unmatched: bool = False,
               years: tuple[int, int] = WAREHOUSE_YEARS, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Assemble the fact.

    By default a row needs a tree count, a station count and a non-NULL
    population (so a zip with no station has no rows).  With
    ``keep_unmatched`` those rows stay, restricted to the warehouse years,
    with NULL in the missing measures.  ``extra_keys`` are further columns of
    ``staged`` that belong to the grain.
    """
    ind = indicator.select("air_quality_id", F.col("air_quality_name").alias("name"))
    rows = located_levels(staged, location, extra_keys).join(ind, "name")
    how = "left" if keep_unmatched else "inner"
    if keep_unmatched:
        rows = rows.filter(F.col("year").between(*years))
    pop = population if keep_unmatched else population.filter(F.col("population").isNotNull())
    fact = (
        rows.join(trees.select("zip", "year", "tree_count"), ["zip", "year"], how)
        .join(stations.select("zip", "train_count"), ["zip"], how)
        .join(pop.select("zip", "year", F.col("population").alias("population_count")), ["zip", "year"], how)
    )
    return fact.select(
        F.col("location_id").cast("long"), F.col("year").cast("int"), F.col("air_quality_id").cast("long"),
        *extra_keys, F.col("pollution_level").cast("double"), F.col("tree_count").cast("long"),
        F.col("train_count").cast("long"), F.col("population_count").cast("long"),
    )


def validate_fact(fact: DataFrame, location: DataFrame, indicator: DataFrame, dates: DataFrame) -> DataFrame:
    """Count the fact rows that break each warehouse rule (all 0 when sound).

    One pass over the fact: left joins to the (bounded) dimensions flag
    orphan keys, and a per-grain count flags repeated grains.
    """
    per_grain = fact.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_grain.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("failures"))
    flagged = (
        fact.join(location.select("location_id", F.lit(1).alias("_loc")), "location_id", "left")
        .join(indicator.select("air_quality_id", F.lit(1).alias("_ind")), "air_quality_id", "left")
        .join(dates.select("year", F.lit(1).alias("_yr")), "year", "left")
    )
    any_null = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(m).isNull()
    counts = flagged.agg(
        F.count_if(F.col("_loc").isNull()).alias("orphan_location"),
        F.count_if(F.col("_ind").isNull()).alias("orphan_indicator"),
        F.count_if(F.col("_yr").isNull()).alias("orphan_year"),
        F.count_if(any_null).alias("null_measure"),
    )
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failures"))
        for name in ("orphan_location", "orphan_indicator", "orphan_year", "null_measure")
    ]))
    grain = dup.select(F.lit("duplicate_grain").alias("check_name"), F.col("failures").cast("long"))
    return grain.unionByName(counts.select(stacked))
