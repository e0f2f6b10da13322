"""Data-quality reports on the raw exports and the warehouse joins.

They explain why rows vanish between the raw tables and the fact: repeated
deliveries, late publication, unparseable dates, place names that match no
neighborhood (or miss one only by case or spacing), zips without
population, indicators without locations.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import utc_date
from starmart.functions.postcodes import valid_zip
from starmart.functions.values import exact_sum
from starmart.operators.reshape import carry_forward
from starmart.plans import staging
from starmart.plans.dimensions import WAREHOUSE_YEARS
from starmart.plans.warehouse import Warehouse


def measurement_repeats(wh: Warehouse) -> DataFrame:
    """Measurement ids delivered in more than one row, with the row count."""
    per = wh.raw.air_quality.groupBy("unique_id").agg(F.count(F.lit(1)).alias("copies"))
    return per.filter(F.col("copies") > 1).select("unique_id", F.col("copies").cast("long"))


def late_measurements(wh: Warehouse, threshold_days: int = 730) -> DataFrame:
    """Measurements published more than ``threshold_days`` after their period began."""
    m = staging.distinct_measurements(wh.raw.air_quality, ["name", "start_date", "published_at"])
    m = m.filter(F.col("start_date").isNotNull())
    days = F.datediff(utc_date("published_at"), F.col("start_date"))
    return m.select("unique_id", "name", "start_date", "published_at", days.cast("int").alias("days_late")) \
        .filter(F.col("days_late") > threshold_days)


def measurement_coverage(wh: Warehouse) -> DataFrame:
    """Per indicator: distinct measurements, places, year span and missing values.

    Two aggregation levels, per (indicator, place) and then per indicator,
    instead of a distinct count beside other aggregates (which Spark runs by
    expanding every row once per distinct group).  Both levels aggregate
    partially before their shuffle.
    """
    m = staging.distinct_measurements(wh.raw.air_quality, ["name", "geo_place_name", "start_date", "data_value"])
    per_place = m.groupBy("name", "geo_place_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("year").alias("_first"), F.max("year").alias("_last"),
        F.count_if(F.col("data_value").isNull()).alias("_missing"))
    return per_place.groupBy("name").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("geo_place_name").cast("long").alias("places"),
        F.min("_first").cast("int").alias("first_year"),
        F.max("_last").cast("int").alias("last_year"),
        F.sum("_missing").cast("long").alias("missing_values"),
    )


def _neighborhood_rows(wh: Warehouse) -> DataFrame:
    m = staging.distinct_measurements(wh.raw.air_quality, ["geo_type_name", "geo_place_name"])
    return m.filter(F.col("geo_type_name").isNull() | (F.col("geo_type_name") == "Neighborhood"))


def _known_neighborhoods(wh: Warehouse) -> DataFrame:
    return wh.location_dim.select("neighborhood").filter(F.col("neighborhood").isNotNull()).distinct()


def unmatched_place_names(wh: Warehouse) -> DataFrame:
    """Neighborhood-level place names that equal no location neighborhood exactly."""
    rows = _neighborhood_rows(wh)
    hoods = _known_neighborhoods(wh).withColumnRenamed("neighborhood", "geo_place_name")
    unmatched = rows.join(hoods, "geo_place_name", "left_anti")
    return unmatched.groupBy(F.col("geo_place_name").alias("place")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


@F.pandas_udf(T.StringType())
def _strip_casefold(names: pd.Series) -> pd.Series:
    return names.str.strip().str.casefold()


def _fold(text: Column) -> Column:
    """Strip surrounding white space and apply full Unicode case folding.

    Spark's case functions map one character at a time (so 'ß' never meets
    'SS'), and case-insensitive collations keep them apart too; Python's
    ``casefold`` is the full folding.  Accents are left as they are.  It runs
    in Arrow batches and only on distinct names (places and neighborhoods,
    both already aggregated), never on measurement rows.
    """
    return _strip_casefold(text)


def place_name_variants(wh: Warehouse) -> DataFrame:
    """Unmatched place names that equal a neighborhood up to case and spacing."""
    unmatched = unmatched_place_names(wh).withColumn("_key", _fold(F.col("place")))
    hoods = _known_neighborhoods(wh).withColumn("_key", _fold(F.col("neighborhood")))
    return unmatched.join(hoods, "_key").select("place", "neighborhood", "rows")


def zips_without_population(wh: Warehouse, years: tuple[int, int] = WAREHOUSE_YEARS) -> DataFrame:
    """Location zips with fewer known population years than the warehouse needs."""
    n_years = years[1] - years[0] + 1
    pop = wh.population.filter(F.col("year").between(*years) & F.col("population").isNotNull())
    known = pop.groupBy("zip").agg(F.count(F.lit(1)).alias("_known"))
    zips = wh.location_dim.select("zip").join(known, "zip", "left")
    missing = (F.lit(n_years) - F.coalesce(F.col("_known"), F.lit(0))).cast("int")
    return zips.select("zip", missing.alias("years_missing")).filter(F.col("years_missing") > 0)


def indicators_without_locations(wh: Warehouse) -> DataFrame:
    """Indicators of the dimension with no totals at any known neighborhood."""
    matched = wh.neighborhood_levels.select(F.col("name").alias("air_quality_name")).distinct()
    return wh.indicator_dim.join(matched, "air_quality_name", "left_anti").select(
        "air_quality_id", "air_quality_name")


def indicator_units(wh: Warehouse) -> DataFrame:
    """Units each indicator is reported in, and whether they are mixed.

    The yearly totals add every value of an indicator at a place, so an
    indicator reported in more than one (measure, measure_info) pair adds
    values of different units together.  One row per (name, measure,
    measure_info): distinct measurements, first and last parseable year,
    and ``mixed`` when the indicator has more than one unit pair.
    """
    m = staging.distinct_measurements(wh.raw.air_quality, ["name", "measure", "measure_info", "start_date"])
    per_unit = m.groupBy("name", "measure", "measure_info").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"))
    units = per_unit.groupBy("name").agg(F.count(F.lit(1)).alias("_units"))
    return per_unit.join(units, "name").select(
        "name", "measure", "measure_info", "rows", "first_year", "last_year",
        (F.col("_units") > 1).alias("mixed"))


def conform_place_names(wh: Warehouse) -> DataFrame:
    """The neighborhood of each neighborhood-level measurement, by name or else by place code.

    A code stands for the known name that most of its measurements carry (ties:
    the first in binary order).  A known name is never replaced.
    """
    m = staging.distinct_measurements(wh.raw.air_quality, ["geo_type_name", "geo_join_id", "geo_place_name"])
    m = m.filter(F.col("geo_type_name").isNull() | (F.col("geo_type_name") == "Neighborhood"))
    known = _known_neighborhoods(wh).select(F.col("neighborhood").alias("geo_place_name"), F.lit(True).alias("_known"))
    uses = m.groupBy("geo_join_id", "geo_place_name").agg(F.count(F.lit(1)).alias("_n")).join(known, "geo_place_name")
    codes = uses.groupBy("geo_join_id").agg(
        F.min_by("geo_place_name", F.struct(-F.col("_n"), "geo_place_name")).alias("_by_code"))
    named = m.join(known, "geo_place_name", "left").join(codes, "geo_join_id", "left")
    return named.select(
        "unique_id", "geo_join_id", "geo_place_name",
        F.when(F.col("_known"), F.col("geo_place_name")).otherwise(F.col("_by_code")).alias("neighborhood"),
        F.when(F.col("_known"), "name").when(F.col("_by_code").isNotNull(), "code").otherwise("none").alias("matched_by"))


def load_reconciliation(wh: Warehouse, years: tuple[int, int] = WAREHOUSE_YEARS) -> DataFrame:
    """Where the measurements of each indicator ended up: in the fact, or lost at which step.

    Measurements are counted per indicator, place and year first, so that the
    joins which tell their outcome move small tables.
    """
    m = staging.distinct_measurements(wh.raw.air_quality,
                                      ["name", "geo_type_name", "geo_place_name", "start_date", "data_value"])
    groups = m.groupBy("name", "geo_type_name", "geo_place_name", "year").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("data_value").alias("_sum"))
    known = _known_neighborhoods(wh).select(F.col("neighborhood").alias("geo_place_name"), F.lit(True).alias("_known"))
    loaded = (wh.fact.select("location_id", "air_quality_id", "year")
              .join(wh.location_dim.select("location_id", F.col("neighborhood").alias("geo_place_name")), "location_id")
              .join(wh.indicator_dim.select("air_quality_id", F.col("air_quality_name").alias("name")), "air_quality_id")
              .select("name", "geo_place_name", "year").distinct().withColumn("_loaded", F.lit(True)))
    kind = F.col("geo_type_name")
    outcome = (F.when(F.col("year").isNull(), "bad_date")
               .when(kind == "Borough", "borough_level")
               .when(F.col("_known").isNull() & (kind.isNull() | (kind == "Neighborhood")), "unknown_place")
               .when(F.col("_known").isNull(), "other_area")
               .when(~F.col("year").between(*years), "outside_years")
               .when(F.col("_loaded").isNull(), "missing_counts")
               .otherwise("loaded"))
    told = groups.join(known, "geo_place_name", "left").join(loaded, ["name", "geo_place_name", "year"], "left")
    return told.groupBy("name", outcome.alias("outcome")).agg(
        F.sum("_n").cast("long").alias("measurements"), exact_sum("_sum").alias("value_sum"))


def count_reconciliation(wh: Warehouse, years: tuple[int, int] = WAREHOUSE_YEARS) -> DataFrame:
    """How many surveyed trees and stations count in the warehouse, and why the others don't.

    The tree counts of ``years`` are traced back to the survey year that each was carried from; a
    tree of any other year and zip is in no count.  Records are counted per zip and year first.
    """
    recent = staging.recent_tree_years(wh.raw.tree_census)
    surveyed = staging.census_counts(recent, wh.old_trees).select("zip", "year", F.col("year").alias("surveyed"))
    traced = carry_forward(surveyed, "zip", "year", "surveyed", staging.TREE_CARRY_RULES)
    used = traced.where(F.col("year").between(*years)).select(
        "zip", F.col("surveyed").cast("int").alias("year"), F.lit(True).alias("_used")).distinct()
    known = wh.location_dim.select("zip", F.lit(True).alias("_known"))
    placed = wh.raw.stations.select("station_id").join(
        wh.station_replies.select("station_id", valid_zip("postcode").alias("zip")), "station_id", "left")

    def counted(rows: DataFrame, source: str, year: Column) -> DataFrame:
        return rows.groupBy(F.lit(source).alias("source"), F.col("zip").cast("long").alias("zip"), year.cast("int").alias("year")).agg(
            F.count(F.lit(1)).alias("_n"))

    records = (counted(recent.withColumnRenamed("zipcode", "zip"), "tree_census", F.col("year"))
               .unionByName(counted(wh.raw.tree_census_old.withColumnRenamed("zipcode", "zip"), "tree_census_old", F.col("cen_year")))
               .unionByName(counted(placed, "stations", F.lit(None))))
    tree = F.col("source") != "stations"
    outcome = (F.when(F.col("zip").isNull() | (tree & (F.col("zip") == 0)), "no_zip")
               .when(F.col("_known").isNull(), "unknown_zip")
               .when(tree & F.col("_used").isNull(), "unused_year")
               .otherwise("counted"))
    return records.join(known, "zip", "left").join(used, ["zip", "year"], "left").groupBy(
        "source", outcome.alias("outcome")).agg(F.sum("_n").alias("records"))
