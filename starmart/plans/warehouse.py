"""The warehouse derivation graph over one folder of raw tables.

``Warehouse(spark, root)`` exposes every staged table, dimension and the
fact as lazily built DataFrames.  Nothing is computed until a job runs an
action; a job that touches several of them gets one logical plan, in which
Catalyst prunes unused columns, pushes filters into the Parquet scans and
reuses identical shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.plans import dimensions, fact, staging
from starmart.sources.tables import RawTables


class Warehouse:
    """Lazily derived warehouse tables over the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, raw: RawTables | None = None):
        self.spark = spark
        self.root = root
        self.raw = raw or RawTables(spark, root)

    # -- measurements -------------------------------------------------
    @cached_property
    def measurements(self) -> DataFrame:
        """Distinct measurements, date parsed (NULL when unparseable)."""
        return staging.distinct_measurements(self.raw.air_quality)

    @cached_property
    def rejected_measurements(self) -> DataFrame:
        """Measurements with a bad date or no value (copies removed over the
        columns the report needs only)."""
        return staging.rejected_measurements(
            staging.distinct_measurements(self.raw.air_quality, ["start_date", "data_value"]))

    @cached_property
    def staged_air_quality(self) -> DataFrame:
        """Yearly totals per (year, name, place), borough rows excluded."""
        return staging.staged_totals(self.raw.air_quality)

    # -- trees, population, stations -------------------------------------
    @cached_property
    def recent_trees(self) -> DataFrame:
        return staging.recent_trees(self.raw.tree_census)

    @cached_property
    def old_trees(self) -> DataFrame:
        return staging.old_trees(self.raw.tree_census_old)

    @cached_property
    def tree_counts(self) -> DataFrame:
        return staging.tree_counts(staging.recent_tree_years(self.raw.tree_census), self.old_trees)

    @cached_property
    def population(self) -> DataFrame:
        return staging.population_by_year(self.raw.zip_population)

    @cached_property
    def station_replies(self) -> DataFrame:
        return staging.successful_replies(self.raw.geocode_responses)

    @cached_property
    def station_counts(self) -> DataFrame:
        return staging.station_counts(self.raw.stations, self.station_replies)

    # -- dimensions and fact ------------------------------------------------
    @cached_property
    def location_dim(self) -> DataFrame:
        return dimensions.location_dim(self.raw.zip_neighborhoods)

    @cached_property
    def indicator_dim(self) -> DataFrame:
        return dimensions.indicator_dim(self.staged_air_quality)

    @cached_property
    def date_dim(self) -> DataFrame:
        return dimensions.date_dim(self.spark)

    @cached_property
    def neighborhood_levels(self) -> DataFrame:
        return fact.neighborhood_levels(self.staged_air_quality, self.location_dim)

    @cached_property
    def fact(self) -> DataFrame:
        return fact.build_fact(self.staged_air_quality, self.location_dim, self.indicator_dim,
                               self.tree_counts, self.station_counts, self.population)

    def fact_by(self, aggregate: Callable[[str], Column] = staging.mean,
                extra_keys: Sequence[str] = ("measure", "measure_info", "time_period")) -> DataFrame:
        """The fact with another yearly figure than the sum, and ``extra_keys``
        of the export in its grain, so that units and seasons stay apart."""
        levels = staging.staged_totals(self.raw.air_quality, aggregate, extra_keys)
        return fact.build_fact(levels, self.location_dim, self.indicator_dim, self.tree_counts,
                               self.station_counts, self.population, extra_keys=extra_keys)

    @cached_property
    def fact_keep_unmatched(self) -> DataFrame:
        return fact.build_fact(self.staged_air_quality, self.location_dim, self.indicator_dim,
                               self.tree_counts, self.station_counts, self.population,
                               keep_unmatched=True)
