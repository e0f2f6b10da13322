"""Runnable jobs: one function per warehouse query, taking (spark, root).

``root`` is the folder holding the raw tables as ``{name}.parquet``.  Each
job returns a lazy DataFrame (jobs that must write first do so, then return
what they wrote, read back).  Column names and types are fixed per job and
documented on the underlying plan functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import analysis, fact, forecast, geocoding, history, incremental, kpis, quality, reconcile, sites, staging
from starmart.plans.warehouse import Warehouse
from starmart.session import scratch_path


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# -- staging -----------------------------------------------------------------
def stage_air_quality(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).staged_air_quality


def stage_tree_counts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).tree_counts


def stage_population(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).population


def stage_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).station_counts


def unpivot_population(spark: SparkSession, root: str) -> DataFrame:
    return staging.population_lines(_wh(spark, root).raw.zip_population)


# -- dimensions and fact ------------------------------------------------------
def location_dim(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).location_dim


def indicator_dim(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).indicator_dim


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact


def fact_keep_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_keep_unmatched


def validate_fact(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return fact.validate_fact(wh.fact, wh.location_dim, wh.indicator_dim, wh.date_dim)


def neighborhood_year_profile(spark: SparkSession, root: str) -> DataFrame:
    return kpis.neighborhood_year_profile(_wh(spark, root))


# -- KPIs ----------------------------------------------------------------------
def kpi_pollution_yoy(spark: SparkSession, root: str) -> DataFrame:
    return kpis.pollution_yoy(_wh(spark, root))


def kpi_trees_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return kpis.trees_by_borough(_wh(spark, root))


def kpi_population_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return kpis.population_by_borough(_wh(spark, root))


def kpi_stations_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return kpis.stations_by_borough(_wh(spark, root))


def kpi_traffic_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return kpis.traffic_by_borough(_wh(spark, root))


def kpi_healthy_trees_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return kpis.healthy_trees_by_zip(_wh(spark, root))


def kpi_population_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return kpis.population_by_zip(_wh(spark, root))


def kpi_factor_association(spark: SparkSession, root: str) -> DataFrame:
    return kpis.factor_association(_wh(spark, root))


# -- analyses ------------------------------------------------------------------
def worst_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    return analysis.worst_neighborhoods(_wh(spark, root))


def pollution_rank_in_borough(spark: SparkSession, root: str) -> DataFrame:
    return analysis.pollution_rank_in_borough(_wh(spark, root))


def trees_per_capita_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return analysis.trees_per_capita_by_zip(_wh(spark, root))


def stations_per_capita_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return analysis.stations_per_capita_by_borough(_wh(spark, root))


def population_growth_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return analysis.population_growth_by_zip(_wh(spark, root))


def tree_census_change_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return analysis.tree_census_change_by_zip(_wh(spark, root))


def tree_health_share_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return analysis.tree_health_share_by_borough(_wh(spark, root))


def neighborhood_pollution_change(spark: SparkSession, root: str) -> DataFrame:
    return analysis.neighborhood_pollution_change(_wh(spark, root))


def pollution_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return analysis.pollution_by_zip(_wh(spark, root))


def pollution_trend(spark: SparkSession, root: str) -> DataFrame:
    return analysis.pollution_trend(_wh(spark, root))


def pollution_factor_regression(spark: SparkSession, root: str) -> DataFrame:
    return analysis.pollution_factor_regression(_wh(spark, root))


def approx_level_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_level_percentiles(_wh(spark, root))


def approx_distinct_trees_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_distinct_trees_by_zip(_wh(spark, root))


# -- quality -------------------------------------------------------------------
def measurement_repeats(spark: SparkSession, root: str) -> DataFrame:
    return quality.measurement_repeats(_wh(spark, root))


def late_measurements(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_measurements(_wh(spark, root))


def measurement_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.measurement_coverage(_wh(spark, root))


def unmatched_place_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_place_names(_wh(spark, root))


def place_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.place_name_variants(_wh(spark, root))


def zips_without_population(spark: SparkSession, root: str) -> DataFrame:
    return quality.zips_without_population(_wh(spark, root))


def indicators_without_locations(spark: SparkSession, root: str) -> DataFrame:
    return quality.indicators_without_locations(_wh(spark, root))


def quarantine_measurements(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).rejected_measurements


# -- geocoding -----------------------------------------------------------------
def geocoder_postcode(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.geocoder_postcode(_wh(spark, root))


def reverse_geocode_stations(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.reverse_geocode_stations(_wh(spark, root))


def station_counts_nearest_address(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.station_counts_nearest_address(_wh(spark, root))


def classify_postcodes(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.classify_postcodes(_wh(spark, root))


def station_geocode_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.station_geocode_disagreement(_wh(spark, root))


def extract_stations(spark: SparkSession, root: str) -> DataFrame:
    """Expose the raw stations as a catalog view, then extract from the catalog."""
    view = "starmart_raw_stations"
    _wh(spark, root).raw.stations.createOrReplaceTempView(view)
    return geocoding.extract_stations(spark, view)


# -- reconciliation ------------------------------------------------------------
def tree_counts_literal(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.tree_counts_literal(_wh(spark, root))


def indicator_first_position(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.indicator_first_position(_wh(spark, root))


def upsert_station_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored replies into a per-station lookup one calendar year of
    requests at a time (a fresh store in the shared checkpoint folder), and
    return one row per station."""
    wh = _wh(spark, root)
    replies = wh.raw.geocode_responses
    store = incremental.StationLookup(spark, scratch_path(spark, "station-lookup"))
    years = [r.y for r in replies.select(F.year("requested_at").alias("y")).distinct().orderBy("y").collect()]
    for year in years:
        store.merge(replies.filter(F.year("requested_at").eqNullSafe(F.lit(year))))
    return geocoding.station_geocodes(wh, store.table())


def merge_measurement_batch(spark: SparkSession, root: str) -> DataFrame:
    """Replay the measurement export into the staged totals three publication
    years at a time (a fresh store in the shared checkpoint folder)."""
    air_quality = _wh(spark, root).raw.air_quality
    batches = incremental.publication_batches(air_quality, years_per_batch=3)
    return incremental.merge_in_batches(spark, air_quality, scratch_path(spark, "measurement-totals"), batches)


def neighborhood_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analysis.neighborhood_clusters(_wh(spark, root))


def indicator_units(spark: SparkSession, root: str) -> DataFrame:
    return quality.indicator_units(_wh(spark, root))


def seasonal_levels(spark: SparkSession, root: str) -> DataFrame:
    return analysis.seasonal_levels(_wh(spark, root))


def station_lines_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return geocoding.station_lines_by_borough(_wh(spark, root))


def traffic_emissions_association(spark: SparkSession, root: str) -> DataFrame:
    return kpis.traffic_emissions_association(_wh(spark, root))


def factor_effects_within_zips(spark: SparkSession, root: str) -> DataFrame:
    return analysis.factor_effects_within_zips(_wh(spark, root))


def population_exposure_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return analysis.population_exposure_by_borough(_wh(spark, root))


def neighborhood_burden(spark: SparkSession, root: str) -> DataFrame:
    return analysis.neighborhood_burden(_wh(spark, root))


def level_revisions(spark: SparkSession, root: str) -> DataFrame:
    return analysis.level_revisions(_wh(spark, root))


def conform_place_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.conform_place_names(_wh(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_reconciliation(_wh(spark, root))


def fact_by_unit_and_period(spark: SparkSession, root: str) -> DataFrame:
    """The fact with mean levels, one row for each unit and period of measurement."""
    return _wh(spark, root).fact_by()


def station_postcode_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of each station's postcode, from a fresh store that the replies are merged into year by year."""
    replies = _wh(spark, root).raw.geocode_responses
    store = history.PostcodeHistory(spark, scratch_path(spark, "postcode-history"))
    for (year,) in replies.select(F.year("requested_at").alias("y")).distinct().orderBy("y").collect():
        store.merge(replies.filter(F.year("requested_at").eqNullSafe(F.lit(year))))
    ranges = store.table()
    return history.postcode_ranges(history.counted_replies(replies)) if ranges is None else ranges


def postcode_at_request(spark: SparkSession, root: str) -> DataFrame:
    replies = _wh(spark, root).raw.geocode_responses
    return history.postcode_at_request(replies, history.postcode_ranges(history.counted_replies(replies)))


def geocoder_outages(spark: SparkSession, root: str) -> DataFrame:
    return history.geocoder_outages(_wh(spark, root).raw.geocode_responses)


def calendar_year_levels(spark: SparkSession, root: str) -> DataFrame:
    return analysis.calendar_year_levels(_wh(spark, root))


def area_totals(spark: SparkSession, root: str) -> DataFrame:
    return analysis.area_totals(_wh(spark, root))


def count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_reconciliation(_wh(spark, root))


def level_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.level_forecast(_wh(spark, root))


def suspect_measurements(spark: SparkSession, root: str) -> DataFrame:
    return forecast.suspect_measurements(_wh(spark, root))


def tree_site_turnover(spark: SparkSession, root: str) -> DataFrame:
    return sites.tree_site_turnover(_wh(spark, root))
