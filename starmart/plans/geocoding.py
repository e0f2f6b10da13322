"""Placing stations in zips: stored geocoder replies and offline lookup.

Two sources of a station's postcode:

* the stored replies of a reverse geocoder (latest successful reply wins),
* an offline nearest-address search against a reference address table,
  done as a distributed grid join (see ``operators.spatial``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.postcodes import VALID, classify_postcode, is_valid_zip, leading_zip, valid_zip
from starmart.operators.dedupe import distinct_by_copy_key
from starmart.operators.spatial import nearest_within
from starmart.plans import staging
from starmart.plans.warehouse import Warehouse
from starmart.sources.catalog import require_rows

STATION_COLUMNS = ("station_id", "station_name", "borough_name", "line", "station_lat", "station_lon")
SEARCH_RADIUS_M = 500.0


def extract_stations(spark: SparkSession, table: str = "stations") -> DataFrame:
    """The six station columns from a catalog table or view; fails when empty."""
    query = f"SELECT {', '.join(STATION_COLUMNS)} FROM {table}"
    return require_rows(spark.sql(query), f"station extract from {table}")


def geocoder_postcode(wh: Warehouse) -> DataFrame:
    """Postcode of every stored reply ('0' when reply, address or postcode is missing)."""
    replies = wh.raw.geocode_responses.select(
        "request_id", "station_id", "http_status",
        F.coalesce(F.col("response.address.postcode"), F.lit("0")).alias("postcode"))
    return distinct_by_copy_key(replies, "request_id")


def reverse_geocode_stations(wh: Warehouse, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Each station's nearest reference address within ``radius_m``, or '0'."""
    near = nearest_within(
        wh.raw.stations, wh.raw.addresses,
        point_id="station_id", point_lat="station_lat", point_lon="station_lon",
        cand_id="address_id", cand_lat="lat", cand_lon="lon", radius_m=radius_m, carry=["postcode"])
    return near.select("station_id", "address_id", "distance_m",
                       F.coalesce(F.col("postcode"), F.lit("0")).alias("postcode"))


def station_counts_nearest_address(wh: Warehouse, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """Stations per zip placed by the offline lookup; only plain five-digit zips count."""
    placed = reverse_geocode_stations(wh, radius_m).filter(classify_postcode("postcode") == VALID)
    return placed.groupBy(valid_zip("postcode").alias("zip")).agg(
        F.count("station_id").cast("long").alias("train_count"))


def classify_postcodes(wh: Warehouse) -> DataFrame:
    """The shape class of every reference address postcode."""
    return wh.raw.addresses.select("address_id", "postcode", classify_postcode("postcode").alias("postcode_class"),
                                   leading_zip("postcode").alias("zip"))


def merge_station_replies(lookup: DataFrame | None, replies: DataFrame) -> DataFrame:
    """Merge new replies into a per-station lookup (station_id, request_id,
    requested_at, postcode); the newer successful reply wins.

    Merging is an aggregation keyed by station, so replies can be merged in
    any order or batching with the same result.
    """
    fresh = staging.successful_replies(replies)
    rows = fresh if lookup is None else lookup.select(*fresh.columns).unionByName(fresh)
    merged = rows.groupBy("station_id").agg(
        F.max_by(F.struct("request_id", "requested_at", "postcode"),
                 F.struct("requested_at", "request_id")).alias("_r"))
    return merged.select("station_id", "_r.request_id", "_r.requested_at", "_r.postcode")


def station_geocodes(wh: Warehouse, lookup: DataFrame | None = None) -> DataFrame:
    """One row per station with its latest successful reply's time and postcode."""
    replies = lookup if lookup is not None else wh.station_replies
    return wh.raw.stations.select("station_id").join(
        replies.select("station_id", "requested_at", "postcode"), "station_id", "left")


def station_geocode_disagreement(wh: Warehouse) -> DataFrame:
    """Stations whose stored reply and nearest address give different valid zips."""
    reply = station_geocodes(wh).select("station_id", F.col("postcode").alias("reply_postcode"))
    near = reverse_geocode_stations(wh).select("station_id", F.col("postcode").alias("nearest_postcode"))
    both = reply.join(near, "station_id")
    return both.filter(is_valid_zip("reply_postcode") & is_valid_zip("nearest_postcode")
                       & (F.col("reply_postcode") != F.col("nearest_postcode")))


def station_lines_by_borough(wh: Warehouse) -> DataFrame:
    """Transit lines serving each borough.

    Stations are placed in zips by their latest successful reply (as for the
    station counts) and the zips in boroughs by the location dimension; the
    '-' separated line list of each station is split into lines.  One row per
    (borough, line): the number of distinct stations of that line there.
    """
    placed = wh.station_replies.select("station_id", valid_zip("postcode").alias("zip")).filter(
        F.col("zip").isNotNull())
    placed = placed.join(wh.location_dim.select("zip", "borough"), "zip")
    lines = wh.raw.stations.select("station_id", F.explode(F.split("line", "-")).alias("line")).filter(
        F.col("line") != "")
    return placed.join(lines, "station_id").groupBy("borough", "line").agg(
        F.count_distinct("station_id").cast("long").alias("stations"))
