"""Declared schemas of the raw inputs.

Every raw table is read with one of these instead of an inferred schema, so
a changed export fails loudly at the scan rather than silently retyping a
column several stages later.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AIR_QUALITY = _struct(
    ("unique_id", _L), ("indicator_id", _I), ("name", _S), ("measure", _S),
    ("measure_info", _S), ("geo_type_name", _S), ("geo_join_id", _L),
    ("geo_place_name", _S), ("time_period", _S), ("start_date", _S),
    ("data_value", _D), ("message", _S), ("published_at", T.TimestampType()),
)

TREE_CENSUS = _struct(
    ("tree_id", _L), ("block_id", _L), ("created_at", _S), ("tree_dbh", _I),
    ("stump_diam", _I), ("curb_loc", _S), ("status", _S), ("health", _S),
    ("spc_latin", _S), ("spc_common", _S), ("steward", _S), ("guards", _S),
    ("sidewalk", _S), ("user_type", _S), ("problems", _S),
    ("root_stone", _S), ("root_grate", _S), ("root_other", _S), ("trunk_wire", _S), ("trnk_light", _S),
    ("trnk_other", _S), ("brch_light", _S), ("brch_shoe", _S), ("brch_other", _S),
    ("address", _S), ("zipcode", _L), ("zip_city", _S), ("borough", _S),
    ("nta", _S), ("nta_name", _S), ("latitude", _D), ("longitude", _D),
)

TREE_CENSUS_OLD = _struct(
    ("objectid", _L), ("cen_year", _I), ("zipcode", _L), ("tree_dbh", _I),
    ("spc_common", _S), ("status", _S), ("address", _S), ("boroname", _S),
    ("latitude", _D), ("longitude", _D),
)

ZIP_NEIGHBORHOODS = _struct(
    ("line_no", _L), ("zip", _L), ("borough", _S), ("neighborhood", _S),
    ("post_office", _S), ("population", _L), ("density", _D),
)

# Population is published wide, one column per year.
POPULATION_YEARS = tuple(range(2010, 2019))

ZIP_POPULATION = _struct(
    ("line_no", _L), ("zip_code", _L), ("aggregate", _S), ("zip", _S),
    *[(f"y_{year}", _L) for year in POPULATION_YEARS],
)

STATIONS = _struct(
    ("station_id", _L), ("station_name", _S), ("borough_name", _S), ("line", _S),
    ("station_lat", _D), ("station_lon", _D),
)

ADDRESSES = _struct(
    ("address_id", _L), ("house_number", _S), ("street", _S), ("postcode", _S),
    ("lat", _D), ("lon", _D),
)

GEOCODER_ADDRESS = _struct(
    ("house_number", _S), ("road", _S), ("neighbourhood", _S), ("suburb", _S),
    ("city", _S), ("postcode", _S), ("country_code", _S),
)

GEOCODE_RESPONSES = _struct(
    ("request_id", _L), ("station_id", _L), ("requested_at", T.TimestampType()),
    ("http_status", _I),
    ("response", _struct(
        ("place_id", _L), ("display_name", _S), ("lat", _D), ("lon", _D),
        ("address", GEOCODER_ADDRESS), ("boundingbox", T.ArrayType(_D)),
    )),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "air_quality": AIR_QUALITY,
    "tree_census": TREE_CENSUS,
    "tree_census_old": TREE_CENSUS_OLD,
    "zip_neighborhoods": ZIP_NEIGHBORHOODS,
    "zip_population": ZIP_POPULATION,
    "stations": STATIONS,
    "addresses": ADDRESSES,
    "geocode_responses": GEOCODE_RESPONSES,
}
