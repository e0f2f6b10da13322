"""Staging: typed, deduplicated and aggregated inputs of the warehouse.

Each function is DataFrame -> DataFrame and documents the rule it applies.
Deduplication comes first (one hash shuffle on the copy key, which is
uniform even when one place or zip holds a large share of rows); the
yearly aggregates follow with map-side partial aggregation, so a hot group
never travels whole through the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mdy, parse_padded_mdy
from starmart.functions.postcodes import valid_zip
from starmart.functions.values import exact_sum, nan_to_null
from starmart.operators.dedupe import distinct_by_copy_key, first_per_key
from starmart.operators.filters import filter_not_equal, filter_sentinels
from starmart.operators.reshape import carry_forward, unpivot_years
from starmart.sources.schemas import POPULATION_YEARS

# Years after each census that inherit its count: (census year, last year filled).
TREE_CARRY_RULES: tuple[tuple[int, int], ...] = ((2006, 2014), (2015, 2018))

MEASUREMENT_COLUMNS = (
    "unique_id", "indicator_id", "name", "geo_type_name", "geo_place_name",
    "start_date", "data_value", "published_at",
)


def distinct_measurements(air_quality: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """One row per unique_id (copies are identical), with the raw date text
    kept as ``start_text`` and the parsed date and year added (NULL when the
    text is not a real month/day/year date); NaN values become NULL."""
    cols = list(dict.fromkeys(["unique_id", *columns]))
    rows = distinct_by_copy_key(air_quality.select(*cols), "unique_id")
    out = rows.withColumn("start_text", F.col("start_date")) if "start_date" in cols else rows
    if "start_date" in cols:
        out = out.withColumn("start_date", parse_mdy("start_text")).withColumn("year", F.year("start_date"))
    if "data_value" in cols:
        out = out.withColumn("data_value", nan_to_null("data_value"))
    return out


def rejected_measurements(measurements: DataFrame) -> DataFrame:
    """Measurements that cannot enter the warehouse, with the reason."""
    reason = (
        F.when(F.col("start_date").isNull(), F.lit("bad_date"))
        .when(F.col("data_value").isNull(), F.lit("missing_value"))
    )
    return (
        measurements.select("unique_id", F.col("start_text").alias("start_date"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def total(value: str) -> Column:
    """The sum of a group's usable values, exact (see ``exact_sum``); 0.0 if there are none."""
    return F.coalesce(exact_sum(value), F.lit(0.0))


def mean(value: str) -> Column:
    """The mean of a group's usable values; NULL if there are none."""
    return F.try_divide(exact_sum(value), F.count(value))


def yearly_totals(measurements: DataFrame) -> DataFrame:
    """Yearly total per (year, name, place) without borough-level rows.

    Rows with an unparseable date drop out; rows with no geography type are
    kept.  The sum skips NULL (and NaN, already NULL) and is exact (see
    ``exact_sum``); a group with no usable value totals 0.0.
    """
    usable = filter_not_equal(measurements.filter(F.col("year").isNotNull()), "geo_type_name", "Borough")
    return usable.groupBy(F.col("year").cast("int").alias("year"), "name", "geo_place_name").agg(
        total("data_value").alias("data_value"))


def usable_measurements(air_quality: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Distinct measurements that count towards yearly figures: (unique_id,
    year, name, geo_place_name, data_value) and the ``extra`` columns.

    Copies are exact, so the borough filter, the date parsing and NaN
    handling can run before the copy-removing distinct.  The shuffle behind
    the distinct then carries (unique_id, year, name, place, value): an
    integer year instead of the date text, and no geography type.
    """
    rows = filter_not_equal(air_quality, "geo_type_name", "Borough").select(
        "unique_id", F.year(parse_mdy("start_date")).cast("int").alias("year"), "name", "geo_place_name",
        nan_to_null("data_value").alias("data_value"), *extra,
    )
    return distinct_by_copy_key(rows.filter(F.col("year").isNotNull()), "unique_id")


def staged_totals(air_quality: DataFrame, aggregate: Callable[[str], Column] = total,
                  extra_keys: Sequence[str] = ()) -> DataFrame:
    """Yearly figures straight from the raw export, with the same rules as
    ``yearly_totals`` over ``distinct_measurements``.

    ``aggregate`` turns a group's values into its figure, and ``extra_keys``
    are export columns that split the groups further, such as the unit.
    Groups whose figure is NULL have no row.
    """
    rows = usable_measurements(air_quality, extra_keys)
    figures = rows.groupBy("year", "name", "geo_place_name", *extra_keys).agg(aggregate("data_value").alias("data_value"))
    return figures if aggregate is total else figures.filter(F.col("data_value").isNotNull())


def recent_trees(tree_census: DataFrame) -> DataFrame:
    """Recent census: one row per tree_id with its parsed survey date."""
    trees = distinct_by_copy_key(
        tree_census.select("tree_id", "created_at", "zipcode", "status", "health", "borough"), "tree_id")
    created = parse_padded_mdy("created_at")
    return trees.select(
        "tree_id", created.alias("created_date"), F.year(created).cast("int").alias("year"),
        "zipcode", "status", "health", "borough",
    )


def recent_tree_years(tree_census: DataFrame) -> DataFrame:
    """Recent census narrowed to (tree_id, zipcode, year) for counting.

    The survey year is parsed before the copy-removing distinct, so its
    shuffle carries three numbers per tree instead of the text columns.
    """
    rows = tree_census.select(
        "tree_id", "zipcode", F.year(parse_padded_mdy("created_at")).cast("int").alias("year"))
    return distinct_by_copy_key(rows, "tree_id")


def old_trees(tree_census_old: DataFrame) -> DataFrame:
    """Earlier census without rows whose year or zip is the placeholder 0."""
    rows = tree_census_old.select("objectid", "cen_year", "zipcode", "status")
    return filter_sentinels(rows, ["cen_year", "zipcode"], 0)


def census_counts(recent: DataFrame, old: DataFrame) -> DataFrame:
    """Trees per (zip, year) over both censuses, before carrying forward.

    Counts of the two censuses for the same (zip, year) add up, so every
    (zip, year) has one base count (the carry-forward copies that one).
    """
    recent_counts = (
        recent.filter(F.col("zipcode").isNotNull() & F.col("year").isNotNull())
        .groupBy(F.col("zipcode").alias("zip"), "year")
        .agg(F.count("tree_id").alias("tree_count"))
    )
    old_counts = (
        old.filter(F.col("zipcode").isNotNull())
        .groupBy(F.col("zipcode").alias("zip"), F.col("cen_year").alias("year"))
        .agg(F.count("objectid").alias("tree_count"))
    )
    both = recent_counts.unionByName(old_counts)
    return both.groupBy("zip", "year").agg(F.sum("tree_count").alias("tree_count"))


def tree_counts(recent: DataFrame, old: DataFrame,
                rules: Sequence[tuple[int, int]] = TREE_CARRY_RULES) -> DataFrame:
    """One tree count per (zip, year), each census carried forward by ``rules``."""
    carried = carry_forward(census_counts(recent, old), "zip", "year", "tree_count", rules)
    return carried.select("zip", F.col("year").cast("int").alias("year"), "tree_count")


def first_population_lines(zip_population: DataFrame) -> DataFrame:
    """The first line (lowest line_no) of every zip_code."""
    year_cols = [f"y_{y}" for y in POPULATION_YEARS]
    return first_per_key(zip_population.select("zip_code", "line_no", *year_cols),
                         "zip_code", "line_no", columns=["line_no", *year_cols])


def population_by_year(zip_population: DataFrame) -> DataFrame:
    """One population per (zip, year) from each zip's first line; NULL cells kept."""
    lines = first_population_lines(zip_population)
    long = unpivot_years(lines.withColumnRenamed("zip_code", "zip"), ["zip"],
                         {y: f"y_{y}" for y in POPULATION_YEARS}, value_name="population")
    return long.select("zip", F.col("year").cast("int").alias("year"), "population")


def population_lines(zip_population: DataFrame) -> DataFrame:
    """Every line of the wide table as one row per year, nothing deduplicated."""
    long = unpivot_years(zip_population.select("line_no", F.col("zip_code").alias("zip"),
                                               *[f"y_{y}" for y in POPULATION_YEARS]),
                         ["line_no", "zip"], {y: f"y_{y}" for y in POPULATION_YEARS},
                         value_name="population")
    return long.select("line_no", "zip", F.col("year").cast("int").alias("year"), "population")


def successful_replies(geocode_responses: DataFrame) -> DataFrame:
    """Each station's latest successful geocoder reply.

    Latest means greatest requested_at, ties by greater request_id; exact
    copies of a request change nothing.  ``max_by`` is a partial aggregate,
    so a station with many requests is reduced map-side.
    """
    ok = geocode_responses.filter((F.col("http_status") == 200) & F.col("response").isNotNull())
    latest = ok.groupBy("station_id").agg(
        F.max_by(
            F.struct("request_id", "requested_at", F.col("response.address.postcode").alias("postcode")),
            F.struct("requested_at", "request_id"),
        ).alias("_r")
    )
    return latest.select("station_id", "_r.request_id", "_r.requested_at", "_r.postcode")


def station_counts(stations: DataFrame, replies: DataFrame) -> DataFrame:
    """Stations per zip placed by their latest successful reply.

    Only postcodes of exactly five digits count; stations without a reply
    or with another shape count nowhere.
    """
    placed = (
        replies.join(stations.select("station_id"), "station_id", "left_semi")
        .select("station_id", valid_zip("postcode").alias("zip"))
        .filter(F.col("zip").isNotNull())
    )
    return placed.groupBy("zip").agg(F.count("station_id").alias("train_count"))
