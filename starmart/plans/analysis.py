"""Analyses over the warehouse: rankings, rates, changes, trends and models.

Windows here are partitioned by (indicator, year) or (borough, indicator,
year), whose groups are bounded by the number of neighborhoods, never by
the measurement volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.stats import least_squares, linear_trend, within_effects
from starmart.plans import fact as fact_plan
from starmart.plans.dimensions import WAREHOUSE_YEARS
from starmart.plans.kpis import neighborhood_year_profile, population_by_borough, stations_by_borough
from starmart.plans import staging
from starmart.plans.staging import census_counts, first_population_lines
from starmart.functions.dates import utc_date
from starmart.functions.values import exact_sum
from starmart.plans.warehouse import Warehouse


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    return F.when(den.isNotNull() & (den != 0), F.lit(scale) * num.cast("double") / den.cast("double"))


def worst_neighborhoods(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k highest neighborhood levels of each indicator and year.

    Ranks 1..k without gaps; ties are broken by neighborhood name.  This is
    a top-k report, so the limit is the feature.
    """
    w = Window.partitionBy("name", "year").orderBy(F.col("level").desc(), F.col("neighborhood"))
    ranked = wh.neighborhood_levels.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "name", F.col("year").cast("int"), F.col("rank").cast("int"), "neighborhood", "level")


def pollution_rank_in_borough(wh: Warehouse) -> DataFrame:
    """Dense rank of each neighborhood's level within its borough (1 = highest)."""
    pairs = wh.location_dim.select("neighborhood", "borough").filter(F.col("neighborhood").isNotNull()).distinct()
    rows = wh.neighborhood_levels.join(pairs, "neighborhood")
    w = Window.partitionBy("borough", "name", "year").orderBy(F.col("level").desc())
    return rows.select("borough", "name", F.col("year").cast("int"), "neighborhood", "level",
                       F.dense_rank().over(w).cast("int").alias("rank"))


def trees_per_capita_by_zip(wh: Warehouse) -> DataFrame:
    pop = wh.population.filter(F.col("population") > 0)
    joined = wh.tree_counts.join(pop, ["zip", "year"])
    return joined.select("zip", "year", "tree_count", "population",
                         _ratio(F.col("tree_count"), F.col("population"), 1000.0).alias("trees_per_1000"))


def stations_per_capita_by_borough(wh: Warehouse, year: int = 2018) -> DataFrame:
    boroughs = wh.location_dim.select("borough").distinct()
    stations = stations_by_borough(wh)
    pop = population_by_borough(wh).filter(F.col("year") == year).select("borough", "population")
    joined = boroughs.join(stations, "borough", "left").join(pop, "borough", "left")
    train_count = F.coalesce(F.col("train_count"), F.lit(0)).cast("long")
    return joined.select("borough", train_count.alias("train_count"), F.col("population").cast("long"),
                         _ratio(train_count, F.col("population"), 100000.0).alias("stations_per_100k"))


def population_growth_by_zip(wh: Warehouse, first_year: int = 2010, last_year: int = 2018) -> DataFrame:
    lines = first_population_lines(wh.raw.zip_population)
    a, b = F.col(f"y_{first_year}"), F.col(f"y_{last_year}")
    both = lines.filter(a.isNotNull() & b.isNotNull())
    change = (b - a).cast("long")
    return both.select(F.col("zip_code").alias("zip"), a.alias(f"pop_{first_year}"), b.alias(f"pop_{last_year}"),
                       change.alias("change"), _ratio(change, a).alias("pct_change"))


def tree_census_change_by_zip(wh: Warehouse, old_year: int = 2006, new_year: int = 2015) -> DataFrame:
    """Trees per zip in the earlier census year against the recent one.

    A union and one aggregation instead of a full outer join: one shuffle,
    partial sums before it.
    """
    base = census_counts(wh.recent_trees, wh.old_trees).filter(F.col("year").isin(old_year, new_year))
    old_c = F.when(F.col("year") == old_year, F.col("tree_count")).otherwise(F.lit(0))
    new_c = F.when(F.col("year") == new_year, F.col("tree_count")).otherwise(F.lit(0))
    per_zip = base.groupBy("zip").agg(F.sum(old_c).cast("long").alias(f"trees_{old_year}"),
                                      F.sum(new_c).cast("long").alias(f"trees_{new_year}"))
    per_zip = per_zip.filter((F.col(f"trees_{old_year}") > 0) | (F.col(f"trees_{new_year}") > 0))
    return per_zip.withColumn("change", (F.col(f"trees_{new_year}") - F.col(f"trees_{old_year}")).cast("long"))


def tree_health_share_by_borough(wh: Warehouse) -> DataFrame:
    alive = wh.recent_trees.filter(F.col("status") == "Alive")
    per = alive.groupBy("borough").agg(
        F.count(F.lit(1)).cast("long").alias("alive_trees"),
        F.count_if(F.coalesce(F.col("health") == "Good", F.lit(False))).cast("long").alias("good_trees"))
    return per.withColumn("good_share", _ratio(F.col("good_trees"), F.col("alive_trees")))


def neighborhood_pollution_change(wh: Warehouse, first_year: int = 2010, last_year: int = 2018) -> DataFrame:
    lv = wh.neighborhood_levels
    per = lv.filter(F.col("year").isin(first_year, last_year)).groupBy("neighborhood", "name").agg(
        F.max(F.when(F.col("year") == first_year, F.col("level"))).alias(f"level_{first_year}"),
        F.max(F.when(F.col("year") == last_year, F.col("level"))).alias(f"level_{last_year}"))
    a, b = F.col(f"level_{first_year}"), F.col(f"level_{last_year}")
    both = per.filter(a.isNotNull() & b.isNotNull())
    return both.select("neighborhood", "name", a, b, (b - a).alias("change"),
                       _ratio(b - a, a).alias("pct_change"))


def pollution_by_zip(wh: Warehouse) -> DataFrame:
    rows = fact_plan.located_levels(wh.staged_air_quality, wh.location_dim)
    return rows.select("zip", "borough", "neighborhood", F.col("year").cast("int"), "name", "pollution_level")


def pollution_trend(wh: Warehouse, years: tuple[int, int] = WAREHOUSE_YEARS, min_years: int = 3) -> DataFrame:
    """Least-squares line of each neighborhood's level over the warehouse years."""
    lv = wh.neighborhood_levels.filter(F.col("year").between(*years))
    fit = linear_trend(lv.withColumn("year", F.col("year").cast("double")), ["neighborhood", "name"],
                       "year", "level")
    fit = fit.filter(F.col("n") >= min_years)
    at_first = F.col("mean_y") + F.col("slope") * (F.lit(float(years[0])) - F.col("mean_x"))
    return fit.select("neighborhood", "name", F.col("n").cast("long").alias("n_years"), "slope",
                      at_first.alias(f"fit_{years[0]}"))


def pollution_factor_regression(wh: Warehouse) -> DataFrame:
    """Per indicator, OLS of the neighborhood level on population, stations and trees."""
    profile = neighborhood_year_profile(wh)
    return least_squares(profile, ["name"], "pollution_level", ["population", "train_count", "tree_count"],
                         min_rows=5)


def factor_effects_within_zips(wh: Warehouse) -> DataFrame:
    """Per indicator, how the level moves with a zip's own population and trees.

    Lasting differences between zips and citywide changes from year to year
    are taken out.  Stations don't change over the years, so they can't take
    part.  Association, not cause.
    """
    rows = wh.fact.join(wh.indicator_dim, "air_quality_id").select(
        F.col("air_quality_name").alias("name"), "location_id", "year", "pollution_level",
        F.col("population_count").alias("population"), "tree_count")
    return within_effects(rows, "name", "location_id", "year", "pollution_level", ["population", "tree_count"]) \
        .withColumnRenamed("units", "locations")


def population_exposure_by_borough(wh: Warehouse) -> DataFrame:
    """The mean level over a borough's zips, weighted by their residents of the year.

    Zips without a population above 0 are left out.
    """
    rows = pollution_by_zip(wh).join(wh.population.filter(F.col("population") > 0), ["zip", "year"])
    weighted = exact_sum(F.col("pollution_level") * F.col("population")) / F.sum("population")
    return rows.groupBy("borough", "year", "name").agg(
        # Rounding must not carry the mean past the levels it is made of.
        F.greatest(F.min("pollution_level"), F.least(F.max("pollution_level"), weighted)).alias("exposure"),
        F.sum("population").cast("long").alias("population"), F.count(F.lit(1)).cast("long").alias("zips"))


def neighborhood_burden(wh: Warehouse, indicators: Sequence[str] | None = None) -> DataFrame:
    """One score per neighborhood and year over ``indicators`` (default: all),
    whose units can't be added.

    A neighborhood's standing for an indicator is the share of the other
    neighborhoods that have a lower level, equal ones counting half: 0 is the
    cleanest, 1 the worst.  ``burden`` is the mean of its standings.
    """
    levels = wh.neighborhood_levels.withColumn("level", F.round("level", 6))
    if indicators is not None:
        levels = levels.filter(F.col("name").isin(list(indicators)))
    group = Window.partitionBy("name", "year")
    lower = F.rank().over(group.orderBy("level")) - 1
    equal = F.count(F.lit(1)).over(Window.partitionBy("name", "year", "level")) - 1
    standings = levels.select("neighborhood", "year", F.count(F.lit(1)).over(group).alias("n"),
                              (lower + equal / 2).alias("above")).filter(F.col("n") >= 2)
    return standings.groupBy("neighborhood", F.col("year").cast("int").alias("year")).agg(
        F.avg(F.col("above") / (F.col("n") - 1)).alias("burden"), F.count(F.lit(1)).cast("long").alias("indicators"))


def level_revisions(wh: Warehouse) -> DataFrame:
    """How each yearly total grew with the measurements published in each UTC year.

    Totals build up in the order of the years, so they don't depend on the
    partitioning.
    """
    published = F.year(utc_date("published_at")).cast("int").alias("published_year")
    key = ["year", "name", "geo_place_name"]
    added = staging.usable_measurements(wh.raw.air_quality, [published]).groupBy(*key, "published_year").agg(
        staging.total("data_value").alias("added_value"), F.count(F.lit(1)).alias("added"))
    so_far = Window.partitionBy(*key).orderBy("published_year").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(*key, "published_year", "added_value", F.sum("added_value").over(so_far).alias("data_value"),
                        F.sum("added").over(so_far).cast("long").alias("measurements"))


def approx_level_percentiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of neighborhood levels.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group and
    merges partial sketches, so a large group never has to be sorted in one
    task; each answer is one of the group's levels within 1/accuracy of the
    exact rank.
    """
    per = wh.neighborhood_levels.groupBy("name", "year").agg(
        F.percentile_approx("level", [0.5, 0.9], accuracy).alias("_p"))
    return per.select("name", F.col("year").cast("int"), F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def approx_distinct_trees_by_zip(wh: Warehouse, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct trees per zip over both censuses.

    One aggregation with two HyperLogLog sketches per zip (tree ids of the
    recent census, object ids of the earlier one); sketches have a fixed
    size, so a zip with a large share of trees costs no more to shuffle.
    """
    recent = wh.raw.tree_census.select(F.col("zipcode").alias("zip"), F.col("tree_id").alias("_new"),
                                       F.lit(None).cast("long").alias("_old"))
    old = wh.raw.tree_census_old.select(F.col("zipcode").alias("zip"), F.lit(None).cast("long").alias("_new"),
                                        F.col("objectid").alias("_old"))
    both = recent.unionByName(old).filter(F.col("zip").isNotNull() & (F.col("zip") != 0))
    per = both.groupBy("zip").agg(F.approx_count_distinct("_new", rsd).alias("_a"),
                                  F.approx_count_distinct("_old", rsd).alias("_b"))
    return per.select("zip", (F.col("_a") + F.col("_b")).cast("double").alias("approx_trees"))


def neighborhood_clusters(wh: Warehouse, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Group neighborhoods with similar pollution profiles and rank the groups.

    A neighborhood's profile holds, per indicator, its mean standardized
    level over the years (each level compared with all neighborhoods of that
    indicator and year, so units and seasons cancel out).  K-means (Spark ML,
    distributed over the profiles) forms at most ``k`` groups; ``score`` is a
    neighborhood's mean standardized level over indicators and
    ``cluster_rank`` 1 marks the group with the highest mean score, the
    persistently worse areas.

    Output: neighborhood, cluster, indicators (how many it has data for),
    score, cluster_score, cluster_rank.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    lv = wh.neighborhood_levels
    w = Window.partitionBy("name", "year")
    sd = F.stddev_pop("level").over(w)
    z = lv.select("neighborhood", "name",
                  F.when(sd > 0, (F.col("level") - F.avg("level").over(w)) / sd).otherwise(F.lit(0.0)).alias("z"))
    per = z.groupBy("neighborhood", "name").agg(F.avg("z").alias("z"))
    names = [r.name for r in per.select("name").distinct().orderBy("name").collect()]
    cols = [f"f{i}" for i in range(len(names))]
    wide = per.groupBy("neighborhood").pivot("name", names).agg(F.first("z"))
    wide = wide.select("neighborhood", *[F.col(f"`{n}`").alias(c) for n, c in zip(names, cols)]).na.fill(0.0)
    counts = per.groupBy("neighborhood").agg(F.count(F.lit(1)).cast("int").alias("indicators"),
                                             F.avg("z").alias("score"))
    assembled = VectorAssembler(inputCols=cols, outputCol="_features").transform(wide)
    k_eff = max(1, min(k, counts.count()))
    if k_eff < 2 or not cols:
        clustered = assembled.withColumn("cluster", F.lit(0))
    else:
        model = KMeans(k=k_eff, seed=seed, maxIter=max_iter, featuresCol="_features",
                       predictionCol="cluster").fit(assembled)
        clustered = model.transform(assembled)
    out = clustered.select("neighborhood", F.col("cluster").cast("int")).join(counts, "neighborhood")
    by_cluster = out.groupBy("cluster").agg(F.avg("score").alias("cluster_score"))
    ranked = by_cluster.withColumn("cluster_rank", F.dense_rank().over(
        Window.orderBy(F.col("cluster_score").desc())).cast("int"))
    return out.join(ranked, "cluster").select("neighborhood", "cluster", "indicators", "score",
                                              "cluster_score", "cluster_rank")


def seasonal_levels(wh: Warehouse) -> DataFrame:
    """Neighborhood levels per season instead of per calendar year.

    The season is the text of time_period before its year ('Annual
    Average', 'Summer', 'Winter').  Same rules as the yearly totals
    (distinct measurements, parseable dates, no borough rows, exact sums),
    restricted to places that equal a location neighborhood exactly.  One
    row per (neighborhood, name, season, year) with the level and the
    number of measurements behind it.
    """
    m = staging.distinct_measurements(
        wh.raw.air_quality, ["name", "geo_type_name", "geo_place_name", "time_period", "start_date", "data_value"])
    m = m.filter(F.col("year").isNotNull() & ~F.col("geo_type_name").eqNullSafe("Borough"))
    hoods = wh.location_dim.select(F.col("neighborhood").alias("geo_place_name")).filter(
        F.col("geo_place_name").isNotNull()).distinct()
    m = m.join(hoods, "geo_place_name", "left_semi")
    season = F.regexp_extract("time_period", r"^(.*?)\s*[0-9]{4}", 1)
    return m.groupBy(F.col("geo_place_name").alias("neighborhood"), "name", season.alias("season"),
                     F.col("year").cast("int").alias("year")).agg(
        F.coalesce(exact_sum("data_value"), F.lit(0.0)).alias("level"),
        F.count(F.lit(1)).cast("long").alias("measurements"))


def calendar_year_levels(wh: Warehouse) -> DataFrame:
    """Yearly totals in which a winter counts in both years that it spans, by its share of days.

    'Winter 2014-15' lasts from December to the end of February.  Other measurements count in the
    year of their start date.  Over all years each indicator and place keeps its total.
    """
    rows = staging.usable_measurements(wh.raw.air_quality, ["time_period"])
    shape, first = r"^Winter ([0-9]{4})-([0-9]{2})\z", F.regexp_extract("time_period", r"^Winter ([0-9]{4})", 1).try_cast("int")
    ends = F.regexp_extract("time_period", shape, 2).try_cast("int")
    second = first + 1
    leap = (second % 4 == 0) & ((second % 100 != 0) | (second % 400 == 0))
    later = F.when(leap, 60.0).otherwise(59.0)
    part = lambda year, days: F.struct(year.cast("int").alias("year"), (F.col("data_value") * days / (31.0 + later)).alias("data_value"))
    winter = F.coalesce(F.col("time_period").rlike(shape) & (second % 100 == ends), F.lit(False))
    parts = F.when(winter, F.array(part(first, F.lit(31.0)), part(second, later))).otherwise(F.array(F.struct("year", "data_value")))
    return rows.select("name", "geo_place_name", F.inline(parts)).groupBy("year", "name", "geo_place_name").agg(
        staging.total("data_value").alias("data_value"))


def area_totals(wh: Warehouse, years: tuple[int, int] = WAREHOUSE_YEARS) -> DataFrame:
    """Trees, stations and residents per year of every zip, neighborhood, borough and the city.

    One pass gives all levels, so that their totals agree.  A zip without trees or stations counts
    as 0; an unknown population is left out, and NULL where no zip of the area has one.
    """
    zips = wh.location_dim.select("zip", "borough", "neighborhood", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))
    rows = (zips.join(wh.tree_counts, ["zip", "year"], "left").join(wh.station_counts, "zip", "left")
            .join(wh.population, ["zip", "year"], "left"))
    areas = [F.col(c) for c in ("year", "borough", "neighborhood", "zip")]
    totals = rows.groupingSets([areas[:n] for n in (4, 3, 2, 1)], *areas).agg(
        F.grouping_id().alias("_above"), F.count(F.lit(1)).cast("long").alias("zips"),
        F.coalesce(F.sum("tree_count"), F.lit(0)).cast("long").alias("tree_count"),
        F.coalesce(F.sum("train_count"), F.lit(0)).cast("long").alias("train_count"),
        F.sum("population").cast("long").alias("population"))
    # The grouping id tells a subtotal from a missing name: it has a bit for each column summed over.
    level = F.when(F.col("_above") == 0, "zip").when(F.col("_above") == 1, "neighborhood").when(F.col("_above") == 3, "borough").otherwise("city")
    return totals.select("year", level.alias("level"), "borough", "neighborhood", "zip", "zips", "tree_count", "train_count", "population")
