"""Batch merges, stream restarts, publishing and the per-year fact refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from starmart.plans import jobs, publish, reference_sql
from starmart.plans.incremental import MeasurementTotals, StationLookup, merge_in_batches, publication_batches
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import read_raw
from starmart.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

SMALL = "sf0.001"


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def stream_paths(base: str, source: str, checkpoint: str, table: str) -> stream_jobs.StreamPaths:
    """One file per micro-batch, so each file written below is its own batch."""
    return stream_jobs.StreamPaths(source=f"{base}/{source}", checkpoint=f"{base}/{checkpoint}",
                                   table=f"{base}/{table}", files_per_batch=1)


def test_batch_merge_equals_full_staging_whatever_the_batching(spark):
    root = data_dir(SMALL)
    aq = read_raw(spark, root, "air_quality")
    for years in (1, 5):
        totals = merge_in_batches(spark, aq, fresh("totals"), publication_batches(aq, years_per_batch=years))
        assert_same_rows(totals, duck(root), reference_sql.STAGE_AIR_QUALITY)


def test_merging_a_batch_twice_changes_nothing(spark):
    root = data_dir(SMALL)
    aq = read_raw(spark, root, "air_quality")
    store = MeasurementTotals(spark, fresh("totals"))
    first = sorted(tuple(r) for r in store.merge(aq).collect())
    again = sorted(tuple(r) for r in store.merge(aq).collect())
    # Copies of already merged rows arriving in a later batch count once too.
    copies = sorted(tuple(r) for r in store.merge(aq.limit(50)).collect())
    assert first == again == copies


def test_a_merge_reads_its_batch_once_whatever_its_rows(spark):
    columns = "unique_id long, name string, geo_type_name string, geo_place_name string, start_date string, data_value double"
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    def batch(*rows):  # made-up measurements
        return spark.createDataFrame([(i, "NO2", "UHF42", place, day, value) for i, place, day, value in rows],
                                     columns).mapInPandas(counted, columns)

    store = MeasurementTotals(spark, fresh("totals"))
    store.merge(batch((1, "Elm", "06/01/2017", 2.0), (None, "Elm", "06/01/2017", 1.0)))
    assert read.value == 2
    # A copy from before, rows without an id, place, date or value, and a row that comes twice.
    totals = store.merge(batch((1, "Elm", "06/01/2017", 2.0), (None, "Elm", "06/01/2017", 1.0), (3, None, "06/01/2017", 5.0),
                               (4, "Elm", None, 7.0), (5, "Oak", "06/01/2018", None), *[(6, "Elm", "06/01/2018", 3.0)] * 2))
    assert read.value == 2 + 7
    assert {(r.year, r.geo_place_name): r.data_value for r in totals.collect()} == {
        (2017, "Elm"): 4.0, (2017, None): 5.0, (2018, "Oak"): 0.0, (2018, "Elm"): 3.0}


def test_station_lookup_is_order_free(spark):
    root = data_dir(SMALL)
    replies = read_raw(spark, root, "geocode_responses")
    newest_first = StationLookup(spark, fresh("lookup"))
    for year in (2025, 2024, 2023, 2022, 2021, 2020):
        newest_first.merge(replies.filter(F.year("requested_at") >= year).filter(F.year("requested_at") <= year))
    newest_first.merge(replies.filter(F.year("requested_at") < 2020))
    one_go = StationLookup(spark, fresh("lookup"))
    one_go.merge(replies)
    a = sorted(tuple(r) for r in newest_first.table().collect())
    b = sorted(tuple(r) for r in one_go.table().collect())
    assert a == b


def _feed(df, folder, parts):
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.mode("append").parquet(folder)


def test_stream_totals_survive_a_restart(spark):
    root = data_dir(SMALL)
    aq = read_raw(spark, root, "air_quality")
    base = fresh("stream")
    paths = stream_paths(base, "source", "cp", "table")
    early = F.year("published_at") < 2016
    _feed(aq, paths.source, [early & (F.year("published_at") < 2012), early & (F.year("published_at") >= 2012)])
    stream_jobs.measurement_totals(spark, paths)
    # The job stops here; later files arrive, one repeating rows already seen, and it runs again.
    _feed(aq, paths.source, [~early, F.year("published_at") == 2015])
    final = stream_jobs.measurement_totals(spark, paths)
    assert_same_rows(final, duck(root), reference_sql.STAGE_AIR_QUALITY)


def test_stream_tree_counts_and_latest_replies(spark):
    root = data_dir(SMALL)
    base = fresh("stream")
    trees = read_raw(spark, root, "tree_census")
    tpaths = stream_paths(base, "trees", "tcp", "tt")
    _feed(trees, tpaths.source, [F.col("tree_id") % 2 == 0, F.col("tree_id") % 2 == 1, F.col("tree_id") % 3 == 0])
    assert_same_rows(stream_jobs.tree_counts(spark, tpaths), duck(root), reference_sql.STREAM_TREE_COUNTS)
    replies = read_raw(spark, root, "geocode_responses")
    gpaths = stream_paths(base, "replies", "gcp", "gt")
    # Newest requests first, so older replies arrive after newer ones.
    _feed(replies, gpaths.source, [F.year("requested_at") >= 2023, F.year("requested_at") < 2023])
    assert_same_rows(stream_jobs.geocode_latest(spark, gpaths), duck(root), reference_sql.STREAM_GEOCODE_LATEST)


def test_publication_windows_stream(spark):
    root = data_dir(SMALL)
    aq = read_raw(spark, root, "air_quality")
    base = fresh("stream")
    paths = stream_paths(base, "source", "cp", "table")
    _feed(aq, paths.source, [F.year("published_at") < 2014, F.year("published_at") >= 2014])
    assert_same_rows(stream_jobs.publication_windows(spark, paths), duck(root),
                     reference_sql.STREAM_PUBLICATION_WINDOWS)


def test_publishing_twice_gives_the_same_tables(spark):
    root = data_dir(SMALL)
    wh_root = fresh("warehouse")
    first = sorted(tuple(r) for r in publish.publish_star(Warehouse(spark, root), wh_root).collect())
    fact1 = sorted(tuple(r) for r in publish.published_fact(spark).collect())
    second = sorted(tuple(r) for r in publish.publish_star(Warehouse(spark, root), wh_root).collect())
    fact2 = sorted(tuple(r) for r in publish.published_fact(spark).collect())
    assert first == second and fact1 == fact2
    assert {r[0] for r in first} == set(publish.STAR_TABLES)
    csv_runs = os.listdir(f"{wh_root}/exports/air_quality_fact_csv")
    assert len(csv_runs) == 2


def test_bad_fact_is_not_published(spark):
    root = data_dir(SMALL)
    wh = Warehouse(spark, root)
    wh.fact = wh.fact.unionByName(wh.fact.limit(1))
    try:
        publish.publish_star(wh, fresh("warehouse"))
    except publish.FactCheckError as err:
        assert "duplicate_grain" in str(err)
    else:
        raise AssertionError("a fact with a repeated grain was published")


def test_refresh_of_touched_years_equals_rebuild(spark):
    root = data_dir(SMALL)
    wh_root = fresh("warehouse")
    raw = Warehouse(spark, root).raw
    aq = raw.air_quality
    before = aq.filter(F.year("published_at") < 2019)
    after = aq.filter(F.year("published_at") >= 2019)
    store = MeasurementTotals(spark, f"{wh_root}/totals")
    first = Warehouse(spark, root, raw)
    first.staged_air_quality = store.merge(before)
    publish.publish_star(first, wh_root)
    merged = Warehouse(spark, root, raw)
    merged.staged_air_quality = store.merge(after)
    derived = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            derived.add(len(part))
            yield part

    locations = merged.location_dim.count()
    merged.location_dim = merged.location_dim.mapInPandas(counted, merged.location_dim.schema)
    out = publish.refresh_fact_years(merged, wh_root, after)
    assert_same_rows(out, duck(root), reference_sql.REBUILD_WAREHOUSE)
    assert derived.value == locations  # once, to compare it with the published one


def test_dimensions_are_compared_with_their_nulls_and_repeats(spark):
    rows = lambda *values: spark.createDataFrame(values, "zip long, neighborhood string")
    one, other = (10001, None), (None, "Elm")
    assert publish._same_rows(rows(one, other, other), rows(other, one, other))
    assert not publish._same_rows(rows(one, other, other), rows(one, one, other))
    assert not publish._same_rows(rows(one), rows(one, other))
    assert not publish._same_rows(rows(one, other), rows(one))


def test_approximate_distinct_trees_within_tolerance(spark):
    root = data_dir("sf0.01")
    got = {r.zip: r.approx_trees for r in jobs.approx_distinct_trees_by_zip(spark, root).collect()}
    exact = dict(duck(root).execute("""
        SELECT zip, sum(n) FROM (
          SELECT zipcode AS zip, count(DISTINCT tree_id) AS n FROM tree_census
          WHERE zipcode IS NOT NULL AND zipcode <> 0 GROUP BY 1
          UNION ALL
          SELECT zipcode, count(DISTINCT objectid) FROM tree_census_old
          WHERE zipcode IS NOT NULL AND zipcode <> 0 GROUP BY 1) GROUP BY zip""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[z] - exact[z]) <= 0.10 * exact[z] for z in exact)


def test_approximate_percentiles_are_group_levels_near_the_exact_rank(spark):
    root = data_dir("sf0.01")
    got = {(r.name, r.year): (r.p50, r.p90) for r in jobs.approx_level_percentiles(spark, root).collect()}
    levels = {}
    for name, year, level in duck(root).execute(
            "WITH " + reference_sql._STAGED + "," + reference_sql._LOCATION + "," + reference_sql._LEVELS
            + " SELECT name, year, level FROM levels").fetchall():
        levels.setdefault((name, year), []).append(level)
    assert set(got) == set(levels)
    for key, values in levels.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9), got[key]):
            exact_rank = max(1, -(-int(round(q * n * 1e9)) // int(1e9)))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (key, value)
            slack = 0 if n < 100 else 0.01 * n
            assert min(abs(r - exact_rank) for r in ranks) <= slack, (key, q)


def test_regression_matches_numpy_on_profiles(spark):
    import numpy as np

    root = data_dir("sf0.01")
    profile = jobs.neighborhood_year_profile(spark, root).collect()
    got = {(r.name, r.term): (r.n, r.coefficient) for r in jobs.pollution_factor_regression(spark, root).collect()}
    by_name = {}
    for r in profile:
        by_name.setdefault(r.name, []).append((r.pollution_level, r.population, r.train_count, r.tree_count))
    for name, rows in by_name.items():
        a = np.array(rows, dtype=float)
        x = np.column_stack([np.ones(len(a)), a[:, 1:]])
        n = len(a)
        assert got[(name, "intercept")][0] == n
        if n >= 5 and np.linalg.matrix_rank(x) == 4:
            want, *_ = np.linalg.lstsq(x, a[:, 0], rcond=None)
            for term, w in zip(["intercept", "population", "train_count", "tree_count"], want):
                assert abs(got[(name, term)][1] - w) <= 1e-6 * max(1.0, abs(w)), (name, term)


def test_clusters_cover_every_known_neighborhood(spark):
    root = data_dir(SMALL)
    out = jobs.neighborhood_clusters(spark, root).collect()
    hoods = {r.neighborhood for r in Warehouse(spark, root).neighborhood_levels.select("neighborhood").collect()}
    assert {r.neighborhood for r in out} == hoods and len(out) == len(hoods)
    assert {r.cluster_rank for r in out} == set(range(1, len({r.cluster for r in out}) + 1))


def test_late_rows_beyond_the_watermark_are_dropped(spark):
    base = fresh("stream")
    paths = stream_paths(base, "source", "cp", "table")
    schema = read_raw(spark, data_dir(SMALL), "air_quality").schema
    made_up = [  # made-up measurements: two recent years, then one for a year long closed
        (1, "NO2", "Neighborhood", "Elm", "06/01/2017", 2.0), (2, "NO2", "Neighborhood", "Elm", "06/01/2018", 3.0),
        (3, "NO2", "Neighborhood", "Elm", "06/01/2012", 5.0), (4, "NO2", "Neighborhood", "Elm", "06/01/2017", 1.0),
    ]

    def rows(batch):
        return spark.createDataFrame(
            [(i, None, n, None, None, t, None, p, None, d, v, None, dt.datetime(2019, 1, 1)) for i, n, t, p, d, v in batch],
            schema)

    rows(made_up[:2]).coalesce(1).write.parquet(paths.source)
    stream_jobs.late_dropping_totals(spark, paths, lateness="730 days")
    rows(made_up[2:]).coalesce(1).write.mode("append").parquet(paths.source)
    out = {r.year: r.data_value for r in stream_jobs.late_dropping_totals(spark, paths, lateness="730 days").collect()}
    assert out == {2017: 3.0, 2018: 3.0}  # 2012 arrived after the stream had passed 2016: dropped


def test_empty_station_extract_fails(spark):
    from starmart.plans.geocoding import extract_stations
    from starmart.sources.catalog import EmptyExtractError

    read_raw(spark, data_dir(SMALL), "stations").limit(0).createOrReplaceTempView("no_stations")
    try:
        extract_stations(spark, "no_stations")
    except EmptyExtractError:
        return
    raise AssertionError("an empty extract was accepted")
