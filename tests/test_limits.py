"""Rows and values at the edges: late arrivals, tiny and huge numbers, constant columns, odd coordinates."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from starmart.functions.postcodes import classify_postcode, valid_zip
from starmart.functions.values import exact_sum
from starmart.operators.reshape import carry_forward
from starmart.operators.spatial import nearest_within
from starmart.operators.stats import correlation
from starmart.plans.incremental import publication_batches
from starmart.plans.publish import FactByYear
from starmart.session import scratch_path
from starmart.sources.schemas import AIR_QUALITY
from starmart.streaming import jobs


def test_postcode_with_a_final_new_line_is_no_zip(spark):
    df = spark.createDataFrame([("10001",), ("10001\n",), ("10001-0001\n",)], "p string")
    assert [tuple(r) for r in df.select(classify_postcode("p"), valid_zip("p")).collect()] == [
        ("valid", 10001), ("other", None), ("other", None)]


@pytest.mark.parametrize("values, total", [([1e-10, 2e-10], 3e-10), ([1e30, 1e30], 2e30), ([0.123456789012, 1.0], 1.123456789012),
                                           ([None, None], None), ([0.1] * 10, 1.0), ([9e19] * 3, 2.7e20)])
def test_exact_sum_keeps_small_and_large_values(spark, values, total):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    assert df.agg(exact_sum("v")).first()[0] == (None if total is None else pytest.approx(total, rel=1e-12))


def test_constant_column_has_no_correlation_over_partitions(spark):
    df = spark.range(0, 147, numPartitions=3).select(F.lit("a").alias("g"), F.lit(1.1).alias("x"), (F.col("id") * 0.37).alias("y"))
    assert [tuple(r) for r in correlation(df, ["g"], "x", "y").collect()] == [("a", 147, None)]


def test_nearest_beyond_a_pole(spark):
    # 95 degrees north on the Greenwich meridian is 85 degrees north on the opposite one.
    points = spark.createDataFrame([(1, 95.0, 0.0), (2, 85.001, 180.0)], "id long, lat double, lon double")
    places = spark.createDataFrame([(7, 85.0, 180.0), (8, 95.002, 0.0)], "place long, plat double, plon double")
    found = nearest_within(points, places, point_id="id", point_lat="lat", point_lon="lon", cand_id="place",
                           cand_lat="plat", cand_lon="plon", radius_m=1000.0)
    assert {r.id: r.place for r in found.collect()} == {1: 7, 2: 7}


def test_carry_forward_reads_its_input_once(spark, tmp_path):
    spark.createDataFrame([(1, 2006, 5), (1, 2010, 1), (2, 2015, 3)], "zip long, year int, n long").write.parquet(f"{tmp_path}/c")
    out = carry_forward(spark.read.parquet(f"{tmp_path}/c"), "zip", "year", "n", [(2006, 2014), (2015, 2018)])
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = {(r.zip, r.year): r.n for r in out.collect()}
    assert got == {(1, y): 5 for y in range(2006, 2015)} | {(2, y): 3 for y in range(2015, 2019)}


def _measurement(spark, uid, published, value):
    row = {f.name: None for f in AIR_QUALITY} | {
        "unique_id": uid, "name": "NO2", "geo_type_name": "Neighborhood", "geo_place_name": "Hill", "start_date": "01/01/2017",
        "data_value": value, "published_at": published}
    return spark.createDataFrame([tuple(row[f.name] for f in AIR_QUALITY)], AIR_QUALITY)


def test_streams_keep_rows_that_arrive_years_late(spark):
    base = scratch_path(spark, "late")
    utc = dt.timezone.utc
    for uid, year, value in ((1, 2019, 1.0), (2, 2018, 2.0), (1, 2019, 1.0)):
        _measurement(spark, uid, dt.datetime(year, 3, 5, tzinfo=utc), value).write.mode("append").parquet(f"{base}/source")
        time.sleep(0.01)
    paths = lambda name: jobs.StreamPaths(f"{base}/source", f"{base}/{name}-state", f"{base}/{name}", files_per_batch=1)
    windows = jobs.publication_windows(spark, paths("windows")).collect()
    assert sorted((r["rows"], r["value_sum"]) for r in windows) == [(1, 1.0), (1, 2.0)]
    assert [r["data_value"] for r in jobs.measurement_totals(spark, paths("totals")).collect()] == [3.0]


def test_publication_batches_cover_all_rows_in_any_time_zone(spark, monkeypatch):
    rows = _measurement(spark, 1, dt.datetime(2017, 1, 1, 2, tzinfo=dt.timezone.utc), 1.0)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        batches = publication_batches(rows)
        covered = [rows.where((F.col("published_at") >= F.lit(a)) & (F.col("published_at") < F.lit(b))).count() for a, b in batches]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert covered == [1]


def test_storing_no_fact_rows_changes_nothing(spark):
    columns = "location_id long, year int, air_quality_id long, pollution_level double, tree_count long, train_count long, population_count long"
    store = FactByYear(spark, scratch_path(spark, "fact"))
    store.write(spark.createDataFrame([(1000, 2012, 50, 1.0, 1, 1, 1)], columns), full=True)
    before = store.current()
    store.write(spark.createDataFrame([], columns), full=False)
    assert store.current() == before and store.read().count() == 1
