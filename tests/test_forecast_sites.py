"""Medians, forecasts, tree sites, fact versions, postcode alerts and the streams' table on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starmart.operators.medians import group_medians
from starmart.plans import forecast, sites, versions
from starmart.session import scratch_path
from starmart.sources.schemas import GEOCODE_RESPONSES
from starmart.streaming import jobs
from starmart.streaming.sink import UpsertSink


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_group_medians_equal_plain_medians(spark):
    rng = random.Random(5)
    groups = {("a", None): [rng.gauss(0, 10 ** rng.randint(-3, 4)) for _ in range(500)], ("b", "x"): [1.0], (None, None): [-2.0, 0.0],
              ("c", "x"): [3.0] * 7 + [4.0] * 7, ("d", "x"): [-0.5, -0.25, -0.1, 1e-300], ("e", "x"): [float("nan")]}
    data = [(*k, v) for k, values in groups.items() for v in [*values, None]]
    got = {(r.k, r.l): (r.median, r["values"]) for r in group_medians(spark.createDataFrame(data, "k string, l string, v double"), ["k", "l"], "v").collect()}
    del groups["e", "x"]
    assert got == {k: (pytest.approx(statistics.median(v)), len(v)) for k, v in groups.items()}


def levels(spark, series):
    data = [(place, "NO2", year, float(level)) for place, points in series.items() for year, level in points.items()]
    return SimpleNamespace(neighborhood_levels=spark.createDataFrame(data, "neighborhood string, name string, year int, level double"))


def test_one_wild_year_does_not_bend_the_forecast(spark):
    line = {year: 2 * (year - 2010) + 5 for year in range(2010, 2019)}
    got = {r.neighborhood: r for r in forecast.level_forecast(levels(spark, {
        "steady": line, "wild": line | {2013: 9000}, "short": {2010: 1, 2011: 2}, "three": {2010: 1, 2012: 5, 2017: 9}})).collect()}
    assert set(got) == {"steady", "wild", "three"}
    assert (got["steady"].slope, got["steady"].forecast, got["steady"].tests, got["steady"].mean_error, got["steady"].naive_error) == (2, 23, 6, 0, 2)
    assert (got["wild"].slope, got["wild"].forecast) == (2, 23)
    assert (got["three"].tests, got["three"].mean_error, got["three"].naive_error) == (0, None, None)


SITES = [("12 MAPEL ST", "12 Maple  St", True), ("12 MAPLE ST", "14 MAPLE ST", False), ("1 ELM AVE", "1 ELMS AV", True),
         ("1 OAK ST", "1 PAK ST", False), ("5 BROADWAY", "5 BRODWY", True), ("5 BROADWAY", "5 BRODW", False), ("7 A ST", "7 ST", False),
         ("9 ABCD EFGH ST", "9 ABXX EFXH ST", False), ("", " ", True)]


@pytest.mark.parametrize("old, recent, same", SITES)
def test_addresses_match_despite_two_wrong_letters(spark, old, recent, same):
    raw = SimpleNamespace(
        tree_census_old=spark.createDataFrame([(2006, 1, old), (2006, 1, old.lower()), (0, 1, "gone"), (2006, None, "gone")], "cen_year int, zipcode long, address string"),
        tree_census=spark.createDataFrame([(1, recent), (2, recent)], "zipcode long, address string"))
    lost = 0 if same else 1
    assert rows(sites.tree_site_turnover(SimpleNamespace(raw=raw))) == [(1, 1, lost, 1, lost), (2, 0, 0, 1, 1)]


def test_fact_changes_and_their_reverse(spark):
    schema = "zip long, year int, name string, pollution_level double, tree_count long, train_count long, population_count long"
    old = spark.createDataFrame([(1, 2010, "a", 1.0, 1, 1, 1), (1, 2011, "a", 1.0, 1, 1, 1), (2, 2010, "a", 1.0, 1, 1, 1)], schema)
    new = spark.createDataFrame([(1, 2010, "a", 1.0 + 1e-9, 1, 1, 1), (1, 2011, "a", 1.0, 1, 2, 1), (3, 2010, "a", 1.0, 1, 1, 1)], schema)
    got = rows(versions.fact_changes(old, new))
    assert [(r[0], r[1], r[3]) for r in got] == [(1, 2011, "changed"), (2, 2010, "removed"), (3, 2010, "added")]
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    back = [(*r[:3], turned[r[3]], *[v for i in range(4, 12, 2) for v in (r[i + 1], r[i])]) for r in rows(versions.fact_changes(new, old))]
    assert sorted(back, key=repr) == got


def replies(spark, data):
    start = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    ids = spark.createDataFrame([Row(request_id=i, station_id=s, requested_at=start + dt.timedelta(days=d), http_status=200 if p != "fault" else 500, code=p)
                                 for i, s, d, p in data], "request_id long, station_id long, requested_at timestamp, http_status int, code string")
    address = GEOCODE_RESPONSES["response"].dataType["address"].dataType
    fields = ", ".join(f"'{f.name}', {'code' if f.name == 'postcode' else f'CAST(NULL AS {f.dataType.simpleString()})'}" for f in address.fields)
    others = ", ".join(f"'{f.name}', " + (f"named_struct({fields})" if f.name == "address" else f"CAST(NULL AS {f.dataType.simpleString()})")
                       for f in GEOCODE_RESPONSES["response"].dataType.fields)
    return ids.selectExpr("request_id", "station_id", "requested_at", "http_status", f"named_struct({others}) AS response")


def test_postcode_alerts_over_restarts(spark):
    base = scratch_path(spark, "alerts")
    paths = jobs.StreamPaths(f"{base}/in", f"{base}/checkpoint", f"{base}/table")
    batches = [[(1, 7, 0, "A"), (2, 7, 1, "A"), (3, 8, 1, "C"), (3, 8, 1, "C")],
               [(4, 7, 90, "B"), (5, 7, 90, None), (2, 7, 1, "A"), (6, 8, 2, "fault")],  # one repeated, one failed
               [(7, 7, 50, "Z"), (8, 7, 200, "B"), (9, 8, 3, "C")]]  # the first comes late
    for batch in batches:
        replies(spark, batch).write.mode("append").parquet(paths.source)
        got = rows(jobs.postcode_changes(spark, paths).select("request_id", "station_id", "old_postcode", "new_postcode"))
    assert got == [(4, 7, "A", "B"), (5, 7, "B", None), (8, 7, None, "B")]
    assert rows(jobs.postcode_changes(spark, paths).select("request_id")) == [(4,), (5,), (8,)]


def test_a_batch_rewrites_only_the_years_it_changes(spark):
    location = scratch_path(spark, "upserts")
    sink = UpsertSink(spark, location, ["year", "name"], F.col("year"))

    def batch(*data):
        return spark.createDataFrame(data, "year int, name string, n long")

    sink(batch(), 0)
    assert sink.table() is None
    sink(batch((2010, "a", 1), (2010, "b", 1), (2011, "a", 1)), 1)
    before = sink.parts()
    sink(batch((2011, "a", 5), (2012, "a", 2)), 2)
    sink = UpsertSink(spark, location, ["year", "name"], F.col("year"))
    sink(batch((2010, "a", 9)), 2)  # replayed, so already counted
    assert rows(sink.table()) == [(2010, "a", 1), (2010, "b", 1), (2011, "a", 5), (2012, "a", 2)]
    assert sink.parts()[2010] == before[2010] and sink.parts()[2011] != before[2011]


def test_a_batch_of_new_years_is_written_once(spark):
    location = scratch_path(spark, "upserts")
    sink = UpsertSink(spark, location, ["year", "name"], F.col("year"))
    stored = lambda: sorted(os.listdir(location.removeprefix("file:")))
    sink(spark.createDataFrame([(2010, "a", 1), (None, "a", 2)], "year int, name string, n long"), 0)
    sink(spark.createDataFrame([(2011, "a", 3)], "year int, name string, n long"), 1)
    assert stored() == ["_commits", "batch"]
    sink(spark.createDataFrame([(2011, "b", 4), (None, "a", 5), (2012, "a", 6)], "year int, name string, n long"), 2)
    assert stored() == ["_commits", "batch", "table"]
    assert sorted(r.n for r in sink.table().where("year is not null").collect()) == [1, 3, 4, 6]
