"""Postcode history, as-of lookups, outages and area totals on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from starmart.operators import timeline
from starmart.plans import analysis, history
from starmart.plans.warehouse import Warehouse
from starmart.session import scratch_path

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "request_id long, station_id long, requested_at timestamp, http_status int, response struct<address: struct<postcode: string>>"


def at(hours):
    return START + dt.timedelta(hours=hours)


def requests(spark, rows):
    """Rows of (request, station, hours, postcode); a number instead of a postcode is an error status."""
    return spark.createDataFrame([
        (i, s, at(h), p, None) if isinstance(p, int) else (i, s, at(h), 200, Row(address=Row(postcode=p))) for i, s, h, p in rows], SCHEMA)


def found(df):
    utc = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    return sorted((tuple(map(utc, r)) for r in df.collect()), key=repr)


REPLIES = [(1, 7, 0, "A"), (2, 7, 5, "A"), (3, 7, 5000, "B"), (4, 7, 5000, "A"), (5, 7, 9000, None), (6, 7, 9001, None),
           (7, 7, 9002, 500), (8, 7, 9003, "A"), (9, 8, 3, 404), (10, 8, 4, "C")]
RANGES = [(7, at(0), at(9000), "A", 3), (7, at(9000), at(9003), None, 2), (7, at(9003), None, "A", 1), (8, at(4), None, "C", 1)]


def test_ranges_merge_equal_successive_replies(spark):
    assert found(history.postcode_ranges(history.counted_replies(requests(spark, REPLIES * 2)))) == sorted(RANGES, key=repr)


def test_any_order_of_merges_gives_the_same_history(spark):
    for seed in range(2):
        rows = REPLIES + random.Random(seed).sample(REPLIES, 4)
        random.Random(seed).shuffle(rows)
        store = history.PostcodeHistory(spark, scratch_path(spark, "history"))
        assert store.merge(requests(spark, [(1, 1, 1, 500)])) is None
        for i in range(0, len(rows), 5):
            store.merge(requests(spark, rows[i:i + 5]))
        assert found(history.PostcodeHistory(spark, store.log.location).table()) == sorted(RANGES, key=repr)


def test_a_late_reply_splits_a_range_and_leaves_other_stations_alone(spark):
    store = history.PostcodeHistory(spark, scratch_path(spark, "history"))
    store.merge(requests(spark, [(1, 7, 0, "A"), (2, 7, 9, "A"), (3, 8, 0, "C")]))
    before = {r.kind: r.path for r in store.log.rows()}
    assert found(store.merge(requests(spark, [(4, 7, 5, "B")]))) == [
        (7, at(0), at(5), "A", 1), (7, at(5), at(9), "B", 1), (7, at(9), None, "A", 1), (8, at(0), None, "C", 1)]
    after = {r.kind: r.path for r in store.log.rows()}
    assert sum(before[k] != after[k] for k in before) == 2  # one part of the replies and one of the ranges


def test_postcode_at_request(spark):
    rows = requests(spark, REPLIES + [(11, 7, 6000, 500), (12, 9, 0, 500), (13, 8, 4, 503)])
    ranges = history.postcode_ranges(history.counted_replies(rows))
    got = {r[0]: r[4:] for r in found(history.postcode_at_request(rows, ranges))}
    assert got == {**{i: ("A", at(0)) for i in (1, 2, 3, 4, 11)}, **{i: (None, at(9000)) for i in (5, 6, 7)}, 8: ("A", at(9003)),
                   9: (None, None), 10: ("C", at(4)), 12: (None, None), 13: ("C", at(4))}


@pytest.mark.parametrize("seed", range(3))
def test_latest_known_equals_a_plain_search(spark, seed):
    rng = random.Random(seed)
    known = {(rng.randint(0, 3), rng.randint(0, 4000)): i for i in range(60)}
    asked = [(i, rng.choice([0, 1, 2, 3, None]), rng.randint(0, 4000)) for i in range(200)]
    left = spark.createDataFrame([(i, k, at(h)) for i, k, h in asked], "i int, k int, t timestamp")
    right = spark.createDataFrame([(k, at(h), v) for (k, h), v in known.items()], "key int, since timestamp, v int").withColumnRenamed("key", "k")
    want = []
    for i, k, h in asked:
        earlier = [(since, v) for (key, since), v in known.items() if key == k and since <= h]
        want.append((i, max(earlier)[1] if earlier else None))
    assert sorted((r.i, r.v) for r in timeline.latest_known(left, right, "k", "t", "since", ["v"]).collect()) == want


def test_outages_cross_days_and_count_stations_once(spark):
    rows = requests(spark, [(1, 1, 22.5, 500), (2, 2, 23.5, 429), (3, 1, 24.5, 503), (4, 1, 25.6, 500), (5, 3, 24, "A"), (6, 4, 24, 404), (6, 4, 24, 404)])
    assert found(history.geocoder_outages(rows)) == [(at(22.5), at(24.5), 3, 2), (at(25.6), at(25.6), 1, 1)]
    assert len(found(history.geocoder_outages(rows, 7200))) == 1
    assert found(history.geocoder_outages(rows.limit(0))) == []


def test_winters_are_split_and_keep_their_total(spark):
    class Raw:
        air_quality = spark.createDataFrame(
            [(1, "NO2", None, "Elm", "12/01/2015", "Winter 2015-16", 91.0), (2, "NO2", None, "Elm", "12/01/2015", "Winter 2015-17", 5.0),
             (3, "NO2", None, "Elm", "06/01/2016", "Summer 2016", None), (4, "NO2", "Borough", "Elm", "12/01/2015", "Winter 2015-16", 9.0)],
            "unique_id long, name string, geo_type_name string, geo_place_name string, start_date string, time_period string, data_value double")
    assert found(analysis.calendar_year_levels(Warehouse(spark, "", Raw()))) == [(2015, "NO2", "Elm", 36.0), (2016, "NO2", "Elm", 60.0)]


def test_every_level_adds_up_to_the_city(spark, raw_root):
    rows = analysis.area_totals(Warehouse(spark, raw_root)).toPandas()
    by_level = rows.groupby(["level", "year"])[["zips", "tree_count", "train_count", "population"]].sum()
    for level in ("zip", "neighborhood", "borough"):
        assert (by_level.loc[level] == by_level.loc["city"]).all(axis=None)
