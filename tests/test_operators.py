"""Operators and column functions on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions import classify_postcode, decade, leading_zip, parse_mdy, utc_date, utc_month_start
from starmart.functions.values import exact_sum
from starmart.operators import (
    append_relabelled_copies, carry_forward, correlation, dense_row_ids, drop_columns, filter_not_equal,
    filter_not_in, filter_sentinels, first_per_key, least_squares, nearest_within, small_dense_key,
    unpivot_years,
)
from starmart.sources.catalog import EmptyExtractError, require_rows
from starmart.sources.csv import read_csv, write_csv


def test_parse_mdy_accepts_padding_and_rejects_bad_dates(spark):
    texts = ["1/5/2015", "01/05/2015", "13/45/2015", "06/31/2015", "2015-01-05", "", "N/A", "7/1/14",
             "07/01/20l6", "02/29/2016", "02/29/2015", "1/1/0000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mdy("t").alias("d")).collect()]
    day = dt.date(2015, 1, 5)
    assert got == [day, day, None, None, None, None, None, None, None, dt.date(2016, 2, 29), None, None, None]


def test_utc_date_and_month_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704067199,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
        row = df.select(utc_date("ts").alias("d"), F.unix_timestamp(utc_month_start("ts")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2023, 12, 31)
    assert row.m == 1701388800  # 2023-12-01T00:00:00Z


def test_decade(spark):
    df = spark.createDataFrame([(2010,), (2017,), (2009,)], "y int")
    assert [r.d for r in df.select(decade("y").alias("d")).collect()] == [2010, 2010, 2000]


def test_classify_postcode_shapes(spark):
    codes = ["20001", "20001-0001", "20001:20002", "0", "", None, "abc", " 20001", "2000", "200011"]
    df = spark.createDataFrame([(c,) for c in codes], "p string")
    rows = df.select(classify_postcode("p").alias("c"), leading_zip("p").alias("z")).collect()
    assert [r.c for r in rows] == ["valid", "zip_plus_4", "multiple", "missing", "missing", "missing",
                                   "other", "other", "other", "other"]
    assert [r.z for r in rows] == [20001, 20001, None, None, None, None, None, None, None, None]


def test_null_explicit_filters(spark):
    df = spark.createDataFrame([("Borough", 0, 1), (None, None, 5), ("Neighborhood", 2005, 0)],
                               "t string, y int, z int")
    assert filter_not_equal(df, "t", "Borough").count() == 2
    assert [r.z for r in filter_sentinels(df, ["y", "z"], 0).collect()] == [5]
    assert filter_not_in(df, "t", ["Neighborhood"]).count() == 2
    with pytest.raises(ValueError):
        drop_columns(df, "nope")


def test_first_per_key_takes_lowest_order_and_keeps_null_key(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 2, "b"), (None, 5, "n"), (None, 4, "m")],
                               "k int, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, "k", "o").collect()}
    assert got == {1: "a", 2: "b", None: "m"}


def test_dense_ids_are_the_same_under_any_partitioning(spark):
    rows = [(i % 7, i, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, v double")
    want = {(r.a, r.b): r.id for r in small_dense_key(df, ["a", "b"], "id").collect()}
    for parts in (1, 16):
        got = {(r.a, r.b): r.id for r in dense_row_ids(df.repartition(parts), ["a", "b"], "id",
                                                       partitions=parts).collect()}
        assert got == want
    assert sorted(want.values()) == list(range(500))


def test_exact_sum_is_order_free(spark):
    vals = [0.1, 0.2, 0.3, 3.36, -0.6, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    a = df.repartition(1).agg(exact_sum("v").alias("s")).first().s
    b = df.repartition(5).agg(exact_sum("v").alias("s")).first().s
    assert a == b == 3.36


def test_unpivot_keeps_null_cells(spark):
    df = spark.createDataFrame([(1, 10, None)], "k long, y_2010 long, y_2011 long")
    got = sorted(unpivot_years(df, ["k"], {2010: "y_2010", 2011: "y_2011"}, "pop").collect())
    assert [(r.k, r.year, r.pop) for r in got] == [(1, 2010, 10), (1, 2011, None)]


def test_carry_forward_one_2006_row_fills_to_2014(spark):
    df = spark.createDataFrame([(1, 2006, 5)], "zip long, year int, n long")
    got = sorted((r.year, r.n) for r in carry_forward(df, "zip", "year", "n", [(2006, 2014)]).collect())
    assert got == [(y, 5) for y in range(2006, 2015)]


def test_carry_forward_carried_value_replaces_own(spark):
    df = spark.createDataFrame([(1, 2015, 2), (1, 2016, 9), (2, 2016, 1)], "zip long, year int, n long")
    got = sorted((r.zip, r.year, r.n) for r in carry_forward(df, "zip", "year", "n", [(2015, 2018)]).collect())
    assert got == [(1, 2015, 2), (1, 2016, 2), (1, 2017, 2), (1, 2018, 2), (2, 2016, 1)]


def test_relabelled_copies_repeat_rows(spark):
    df = spark.createDataFrame([(2015, 1, 3), (2016, 1, 4)], "year int, zip long, n long")
    got = sorted(tuple(r) for r in append_relabelled_copies(df, "year", [2016, 2017, 2018], 2015).collect())
    assert got == sorted([(2015, 1, 3), (2016, 1, 4), (2016, 1, 3), (2017, 1, 3), (2018, 1, 3),
                          (2016, 1, 4), (2016, 1, 4), (2016, 1, 4)])


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + \
        math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def test_nearest_within_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    # Points clustered around ordinary places, the antimeridian and the north pole.
    centres = [(40.7, -74.0), (0.0, 179.999), (0.0, -179.999), (89.998, 10.0), (-33.9, 151.2)]
    cands = []
    for i in range(600):
        lat, lon = centres[i % len(centres)]
        cands.append((i, lat + rng.normal(0, 0.004), ((lon + rng.normal(0, 0.004) + 180) % 360) - 180, f"p{i}"))
    points = []
    for j in range(150):
        lat, lon = centres[j % len(centres)]
        points.append((j, lat + rng.normal(0, 0.004), ((lon + rng.normal(0, 0.004) + 180) % 360) - 180))
    points.append((999, None, 1.0))
    # A tie: two candidates at the same spot, the lower id must win.
    cands += [(5000, 10.0, 10.0, "tie-hi"), (4000, 10.0, 10.0, "tie-lo")]
    points.append((1000, 10.001, 10.0))
    cdf = spark.createDataFrame(cands, "cid long, clat double, clon double, code string")
    pdf = spark.createDataFrame(points, "pid long, plat double, plon double")
    got = {r.pid: (r.cid, r.code) for r in nearest_within(
        pdf, cdf, point_id="pid", point_lat="plat", point_lon="plon", cand_id="cid", cand_lat="clat",
        cand_lon="clon", radius_m=500.0, carry=["code"]).collect()}
    for pid, plat, plon in points:
        best = None
        if plat is not None:
            for cid, clat, clon, code in cands:
                d = _haversine(plat, plon, clat, clon)
                if d <= 500.0 and (best is None or (d, cid) < best[0]):
                    best = ((d, cid), code)
        want = (best[0][1], best[1]) if best else (None, None)
        assert got[pid] == want, pid
    assert got[1000] == (4000, "tie-lo")


def test_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 2.0, 5.0), ("b", 1.0, 1.0), ("b", 2.0, 3.0),
                                ("c", 1.0, 1.0)], "g string, x double, y double")
    got = {r.g: r.correlation for r in correlation(df, ["g"], "x", "y").collect()}
    assert got["a"] is None and got["c"] is None and got["b"] == pytest.approx(1.0)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(40, 3)) * [1e5, 10, 1000] + [5e5, 20, 3000]
    y = 3.0 + x @ [2e-5, -0.5, 0.01] + rng.normal(0, 0.1, 40)
    rows = [("g", float(y[i]), *map(float, x[i])) for i in range(40)]
    # A second group whose first regressor is constant: coefficients must be NULL.
    rows += [("h", float(i), 7.0, float(i % 3), float(i * i)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, y double, a double, b double, c double")
    out = {(r.g, r.term): r.coefficient for r in least_squares(df, ["g"], "y", ["a", "b", "c"]).collect()}
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(40), x]), y, rcond=None)
    for term, w in zip(["intercept", "a", "b", "c"], want):
        assert out[("g", term)] == pytest.approx(w, rel=1e-6)
    assert all(out[("h", t)] is None for t in ["intercept", "a", "b", "c"])


def test_require_rows_raises_on_empty(spark):
    with pytest.raises(EmptyExtractError):
        require_rows(spark.createDataFrame([], "a int"), "test extract")


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    rows = [(1, 'comma, inside', 'say "hi"', "two\nlines"), (2, None, "", "plain")]
    schema = "`Data Value` long, `y-2010` string, c string, d string"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/csv-round-trip"
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema, multi_line=True)
    assert back.columns == df.columns
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "comma, inside", 'say "hi"', "two\nlines"), (2, None, None, "plain")]


def test_apply_rows_runs_a_python_rule_with_a_default(spark):
    from starmart.functions import apply_rows

    df = spark.createDataFrame([(1, "20001"), (2, None), (3, "x")], "k int, p string")
    col = apply_rows(lambda r: int(r["p"]) + r["k"], "long", "k", "p", default=0, catch=True)
    assert [r.v for r in df.select(col.alias("v")).orderBy("k").collect()] == [20002, 0, 0]


def test_export_csv_round_trip_with_export_headers(spark, scratch_dir):
    from starmart.sources.csv import read_export_csv
    from starmart.sources.schemas import ZIP_POPULATION
    from tests.conftest import data_dir

    raw = spark.read.schema(ZIP_POPULATION).parquet(f"{data_dir('odd')}/zip_population.parquet")
    headers = {"line_no": "Line No", "zip_code": "zip_code", "aggregate": "aggregate", "zip": "Zip"}
    exported = raw.select(*[F.col(c).alias(headers.get(c, c.replace("_", "-"))) for c in raw.columns])
    path = f"{scratch_dir}/population-export"
    write_csv(exported, path)
    back = read_export_csv(spark, path, ZIP_POPULATION)
    assert back.schema == ZIP_POPULATION
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in raw.collect())


def test_place_name_folding_ignores_case_and_surrounding_space_only(spark):
    from starmart.plans.quality import _fold

    names = ["Fox Park", " fox park ", "FOX PARK\t", "Straße", "STRASSE", "Bellecôte", "Bellecote", "Fox  Park"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    keys = [r.k for r in df.select("i", _fold(F.col("n")).alias("k")).orderBy("i").collect()]
    assert keys[0] == keys[1] == keys[2] == "fox park"
    assert keys[3] == keys[4]
    assert keys[5] != keys[6] and keys[7] != keys[0]


def test_build_dimension_keeps_first_row_per_natural_key(spark):
    from starmart.plans.dimensions import build_dimension

    rows = [(3, 20002, "South", "Oak"), (1, 20002, "North", "Elm"), (2, 20001, "North", "Elm"),
            (4, 20003, "South", None)]
    df = spark.createDataFrame(rows, "line_no long, zip long, borough string, neighborhood string")
    want = [(10, 20002, "North", "Elm"), (11, 20001, "North", "Elm"), (12, 20003, "South", None)]
    for bounded in (True, False):
        got = build_dimension(df, ["zip", "borough", "neighborhood"], "key", 10, ["line_no"], bounded=bounded)
        assert got.columns == ["key", "zip", "borough", "neighborhood"]
        assert sorted(tuple(r) for r in got.collect()) == want


def test_yearly_totals_skip_missing_and_give_zero_for_all_missing(spark):
    from starmart.plans.staging import staged_totals
    from starmart.sources.schemas import AIR_QUALITY

    nan = float("nan")
    rows = [(1, "NO2", "Neighborhood", "Elm", "1/5/2016", 2.0), (2, "NO2", None, "Elm", "01/09/2016", None),
            (3, "NO2", "Neighborhood", "Elm", "2/1/2016", nan), (4, "O3", "Neighborhood", "Oak", "6/1/2016", None),
            (5, "O3", "Neighborhood", "Oak", "6/2/2016", nan), (6, "O3", "Borough", "Oak", "6/2/2016", 9.0),
            (7, "O3", "Neighborhood", "Oak", "not a date", 5.0), (1, "NO2", "Neighborhood", "Elm", "1/5/2016", 2.0)]
    full = [(i, None, n, None, None, t, None, p, None, d, v, None, None) for i, n, t, p, d, v in rows]
    got = {(r.name, r.geo_place_name): r.data_value
           for r in staged_totals(spark.createDataFrame(full, AIR_QUALITY)).collect()}
    assert got == {("NO2", "Elm"): 2.0, ("O3", "Oak"): 0.0}


def test_drop_incomplete_drops_null_and_nan(spark):
    from starmart.operators import drop_incomplete

    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (None, 4.0)], "k int, v double")
    assert [r.k for r in drop_incomplete(df).collect()] == [1]
    assert sorted(r.k for r in drop_incomplete(df, ["v"]).collect() if r.k is not None) == [1]


def test_census_counts_add_up_when_both_censuses_report_a_zip_year(spark):
    from starmart.plans.staging import census_counts, tree_counts

    recent = spark.createDataFrame([(1, 20001, 2015), (2, 20001, 2015)], "tree_id long, zipcode long, year int")
    old = spark.createDataFrame([(9, 2015, 20001)], "objectid long, cen_year int, zipcode long")
    assert [tuple(r) for r in census_counts(recent, old).collect()] == [(20001, 2015, 3)]
    got = sorted((r.year, r.tree_count) for r in tree_counts(recent, old).collect())
    assert got == [(2015, 3), (2016, 3), (2017, 3), (2018, 3)]
