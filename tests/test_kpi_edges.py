"""KPI and ranking rules on small hand-built levels."""

from __future__ import annotations

import tempfile

import pytest

from starmart.plans import analysis, kpis
from starmart.plans.publish import Run
from starmart.plans.warehouse import Warehouse
from tests.conftest import data_dir


def _wh(spark, levels, pairs):
    wh = Warehouse(spark, data_dir("sf0.001"))
    wh.neighborhood_levels = spark.createDataFrame(levels, "neighborhood string, name string, year int, level double")
    wh.location_dim = spark.createDataFrame(
        [(1000 + i, 30000 + i, b, n) for i, (n, b) in enumerate(pairs)],
        "location_id long, zip long, borough string, neighborhood string")
    return wh


def test_yoy_gap_year_and_zero_prior_give_null(spark):
    levels = [("A", "NO2", 2013, 4.0), ("A", "NO2", 2015, 6.0), ("A", "NO2", 2016, 9.0),
              ("A", "O3", 2014, 0.0), ("A", "O3", 2015, 2.0), ("B", "O3", 2015, 4.0)]
    wh = _wh(spark, levels, [("A", "North"), ("B", "North")])
    got = {(r.name, r.year): (r.level, r.change, r.pct_change) for r in kpis.pollution_yoy(wh).collect()}
    assert got[("NO2", 2015)] == (6.0, None, None)          # 2014 missing: no change
    assert got[("NO2", 2016)] == (9.0, 3.0, 0.5)
    assert got[("O3", 2015)] == (3.0, 3.0, None)             # mean of 2 and 4; prior level 0
    assert ("O3", 2014) not in got and ("NO2", 2013) not in got


def test_worst_neighborhoods_breaks_ties_by_name(spark):
    levels = [(n, "NO2", 2016, v) for n, v in [("C", 5.0), ("A", 5.0), ("B", 7.0), ("D", 1.0)]]
    wh = _wh(spark, levels, [("A", "N"), ("B", "N"), ("C", "N"), ("D", "N")])
    got = [(r.rank, r.neighborhood) for r in analysis.worst_neighborhoods(wh, k=3).orderBy("rank").collect()]
    assert got == [(1, "B"), (2, "A"), (3, "C")]


def test_rank_in_borough_is_dense_and_counts_each_borough(spark):
    levels = [(n, "NO2", 2016, v) for n, v in [("A", 5.0), ("B", 5.0), ("C", 3.0)]]
    wh = _wh(spark, levels, [("A", "N"), ("B", "N"), ("C", "N"), ("C", "S")])
    got = {(r.borough, r.neighborhood): r.rank for r in analysis.pollution_rank_in_borough(wh).collect()}
    assert got == {("N", "A"): 1, ("N", "B"): 1, ("N", "C"): 2, ("S", "C"): 1}


def test_traffic_counts_a_neighborhood_in_both_boroughs(spark):
    levels = [("A", "Traffic density index", 2016, 10.0), ("B", "Traffic density index", 2016, 20.0),
              ("A", "NO2", 2016, 99.0)]
    wh = _wh(spark, levels, [("A", "N"), ("B", "N"), ("A", "S")])
    got = {(r.borough, r.name): r.level for r in kpis.traffic_by_borough(wh).collect()}
    assert got == {("N", "Traffic density index"): 15.0, ("S", "Traffic density index"): 10.0}


def test_replacing_a_table_leaves_only_the_new_rows(spark):
    run_root = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    first = Run(spark, run_root)
    first.register("replace_check", first.write(spark.range(10), "star", "replace_check"))
    second = Run(spark, run_root)
    second.register("replace_check", second.write(spark.range(3), "star", "replace_check"))
    assert spark.table("replace_check").count() == 3


def test_trend_slope_and_fit(spark):
    levels = [("A", "NO2", y, 2.0 * (y - 2010) + 1.0) for y in (2010, 2012, 2015)] + [("B", "NO2", 2011, 1.0)]
    wh = _wh(spark, levels, [("A", "N"), ("B", "N")])
    rows = analysis.pollution_trend(wh).collect()
    assert len(rows) == 1 and rows[0].n_years == 3
    assert rows[0].slope == pytest.approx(2.0) and rows[0].fit_2010 == pytest.approx(1.0)


def test_load_audit_counts_catalog_tables(spark):
    from starmart.sources.catalog import load_audit

    run = Run(spark, tempfile.mkdtemp(prefix="warehouse-", dir="/tmp"))
    run.register("audit_a", run.write(spark.range(4).selectExpr("id", "id * 2 AS x"), "star", "audit_a"))
    run.register("audit_b", run.write(spark.range(2), "star", "audit_b"))
    got = sorted(tuple(r) for r in load_audit(spark, ["audit_a", "audit_b"]).collect())
    assert got == [("audit_a", 4, 2), ("audit_b", 2, 1)]
