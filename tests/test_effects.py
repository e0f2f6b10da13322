"""Effects within units and the caller's choice of yearly figure, on small built rows."""

from __future__ import annotations

import numpy as np

from starmart.operators.stats import within_effects
from starmart.plans import staging
from starmart.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_within_effects_equal_a_fit_with_an_intercept_for_each_unit_and_period(spark):
    rng = np.random.default_rng(3)
    rows = [("a", u, t, float(rng.normal() + 3 * u - t), int(rng.integers(0, 9000)), int(rng.integers(0, 50)))
            for u in range(6) for t in range(2010, 2015) if (u + t) % 7]
    # In group b the second regressor moves with the periods only, so nothing can be told.
    rows += [("b", u, t, 1.0 * u * t, int(rng.integers(0, 9)), t) for u in range(3) for t in range(2010, 2014)]
    df = spark.createDataFrame(rows, "name string, unit long, year int, y double, p long, q long")
    got = {(r.name, r.term): r for r in within_effects(df, "name", "unit", "year", "y", ["p", "q"]).collect()}
    own = [r for r in rows if r[0] == "a"]
    design = np.array([[r[4], r[5], *[r[1] == u for u in range(6)], *[r[2] == t for t in range(2010, 2015)]] for r in own], float)
    want = np.linalg.lstsq(design, np.array([r[3] for r in own]), rcond=None)[0]
    assert np.allclose([got["a", "p"].coefficient, got["a", "q"].coefficient], want[:2], rtol=1e-6)
    assert got["a", "p"].n == len(own) and got["a", "p"].units == 6
    assert got["b", "p"].coefficient is None and got["b", "q"].coefficient is None


def test_fact_by_sum_without_extra_keys_is_the_fact(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, wh.fact_by(staging.total, ()).collect())) == sorted(map(tuple, wh.fact.collect()))


def test_mean_per_season_skips_missing_values(spark):
    row = lambda i, period, value: (i, "ozone", "Neighborhood", "Hill", "1/1/2014", value, period)
    rows = [row(1, "Summer", 1.0), row(1, "Summer", 1.0), row(2, "Summer", 4.0), row(3, "Summer", None),
            row(4, "Winter", float("nan"))]
    df = spark.createDataFrame(rows, "unique_id long, name string, geo_type_name string, geo_place_name string, "
                                     "start_date string, data_value double, time_period string")
    assert [(r.time_period, r.data_value) for r in staging.staged_totals(df, staging.mean, ["time_period"]).collect()] \
        == [("Summer", 2.5)]
    assert [r.data_value for r in staging.staged_totals(df).collect()] == [5.0]
