"""Staged tables, dimensions and the fact against the reference SQL."""

from __future__ import annotations

import pytest

from starmart.plans import reference_sql as sql
from starmart.plans.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("staged_air_quality", sql.STAGE_AIR_QUALITY),
    ("location_dim", sql.LOCATION_DIM),
    ("indicator_dim", sql.INDICATOR_DIM),
    ("tree_counts", sql.STAGE_TREE_COUNTS),
    ("population", sql.STAGE_POPULATION),
    ("station_counts", sql.STAGE_STATION_COUNTS),
    ("fact", sql.BUILD_FACT),
]


@pytest.mark.parametrize("attr,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, raw_root, attr, query):
    wh = Warehouse(spark, raw_root)
    assert_same_rows(getattr(wh, attr), duck(raw_root), query)


def test_fact_grain_is_unique(spark, raw_root):
    fact = Warehouse(spark, raw_root).fact
    assert fact.count() == fact.select("location_id", "year", "air_quality_id").distinct().count()
