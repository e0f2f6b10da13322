"""Every job with an exact answer against its reference SQL (DuckDB).

Runs over the smallest sample and over the odd copy (nulls, repeated rows,
repeated keys).  Streaming jobs and the per-year refresh have their own
tests, since they need their input delivered in parts.
"""

from __future__ import annotations

import pytest

from starmart.plans import jobs, write_jobs
from starmart.plans.reference_sql import BY_QUERY
from tests.compare import assert_same_rows
from tests.conftest import duck

SEPARATE = {"refresh_fact_years"}
NAMES = sorted(n for n in BY_QUERY if not n.startswith("stream_") and n not in SEPARATE)
WRITING = {"location_dim", "indicator_dim", "ingest_air_quality", "ingest_tree_census", "publish_kpis",
           "ingest_tree_census_old", "publish_star", "rebuild_warehouse"}


def job(name: str):
    return getattr(write_jobs if name in WRITING else jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, raw_root, name):
    assert_same_rows(job(name)(spark, raw_root), duck(raw_root), BY_QUERY[name])


@pytest.mark.parametrize("name", ["build_fact", "rebuild_warehouse", "worst_neighborhoods", "classify_postcodes"])
def test_column_names_and_types(spark, raw_root, name):
    df = job(name)(spark, raw_root)
    rel = duck(raw_root).sql(BY_QUERY[name])
    assert df.columns == list(rel.columns)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    duck_types = [str(t) for t in rel.types]
    mapping = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date"}
    assert spark_types == [mapping.get(t, t) for t in duck_types]
