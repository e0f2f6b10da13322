"""Physical plans and restart behaviour of the flagship jobs."""

from __future__ import annotations

import tempfile

import pytest

from starmart.plans import jobs, publish
from starmart.plans.warehouse import Warehouse
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_cartesian_product_or_python(spark):
    plan = _plan(jobs.build_fact(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_measurement_scan_is_pruned_and_filtered(spark):
    df = jobs.stage_air_quality(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "message" not in plan and "measure_info" not in plan
    assert "Borough" in plan  # the borough filter reaches the scan


def test_stopped_publish_keeps_previous_tables_and_rerun_publishes_once(spark):
    root = data_dir("sf0.001")
    wh_root = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    publish.rebuild_warehouse(Warehouse(spark, root), wh_root)
    before = sorted(tuple(r) for r in publish.published_fact(spark).collect())
    broken = Warehouse(spark, root)
    broken.fact = broken.fact.unionByName(broken.fact.limit(1))
    with pytest.raises(publish.FactCheckError):
        publish.publish_star(broken, wh_root)
    assert sorted(tuple(r) for r in publish.published_fact(spark).collect()) == before
    publish.rebuild_warehouse(Warehouse(spark, root), wh_root)
    assert sorted(tuple(r) for r in publish.published_fact(spark).collect()) == before


@pytest.mark.parametrize("step", range(4))
def test_a_stop_while_names_move_leaves_a_readable_fact_that_the_next_run_completes(spark, monkeypatch, step):
    wh, root = Warehouse(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    publish.publish_star(wh, root)
    whole = sorted(map(tuple, publish.published_fact(spark).collect()))
    smaller = Warehouse(spark, data_dir("sf0.001"))
    smaller.fact = wh.fact.filter("year < 2014")
    point, moved = publish.point_name, []

    def stopping(spark, name, path):
        if len(moved) == 4 + step:  # the first four confirm the tables before
            raise KeyboardInterrupt
        moved.append(name)
        return point(spark, name, path)

    monkeypatch.setattr(publish, "point_name", stopping)
    with pytest.raises(KeyboardInterrupt):
        publish.publish_star(smaller, root)
    monkeypatch.undo()
    assert sorted(map(tuple, publish.published_fact(spark).collect())) == whole
    publish.show_committed(spark, root)
    assert {r[2] for r in publish.published_fact(spark).collect()} == {y for y in {r[2] for r in whole} if y < 2014}


def test_fact_is_identical_under_any_partitioning(spark):
    root = data_dir("odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in jobs.pollution_rank_in_borough(spark, root).collect()))
            results.append(sorted(tuple(r) for r in jobs.build_fact(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]


def test_published_kpi_tables_match_their_queries(spark):
    from starmart.plans.reference_sql import BY_QUERY
    from tests.compare import assert_same_rows
    from tests.conftest import duck

    root = data_dir("sf0.001")
    wh_root = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    audit = publish.publish_kpis(Warehouse(spark, root), wh_root).collect()
    assert len(audit) == 8
    for row in audit:
        assert_same_rows(spark.table(row.table_name), duck(root), BY_QUERY[row.table_name])


def test_command_line_runs_a_job_and_writes_its_result(spark):
    from starmart.__main__ import main

    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/stations"
    assert main(["kpi_stations_by_borough", root, "--output", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.kpi_stations_by_borough(spark, root).collect())


def test_kpi_tables_move_together_even_after_a_stop(spark, monkeypatch):
    root, point, moved = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp"), publish.point_name, []
    wh = Warehouse(spark, data_dir("sf0.001"))
    small = {name: (lambda wh, name=name: wh.date_dim.limit(len(name) % 5)) for name in publish._kpi_builders()}
    monkeypatch.setattr(publish, "_kpi_builders", lambda: small)
    monkeypatch.setattr(publish, "stage_to_run", lambda wh, run: Warehouse(spark, wh.root))
    publish.publish_kpis(wh, root)
    small |= {name: lambda wh: wh.date_dim for name in small}

    def stopping(spark, name, path):
        if len(moved) == len(small) + 3:  # the first ones confirm the tables before
            raise KeyboardInterrupt
        moved.append(name)
        return point(spark, name, path)

    monkeypatch.setattr(publish, "point_name", stopping)
    with pytest.raises(KeyboardInterrupt):
        publish.publish_kpis(wh, root)
    monkeypatch.setattr(publish, "point_name", point)
    publish.show_committed(spark, root)
    assert {spark.table(name).count() for name in small} == {wh.date_dim.count()}
