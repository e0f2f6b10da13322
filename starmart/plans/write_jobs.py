"""Jobs that store what they compute, taking (spark, root) like ``jobs``.

Output goes below the warehouse root (``session.warehouse_root``), into
folders named by a fresh run id, and is registered as catalog tables; each
job returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import publish
from starmart.plans.warehouse import Warehouse
from starmart.session import warehouse_root
from starmart.sources.exports import ExportTables

INGESTED_MEASUREMENT_COLUMNS = (
    "unique_id", "indicator_id", "name", "geo_type_name", "geo_place_name",
    "start_date", "year", "data_value", "published_at",
)


def _run(spark: SparkSession) -> publish.Run:
    return publish.Run(spark, warehouse_root(spark))


def ingest_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """Typed measurements (valid dates) stored partitioned by year; rows with a
    bad date or missing value go to a quarantine table."""
    wh = Warehouse(spark, root)
    run = _run(spark)
    stored, rejected = publish.ingest_measurements(wh, run)
    run.register("air_quality_quarantine", rejected)
    run.register("air_quality_typed", stored, "year IS NOT NULL")
    out = spark.table("air_quality_typed").select(*INGESTED_MEASUREMENT_COLUMNS)
    return out.withColumn("year", F.col("year").cast("int"))


def ingest_tree_census(spark: SparkSession, root: str) -> DataFrame:
    """Recent census, one row per tree with a parseable survey date, stored typed."""
    wh = Warehouse(spark, root)
    rows = wh.recent_trees.filter(F.col("created_date").isNotNull())
    run = _run(spark)
    run.register("tree_census_typed", run.write(rows, "ingest", "tree_census"))
    return spark.table("tree_census_typed")


def ingest_tree_census_old(spark: SparkSession, root: str) -> DataFrame:
    """Earlier census without placeholder years or zips, stored typed."""
    wh = Warehouse(spark, root)
    run = _run(spark)
    run.register("tree_census_old_typed", run.write(wh.old_trees, "ingest", "tree_census_old"))
    return spark.table("tree_census_old_typed")


def location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Build the location dimension and replace the catalog table with it."""
    run = _run(spark)
    run.register("location_dim", run.write(Warehouse(spark, root).location_dim, "star", "location_dim"))
    return spark.table("location_dim")


def indicator_dim(spark: SparkSession, root: str) -> DataFrame:
    """Build the air-quality dimension and replace the catalog table with it."""
    run = _run(spark)
    run.register("air_quality_dim", run.write(Warehouse(spark, root).indicator_dim, "star", "air_quality_dim"))
    return spark.table("air_quality_dim")


def publish_star(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four star tables and the CSV export; return the load audit."""
    return publish.publish_star(Warehouse(spark, root), warehouse_root(spark))


def rebuild_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole load from raw tables to the published star; return the fact."""
    return publish.rebuild_warehouse(Warehouse(spark, root), warehouse_root(spark))


def rebuild_from_exports(spark: SparkSession, exports: str, root: str) -> DataFrame:
    """The whole load from the CSV exports below ``exports``; stations and geocoder
    replies come from ``root``.  Returns the published fact."""
    return publish.rebuild_warehouse(Warehouse(spark, root, ExportTables(spark, exports, root)), warehouse_root(spark))


def publish_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every KPI table from one staging pass; return the audit rows."""
    return publish.publish_kpis(Warehouse(spark, root), warehouse_root(spark))
