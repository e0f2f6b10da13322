"""Publishing the star schema and rebuilding the warehouse end to end.

Every run writes into fresh folders named by a run id.  Once all its tables
are written and checked, one entry in the publish log commits them, and only
then do the catalog names move, each in one step.  So a name can be read at any
moment.  A run that stops before its commit changes nothing; if it stops later,
the next run moves the names that are left before it does anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_mdy
from starmart.operators.keys import dense_row_ids
from starmart.plans import staging
from starmart.plans.fact import FACT_COLUMNS, FACT_KEY, build_fact, validate_fact
from starmart.plans.incremental import CommitLog
from starmart.plans.warehouse import Warehouse
from starmart.sources.catalog import require_rows
from starmart.sources.csv import write_csv
from starmart.session import new_run_id

STAR_TABLES = ("location_dim", "air_quality_dim", "date_dim", "air_quality_fact")
PUBLISHED_FACT_COLUMNS = ("id", *FACT_COLUMNS)


class FactCheckError(RuntimeError):
    """The fact broke a warehouse rule; nothing was published."""


class EmptyTableError(RuntimeError):
    """A written table came back empty; nothing was published."""


AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("column_count", T.IntegerType(), False),
])


def audit_written(spark: SparkSession, paths: dict[str, str]) -> list:
    """Row and column counts of written tables, read back from storage in one job."""
    counts = None
    columns = {}
    for name, path in paths.items():
        table = spark.read.parquet(path)
        columns[name] = len(table.columns)
        part = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return [(r.table_name, int(r.row_count), columns[r.table_name]) for r in counts.collect()]


class Run:
    """Output folders of one run below the warehouse root."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()

    def path(self, area: str, name: str) -> str:
        return f"{self.root}/{area}/{name}/run={self.run_id}"

    def write(self, df: DataFrame, area: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` once into this run's folder for ``name`` and return the path."""
        path = self.path(area, name)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def register(self, name: str, path: str, condition: str = "true") -> DataFrame:
        return point_name(self.spark, name, path, condition)


def point_name(spark: SparkSession, name: str, path: str, condition: str = "true") -> DataFrame:
    """Let catalog name ``name`` show the rows of the Parquet folder ``path`` that meet ``condition``, in one step.

    The name is a view, since the catalog can replace a view's text atomically but
    must drop a table before it creates the next.  Filters and column selections
    pass through it into the scan, those on partition columns too.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType not in ("VIEW", "TEMPORARY"):
        spark.sql(f"DROP TABLE {name}")  # a table of that name from elsewhere
    folder = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}` WHERE {condition}")
    return spark.table(name)


def publish_log(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, f"{root.rstrip('/')}/_published")


def show_committed(spark: SparkSession, root: str) -> None:
    """Point the catalog names of the star and the KPI tables at the last committed tables, as far as there are any."""
    log = publish_log(spark, root)
    for name in (*STAR_TABLES, *_kpi_builders()):
        if path := log.latest(name):
            point_name(spark, name, path)


def numbered_fact(fact: DataFrame) -> DataFrame:
    """The fact with ``id`` numbered densely from 0 in grain order."""
    return dense_row_ids(fact, FACT_KEY, "id", 0).select(*PUBLISHED_FACT_COLUMNS)


def check_fact(fact: DataFrame, location: DataFrame, indicator: DataFrame, dates: DataFrame) -> None:
    """Raise unless every warehouse rule holds for ``fact`` and its dimensions."""
    failed = [r for r in validate_fact(fact, location, indicator, dates).collect() if r.failures]
    if failed:
        raise FactCheckError(f"fact checks failed: {[(r.check_name, r.failures) for r in failed]}")


def publish_star(wh: Warehouse, root: str, run: Run | None = None) -> DataFrame:
    """Write the four star tables and the CSV export, point the catalog at
    them, and return one audit row per table (row and column counts read
    back after the write).  Fails, publishing nothing, when the fact breaks
    a rule or a written table is empty."""
    spark = wh.spark
    run = run or Run(spark, root)
    show_committed(spark, run.root)
    # Numbering checkpoints the fact, so the checks below and the writes read
    # that materialised copy instead of computing the fact again.
    fact = numbered_fact(wh.fact)
    check_fact(fact.drop("id"), wh.location_dim, wh.indicator_dim, wh.date_dim)
    paths = {
        "location_dim": run.write(wh.location_dim, "star", "location_dim"),
        "air_quality_dim": run.write(wh.indicator_dim, "star", "air_quality_dim"),
        "date_dim": run.write(wh.date_dim, "star", "date_dim"),
        "air_quality_fact": run.write(fact, "star", "air_quality_fact", partition_by=("year",)),
    }
    audit = audit_written(spark, paths)
    empty = [name for name, rows, _ in audit if rows == 0]
    if empty:
        raise EmptyTableError(f"written tables are empty, nothing was published: {empty}")
    stored = spark.read.parquet(paths["air_quality_fact"]).select(*PUBLISHED_FACT_COLUMNS)
    write_csv(stored, run.path("exports", "air_quality_fact_csv"))
    FactByYear(spark, run.root).write(stored.select(*FACT_COLUMNS), full=True)
    log = publish_log(spark, run.root)
    log.commit(log.next_seq(), {**paths, "air_quality_fact_csv": run.path("exports", "air_quality_fact_csv")})
    show_committed(spark, run.root)
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def ingest_measurements(wh: Warehouse, run: Run) -> tuple[str, str]:
    """Write the distinct measurements, and from there those that can't be used with the reason; return both paths.

    So the export is read and cleared of copies once.  Rows without a usable date have no ``year``.
    """
    stored = run.write(wh.measurements, "ingest", "air_quality", partition_by=("year",))
    rejected = staging.rejected_measurements(wh.spark.read.parquet(stored))
    return stored, run.write(rejected, "ingest", "air_quality_quarantine")


def stage_to_run(wh: Warehouse, run: Run) -> Warehouse:
    """Ingest and stage every input into this run's folders, then return a
    warehouse whose staged tables are read back from them (the lineage of
    later steps starts at the written tables)."""
    spark = wh.spark
    require_rows(wh.raw.stations.select("station_id"), "station extract")
    measurements, _ = ingest_measurements(wh, run)
    written = {
        "staged_air_quality": run.write(
            staging.yearly_totals(spark.read.parquet(measurements).select(
                "unique_id", "year", "name", "geo_type_name", "geo_place_name", "data_value")),
            "staging", "stage_air_quality"),
        "tree_counts": run.write(wh.tree_counts, "staging", "stage_tree_counts"),
        "population": run.write(wh.population, "staging", "stage_population"),
        "station_counts": run.write(wh.station_counts, "staging", "stage_station_counts"),
        "location_dim": run.write(wh.location_dim, "staging", "location_dim"),
    }
    staged = Warehouse(spark, wh.root, wh.raw)
    for attr, path in written.items():
        setattr(staged, attr, spark.read.parquet(path))
    staged.indicator_dim = spark.read.parquet(run.write(staged.indicator_dim, "staging", "indicator_dim"))
    return staged


def rebuild_warehouse(wh: Warehouse, root: str) -> DataFrame:
    """Run ingest, staging, dimensions, fact and publishing; return the published fact."""
    run = Run(wh.spark, root)
    staged = stage_to_run(wh, run)
    publish_star(staged, root, run)
    return wh.spark.table("air_quality_fact").select(*PUBLISHED_FACT_COLUMNS)


def published_fact(spark: SparkSession) -> DataFrame:
    return spark.table("air_quality_fact").select(*PUBLISHED_FACT_COLUMNS).withColumn(
        "year", F.col("year").cast("int"))


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows, each as often; either is computed once."""
    both = a.withColumn("_surplus", F.lit(1)).union(b.withColumn("_surplus", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_surplus").alias("_surplus")).filter("_surplus <> 0").isEmpty()


class FactByYear:
    """The fact (without ids) stored as one folder per year.

    A commit log maps each year to its current folder: a full write replaces
    the whole mapping, a partial write replaces only the years it holds.
    Nothing is overwritten or deleted; superseded folders stay until an
    operator expires them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, f"{root.rstrip('/')}/star/air_quality_fact_by_year")

    def current(self) -> dict[int, str]:
        paths: dict[int, str] = {}
        # A write's "full" entry comes before its years, whatever order the log has them in.
        for row in sorted(self.log.rows(), key=lambda r: (r.seq, r.kind != "full")):
            if row.kind == "full":
                paths = {}
            elif row.kind.startswith("year:"):
                paths[int(row.kind[5:])] = row.path
        return paths

    def write(self, fact: DataFrame, full: bool) -> None:
        seq = self.log.next_seq()
        folder = self.log.fresh_path("years", seq)
        fact.withColumn("part_year", F.col("year")).write.partitionBy("part_year").parquet(folder)
        years = [r.part_year for r in self.spark.read.schema("part_year int").parquet(folder).distinct().collect()]
        entries = {"full": folder} if full else {}
        entries.update({f"year:{y}": f"{folder}/part_year={y}" for y in years})
        if entries:  # new rows may touch only years that the fact doesn't cover
            self.log.commit(seq, entries)

    def read(self) -> DataFrame:
        paths = list(self.current().values())
        if not paths:
            raise RuntimeError("no fact has been stored yet")
        return self.spark.read.parquet(*paths).select(*FACT_COLUMNS)


def refresh_fact_years(wh: Warehouse, root: str, new_rows: DataFrame) -> DataFrame:
    """Bring the published fact up to date after ``new_rows`` were merged into
    the staged totals that ``wh`` reads.

    The touched years are those of the new rows' parseable start dates.  When
    the dimensions are unchanged, only those years of the stored fact are
    replaced (``FactByYear``: new folders for the touched years, committed in
    one log row, so rerunning after a stop commits the same content once);
    the published, id-numbered fact is then produced from the stored one.  When a dimension changed (a new
    indicator or zip, or keys that moved), all four tables are republished.
    Returns the published fact.
    """
    spark = wh.spark
    show_committed(spark, root)
    location, indicator = spark.table("location_dim"), spark.table("air_quality_dim")
    if not (_same_rows(location, wh.location_dim) and _same_rows(indicator, wh.indicator_dim)):
        publish_star(wh, root)
        return published_fact(spark)
    touched = new_rows.select(F.year(parse_mdy("start_date")).alias("year")).filter("year IS NOT NULL").distinct()
    years = [r.year for r in touched.collect()]  # calendar years, so a few dozen at most
    # The published dimensions are the same as those of ``wh``, and already computed.
    rows = build_fact(wh.staged_air_quality.filter(F.col("year").isin(years)), location, indicator,
                      wh.tree_counts, wh.station_counts, wh.population).checkpoint()
    check_fact(rows, location, indicator, wh.date_dim)
    store = FactByYear(spark, root)
    store.write(rows, full=False)
    base = store.read()
    run = Run(spark, root)
    path = run.write(numbered_fact(base), "star", "air_quality_fact", partition_by=("year",))
    export = run.path("exports", "air_quality_fact_csv")
    write_csv(spark.read.parquet(path).select(*PUBLISHED_FACT_COLUMNS), export)
    log = publish_log(spark, root)
    log.commit(log.next_seq(), {"air_quality_fact": path, "air_quality_fact_csv": export})
    show_committed(spark, root)
    return published_fact(spark)


def _kpi_builders():
    from starmart.plans import kpis

    return {
        "kpi_pollution_yoy": kpis.pollution_yoy,
        "kpi_trees_by_borough": kpis.trees_by_borough,
        "kpi_population_by_borough": kpis.population_by_borough,
        "kpi_stations_by_borough": kpis.stations_by_borough,
        "kpi_traffic_by_borough": kpis.traffic_by_borough,
        "kpi_healthy_trees_by_zip": kpis.healthy_trees_by_zip,
        "kpi_population_by_zip": kpis.population_by_zip,
        "kpi_factor_association": kpis.factor_association,
    }


def publish_kpis(wh: Warehouse, root: str) -> DataFrame:
    """Stage the raw tables once, compute every KPI table from the staged
    copies and publish them as catalog tables; return their audit rows.

    Each KPI alone would scan and deduplicate the raw exports again; here the
    expensive part runs once per refresh and the KPIs read small, written
    tables.  Once all are written, one log entry commits them; a run that stops
    while names move is completed by the next (see ``show_committed``).
    """
    spark = wh.spark
    run = Run(spark, root)
    show_committed(spark, run.root)
    staged = stage_to_run(wh, run)
    staged.recent_trees = spark.read.parquet(run.write(wh.recent_trees, "staging", "recent_trees"))
    paths = {name: run.write(build(staged), "kpis", name) for name, build in _kpi_builders().items()}
    audit = audit_written(spark, paths)
    log = publish_log(spark, run.root)
    log.commit(log.next_seq(), paths)
    show_committed(spark, run.root)
    return spark.createDataFrame(audit, AUDIT_SCHEMA)
