"""Incremental upkeep: merge new batches instead of rebuilding.

State lives in Parquet folders under one store location.  Each merge writes
its output to fresh, uniquely named folders and then appends one row to a
commit log; readers only see folders named by committed log rows.  A merge
that stops part way therefore leaves nothing visible, and running it again
commits once.

* ``MeasurementTotals`` keeps the staged yearly totals current as batches of
  measurements arrive; the ids already merged are recorded in one dataset
  partitioned by year and batch tag (only committed tags are read).
* ``StationLookup`` keeps the latest successful geocoder reply per station.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import utc_date
from starmart.functions.values import exact_sum
from starmart.plans import geocoding, staging

_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
])


class LogRow:
    __slots__ = ("seq", "kind", "path")

    def __init__(self, seq: int, kind: str, path: str):
        self.seq, self.kind, self.path = seq, kind, path


class CommitLog:
    """An append-only log of (seq, kind, path) rows naming committed folders."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log_path = f"{self.location}/_commits"
        self._rows: list | None = None

    def rows(self) -> list:
        """Committed rows in order; read once, then kept current by ``commit``
        (one writer owns a store at a time)."""
        if self._rows is None:
            try:
                log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
                self._rows = [tuple(r) for r in log.orderBy("seq").collect()]
            except Exception as err:  # no log yet
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._rows = []
        return [LogRow(*r) for r in self._rows]

    def next_seq(self) -> int:
        rows = self.rows()
        return (max(r.seq for r in rows) + 1) if rows else 0

    def fresh_path(self, kind: str, seq: int) -> str:
        return f"{self.location}/{kind}/seq={seq}-{uuid.uuid4().hex[:12]}"

    def commit(self, seq: int, entries: dict[str, str]) -> None:
        rows = [(seq, kind, path) for kind, path in entries.items()]
        # From an Arrow table, so that no Python worker has to start for these few rows.
        table = pa.table(dict(zip(_LOG_SCHEMA.names, zip(*rows))))
        self.spark.createDataFrame(table, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self.rows()
        self._rows.extend(rows)

    def paths(self, kind: str) -> list[str]:
        return [r.path for r in self.rows() if r.kind == kind]

    def latest(self, kind: str) -> str | None:
        paths = self.paths(kind)
        return paths[-1] if paths else None


_TOTALS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("geo_place_name", T.StringType(), True),
    T.StructField("data_value", T.DoubleType(), True),
])


class MeasurementTotals:
    """Staged yearly totals kept current by merging measurement batches.

    Rows repeated under one unique_id, in one batch or across batches, count
    once; merging the same batch again changes nothing; a late row updates
    the total of its own year.  After every row has been merged the totals
    equal the staged totals of a full rebuild, whatever the batching.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.log = CommitLog(spark, location)

    def totals(self) -> DataFrame:
        path = self.log.latest("totals")
        if path is None:
            return self.spark.createDataFrame([], _TOTALS_SCHEMA)
        return self.spark.read.parquet(path).select("year", "name", "geo_place_name", "data_value")

    def merged_ids(self) -> DataFrame | None:
        """Ids of committed batches; uncommitted batch folders are pruned away."""
        tags = self.log.paths("ids")
        if not tags:
            return None
        ids = self.spark.read.parquet(f"{self.log.location}/ids")
        return ids.filter(F.col("batch").isin(tags))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge one batch of raw measurement rows; returns the new totals."""
        rows = staging.distinct_measurements(
            batch, ["name", "geo_type_name", "geo_place_name", "start_date", "data_value"])
        rows = rows.filter(F.col("year").isNotNull()).select(
            "unique_id", "year", "name", "geo_type_name", "geo_place_name", "data_value")
        seen = self.merged_ids()
        # With ids to compare, the batch's rows are needed for their years and then for the comparison.
        # Those go to disk, which leaves the memory to the comparison.
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK if seen is None else StorageLevel.DISK_ONLY)
        new_rows = rows
        try:
            if seen is not None:
                # Copies share their year, so only the batch's years can hold them:
                # partition pruning reads just those years of the recorded ids.
                years = [r.year for r in rows.select("year").distinct().collect()]
                seen = seen.filter(F.col("year").isin(years)).select("unique_id", "year")
                new_rows = rows.join(seen, ["unique_id", "year"], "left_anti").persist()
            if new_rows.isEmpty():
                return self.totals()
            delta = staging.yearly_totals(new_rows)
            merged = (
                self.totals().unionByName(delta)
                .groupBy("year", "name", "geo_place_name")
                .agg(exact_sum("data_value").alias("data_value"))
            )
            seq = self.log.next_seq()
            batch_tag = f"{seq}-{uuid.uuid4().hex[:12]}"
            totals_path = self.log.fresh_path("totals", seq)
            merged.write.parquet(totals_path)
            # The ids go last: Spark drops kept rows that were derived from a folder once something is written
            # there, so anything that used new_rows afterwards would read and compare the batch again.
            (new_rows.select("unique_id", "year", F.lit(batch_tag).alias("batch"))
             .write.mode("append").partitionBy("year", "batch").parquet(f"{self.log.location}/ids"))
            self.log.commit(seq, {"ids": batch_tag, "totals": totals_path})
        finally:
            new_rows.unpersist()
            rows.unpersist()
        return self.totals()


def publication_batches(air_quality: DataFrame, years_per_batch: int = 1) -> list[tuple]:
    """Half-open [start, end) publication intervals covering every published_at,
    each ``years_per_batch`` UTC calendar years long, in time order.

    Only the distinct publication years reach the driver (a few dozen rows).
    """
    years = [r.y for r in air_quality.select(F.year(utc_date("published_at")).alias("y")).distinct().collect()
             if r.y is not None]
    if not years:
        return []
    first, last = min(years), max(years)
    starts = range(first, last + 1, years_per_batch)
    edge = lambda y: dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc)
    return [(edge(y), edge(y + years_per_batch)) for y in starts]


def merge_in_batches(spark: SparkSession, air_quality: DataFrame, location: str,
                     batches: list[tuple]) -> DataFrame:
    """Merge ``air_quality`` rows batch by batch (by published_at interval), in order."""
    store = MeasurementTotals(spark, location)
    for start, end in batches:
        batch = air_quality.filter((F.col("published_at") >= F.lit(start)) & (F.col("published_at") < F.lit(end)))
        store.merge(batch)
    return store.totals()


class StationLookup:
    """Per-station latest successful geocoder reply, merged batch by batch."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.log = CommitLog(spark, location)

    def table(self) -> DataFrame | None:
        path = self.log.latest("lookup")
        return self.spark.read.parquet(path) if path else None

    def merge(self, replies: DataFrame) -> DataFrame:
        merged = geocoding.merge_station_replies(self.table(), replies)
        seq = self.log.next_seq()
        path = self.log.fresh_path("lookup", seq)
        merged.write.parquet(path)
        self.log.commit(seq, {"lookup": path})
        return self.table()
