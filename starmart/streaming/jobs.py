"""Structured Streaming versions of the staging jobs.

Every job reads a folder of Parquet files as a stream with the table's
declared schema, keeps its state in a checkpoint folder, and upserts the
keys each micro-batch changed into a table (``UpsertSink``).  ``run_stream``
processes what is available (``availableNow``) and stops, so a scheduled
run picks up new files where the previous one ended; restarting with the
same checkpoint folder and table location neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mdy, parse_padded_mdy, utc_month_start
from starmart.functions.values import exact_sum, nan_to_null
from starmart.operators.filters import filter_not_equal
from starmart.session import ROCKSDB
from starmart.sources.schemas import AIR_QUALITY, GEOCODE_RESPONSES, TREE_CENSUS
from starmart.streaming.alerts import ALERTS, PostcodeAlerts
from starmart.streaming.sink import UpsertSink


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream job reads, keeps its checkpoint, and stores its table."""

    source: str
    checkpoint: str
    table: str
    files_per_batch: int | None = None  # cap on new files per micro-batch; None takes all
    state_partitions: int | None = None  # parts that a new checkpoint's state has; None takes spark.sql.shuffle.partitions


def read_stream(spark: SparkSession, schema, paths: StreamPaths) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if paths.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", paths.files_per_batch)
    return reader.parquet(paths.source)


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Settings for the state of a stream that is started inside; the session has its own again afterwards.

    Every micro-batch commits every part of the state, also those without new rows.  RocksDB keeps
    the state on disk, so that it can outgrow the executors' memory, and all parts on an executor
    share one bounded cache.  The rows of the state are not counted, which would look up every new
    key once more.  A checkpoint that exists already keeps its number of parts and its store."""
    store = "spark.sql.streaming.stateStore"
    wanted = {f"{store}.providerClass": ROCKSDB, f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
              f"{store}.rocksdb.boundedMemoryUsage": "true", f"{store}.rocksdb.trackTotalNumberOfRows": "false"}
    if partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_stream(rows: DataFrame, paths: StreamPaths, keys: list[str], part: Column | None = None) -> DataFrame:
    """Run an update-mode query into an upsert table until the input is drained.

    A batch rewrites only the parts of the table that it changes (see ``UpsertSink``)."""
    sink = UpsertSink(rows.sparkSession, paths.table, keys, part)
    with _state_settings(rows.sparkSession, paths.state_partitions):
        query = (rows.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
                 .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    table = sink.table()
    if table is None:
        return rows.sparkSession.createDataFrame([], rows.schema)
    return table


def _distinct_measurements(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a measurement, however late they come.

    There is no watermark, since it would drop every row that arrives behind
    it, not only copies.  The ids seen are kept as state, on disk with RocksDB.
    """
    return stream.dropDuplicates(["unique_id"])


def measurement_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Yearly totals per (year, name, place), kept current as measurements arrive.

    A late measurement (published long after its period) still adds to its
    own year: the totals are keyed by the measurement year, not by arrival.
    """
    rows = _distinct_measurements(read_stream(spark, AIR_QUALITY, paths))
    rows = rows.select(F.year(parse_mdy("start_date")).cast("int").alias("year"), "name", "geo_type_name",
                       "geo_place_name", nan_to_null("data_value").alias("data_value"))
    usable = filter_not_equal(rows.filter(F.col("year").isNotNull()), "geo_type_name", "Borough")
    totals = usable.groupBy("year", "name", "geo_place_name").agg(
        F.coalesce(exact_sum("data_value"), F.lit(0.0)).alias("data_value"))
    return run_stream(totals, paths, ["year", "name", "geo_place_name"], F.col("year"))


def publication_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Measurements published per UTC calendar month and indicator, with their value sum."""
    rows = _distinct_measurements(read_stream(spark, AIR_QUALITY, paths))
    monthly = rows.groupBy(utc_month_start("published_at").alias("window_start"), "name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        exact_sum(nan_to_null("data_value")).alias("value_sum"))
    return run_stream(monthly, paths, ["window_start", "name"], F.year("window_start"))


def late_dropping_totals(spark: SparkSession, paths: StreamPaths, lateness: str = "730 days") -> DataFrame:
    """Yearly totals with a watermark on the measurement year.

    The event time of a row is the first instant of its measurement year.
    Once the stream has seen measurement years ``lateness`` beyond a year,
    that year's total is final and rows for it are dropped as too late.
    Output: year, name, geo_place_name, data_value.
    """
    stream = read_stream(spark, AIR_QUALITY, paths)
    start = parse_mdy("start_date")
    rows = stream.select(
        "unique_id", F.to_timestamp(F.trunc(start, "year")).alias("year_start"), "name", "geo_type_name",
        "geo_place_name", nan_to_null("data_value").alias("data_value"),
    ).filter(F.col("year_start").isNotNull())
    rows = filter_not_equal(rows, "geo_type_name", "Borough").withWatermark("year_start", lateness)
    rows = rows.dropDuplicates(["unique_id", "year_start"])
    totals = rows.groupBy("year_start", "name", "geo_place_name").agg(
        F.coalesce(exact_sum("data_value"), F.lit(0.0)).alias("data_value"))
    out = run_stream(totals, paths, ["year_start", "name", "geo_place_name"], F.year("year_start"))
    return out.select(F.year("year_start").cast("int").alias("year"), "name", "geo_place_name", "data_value")


def geocode_latest(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each station's latest successful reply; an older reply arriving later
    never replaces a newer one (the state keeps the maximum)."""
    replies = read_stream(spark, GEOCODE_RESPONSES, paths)
    ok = replies.filter((F.col("http_status") == 200) & F.col("response").isNotNull())
    latest = ok.groupBy("station_id").agg(F.max_by(
        F.struct("request_id", "requested_at", F.col("response.address.postcode").alias("postcode")),
        F.struct("requested_at", "request_id")).alias("_r"))
    rows = latest.select("station_id", "_r.request_id", "_r.requested_at", "_r.postcode")
    return run_stream(rows, paths, ["station_id"])


def tree_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Distinct surveyed trees per (zip, survey year) as census records arrive."""
    trees = read_stream(spark, TREE_CENSUS, paths).select("tree_id", "created_at", "zipcode")
    trees = trees.dropDuplicates(["tree_id"])
    rows = trees.select(F.col("zipcode").alias("zip"),
                        F.year(parse_padded_mdy("created_at")).cast("int").alias("year"), "tree_id")
    rows = rows.filter(F.col("zip").isNotNull() & F.col("year").isNotNull())
    counts = rows.groupBy("zip", "year").agg(F.count("tree_id").cast("long").alias("tree_count"))
    return run_stream(counts, paths, ["zip", "year"], F.col("year"))


def postcode_changes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One alert for each reply that moves a station to another postcode, or takes its postcode away."""
    alerts = PostcodeAlerts(spark, paths.table)
    query = (read_stream(spark, GEOCODE_RESPONSES, paths).writeStream.option("checkpointLocation", paths.checkpoint)
             .foreachBatch(alerts).trigger(availableNow=True).start())
    query.awaitTermination()
    raised = alerts.table()
    return spark.createDataFrame([], ALERTS) if raised is None else raised
