"""History of the geocoder's answers: each station's postcode over time, and when the geocoder was down.

A station's postcode holds from the reply that first gave it until the next reply that gives
another.  ``PostcodeHistory`` stores these ranges and keeps them current as replies arrive, in
any order and however often: a late reply may split a range, and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import timeline
from starmart.operators.dedupe import distinct_by_copy_key, first_per_key
from starmart.plans.incremental import CommitLog

#: Stations are dealt into so many parts of the store, and a merge rewrites those with new replies.
PARTS = 64
RANGE_COLUMNS = ("station_id", "valid_from", "valid_to", "postcode", "replies")
OUTAGE_GAP_SECONDS = 3600


def counted_replies(geocode_responses: DataFrame) -> DataFrame:
    """Successful replies, one for each station and moment: (station_id, requested_at, request_id, postcode)."""
    ok = geocode_responses.where((F.col("http_status") == 200) & F.col("response").isNotNull()).select(
        "station_id", "requested_at", "request_id", F.col("response.address.postcode").alias("postcode"))
    return latest_request(ok)


def latest_request(replies: DataFrame) -> DataFrame:
    """Of replies to one station at one moment the one with the greatest request_id."""
    return first_per_key(replies, ["station_id", "requested_at"], "request_id", last=True)


def postcode_ranges(replies: DataFrame) -> DataFrame:
    """Gapless ranges of equal postcodes from counted replies (see ``RANGE_COLUMNS``); the last has no valid_to."""
    rows = replies.select("station_id", F.col("requested_at").alias("valid_from"), "postcode", F.lit(1).cast("long").alias("replies"))
    runs = timeline.successive_runs(rows, "station_id", "valid_from", "postcode", "replies")
    following = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return runs.withColumn("valid_to", following).select(*RANGE_COLUMNS)


class PostcodeHistory:
    """The stored ranges of all stations, kept current by merging replies.

    Beside the ranges the store holds the replies that count, as a late reply can only be placed
    among them.  Each part has a folder of its own.  A merge writes fresh folders for the parts
    that it changes and commits them in one log entry, so a stopped one leaves nothing visible.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.log = CommitLog(spark, location)

    def _read(self, kind: str, parts: list[int] | None = None) -> DataFrame | None:
        current = {r.kind: r.path for r in self.log.rows() if r.kind.startswith(f"{kind}:")}
        paths = [path for name, path in current.items() if parts is None or int(name.split(":")[1]) in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def table(self) -> DataFrame | None:
        """The ranges of all stations, or None before the first reply."""
        ranges = self._read("ranges")
        return None if ranges is None else ranges.select(*RANGE_COLUMNS)

    def merge(self, geocode_responses: DataFrame) -> DataFrame | None:
        """Merge newly arrived rows of the reply table and return the ranges."""
        part = F.pmod(F.xxhash64("station_id"), F.lit(PARTS)).cast("int")
        seq = self.log.next_seq()
        fresh = self.log.fresh_path("new", seq)
        counted_replies(geocode_responses).withColumn("part", part).write.parquet(fresh)
        new = self.spark.read.parquet(fresh)
        parts = sorted(r.part for r in new.select("part").distinct().collect())  # at most PARTS
        if not parts:
            return self.table()
        before = self._read("replies", parts)
        replies = latest_request(new.drop("part") if before is None else before.select(*new.drop("part").columns).unionByName(new.drop("part")))
        folders = {}
        for kind in ("replies", "ranges"):
            folder = self.log.fresh_path(kind, seq)
            rows = replies if kind == "replies" else postcode_ranges(self.spark.read.parquet(folders["replies"]))
            rows.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(folder)
            folders[kind] = folder
        self.log.commit(seq, {f"{kind}:{p}": f"{folder}/part={p}" for kind, folder in folders.items() for p in parts})
        return self.table()


def postcode_at_request(geocode_responses: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every request, failed or not, with the postcode that was in force for its station and since when.

    Both are NULL if the station had no successful reply yet.
    """
    requests = distinct_by_copy_key(geocode_responses.select("request_id", "station_id", "requested_at", "http_status"), "request_id")
    known = ranges.select("station_id", F.col("valid_from").alias("known_since"), "postcode")
    return timeline.latest_known(requests, known, "station_id", "requested_at", "known_since", ["postcode", "known_since"])


def geocoder_outages(geocode_responses: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS) -> DataFrame:
    """When the geocoder was down: faults of all stations at most ``gap_seconds`` apart are one outage.

    A fault is a request answered neither by a place (200) nor by "nothing found" (404).
    """
    requests = distinct_by_copy_key(geocode_responses.select("request_id", "station_id", "requested_at", "http_status"), "request_id")
    return timeline.outages(requests.where(~F.col("http_status").isin(200, 404)), "requested_at", "station_id", gap_seconds)
