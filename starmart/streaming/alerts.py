"""Alerts for stations whose postcode changes in the stream of geocoder replies.

Beside the alerts the store holds each station's last reply, one row a station.  Both are
committed in one log entry with the number of the micro-batch, so a batch that is replayed after
a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dedupe import first_per_key
from starmart.operators.timeline import with_previous
from starmart.plans.incremental import CommitLog

ALERTS = "request_id long, station_id long, changed_at timestamp, old_postcode string, new_postcode string"
REPLY = ("station_id", "requested_at", "request_id", "postcode")
ORDER = ("requested_at", "request_id")


class PostcodeAlerts:
    """Called with each micro-batch of reply rows; ``table`` has the alerts raised so far.

    Only successful replies count, and a missing postcode is a value like any other.  A reply
    that is not newer than its station's last one is late or repeated, and changes nothing.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.log = CommitLog(spark, location)

    def table(self) -> DataFrame | None:
        paths = self.log.paths("alerts")
        return self.spark.read.schema(ALERTS).parquet(*paths) if paths else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if any(row.seq == batch_id for row in self.log.rows()):
            return
        replies = batch.where((F.col("http_status") == 200) & F.col("response").isNotNull()).select(
            "station_id", "requested_at", "request_id", F.col("response.address.postcode").alias("postcode"),
            F.lit(True).alias("new")).distinct()
        if last := self.log.latest("last"):
            known = self.spark.read.parquet(last)
            seen = known.select("station_id", F.struct(*ORDER).alias("_seen"))
            newer = F.col("_seen").isNull() | (F.struct(*ORDER) > F.col("_seen"))
            replies = replies.join(seen, "station_id", "left").where(newer).drop("_seen").unionByName(
                known.withColumn("new", F.lit(False)))
        told = with_previous(replies, "station_id", ORDER, ["postcode"], "before")
        changed = F.col("new") & F.col("before").isNotNull() & ~F.col("postcode").eqNullSafe(F.col("before.postcode"))
        alerts = told.where(changed).select("request_id", "station_id", F.col("requested_at").alias("changed_at"),
                                            F.col("before.postcode").alias("old_postcode"), F.col("postcode").alias("new_postcode"))
        paths = {kind: self.log.fresh_path(kind, batch_id) for kind in ("alerts", "last")}
        alerts.write.parquet(paths["alerts"])
        first_per_key(replies.select(*REPLY), "station_id", ORDER, last=True).write.parquet(paths["last"])
        self.log.commit(batch_id, paths)
