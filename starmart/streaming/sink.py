"""An idempotent upsert sink for ``foreachBatch`` that rewrites only what a batch changes.

Each micro-batch carries the new full values of the keys it changed (update
output mode).  The table is kept in parts, such as years.  The sink writes the
batch to fresh folders, one for each part, merges it with the parts that the
table has already, and then records the folders and the batch id in a commit
log; a batch whose id is already committed is skipped.  After a stop, Structured
Streaming replays the uncommitted batch from its checkpoint, so the table neither
loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.incremental import CommitLog

#: Parts of a table that nothing else divides.
HASHED_PARTS = 16
#: Tasks that share the rows that a batch brings for one part.
TASKS_PER_PART = 4


class UpsertSink:
    """Keeps a keyed table current from update-mode micro-batches.

    ``part`` gives the whole number of the part that a row belongs to.  It must follow from the
    keys and take few values; by default the keys are hashed.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str], part: Column | None = None):
        self.spark = spark
        self.keys = list(keys)
        number = F.pmod(F.xxhash64(*self.keys), F.lit(HASHED_PARTS)) if part is None else part
        self.part = F.coalesce(number.cast("int"), F.lit(-1))
        self.log = CommitLog(spark, location)

    def parts(self) -> dict[int, str]:
        """The current folder of each part."""
        return {int(row.kind.split(":")[1]): row.path for row in self.log.rows() if row.kind.startswith("part:")}

    def table(self) -> DataFrame | None:
        folders = list(self.parts().values())
        return self.spark.read.parquet(*folders) if folders else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if any(r.seq == batch_id for r in self.log.rows()):
            return
        # Written first, so that the stream's aggregation runs once.
        arrived = self.log.fresh_path("batch", batch_id)
        # Gathered by part, so that not every part of the state writes a small file for every part of the table.
        share = F.pmod(F.xxhash64(*self.keys), F.lit(TASKS_PER_PART))
        batch.withColumn("_part", self.part).repartition("_part", share).write.partitionBy("_part").parquet(arrived)
        files = self.spark.read.schema(batch.schema).parquet(arrived).inputFiles()
        folders = {int(p): f"{arrived}/_part={p}" for p in {f.split("/_part=")[-1].split("/")[0] for f in files}}
        current = self.parts()
        # A part that is new to the table is complete as it arrived; only the others are merged.
        if old := [p for p in folders if p in current]:
            new, before = (self.spark.read.schema(batch.schema).parquet(*[at[p] for p in old]) for at in (folders, current))
            merged = self.log.fresh_path("table", batch_id)
            rows = new.unionByName(before.join(new.select(*self.keys), self.keys, "left_anti")).withColumn("_part", self.part)
            rows.hint("rebalance", "_part").write.partitionBy("_part").parquet(merged)
            folders |= {p: f"{merged}/_part={p}" for p in old}
        self.log.commit(batch_id, {"batch": arrived} | {f"part:{p}": path for p, path in folders.items()})
