"""Published versions of the fact, and what changed between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.fact import MEASURES
from starmart.plans.publish import publish_log

NATURAL_KEY = ("zip", "year", "name")
DECIMALS = 6


def fact_versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all published versions of the fact below ``root``, oldest first."""
    return sorted({row.seq for row in publish_log(spark, root).rows() if row.kind == "air_quality_fact"})


def fact_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """A published version of the fact by zip, year and indicator name.

    Surrogate keys may be numbered anew from one version to the next, so they are
    resolved with the dimensions that were published at the time.
    """
    tables = {row.kind: spark.read.parquet(row.path) for row in publish_log(spark, root).rows() if row.seq <= version and row.kind in (
        "air_quality_fact", "location_dim", "air_quality_dim")}
    indicators = tables["air_quality_dim"].select("air_quality_id", F.col("air_quality_name").alias("name"))
    fact = tables["air_quality_fact"].join(tables["location_dim"].select("location_id", "zip"), "location_id")
    return fact.join(indicators, "air_quality_id").select("zip", F.col("year").cast("int").alias("year"), "name", *MEASURES)


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one version has ('added', 'removed') or whose measures differ ('changed'), with both versions' measures.

    Pollution levels that agree to six decimals are equal, as a sum may be taken in another order.
    """
    def side(version: DataFrame, which: str) -> DataFrame:
        return version.select(*NATURAL_KEY, *[F.col(m).alias(f"{which}_{m}") for m in MEASURES], F.lit(True).alias(f"in_{which}"))

    def differs(measure: str):
        a, b = F.col(f"old_{measure}"), F.col(f"new_{measure}")
        return ~(F.round(a, DECIMALS).eqNullSafe(F.round(b, DECIMALS)) if measure == "pollution_level" else a.eqNullSafe(b))

    both = side(old, "old").join(side(new, "new"), list(NATURAL_KEY), "full")
    changed = F.lit(False)
    for measure in MEASURES:
        changed = changed | differs(measure)
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(changed, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *NATURAL_KEY, "change", *[f"{which}_{m}" for m in MEASURES for which in ("old", "new")])
