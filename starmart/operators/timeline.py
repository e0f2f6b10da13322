"""Rows in the order of time: successive runs, and the latest row known at a moment.

A key may hold a large share of all rows, so none of these sorts a whole key in one task.
Time is cut into spans.  Each span of a key is worked on alone, and only what remains of
it (a few rows) is put in order across the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_DAYS = 30


def time_span(time: Column | str, days: float = SPAN_DAYS) -> Column:
    """The number of the span of ``days`` that holds a timestamp."""
    return F.floor(F.unix_micros(time) / F.lit(int(days * 86_400_000_000)))


def successive_runs(rows: DataFrame, key: str, time: str, value: str, count: str) -> DataFrame:
    """Join a key's successive rows of equal ``value`` into one: its first ``time`` and the sum of ``count``.

    NULL is a value like any other.  A key should have one row at each time.
    """
    def joined(rows: DataFrame, *span: Column) -> DataFrame:
        order = Window.partitionBy(key, *span).orderBy(time)
        begins = (F.row_number().over(order) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(order))
        marked = rows.withColumns({"_begins": F.when(begins, F.col(time)), "_span": span[0] if span else F.lit(0)})
        runs = marked.withColumn("_run", F.last("_begins", ignorenulls=True).over(order))
        return runs.groupBy(key, "_span", "_run", value).agg(F.sum(count).alias(count)).select(
            key, F.col("_run").alias(time), value, count)

    return joined(joined(rows.select(key, time, value, count), time_span(time)))


def with_previous(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``columns`` of the same key's previous row as the struct ``name``, NULL for its first row.

    ``order`` starts with a timestamp, and should tell all rows of a key apart.
    """
    spans = rows.withColumn("_span", time_span(order[0]))
    payload = F.struct(*columns)
    here = F.lag(payload).over(Window.partitionBy(key, "_span").orderBy(*order))
    ends = spans.groupBy(key, "_span").agg(F.max_by(payload, F.struct(*order)).alias("_end"))
    before = ends.select(key, "_span", F.lag("_end").over(Window.partitionBy(key).orderBy("_span")).alias("_before"))
    return spans.withColumn("_here", here).join(before, [key, "_span"]).select(*rows.columns, F.coalesce("_here", "_before").alias(name))


def latest_known(asked: DataFrame, known: DataFrame, key: str, asked_time: str, known_time: str, columns: Sequence[str]) -> DataFrame:
    """``asked`` with ``columns`` of the row of ``known`` that has the same key and the latest time not after its own.

    They are NULL where there is none.  ``known`` should have one row for each key and time.
    """
    payload = F.struct(*columns)
    left = asked.select(F.struct(*asked.columns).alias("_asked"), F.col(key).alias("_key"), F.col(asked_time).alias("_time"),
                        F.lit(None).cast(known.select(payload.alias("p")).schema["p"].dataType).alias("_known"))
    right = known.where(F.col(key).isNotNull() & F.col(known_time).isNotNull()).select(
        F.lit(None).cast(left.schema["_asked"].dataType).alias("_asked"), F.col(key).alias("_key"), F.col(known_time).alias("_time"), payload.alias("_known"))
    rows = left.unionByName(right).withColumn("_span", time_span("_time"))
    # At equal times what is known comes first.
    order = Window.partitionBy("_key", "_span").orderBy("_time", F.col("_asked").isNotNull())
    here = rows.withColumn("_here", F.last("_known", ignorenulls=True).over(order)).where("_asked IS NOT NULL")
    ends = rows.groupBy("_key", "_span").agg(F.max_by("_known", F.when(F.col("_known").isNotNull(), F.col("_time"))).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.select("_key", "_span", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    found = F.coalesce("_here", "_earlier")
    return here.join(earlier, ["_key", "_span"], "left").withColumn("_found", found).select(
        "_asked.*", *[F.col(f"_found.{c}").alias(c) for c in columns])


def outages(faults: DataFrame, time: str, source: str, gap_seconds: int) -> DataFrame:
    """Group ``faults`` that follow each other within ``gap_seconds``: (first_fault, last_fault, faults, and how many ``source``).

    All sources are taken together.  Each day's faults are grouped first, and only those groups
    are put in one order, of which there are few however many faults there are.
    """
    gap = gap_seconds * 1_000_000
    rows = faults.select(F.col(time).alias("_time"), F.unix_micros(time).alias("_at"), F.col(source).alias("_source"), time_span(time, 1).alias("_span"))
    day, whole = Window.partitionBy("_span").orderBy("_at"), Window.partitionBy().orderBy("_from")
    begins = F.coalesce(F.col("_at") - F.lag("_at").over(day) > gap, F.lit(True))
    groups = rows.withColumn("_begins", F.when(begins, F.col("_at"))).withColumn("_from", F.last("_begins", ignorenulls=True).over(day))
    counts = groups.groupBy("_span", "_from", "_source").agg(F.count(F.lit(1)).alias("_n"), F.max("_time").alias("_last"), F.min("_time").alias("_first"))
    parts = groups.groupBy("_from").agg(F.max("_at").alias("_to"))
    apart = F.coalesce(F.col("_from") - F.lag("_to").over(whole) > gap, F.lit(True))
    placed = parts.withColumn("_begins", F.when(apart, F.col("_from"))).select(
        "_from", F.last("_begins", ignorenulls=True).over(whole).alias("_outage"))
    by_source = counts.join(placed, "_from").groupBy("_outage", "_source").agg(
        F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return by_source.groupBy("_outage").agg(
        F.min("_first").alias("first_fault"), F.max("_last").alias("last_fault"), F.sum("_n").cast("long").alias("faults"),
        F.count("_source").cast("long").alias("stations")).drop("_outage")
