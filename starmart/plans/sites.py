"""Street-tree sites of the two censuses, matched by address despite spelling mistakes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.filters import filter_sentinels
from starmart.plans.warehouse import Warehouse

#: So many letters may be wrong, missing or too many.
MOST_EDITS = 2


def tree_sites(trees: DataFrame) -> DataFrame:
    """The distinct sites (zip, address) of ``trees``, letter case and white space aside.

    ``frame`` is the address with each word cut to its first letter.  Alike addresses have the same
    frame, house number included, so it serves as the key that candidates are joined on.
    """
    tidy = F.lower(F.trim(F.regexp_replace("address", r"(?U)\s+", " ")))
    sites = trees.where(F.col("zipcode").isNotNull()).select(F.col("zipcode").alias("zip"), tidy.alias("address")).distinct()
    return sites.withColumn("frame", F.regexp_replace("address", r"(\p{L})\p{L}+", "$1"))


def alike(a: Column, b: Column, most: int = MOST_EDITS) -> Column:
    """Whether changing at most ``most`` letters turns one address into the other, if both have the same frame."""
    words = [F.regexp_extract_all(address, F.lit(r"(\p{L}+)"), F.lit(1)) for address in (a, b)]
    edits = F.aggregate(F.zip_with(*words, lambda x, y: F.levenshtein(x, y)), F.lit(0), lambda total, n: total + n)
    # The distance of whole addresses is never greater, and quickly told.
    return (F.levenshtein(a, b, most) >= 0) & (edits <= most)


def tree_site_turnover(wh: Warehouse) -> DataFrame:
    """Per zip, how many sites each census has, how many earlier ones were lost and how many recent ones are new."""
    old = tree_sites(filter_sentinels(wh.raw.tree_census_old.select("cen_year", "zipcode", "address"), ["cen_year", "zipcode"], 0))
    recent = tree_sites(wh.raw.tree_census)

    def without_match(sites: DataFrame, others: DataFrame) -> DataFrame:
        s, o = sites.alias("s"), others.alias("o")
        same = (F.col("s.zip") == F.col("o.zip")) & (F.col("s.frame") == F.col("o.frame"))
        return s.join(o, same & alike(F.col("s.address"), F.col("o.address")), "left_anti")

    counted = {"old_sites": old, "lost_sites": without_match(old, recent),
               "recent_sites": recent, "new_sites": without_match(recent, old)}
    parts = [sites.groupBy("zip").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(kind)) for kind, sites in counted.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("zip").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind) for kind in counted])
