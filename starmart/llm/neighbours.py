"""Nearest vectors by inner product, with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest first.
It is posted in the inverted file of each pivot with that pivot's place in its order.  A
query reads the files of its own nearest pivots, sums how far the places differ from its
own (Spearman's footrule), and compares itself exactly with the vectors of the least sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one step.  Each query passes on its best of every block,
#: so larger vector blocks mean less to merge.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 8192, 1024


@dataclass(frozen=True)
class PermutationIndex:
    """How the index looks for candidates.

    pivots: how many directions vectors are ordered by.
    files: how many inverted files a query reads.
    reranked: the share of each block of vectors that a query is compared with exactly.
    least: a query is compared with so many vectors of a block at least.
    """

    pivots: int = 256
    files: int = 128
    reranked: float = 0.2
    least: int = 100
    seed: int = 11

    def directions(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng(self.seed).normal(size=(dimensions, self.pivots))

    def search(self, vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
        """For each query the rows of ``vectors`` to compare it with.

        Vectors get one more component that brings them all to the length of the longest, so
        that the nearest by angle are those of the largest inner product.  Their lengths should
        be alike: beside a far longer vector this component outweighs all others.
        """
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.sqrt((scaled ** 2).sum(axis=1).max())
        missing = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        pivots = self.directions(vectors.shape[1] + 1)
        order = np.argsort(-(np.column_stack([scaled, missing]) @ pivots), axis=1, kind="stable")
        places = np.empty((self.pivots, len(vectors)), np.int16)
        np.put_along_axis(places.T, order, np.arange(self.pivots, dtype=np.int16)[None], axis=1)
        nearest = np.argsort(-(queries @ pivots[:-1]), axis=1, kind="stable")[:, :self.files]
        own = np.arange(nearest.shape[1], dtype=np.int16)[:, None]
        count = min(len(vectors), max(self.least, int(self.reranked * len(vectors))))
        found = []
        for files in nearest:
            footrule = np.abs(places[files] - own).sum(axis=0, dtype=np.int32)
            found.append(np.argpartition(footrule, count - 1)[:count])
        return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20,
                    index: PermutationIndex = PermutationIndex()) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank (from 1), vec_id, score.

    Both tables need ``vec_id`` (long) and ``embedding`` (array of numbers); other columns
    are ignored.  ``score`` is the inner product of the original vectors in double
    precision; ties go to the smaller vec_id, and a query is no neighbour of its own id.
    Rows take no part if the id is null, or the vector is null, zero, holds a null or
    non-finite number, or hasn't as many components as most.

    Vectors are grouped by length, so that the longest of a group is about twice the shortest at
    most.  Each group, and the queries, are dealt into blocks of even size by a hash of the id,
    and every query block meets every vector block, in tasks of bounded size however many
    vectors are alike.  Each meeting passes on k rows a query.
    """
    size = F.size("embedding")
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    vectors, queries = clean(vectors), clean(queries)
    # Squares of very large or small numbers would leave the range of doubles.
    largest = F.array_max(F.transform("embedding", F.abs))
    squares = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + (x / F.col("largest")) * (x / F.col("largest")))
    vectors = vectors.withColumn("largest", largest).withColumn(
        "doublings", F.round(F.log2("largest") + F.log2(squares) / 2).cast("int")).drop("largest")
    common = vectors.groupBy(size.alias("d"), "doublings").agg(F.count(F.lit(1)).alias("n")).groupBy("d").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("doublings", "n"))).alias("groups")).orderBy(F.desc("n"), "d").first()
    if common is None:
        return vectors.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score").limit(0)
    dimensions, _, groups = common
    vectors, queries = vectors.where(size == dimensions), queries.where(size == dimensions)
    asked, blocks, dealt = -(-queries.count() // QUERIES_AT_ONCE) or 1, 0, []
    for doublings, n in groups:
        count = -(-n // VECTORS_AT_ONCE)
        dealt += [F.lit(doublings), F.struct(F.lit(blocks).alias("first"), F.lit(count).alias("count"))]
        blocks += count

    own = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    group = F.create_map(*dealt)[F.col("doublings")]
    left = vectors.select("vec_id", "embedding", (group["first"] + own(group["count"])).alias("i"), every(asked).alias("j")).groupBy("i", "j")
    right = queries.select("*", every(blocks).alias("i"), own(F.lit(asked)).alias("j")).groupBy("i", "j")

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(table), dimensions)

    def meet(block: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(asking):
            x, q, ids = matrix(block), matrix(asking), block["vec_id"].to_numpy()
            for query_id, query, rows in zip(asking["vec_id"].to_pylist(), q, index.search(x, q)):
                rows = rows[ids[rows] != query_id]
                scores = x[rows] @ query
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    met = left.cogroup(right).applyInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
