"""Near-duplicate documents by SimHash fingerprints and a multi-index over them.

A fingerprint has 64 bits.  Bit i is set if it is set in more than half of the hashes of
the text's word shingles, so texts that share most shingles have fingerprints that differ
in few bits.  Fingerprints at most ``max_distance`` bits apart are linked, and a group is
whatever links connect.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components

SEED = 42
BITS = 64
#: Shingles whose bits are counted at once; bounds the memory that a long text needs.
COUNTED_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number.

    Words are runs of characters other than ASCII white space; A-Z count as a-z.  A text
    of fewer than ``shingle`` words has one shingle, a text without words (or null) none,
    and then the fingerprint is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle]))
    n, digest = len(starts), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), (ends[shingle - 1:] - 1).tolist())),
                         np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, COUNTED_AT_ONCE):
        some = hashes[i:i + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a long (the same 64 bits, signed); never null."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_py(), shingle) for t in texts.cast(pa.binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def lookups(max_distance: int) -> list[tuple[int, int, int, int]]:
    """Which changed fingerprints to look up, and where: (segment, kept bits, flipped bits,
    lowest flipped bit).

    The 64 bits are cut into ``max_distance + 1`` segments.  There is one table for each
    segment, keyed by all bits but that segment's.  Take two fingerprints at most
    ``max_distance`` bits apart and the segment in which they differ most (the first of
    equals): in its table they meet once the few differing bits of the other segments are
    flipped.  Since those segments differ by no more than that one, small balls are enough.
    """
    m = max_distance + 1
    edges = [BITS * i // m for i in range(m + 1)]
    segment = [next(s for s in range(m) if b < edges[s + 1]) for b in range(BITS)]
    found = []
    for free in range(m):
        others = [b for b in range(BITS) if segment[b] != free]
        kept = _signed(sum(1 << b for b in others))
        for k in range(max_distance):
            for bits in itertools.combinations(others, k):
                weights = [sum(segment[b] == s for b in bits) for s in range(m)]
                most = max(weights)
                differs_in_free = most + (most in weights[:free]) if k else 0
                if k + differs_in_free <= max_distance:
                    found.append((free, kept, _signed(sum(1 << b for b in bits)), _signed(1 << bits[0]) if k else 0))
    return found


def close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of different fingerprints at most ``max_distance`` bits apart, each at least once.

    ``fingerprints`` has distinct longs in ``fingerprint`` and a long ``node`` for each;
    the result has the nodes as ``a`` and ``b``.  A lookup fixes every bit outside one
    segment, so a key holds many rows only where many fingerprints differ in that segment
    alone.
    """
    tables = [F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(("segment", "kept", "flipped", "lowest"), row)])
              for row in lookups(max_distance) or [(0, -1, 0, 0)]]
    asked = (fingerprints.withColumn("t", F.explode(F.array(*tables)))
             .where(F.col("fingerprint").bitwiseAND(F.col("t.lowest")) == 0)
             .select("fingerprint", "node", "t.segment", "t.flipped",
                     F.col("fingerprint").bitwiseXOR(F.col("t.flipped")).bitwiseAND(F.col("t.kept")).alias("key")))
    posted = asked.where("flipped = 0").drop("flipped")
    # Both fingerprints of a pair could find it: the one whose lowest flipped bit is 0 does,
    # and if no bit was flipped, the larger one.
    return (asked.alias("x").join(posted.alias("y"), F.expr(f"""
        x.segment = y.segment AND x.key = y.key AND (x.flipped <> 0 OR x.fingerprint > y.fingerprint)
        AND bit_count(x.fingerprint ^ y.fingerprint) BETWEEN 1 AND {int(max_distance)}"""))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Each document's fingerprint and group: (doc_id, fingerprint, component_id).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``fingerprint`` is the number as a long, and ``component_id`` the smallest doc_id in
    the group, which is the document's own if it has no near duplicate.  Null texts count
    as empty, and all texts without words form one group.  Rows that repeat a doc_id each
    get a row.  Rows without a doc_id link nothing: they take the group of documents with
    the same fingerprint, or null where there are none.

    Copies are reduced to one fingerprint before any comparison, so large groups of exact
    copies cost nothing more.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(close_pairs(nodes, max_distance))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")).checkpoint())
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
