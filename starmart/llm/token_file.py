"""Token ids stored in as few bits as the vocabulary needs, with random access.

A token file is a folder of Parquet files.  A row is a block: whole documents, one after
the other, their ids packed without gaps.  Since every id takes the same number of bits,
the position of any id follows from its number, and a block is unpacked in a few numpy
steps.  A shard is what one task wrote, and a block names the ids before it in its shard.
Spark's writer commits the files, so that a lost executor leaves no half-written
block, and the folder may lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A block is closed when it has this many ids.
BLOCK_TOKENS = 1 << 18
BLOCK = pa.schema([("shard", pa.int64()), ("before", pa.int64()), ("bits", pa.int32()), ("n_tokens", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
BLOCK_DDL = "shard long, before long, bits int, n_tokens long, doc_ids array<long>, ends array<long>, packed binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` as ``bits`` bits each, lowest bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} needs more than {bits} bits")
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return columns[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(columns, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from number ``start`` to before ``stop``; only their bytes are touched."""
    n, first = stop - start, start * bits // 8
    data = np.frombuffer(packed, np.uint8)[first:-(-stop * bits // 8)]
    if bits % 8 == 0:
        columns = np.zeros((n, 4), np.uint8)
        columns[:, :bits // 8] = data.reshape(n, bits // 8)
    else:
        skip = start * bits - 8 * first
        flags = np.unpackbits(data, bitorder="little")[skip:skip + n * bits].reshape(n, bits)
        columns = np.packbits(np.pad(flags, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little")
    return columns.reshape(-1).view("<u4")


def write_token_file(docs: DataFrame, ids: F.Column, vocabulary: int, path: str) -> None:
    """Write a token file of all documents in ascending order of ``doc_id``.

    ``ids`` gives each row's ids (see ``token_ids``), all below ``vocabulary``.  ``docs`` is
    put in order before they are computed, as texts are smaller than ids.  Rows without a
    doc_id come first; rows that share one follow each other in the order of their texts.
    """
    bits = max(1, (vocabulary - 1).bit_length())
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            packed = pack_ids(np.frombuffer(b"".join(texts), "<u4"), bits)
            values = [shard, before, bits, int(ends[-1]), doc_ids, ends.tolist(), packed]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, BLOCK)], schema=BLOCK)

        for batch in batches:
            for doc_id, own in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(own.as_py())
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield closed()
                    doc_ids, texts, size, before = [], [], 0, before + size
        if texts:
            yield closed()

    (ordered.select(F.col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(blocks, BLOCK_DDL)
     .write.option("compression", "zstd").parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in a token file.

    ``start`` is the number of ids in all documents before it, and ``ids`` a binary of
    little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    # One row for each task that wrote the file, so a single partition holds them.
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before_shard")))
    placed = blocks.join(F.broadcast(shards), "shard").select(
        "bits", "doc_ids", "ends", "packed", (F.col("before") + F.col("before_shard")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, doc_ids, ends, packed, before in zip(*batch.columns):
                stops = np.array(ends.as_py(), np.int64)
                starts = np.concatenate(([0], stops[:-1]))
                ids = unpack_ids(packed.as_py(), bits.as_py(), 0, int(stops[-1])).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + before.as_py()), pa.array(stops - starts),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
