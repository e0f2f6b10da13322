"""Packing tokenized examples into training sequences under several limits at once.

Vector bin packing: an example takes tokens, a segment and loss-bearing tokens, and a
sequence has a limit for each.  The next example is the one whose needs point most in the
direction of what the sequence has left (their dot product).  When nothing fits whole any
more, an example is cut to fill the gap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Examples that a task chooses from at once.
POOL = 2048
OUTPUT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class _Pool:
    """Parts of examples that wait for a place.

    A row has the example, where the part starts in it, its tokens, and those of its tokens
    that come before the first one that bears loss.
    """

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, 1, limits.loss_tokens], float)
        self.segments = limits.segments
        self.rows = np.empty((0, 4), np.int64)

    def add(self, rows: list[tuple[int, int, int, int]]) -> None:
        self.rows = np.concatenate([self.rows, np.array(rows, np.int64).reshape(-1, 4)])

    def sequence(self, last: bool) -> list[tuple[int, int, int]] | None:
        """The parts (example, start, length) of the next sequence.

        None if the pool is used up; unless this is the ``last`` call, also if what is left
        can't fill a sequence, so that it waits for more examples.
        """
        tokens, loss = self.rows[:, 2], np.maximum(self.rows[:, 2] - self.rows[:, 3], 0)
        if not len(tokens) or not last and tokens.sum() < self.limits[0] and loss.sum() < self.limits[2]:
            return None
        left, free = self.limits[[0, 2]].astype(np.int64), self.segments
        waiting, placed = np.ones(len(tokens), bool), []
        while free and left[0] and waiting.any():
            share = left / self.limits[[0, 2]]
            fit = tokens * (share[0] / self.limits[0]) + loss * (share[1] / self.limits[2]) + free / self.segments ** 2
            fit[~waiting | (tokens > left[0]) | (loss > left[1])] = -1
            i = int(fit.argmax())
            if fit[i] < 0:
                i = int(np.where(waiting, tokens, -1).argmax())  # the longest is cut
                example, start, length, before = self.rows[i].tolist()
                part = int(min(left[0], before + left[1]))
                if part:
                    placed.append((example, start, part))
                    self.rows[i] = example, start + part, length - part, max(before - part, 0)
                break
            placed.append(tuple(self.rows[i, :3].tolist()))
            waiting[i] = False
            left -= (tokens[i], loss[i])
            free -= 1
        self.rows = self.rows[waiting]
        return placed


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack every token of ``examples`` into sequences; one row for each piece.

    ``examples`` needs ``doc_id`` (long) and ``ids`` (binary, little-endian unsigned 32-bit
    numbers).  If it has ``prompt_tokens``, that many ids at the start bear no loss; else all
    bear loss.  Other columns are ignored.  An example without ids has no piece.

    The result has doc_id, where the piece starts in the example, its length, the example's
    tokens, the sequence, the piece's offset there (gapless from 0) and its ids.  Each task
    packs the examples of its partition, holding a few thousand at a time, and leaves at
    most one sequence part-filled.  Sequence ids are unique, not dense.
    """
    prompt = F.coalesce(F.col("prompt_tokens").cast("long"), F.lit(0)) if "prompt_tokens" in examples.columns else F.lit(0)
    rows = examples.select(F.col("doc_id").cast("long"), "ids", prompt.cast("long").alias("prompt_tokens"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, held, count, out = _Pool(limits), {}, 0, []
        sequence_id = TaskContext.get().partitionId() << 33

        def sequences(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id, out
            while parts := pool.sequence(last):
                offset = 0
                for example, start, length in parts:
                    doc_id, ids = held[example]
                    out.append((doc_id, start, length, len(ids) // 4, sequence_id, offset, ids[4 * start:4 * (start + length)]))
                    offset += length
                sequence_id += 1
                if len(out) >= 4 * POOL:
                    yield _batch(out)
                    out = []
            for example in held.keys() - set(pool.rows[:, 0].tolist()):
                del held[example]

        for batch in batches:
            for i in range(0, len(batch), POOL):
                for doc_id, ids, before in zip(*(c.to_pylist() for c in batch.slice(i, POOL).columns)):
                    if ids:
                        held[count] = doc_id, ids
                        pool.add([(count, 0, len(ids) // 4, min(max(before, 0), len(ids) // 4))])
                        count += 1
                yield from sequences(last=False)
        yield from sequences(last=True)
        yield _batch(out)

    return rows.mapInArrow(packed, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                                   "offset long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(OUTPUT), OUTPUT)],
                                      schema=OUTPUT)
