"""Fill-in-the-middle examples: a text's parts in another order, so that a model learns to infill.

Two cuts part a text into prefix, middle and suffix, and the output has them in the order
``<P>prefix<S>suffix<M>middle`` (psm) or ``<S>suffix<P>prefix<M>middle`` (spm).  All texts of a
batch lie in one buffer.  The scanned cuts fill a difference array, whose running sum says how
far each byte moves, and one numpy scatter writes every output.  The way back finds the marks
in the outputs and gathers the bytes by the inverse of that shift.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")
WIDTH = 3  # bytes of a mark
#: Texts are put together up to about so many bytes; a longer one is moved alone.
BYTES_AT_ONCE = 1 << 22


def _sources(begins: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes its number plus the shift of the last part that begins at or before it."""
    moves = np.zeros(size + 1, np.int64)
    np.add.at(moves, begins, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(moves)[:size]


def _parts(begin: np.ndarray, sizes: np.ndarray, form: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix lie in outputs that begin at ``begin``."""
    p, m, s = sizes
    plain, spm = form == 0, form == 2
    prefix = np.where(plain, begin, begin + WIDTH + np.where(spm, s + WIDTH, 0))
    middle = np.where(plain, begin + p, begin + 3 * WIDTH + p + s)
    suffix = np.where(plain, begin + p + m, begin + WIDTH + np.where(spm, 0, p + WIDTH))
    return np.stack([prefix, middle, suffix])


def rearrange(data: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray,
              form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outputs of texts, as bytes and ends, given their cuts in code points and their forms (numbers in FORMS)."""
    begins = np.concatenate(([0], ends[:-1]))
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    before = np.searchsorted(chars, begins)
    cuts = np.stack([begins, chars[before + first], chars[before + second]])
    sizes = np.diff(np.vstack([cuts, ends]), axis=0)
    out_ends = np.cumsum(ends - begins + np.where(form > 0, 3 * WIDTH, 0))
    at = _parts(np.concatenate(([0], out_ends[:-1])), sizes, form)
    out = np.empty(int(out_ends[-1]), np.uint8)
    out[_sources(cuts.T.ravel(), (at - cuts).T.ravel(), len(data))] = data
    for mark, part in zip((PREFIX, MIDDLE, SUFFIX), at[:, form > 0]):
        out[part[:, None] - np.arange(WIDTH, 0, -1)] = np.frombuffer(mark.encode(), np.uint8)
    return out, out_ends


def put_back(data: np.ndarray, ends: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of outputs, as bytes and ends.  In an output that isn't plain each mark occurs once."""
    begins, moved = np.concatenate(([0], ends[:-1])), form > 0
    opened = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))) if len(data) > 2 else np.empty(0, np.int64)
    owner = np.searchsorted(ends, opened, side="right")
    opened = opened[moved[owner] & (opened + WIDTH <= ends[owner])]
    mark = np.tile(begins, (3, 1))
    for i, name in enumerate((PREFIX, MIDDLE, SUFFIX)):
        mark[i, moved] = opened[data[opened + 1] == ord(name[1])]
    p, m, s = mark
    spm = form == 2
    sizes = np.stack([np.where(spm, m, s) - p - WIDTH, ends - m - WIDTH, np.where(spm, p, m) - s - WIDTH])
    sizes[:, ~moved] = np.stack([ends - begins, 0 * ends, 0 * ends])[:, ~moved]
    text_ends = np.cumsum(sizes.sum(axis=0))
    starts = np.concatenate(([0], text_ends[:-1])) + np.vstack([0 * sizes[:1], np.cumsum(sizes[:2], axis=0)])
    at = _parts(begins, sizes, form)
    return data[_sources(starts.T.ravel(), (at - starts).T.ravel(), int(text_ends[-1]))], text_ends


def _by_buffer(texts: pa.Array, move: Callable[[np.ndarray, np.ndarray, slice], tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Apply ``move(bytes, ends, rows)`` to runs of texts that lie in one buffer each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    moved, i = [pa.array([], pa.string())], 0
    while i < len(texts):
        stop = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BYTES_AT_ONCE)) - 1)
        stop = min(stop, len(texts))
        out, ends = move(data[offsets[i]:offsets[stop]], offsets[i + 1:stop + 1] - offsets[i], slice(i, stop))
        ends = np.concatenate(([0], ends)).astype(np.int32)
        moved.append(pa.StringArray.from_buffers(stop - i, pa.py_buffer(ends), pa.py_buffer(out)))
        i = stop
    return pa.concat_arrays(moved)


@F.arrow_udf(T.StringType())
def _rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    cuts = [c.to_numpy(zero_copy_only=False) for c in (first, second, form)]
    return _by_buffer(texts, lambda data, ends, rows: rearrange(data, ends, *(c[rows] for c in cuts)))


@F.arrow_udf(T.StringType())
def _restored(outputs: pa.Array, form: pa.Array) -> pa.Array:
    form = form.to_numpy(zero_copy_only=False)
    return _by_buffer(outputs, lambda data, ends, rows: put_back(data, ends, form[rows]))


def _number(form: Column) -> Column:
    return F.when(form == PSM, 1).when(form == SPM, 2).otherwise(0)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One example for each row of ``docs``: doc_id, n, form, prefix_chars, middle_chars, output.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``n`` counts code points, as
    do the two lengths, which are null if the text stays plain.  Texts stay plain if they are null
    (which counts as empty), empty or hold a mark themselves, and besides in ``plain_percent`` of
    cases.  Of the rest, ``spm_percent`` are spm.  Cuts and form are drawn from a hash of ``seed``
    and doc_id, so that every run gives the same examples; rows that share an id share the draws,
    and rows without an id are drawn like one with an empty id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), digest.alias("digest"), F.length(text).cast("long").alias("n"))
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("n") == 0) | marked | (draw(2) % 100 >= 100 - plain_percent)
    a, b = (draw(i) % (F.col("n") + 1) for i in (0, 1))
    drawn = rows.select("doc_id", "text", "n", F.least(a, b).alias("first"), F.greatest(a, b).alias("second"),
                        F.when(plain, PLAIN).when(draw(3) % 100 < spm_percent, SPM).otherwise(PSM).alias("form"))
    moved = F.col("form") != PLAIN
    return drawn.select("doc_id", "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"),
                        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
                        _rearranged("text", "first", "second", _number(F.col("form"))).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The exact text behind an output of ``fill_in_middle`` and its form; null counts as empty."""
    # The coalesce also keeps Spark from running the rearrangement a second time inside this function.
    return _restored(F.coalesce(output, F.lit("")), _number(form))
