"""Benchmark passages in training documents, found through suffix arrays of the documents.

Documents are dealt into shards, each small enough for one step of a task.  A shard's suffix
array holds the places of its words in the order of what follows them.  Every suffix of every
benchmark item is looked up in it by binary search for its first words (the window), which
yields all places where these words stand verbatim.  A longer copy is found by each of its
suffixes, and places that touch are joined into the longest passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import words_in_parts
from starmart.session import shared_dir

#: A shard ends with the document in which it reaches so many bytes.
SHARD_BYTES = 1 << 23
#: Benchmark texts up to about so many bytes are sent to the tasks at once.
BLOCK_BYTES = 1 << 25
#: A-Z count as a-z, and all but letters, digits and what lies beyond ASCII parts words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FOUND = "struct<n_words:bigint,passages:array<struct<start:bigint,length:bigint>>,items:array<string>>"


class ItemSuffixes:
    """The distinct beginnings of benchmark suffixes, ready to be looked up.

    An item of fewer words than ``window`` has one, the whole item.  Rows that share an id are one item.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.names = window, sorted({name for name, _ in items})
        number, self.vocabulary = {name: i for i, name in enumerate(self.names)}, {}
        rows, owners = [np.zeros((0, window), np.uint32)], [np.zeros(0, np.int64)]
        for name, text in items:
            words = text.encode().translate(_WORD_BYTES).split()
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint32)
            if len(ids):
                own = np.lib.stride_tricks.sliding_window_view(ids, min(window, len(ids)))
                rows.append(np.pad(own, ((0, 0), (0, window - own.shape[1]))))
                owners.append(np.full(len(own), number[name]))
        # A beginning is a row of word numbers; zeros fill the rows of short items.
        distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        owned = np.unique(np.column_stack([which.ravel(), np.concatenate(owners)]), axis=0)
        self.owners, self.owned_from = owned[:, 1], np.searchsorted(owned[:, 0], np.arange(len(distinct) + 1))
        self.sizes = (distinct > 0).sum(axis=1)
        self.least, self.most = _keys(distinct), _keys(np.where(distinct > 0, distinct, np.uint32(0xFFFFFFFF)))

    def word_numbers(self, text: bytes) -> np.ndarray:
        """Each word's number, 0 for words that no item has."""
        known, parts = self.vocabulary.get, [np.zeros(0, np.uint32)]
        for words in words_in_parts(text.translate(_WORD_BYTES)):
            parts.append(np.array([known(w, 0) for w in words], np.uint32))
        return np.concatenate(parts)

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places in ``words`` where a beginning stands, and which one.

        A suffix is left out of the array if a word that no item has comes too early in it
        for even the shortest beginning.
        """
        least = int(self.sizes.min(initial=self.window))
        ends = np.append(np.flatnonzero(words == 0), len(words))
        room = ends[np.searchsorted(ends, np.arange(len(words)))] - np.arange(len(words))
        suffixes = np.flatnonzero(room >= least)
        keys = _keys(np.lib.stride_tricks.sliding_window_view(np.pad(words, (0, self.window)), self.window)[suffixes])
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.least, "left"), np.searchsorted(keys, self.most, "right")
        count = high - low
        which = np.repeat(np.arange(len(count)), count)
        return suffixes[np.arange(len(which)) + np.repeat(low - np.cumsum(count) + count, count)], which


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as strings that sort alike."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def _search(shard: list[tuple[bytes, dict | None]], items: ItemSuffixes) -> Iterator[dict]:
    """What is found in each document of a shard, added to what earlier searches found."""
    numbers = [items.word_numbers(text) for text, _ in shard]
    # A zero after each document keeps matches from crossing its end.
    begins = np.cumsum([0] + [len(n) + 1 for n in numbers])
    at, which = items.places(np.concatenate([part for n in numbers for part in (n, np.zeros(1, np.uint32))]))
    owner = np.searchsorted(begins, at, side="right") - 1
    order = np.argsort(owner, kind="stable")
    at, which, first = at[order], which[order], np.searchsorted(owner[order], np.arange(len(shard) + 1))
    for i, (_, before) in enumerate(shard):
        n, own = len(numbers[i]), slice(first[i], first[i + 1])
        starts, names = at[own] - begins[i], set()
        stops = starts + items.sizes[which[own]]
        for w in np.unique(which[own]).tolist():
            names.update(items.owners[items.owned_from[w]:items.owned_from[w + 1]].tolist())
        found = [items.names[j] for j in sorted(names)]
        if before:
            starts = np.append(starts, [p["start"] for p in before["passages"]]).astype(np.int64)
            stops = np.append(stops, [p["start"] + p["length"] for p in before["passages"]]).astype(np.int64)
            found = sorted({*found, *before["items"]})
        passages = []
        if len(starts):
            cover = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)) > 0
            edges = np.flatnonzero(np.diff(cover, prepend=False))
            passages = [{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()]
        yield {"n_words": n, "passages": passages, "items": found}


def _searched(text: Column, before: Column, items: ItemSuffixes) -> Column:
    @F.arrow_udf(FOUND)
    def of(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found, shard, size = [], [], 0
        for text, before in zip(texts.cast(pa.binary()), earlier):
            shard.append((text.as_py() or b"", before.as_py()))
            size += len(shard[-1][0])
            if size >= SHARD_BYTES:
                found += _search(shard, items)
                shard, size = [], 0
        found += _search(shard, items) if shard else []
        passage = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("passages", pa.list_(passage)), ("items", pa.list_(pa.string()))]))

    return of(text, before)


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with a column ``found``: n_words, passages (start and length, in words) and items.

    A passage is a longest run of words covered by places where ``window`` consecutive words of one
    item stand, or all words of a shorter item.  ``items`` has the ids, as strings in order, of all
    items found in the document.  ``docs`` needs ``text`` and ``benchmark`` needs ``item_id`` and
    ``text``.  Null and empty texts have no words and match nothing; items without an id count as
    one item with an empty id.  A column of ``docs`` that is called ``found`` is replaced.

    The benchmark goes to all tasks in blocks of bounded size.  If it has more than one, the
    documents are searched once for each, with a checkpoint between.
    """
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text IS NOT NULL")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = docs.withColumn("found", F.lit(None).cast(FOUND))
    for i in range(blocks):
        block = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).distinct().collect()
        if i:
            shared_dir(docs.sparkSession)
            found = found.checkpoint()
        found = found.withColumn("found", _searched(F.col("text"), F.col("found"), ItemSuffixes([tuple(r) for r in block], window)))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which nothing of the benchmark is found (see ``with_passages``)."""
    return with_passages(docs, benchmark, window).where(F.size("found.passages") == 0).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "found"])
