"""Quality of documents: text statistics, two fixed rules and boosted trees.

The trees learn from labelled documents what the rules miss.  Where more of something can
only speak against a text (symbols, repetition, capitals), the model is held to that.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.boosting import BoostedTrees, fit_trees
from starmart.llm.samples import labelled_sample

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees look at, and how the probability of good quality may change as it grows.
FEATURES = {
    "symbols_per_word": -1, "repeated_share": -1, "duplicate_line_share": -1, "capital_share": -1,
    "distinct_share": 0, "word_length": 0, "punctuation_per_word": 0, "digit_share": 0, "log_words": 0,
}
_A_WORD = re.compile(rb"[^\x20\x09-\x0D]")


def _class(characters: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(characters, np.uint8), minlength=256).astype(bool)


_SYMBOL, _CAPITAL = _class(SYMBOLS), _class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT, _PUNCTUATION = _class(b"0123456789"), _class(b".,;:!?")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs twice or more."""
    if len(words) < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(index) + ids[1:]
    if len(index) > 1 << 20:  # three ids no longer fit into one number
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(words) - 2 + k] |= again
    return int(inside.sum())


def text_statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the features named in FEATURES of one UTF-8 text.

    Words are runs of characters other than ASCII white space.  ``word_chars`` counts code
    points, ``n_dup_lines`` lines that have a word and equal an earlier line.  A null text
    counts as empty; then everything is 0.
    """
    words = (text or b"").split()
    if not words:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    n = len(words)
    seen = np.bincount(np.frombuffer(b"".join(words), np.uint8), minlength=256)
    chars = int(seen.sum() - seen[0x80:0xC0].sum())
    lines = [x for x in text.split(b"\n") if _A_WORD.search(x)]
    duplicates = len(lines) - len(set(lines))
    symbols, repeated = int(seen[_SYMBOL].sum()), repeated_words(words)
    features = [symbols / n, repeated / n, duplicates / len(lines), seen[_CAPITAL].sum() / chars, len(set(words)) / n,
                chars / n, seen[_PUNCTUATION].sum() / n, seen[_DIGIT].sum() / chars, np.log(n)]
    return [n, chars, symbols, duplicates, repeated], [float(f) for f in features]


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> BoostedTrees:
    """Trees fitted to ``labels.quality`` (1: good) on at most ``rows`` labelled documents."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py())[1] for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, "quality", rows).select("doc_id", features("text").alias("x"), "label").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["label"], r["x"]))
    x = np.array([r["x"] for r in sample]).reshape(-1, len(FEATURES))
    return fit_trees(x, np.array([r["label"] for r in sample], float), list(FEATURES.values()))


def judge(text: Column, model: BoostedTrees, threshold: float = 0.5) -> Column:
    """A struct for each text: the COUNTS (long), ``base_failed`` and ``kept``.

    The base rules fail texts of fewer than 50 words and texts of which more than half the
    words lie in repeated windows.  ``kept`` is false for those, else whether the model
    gives good quality at least ``threshold``.  Null and empty texts fail.
    """
    kind = pa.struct([*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}, base_failed: boolean, kept: boolean>")
    def of(texts: pa.Array) -> pa.Array:
        found = [text_statistics(t.as_py()) for t in texts.cast(pa.binary())]
        counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
        good = model.probability(np.array([f for _, f in found]).reshape(-1, len(FEATURES))) >= threshold
        n, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
        failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(failed), pa.array(good & ~failed)],
                                          fields=list(kind))

    return of(text)


def document_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """(doc_id, COUNTS, base_failed, kept) for each row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", judge(F.col("text"), model).alias("q")).select("doc_id", "q.*")
