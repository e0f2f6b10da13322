"""Collocations: phrases whose words occur together far more often than apart.

The corpus is a weighted de Bruijn graph.  An edge is a gram of the most words a phrase may
have, and leads from the node of its first words to the node of its last ones, which overlap.
Only edges are counted in the texts.  How often a shorter phrase occurs follows from the flow
out of its node, plus the pieces of text that end with it, since there no edge goes on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import words_in_parts
from starmart.session import shared_dir

#: Words that a task counts together before it passes on their grams.
WORDS_AT_ONCE = 1 << 20
#: Words and pairs that begin more than this share of the grams are split over SPLITS tasks; documents looked at to find them.
HOT_SHARE, SPLITS, LOOKED_AT = 0.002, 64, 2000
#: Ends a piece; the byte 0xFF is in no UTF-8 text.
END = b"\xff"
_PIECE_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\n" * 10 + b" ")
NO_LANGUAGE = "und"


GRAM = pa.schema([("lang", pa.string()), ("word", pa.string()), ("gram", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


def _grams(lang: str, words: np.ndarray, names: list[bytes], count: int, longest: int) -> pa.RecordBatch:
    """The grams that begin at the first ``count`` of ``words`` (numbers in ``names``, 0 ends a piece), each once."""
    at = np.flatnonzero(words[:count])
    words = np.pad(words, (0, longest))
    key, size, inside = words[at], len(names), np.ones(len(at), bool)
    columns = [words[at]]
    for i in range(1, longest):
        if size > 2 ** 62 // len(names):
            distinct, key = np.unique(key, return_inverse=True)
            size = len(distinct)
        inside &= words[at + i] > 0
        columns.append(np.where(inside, words[at + i], 0))
        key, size = key * len(names) + columns[-1], size * len(names)
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    spelled = pa.array([None, *names[1:]], pa.binary()).cast(pa.string())
    columns = [c[first] for c in columns]
    length = sum((c > 0).astype(np.int32) for c in columns)
    columns = [spelled.take(pa.array(c)) for c in columns]
    gram = pc.binary_join_element_wise(*columns, " ", null_handling="skip")
    return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(n)), columns[0], gram, pa.array(length), pa.array(n)], GRAM.names)


def edges(docs: DataFrame, longest: int) -> DataFrame:
    """The gram that begins at each word of ``docs`` (lang, text), summed within parts of a task.

    A row has the word, its ``gram``, how many ``words`` that has and its count ``n``.
    Grams have ``longest`` words, which makes them edges, or fewer where a piece ends.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[bytes, int] = defaultdict(lambda: len(names), {END: 0})
        held: dict[str, list[np.ndarray]] = defaultdict(list)
        size = 0

        def counted(last: bool) -> Iterator[pa.RecordBatch]:
            """Pass on all grams but those that may reach into words still to come, whose beginnings are held."""
            nonlocal size
            known, begun = list(names), []
            for lang, parts in held.items():
                words = np.concatenate(parts)
                ready = len(words) if last else max(0, len(words) - longest + 1)
                yield _grams(lang, words, known, ready, longest)
                begun.append((lang, [known[w] for w in words[ready:].tolist()]))
            names.clear(), held.clear()
            names[END], size = 0, 0
            for lang, words in begun:
                if any(w != END for w in words):
                    held[lang].append(np.array([names[w] for w in words], np.int64))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                clean = text.as_py().lower().translate(_PIECE_ENDS).replace(b"\n", b" \xff ") + b" \xff"
                for words in words_in_parts(clean):
                    held[lang].append(np.fromiter(map(names.__getitem__, words), np.int64, len(words)))
                    size += len(words)
                    if size >= WORDS_AT_ONCE:
                        yield from counted(last=False)
        yield from counted(last=True)

    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "lang string, word string, gram string, words int, n long")


def _words(column: str, count: Column | int) -> Column:
    """The first ``count`` words of a phrase, or its last ones if that is negative."""
    return F.call_function("substring_index", F.col(column), F.lit(" "), count if isinstance(count, Column) else F.lit(count))


def _hot(docs: DataFrame, longest: int) -> tuple[list[str], list[str]]:
    """Words and pairs that begin many grams of a few documents; at most 1 / HOT_SHARE each.  They only decide who counts what."""
    begins = edges(docs.limit(LOOKED_AT), longest).select(F.explode(F.array("word", _words("gram", 2))).alias("begin"))
    share = F.count(F.lit(1)) / F.sum(F.count(F.lit(1))).over(Window.partitionBy())
    found = begins.groupBy("begin").agg((2 * share).alias("share")).where(F.col("share") > HOT_SHARE).collect()
    return [r.begin for r in found if " " not in r.begin], [r.begin for r in found if " " in r.begin]


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """How often phrases of 1 to ``longest`` words occur: (lang, phrase, words, f), where f is ``least`` or more.

    The phrase of 0 words stands for all occurrences of the words that are rarer.
    """
    shared_dir(docs.sparkSession)
    words, pairs = _hot(docs, longest)
    part = lambda column: F.pmod(F.hash(column), F.lit(SPLITS))
    split = (F.when(_words("gram", 2).isin(pairs), SPLITS + part("gram")).when(F.col("word").isin(words), part(_words("gram", 2)))
             .otherwise(-1).cast("int"))
    # The first word only deals out the grams, so its hash will do: it keeps the rows short that are shuffled and summed.
    graph = (edges(docs, longest).select("lang", F.hash("word").alias("word"), "gram", "words", "n", split.alias("split"))
             .repartition("lang", "word", "split"))
    # What flows along an edge, or ends at a node, also flows through the nodes of its first words.
    begin = lambda k: _words("gram", k) if k < longest else F.col("gram")
    through = F.array(*[F.when(F.col("words") >= k, F.struct(begin(k).alias("phrase"), F.lit(k).alias("words")))
                        for k in range(1, longest + 1)])
    flow = (graph.select("lang", "word", "split", "n", F.explode(through).alias("p"))
            .where("p IS NOT NULL").groupBy("lang", "word", "split", "p.phrase", "p.words").agg(F.sum("n").alias("f")))
    # A phrase is complete in its task unless it is split, so most rare ones end here.
    complete = (F.col("split") < 0) | (F.col("split") < SPLITS) & (F.col("words") > 1) | (F.col("words") == longest)
    kept = ~complete | (F.col("f") >= least)
    passed = flow.where(kept | (F.col("words") == 1)).select(
        "lang", F.when(kept, F.col("phrase")).otherwise("").alias("phrase"), F.when(kept, F.col("words")).otherwise(0).alias("words"), "f")
    total = passed.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return total.where((F.col("f") >= least) | (F.col("words") <= 1)).checkpoint()


def compact_paths(phrases: DataFrame, percent: int) -> DataFrame:
    """``phrases`` (lang, phrase, words, f) without those that mostly occur inside one longer phrase.

    Such a phrase is an inner node of a path that hardly branches (at 100 percent, not at all), and
    the path's longer phrase stands for it.  It is enough to look at phrases of one word more: they
    lie inside the longer ones and occur at least as often.
    """
    inner = F.array(_words("phrase", F.col("words") - 1), _words("phrase", 1 - F.col("words")))
    around = (phrases.where("words > 1").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    return phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < percent * F.col("f"))).drop("around")


def _best(phrases: DataFrame, count: int, *within: Column) -> DataFrame:
    order = Window.partitionBy("lang", *within).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= count)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, count: int = 2000) -> DataFrame:
    """The ``count`` best collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` needs ``lang`` (null: und) and ``text``; other columns are ignored.  A-Z count as a-z.
    Punctuation and line ends part a text into pieces, spaces and tabs these into words; null and
    empty texts have none.  A phrase has 2 to ``longest`` words of one piece and occurs ``least``
    times or more.  ``a`` counts its occurrences, ``l`` and ``r`` those of its two parts where it is
    cut so that the score, a million times a * a / (l * r) in whole numbers, is lowest (ties: the
    shorter first part), and ``n`` all words of the language.  Phrases that occur in ``percent`` of
    cases or more inside one longer phrase are left out.  Equal scores are ranked by ``a``, then by phrase.
    """
    known = phrase_counts(docs, longest, least)
    part = lambda side, f: known.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    cuts = (compact_paths(known.where("words > 1"), percent)
            .select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumns({"left": _words("phrase", F.col("k")),
                          "right": _words("phrase", F.col("k") - F.col("words"))})
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    # Decimals hold products beyond 64 bits, and div drops the fraction exactly.
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", (exact["a"] * exact["a"] * 1_000_000).alias("over"), (exact["l"] * exact["r"]).alias("under"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
    sizes = known.where("words <= 1").groupBy("lang").agg(F.sum("f").alias("n"))
    # The best of each of many parts first, so that no task ranks a whole language.
    best = _best(_best(scored.select("lang", "phrase", "a", "cut.*"), count, F.pmod(F.xxhash64("phrase"), F.lit(SPLITS))), count)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
