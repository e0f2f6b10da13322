"""Secrets in texts: known shapes, and strings that pass for random.

Everything is built from column functions, so the scan runs in the JVM.  Positions are
code points, and an end is exclusive.

Known shapes are assignments to names such as ``password``, access key ids and long hex
strings.  Any other long run of letters and digits is put to a battery of randomness tests:
the encoding is inferred from its characters, and then the spread over that alphabet
(chi-squared), the runs above and below its middle, and the correlation of neighbours are
compared with those of random strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs are maximal either way, so the least lengths (20 and 24) may stand in the pattern.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
LEAST_VALUE = 6
#: Hex digits come first, then the rest of base 36, then of base 64 and its URL variant.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_"
#: The share of random strings that the tests may wrongly clear, for strings of 64 characters.
FALSE_CLEARANCE = 0.05
REDACTED = "[SECRET]"

_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _matches(text: Column, pattern: str, keep) -> Column:
    """The pattern's leftmost non-overlapping matches for which ``keep(match)`` holds:
    an array of (start, end, found)."""
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,found:string>>)")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found")))
        return F.struct(end.alias("at"), F.when(F.coalesce(keep(part["found"]), F.lit(False)), F.concat(acc["spans"], one))
                        .otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """The chance that a normal variable exceeds ``z`` (within 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(500.0))))


def randomness(string: Column) -> Column:
    """How well a string of CANDIDATE characters passes for random: a p-value from 0 to 1.

    It is the smallest of three tests' p-values times three.  Strings without both a letter
    and a digit get 0, as words and numbers do.
    """
    folded = F.when(string.rlike("[a-z]"), string).otherwise(F.lower(string))
    codes = F.transform(F.regexp_extract_all(folded, F.lit("."), F.lit(0)), lambda c: F.call_function("instr", F.lit(ALPHABET), c) - 1)

    def tests(codes: Column) -> Column:
        n, top = F.size(codes).cast("double"), F.array_max(codes)
        size = F.when(top < 16, 16.0).when(top < 36, 36.0).otherwise(64.0)
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0),
                              lambda acc, c: acc + F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), F.lit(2.0)))
        free = size - 1
        # Wilson and Hilferty: the cube root of chi-squared over its freedom is about normal.
        spread = (F.cbrt((size / n * squares - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        neighbours = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                                lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = F.size(F.filter(codes, lambda c: c >= size / 2)).cast("double")
        expected = 2 * high * (n - high) / n + 1
        changes = F.size(F.filter(neighbours, lambda x: (x["a"] >= size / 2) != (x["b"] >= size / 2))) + 1.0
        deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
        middle, variance = (size - 1) / 2, (size * size - 1) / 12
        serial = F.aggregate(neighbours, F.lit(0.0), lambda acc, x: acc + (x["a"] - middle) * (x["b"] - middle)) / (
            variance * F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(_normal_tail(spread), 2 * _normal_tail(F.abs(changes - expected) / deviation),
                                               2 * _normal_tail(F.abs(serial))))

    mixed = string.rlike("[A-Za-z]") & string.rlike("[0-9]")
    return F.when(mixed, F.element_at(F.transform(F.array(codes), tests), 1)).otherwise(0.0)


def _random_strings(text: Column) -> Column:
    """Candidates whose randomness can't be rejected: an array of (start, end).

    A text's candidates are judged together (Benjamini and Hochberg): with m of them, all up
    to the last k whose k-th smallest p-value is at most k/m of the level are cleared.
    Short strings give the tests little to go by, so they are cleared at a higher level.
    """
    scored = F.array_sort(F.transform(_matches(text, CANDIDATE, lambda m: m.isNotNull()), lambda s: F.struct(
        (randomness(s["found"]) * F.least(F.length(s["found"]) / 64.0, F.lit(1.0))).alias("p"),
        s["start"].alias("start"), s["end"].alias("end"))))

    def left(scored: Column) -> Column:
        low = F.transform(scored, lambda s, i: F.when(s["p"] <= FALSE_CLEARANCE * (i + 1) / F.size(scored), i + 1).otherwise(0))
        return F.element_at(F.transform(F.array(F.array_max(low)), lambda last: F.filter(scored, lambda s, i: i >= last)), 1)

    return F.when(text.rlike(CANDIDATE), F.element_at(F.transform(F.array(scored), left), 1))


def find_secrets(text: Column) -> Column:
    """All spans of a text: an array of (start, kind, end) in this order; ``kind`` counts in KINDS.

    Spans of one kind don't overlap, but a value may be both an assignment and a hex string.
    A random string is left out if it meets a span of a known shape.  A null text counts as
    empty and has no spans.
    """
    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    text = F.coalesce(text, F.lit(""))
    known = F.concat(
        spans(_matches(text, ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_VALUE), "assign"),
        spans(_matches(text, ACCESS, lambda m: m.isNotNull()), "access"),
        spans(_matches(text, HEX, lambda m: m.isNotNull()), "hex"))

    def joined(both: Column) -> Column:
        apart = F.filter(both["random"], lambda r: ~F.exists(
            both["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
        return F.array_sort(F.concat(both["known"], apart))

    random = F.coalesce(spans(_random_strings(text), "random"), F.expr(f"cast(array() as {_SPANS})"))
    both = F.array(F.struct(known.alias("known"), random.alias("random")))
    return F.element_at(F.transform(both, joined), 1)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``[SECRET]``."""
    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        new = s["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(acc["out"], gap, F.lit(REDACTED))).otherwise(acc["out"]).alias("out"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(spans, begin, step, lambda acc: F.concat(
        acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", find_secrets(F.col("text")).alias("spans"))
