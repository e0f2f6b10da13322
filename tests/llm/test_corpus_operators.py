"""Infilling, benchmark leakage and collocations against plain versions of themselves, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import collocations, infill, leakage, words

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected_example(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h, n = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)], len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_once", [1, 200, infill.BYTES_AT_ONCE])
def test_infilling_examples_and_the_way_back(at_once):
    rng = random.Random(2)
    parts = ["a", "é", "漢", "😀", "<", ">", "<P", "S>", "\n", " ", "M"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts = [t for t in texts if not any(m in t for m in infill.MARKS)] + ["", "x"]
    forms = [rng.randrange(3) if t else 0 for t in texts]
    cuts = [sorted((rng.randint(0, len(t)), rng.randint(0, len(t)))) for t in texts]
    want = [(t, f"<P>{t[:a]}<S>{t[b:]}<M>{t[a:b]}", f"<S>{t[b:]}<P>{t[:a]}<M>{t[a:b]}")[f] for t, (a, b), f in zip(texts, cuts, forms)]

    first, second, form = np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts]), np.array(forms)
    before, infill.BYTES_AT_ONCE = infill.BYTES_AT_ONCE, at_once
    try:
        out = infill._by_buffer(pa.array(["skipped", *texts])[1:], lambda d, e, r: infill.rearrange(d, e, first[r], second[r], form[r]))
        back = infill._by_buffer(out, lambda d, e, r: infill.put_back(d, e, form[r]))
    finally:
        infill.BYTES_AT_ONCE = before
    assert out.to_pylist() == want and back.to_pylist() == texts


def test_infilling_of_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab é漢\n") for _ in range(rng.randint(0, 40))), 1) for i in range(150)]
    rows += [(5, "again", 1), (None, "no id", 1), (901, None, 1), (902, "has <S> inside", 1), (903, "long é " * 20_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").withColumn("form", F.lit("x"))
    examples = infill.fill_in_middle(docs)
    found = examples.withColumn("text", infill.restore(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in found) == \
        Counter((i, *expected_example(i, t), t or "") for i, t, _ in rows)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def passages_by_hand(text, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    own, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        m = min(window, len(item))
        for i in range(len(item) - m + 1 if m else 0):
            for j in range(len(own) - m + 1):
                if own[j:j + m] == item[i:i + m]:
                    hit.update(range(j, j + m))
                    found.add("" if name is None else str(name))
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("window, block", [(4, leakage.BLOCK_BYTES), (1, leakage.BLOCK_BYTES), (4, 150)])
def test_passages_equal_a_plain_search(spark, monkeypatch, window, block):
    rng = random.Random(window)
    monkeypatch.setattr(leakage, "BLOCK_BYTES", block)
    monkeypatch.setattr(words, "SPLIT_AT_ONCE", 64)
    text = lambda n, of="a B c d é 7".split(): "".join(rng.choice(of) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i % 30, text(rng.randint(0, 9))) for i in range(40)] + [(None, "d d d d d"), (50, None), (51, "?!"), (3, "d 7")]
    docs = [(i, text(rng.randint(0, 40), "a b c d é 7 unknown".split()), 1) for i in range(80)]
    docs += [(5, "a a a a a a a a", 1), (None, "d d d d d d", 1), (91, None, 1), (92, "", 1), (93, "a b " * 500, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words int").withColumn("found", F.lit(7))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("found", F.lit(7))
    rows = leakage.with_passages(table, benchmark, window).collect()
    got = sorted((str(r.doc_id), r.text or "", r.found.n_words, [w for p in r.found.passages for w in range(p.start, p.start + p.length)],
                  r.found["items"]) for r in rows)
    assert got == sorted((str(i), t or "", *passages_by_hand(t, items, window)) for i, t, _ in docs)
    assert all(a.start + a.length < b.start for r in rows for a, b in zip(r.found.passages, r.found.passages[1:]))


def test_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(1, "so the quick brown fox jumps"), (2, "the quick red fox"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", "The quick, brown fox!")], "item_id string, text string")
    assert [r.doc_id for r in leakage.remove_contaminated(docs, benchmark, 4).collect()] == [2, 3]
    assert leakage.remove_contaminated(docs, benchmark.limit(0), 4).count() == 3
    assert leakage.remove_contaminated(docs.limit(0), benchmark, 4).count() == 0


def collocations_by_hand(rows, longest, least, percent, count):
    f, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(own)
            f[lang].update(tuple(own[i:i + m]) for m in range(1, longest + 1) for i in range(len(own) - m + 1))
    for lang, g in f.items():
        phrases = {p: a for p, a in g.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + m] for q, b in phrases.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
                 if 100 * b >= percent * g[q[i:i + m]]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (g[p[:k]] * g[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), g[p[:k]], g[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:count])]
    return sorted(out)


@pytest.mark.parametrize("longest, at_once, hot", [(3, collocations.WORDS_AT_ONCE, 0.002), (3, 50, 0.5), (2, 7, 0.002), (4, 1000, 0.002)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, longest, at_once, hot):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(collocations, "HOT_SHARE", hot)
    monkeypatch.setattr(words, "SPLIT_AT_ONCE", 100)
    rng = random.Random(longest)
    said = ["a ", "b\t", "C  ", "é ", "d ", "new york ", "x\x1c", ". ", ",", "\n", "\x0b", "in front of the "]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(said) for _ in range(rng.randint(0, 60))), 1) for _ in range(120)]
    rows += [("en", None, 1), ("fr", "", 1), ("en", "hot pair " * 400, 1), ("en", "hot pair " * 400, 1)]
    docs = spark.createDataFrame(rows, "lang string, text string, n int").withColumn("rank", F.lit(1)).repartition(3)
    found = collocations.collocations(docs, longest, least=5, count=15)
    assert sorted(tuple(r) for r in found.collect()) == collocations_by_hand([r[:2] for r in rows], longest, 5, 50, 15)


def test_first_words_with_the_same_hash_are_counted_apart(spark):
    first, second = "w254943", "w267111"
    assert len(spark.range(1).select(F.array_distinct(F.array(F.hash(F.lit(first)), F.hash(F.lit(second))))).first()[0]) == 1
    docs = spark.createDataFrame([("en", f"{first} end. " * 12 + f"{second} end. " * 15)], "lang string, text string")
    counts = {r.phrase: r.f for r in collocations.phrase_counts(docs).collect()}
    assert counts == {first: 12, second: 15, "end": 27, f"{first} end": 12, f"{second} end": 15}


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a b", 2, 3 * 10 ** 12 + 1), ("en", "a", 1, 4 * 10 ** 12 + 3), ("en", "b", 1, 5 * 10 ** 12 + 7)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words int, f long"))
    a, l, r = (c[3] for c in counts[:3])
    assert [x.score for x in collocations.collocations(None).collect()] == [10 ** 6 * a * a // (l * r)]


def test_no_collocations_in_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
