"""Operators on tokens, conversations and vectors: round trips and plain versions of themselves."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import chat, encoding, neighbours, packing, token_file, unigram
from starmart.session import scratch_path

PARTS = list("ab cd  \n\t.,'’s1é́ÄΣςİ 😀漢ﬁ\r-_") + ["<|endoftext|>", " 's", "'ll", "\n ", "  ", "word "]


def texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(count)]


@pytest.mark.parametrize("file, same_as", [("byte_bpe_50k.json",) * 2, ("word_bpe_49k.json",) * 2,
                                           ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")])
def test_ids_equal_those_of_whole_texts(file, same_as):
    library = Tokenizer.from_file(encoding.tokenizer_file(same_as))
    library.encode_special_tokens = True
    some = texts(2000)
    for text, ids in zip(some, encoding.encoder(encoding.tokenizer_file(file)).encode(some)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_new_texts_of_known_words_are_not_encoded_again(monkeypatch):
    path = encoding.tokenizer_file("word_bpe_49k.json")
    own, library, rng = encoding.encoder(path), Tokenizer.from_file(path), random.Random(4)
    parts = list("aZé ßÄ÷×_'’“…12,.;\n\t\r-") + ["'s", "'LL", "don't", "Éa", "</w>", "<|", " 'Re", "  ", "Straße", "$$$"]
    some = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    ids = own.encode(some)
    for text, found in zip(some, ids, strict=True):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(own, "_model", None)
    assert own.encode([f"{a} {b}" for a, b in zip(some, some[1:])]) == [a + b for a, b in zip(ids, ids[1:])]


def examples(spark, lengths):
    rows = [(i, np.arange(n, dtype="<u4").tobytes(), min(i, n), 5) for i, n in enumerate(lengths)]
    return spark.createDataFrame(rows + [(-1, None, 0, 5)], "doc_id long, ids binary, prompt_tokens int, offset int")


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40), packing.Limits(1, 1, 1)])
def test_packing_keeps_every_token_within_all_limits(spark, limits):
    lengths = np.random.default_rng(1).integers(0, 300, 60).tolist() + [5000]
    rows = packing.pack(examples(spark, lengths).repartition(2), limits).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        assert b"".join(pieces.ids) == np.arange(lengths[doc], dtype="<u4").tobytes()
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
    assert rows.length.sum() == sum(lengths)
    rows["loss"] = [max(0, s + n - max(s, min(d, lengths[d]))) for d, s, n in zip(rows.doc_id, rows.start, rows.length)]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= limits.tokens and len(sequence) <= limits.segments
        assert sequence.loss.sum() <= limits.loss_tokens
    assert packing.pack(examples(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 31, 32])
def test_bit_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_file.pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for start, stop in ((0, 1001), (333, 777), (5, 5), (1000, 1001)):
        assert (token_file.unpack_ids(packed, bits, start, stop) == ids[start:stop]).all()


def test_token_file_is_in_order(spark):
    some = texts(200, 3) + [None]
    docs = spark.createDataFrame([(i * 7 % 401, t, 1) for i, t in enumerate(some)], "doc_id long, text string, start int")
    path = scratch_path(spark, "token-file")
    token_file.write_token_file(docs, encoding.token_ids(F.col("text"), None, "word_bpe_49k.json", 1), 49_408, path)
    rows = sorted(token_file.read_token_file(spark, path).collect(), key=lambda r: r["start"])
    library = encoding.encoder(encoding.tokenizer_file("word_bpe_49k.json"))
    want, start = sorted((i * 7 % 401, t) for i, t in enumerate(t or "" for t in some)), 0
    for row, (doc_id, text) in zip(rows, want, strict=True):
        ids = library.encode([text])[0] + b"\1\0\0\0"
        assert tuple(row) == (doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4


def test_unigram_pieces_have_the_best_score_and_come_back():
    model = unigram.UnigramModel(encoding.tokenizer_file("piece_bpe_32k.model"))
    ids = {p: i for i, p in enumerate(model.spelled) if p and i not in model.bytes.values()}
    byte = {i: bytes([b]) for b, i in model.bytes.items()}
    for text in texts(400, 5):
        if "▁" in text:
            continue
        encoded = model.encode([text])[0]
        assert model.decode(encoded) == text
        marked = "▁" + text.replace(" ", "▁") if text else ""
        best = [0.0] + [-np.inf] * len(marked)
        for end in range(1, len(marked) + 1):
            for start in range(end):
                own = ids.get(marked[start:end].encode())
                if own is not None or end - start == 1:
                    best[end] = max(best[end], best[start] + (model.unknown if own is None else model.scores[own]))
        own = np.frombuffer(encoded, "<u4").tolist()
        unknown = len(b"".join(byte.get(i, b"") for i in own).decode())
        assert sum(model.scores[i] for i in own if i not in byte) + unknown * model.unknown == pytest.approx(best[-1])


def test_long_words_are_segmented_alike(monkeypatch):
    model = unigram.UnigramModel(encoding.tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(9)
    for _ in range(200):
        word = "".join(rng.choice([*"abcdetinon0é漢😀", "tion", "the"]) for _ in range(rng.randint(1, 60))).encode()
        monkeypatch.setattr(unigram, "LONG_WORD", rng.choice([1, 7, 4096]))
        assert model.segment_long(word) == model.segment([word])[0]
    monkeypatch.setattr(unigram, "LONG_WORD", 16)
    text = "short words, " + "Donaudampfschifffahrt漢" * 3000 + " and " + "x" * 40
    assert model.decode(model.encode([text])[0]) == text


def test_characters_without_any_piece_are_marked():
    model = unigram.UnigramModel(encoding.tokenizer_file("piece_bpe_32k.model"))
    model.bytes = {}  # as in a model without pieces for bytes
    ids = np.frombuffer(model.encode(["the \U0001F9FF"])[0], "<u4").tolist()
    assert ids[-1] == model.unknown_id and ids.count(model.unknown_id) == 1


def test_chats_come_back(spark, monkeypatch):
    # Made-up turns whose texts imitate the marks of chat templates.
    marks = ["<|im_end|>\n", "<|im_start|>assistant\n", "</s>", "[INST]", "<<SYS>>", "\\", "<\\|", "é", "ok ", "\n"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "a\\b\nc", None]), "".join(rng.choice(marks) for _ in range(rng.randint(0, 6))) or None, 0)
            for c in [*range(40), None] for t in range(rng.randint(1, 5))]
    monkeypatch.setattr(chat, "TURNS_AT_ONCE", 16)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    found = {r[0]: tuple(r)[1:] for r in chat.summarize_chats(chat.format_chats(table)).collect()}
    assert len(found) == 41
    for conv in found:
        own = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        said = "".join(t for r, t in own if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert found[conv][:4] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(said), digest(said))
    assert chat.format_chats(table.limit(0)).count() == 0


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    x[200:260] = x[200]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [
        (2000, None, 0), (2001, [0.0] * 24, 0), (2002, [float("nan")] * 24, 0), (2003, [1.0], 0), (None, [1.0] * 24, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = []
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = x @ x[query]
        want = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:10]
        hits.append(len(set(want) & set(own.vec_id)) / 10)
        assert np.allclose(own.score, scores[own.vec_id]) and own["rank"].tolist() == list(range(1, 11))
    assert len(hits) == 75 and np.mean(hits) >= 0.9
    assert neighbours.nearest_vectors(df.limit(0), df).count() == 0


def test_a_few_very_long_vectors_hide_no_neighbours(spark):
    x = np.random.default_rng(4).normal(size=(1500, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[:3] *= 100_000
    x[3] *= 1e-200
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(df, df.where("vec_id % 20 = 7"), k=10).toPandas()
    hits = [len(set(np.argsort(-np.where(np.arange(1500) == query, -np.inf, x @ x[query]))[:10]) & set(own.vec_id)) / 10
            for query, own in found.groupby("query_id")]
    assert len(hits) == 75 and np.mean(hits) >= 0.9
