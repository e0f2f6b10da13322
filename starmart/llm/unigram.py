"""SentencePiece encoding and decoding with a unigram model.

A text's pieces are those of the largest summed log score (Viterbi), found through a
double-array trie.  Spaces become the marker U+2581, of which one more is put first.
Characters without a piece fall back to pieces for their UTF-8 bytes.
"""

from __future__ import annotations

import functools
import math
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.encoding import tokenizer_file

SPACE = "▁"
#: Below the lowest score by so much lies a character that has no piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000
#: Bytes that words segmented together may take, each counted as long as the longest.
BYTES_AT_ONCE = 1 << 18
#: Longer words (text without spaces, encoded files) are segmented alone, so many bytes at a time.
LONG_WORD = 1 << 12
TEXTS_AT_ONCE = 256
#: No piece holds the marker after another character, so texts may be cut before it.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class DoubleArrayTrie:
    """Byte strings with ids: from node s, byte b leads to base[s] + b if check there is s."""

    def __init__(self, entries: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        value = {}
        for key, own in entries.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            value[node] = own
        size = 4 * len(children) + 512
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        used, place = bytearray(size), {0: 0}
        begin: dict[int, int] = {}  # where the last node of as many children was put
        used[0] = 1
        for node, after in enumerate(children):  # parents come before their children
            if node in value:
                self.value[place[node]] = value[node]
            if not after:
                continue
            base = begin.get(len(after), 1)
            while any(used[base + b] for b in after):
                base += 1
            begin[len(after)] = base
            self.base[place[node]] = base
            for byte, child in after.items():
                used[base + byte], place[child] = 1, base + byte
                self.check[base + byte] = place[node]


class UnigramModel:
    """The pieces of a SentencePiece model file as a unigram model.

    A unigram model's own scores are used.  Other kinds store a piece's rank as its score;
    it is turned into a log score by Zipf's law, minus the logarithm of the rank.
    """

    def __init__(self, path: str, scores: np.ndarray | None = None):
        file = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        own = np.array([file.get_score(i) for i in ids])
        usual = [i for i in ids if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
        if scores is None:
            ranks = own[usual[1:]] if len(usual) > 1 else own
            scores = -np.log(2 - own) if (ranks == np.round(ranks)).all() else own
        self.scores = scores
        self.bytes = {int(file.id_to_piece(i)[1:-1], 16): i for i in ids if file.is_byte(i)}
        pieces = {file.id_to_piece(i).encode(): i for i in usual}
        self.trie = DoubleArrayTrie(pieces)
        self.unknown = float(scores[usual].min()) - UNKNOWN_PENALTY
        spelled = {i: p for p, i in pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, pieces), default=1)
        if not self.bytes:  # then a character without a piece is lost, and only this id marks it
            spelled[file.unk_id()] = "\ufffd".encode()
        self.unknown_id = file.unk_id()
        self.spelled = [spelled.get(i, b"") for i in ids]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; none for an empty or null text."""
        cut = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = sorted((w.encode() for w in set().union(*cut).difference(self._known)), key=len)
        i = 0
        while i < len(new) and len(new[i]) <= LONG_WORD:
            # Words come by length, so twice the first one's bounds most of what follows.
            some = [w for w in new[i:i + max(1, BYTES_AT_ONCE // (2 * len(new[i])))] if len(w) <= 2 * len(new[i])]
            self._known.update(zip((w.decode() for w in some), self.segment(some)))
            i += len(some)
        long = {w.decode(): self.segment_long(w) for w in new[i:]}
        if long:  # these are too large to remember
            return [b"".join(long[w] if w in long else self._known[w] for w in words) for words in cut]
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; invalid byte sequences become U+FFFD."""
        text = b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode(errors="replace").replace(SPACE, " ")[1:]

    def segment(self, words: list[bytes]) -> list[bytes]:
        """The best ids of each word, for all words at once; equal scores take the shorter last piece."""
        n, longest = len(words), max(map(len, words), default=0)
        text = np.zeros((n, longest + 1), np.int64)
        for i, w in enumerate(words):
            text[i, :len(w)] = np.frombuffer(w, np.uint8)
        lengths = np.array([len(w) for w in words])
        best, back, piece = (np.full((n, longest + 5), v, t) for v, t in ((-np.inf, float), (0, np.int32), (-1, np.int32)))
        best[:, 0] = 0
        char = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        for start in range(longest):
            rows = np.flatnonzero((lengths > start) & np.isfinite(best[:, start]))
            node, single = np.zeros(len(rows), np.int64), np.zeros(n, bool)
            reached, end = rows, start
            while len(reached):
                following = base[node] + text[reached, end]
                inside = (check[following] == node) & (lengths[reached] > end)
                reached, node, end = reached[inside], following[inside], end + 1
                has = value[node] >= 0
                at, ids = reached[has], value[node[has]]
                single[at[char[at, start] == end - start]] = True
                score = best[at, start] + self.scores[ids]
                better = score >= best[at, end]
                at, ids = at[better], ids[better]
                best[at, end], back[at, end], piece[at, end] = score[better], start, ids
            alone = rows[~single[rows]]
            ends = start + char[alone, start]
            score = best[alone, start] + self.unknown
            better = score > best[alone, ends]
            alone, ends = alone[better], ends[better]
            best[alone, ends], back[alone, ends], piece[alone, ends] = score[better], start, -1
        return [self._trace(w, b, p) for w, b, p in zip(words, back.tolist(), piece.tolist())]

    def segment_long(self, word: bytes) -> bytes:
        """What ``segment`` finds, for one word of any length.

        Beside the word it holds eight bytes for each of its own, and the pieces of a part at a time.
        """
        n, reach = len(word), self.longest + 4
        text = np.frombuffer(word + b"\0" * reach, np.uint8)
        back, piece = np.zeros(n + 1, np.int32), np.full(n + 1, -1, np.int32)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        scores, ahead = self.scores.tolist(), [0.0] + [-math.inf] * reach  # best scores from the part's begin on
        for begin in range(0, n, LONG_WORD):
            size = min(LONG_WORD, n - begin)
            at, node, found = np.arange(size), np.zeros(size, np.int64), [[] for _ in range(size)]
            for depth in range(self.longest):
                following = base[node] + text[begin + at + depth]
                inside = (check[following] == node) & (begin + at + depth < n)
                at, node = at[inside], following[inside]
                for i, own in zip(at[value[node] >= 0].tolist(), value[node][value[node] >= 0].tolist()):
                    found[i].append((depth + 1, own))
            best = ahead + [-math.inf] * size
            for i, pieces in enumerate(found):
                score = best[i]
                if score == -math.inf:  # inside a character
                    continue
                byte = word[begin + i]
                char = 1 if byte < 0x80 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                for length, own in pieces:
                    if score + scores[own] >= best[i + length]:
                        best[i + length] = score + scores[own]
                        back[begin + i + length], piece[begin + i + length] = begin + i, own
                if not any(length == char for length, _ in pieces) and score + self.unknown > best[i + char]:
                    best[i + char] = score + self.unknown
                    back[begin + i + char], piece[begin + i + char] = begin + i, -1
            ahead = best[size:size + reach + 1]
        return self._trace(word, back, piece)

    def _trace(self, word: bytes, back, piece) -> bytes:
        ids, end = array("I"), len(word)
        while end:
            start = int(back[end])
            if piece[end] >= 0:
                ids.append(piece[end])
            else:
                ids.extend([self.bytes[b] for b in reversed(word[start:end])] if self.bytes else [self.unknown_id])
            end = start
        ids.reverse()
        return ids.tobytes()


@functools.lru_cache(maxsize=1)
def unigram_model(path: str) -> UnigramModel:
    """This process's model, with the words it remembers."""
    return UnigramModel(path)


def encode_pieces(text: Column, path: str | None, file: str) -> Column:
    """Each text's piece ids (binary, little-endian unsigned 32-bit); ``file`` lies in TOKENIZER_DIR if ``path`` is None."""

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        model = unigram_model(path or tokenizer_file(file))
        return pa.array([ids for i in range(0, len(texts), TEXTS_AT_ONCE)
                         for ids in model.encode(texts[i:i + TEXTS_AT_ONCE].to_pylist())], pa.binary())

    return of(text)


def decode_pieces(ids: Column, path: str | None, file: str) -> Column:
    """The text of each row's piece ids; a marker in the original text comes back as a space."""

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        model = unigram_model(path or tokenizer_file(file))
        return pa.array([None if r.as_py() is None else model.decode(r.as_py()) for r in rows], pa.string())

    return of(ids)


def encode_documents(docs: DataFrame, path: str | None = None, file: str = "piece_bpe_32k.model") -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs``: its pieces, and the text read back from them.

    Null and empty texts have no pieces and come back empty.  Other columns are ignored.  Time and
    memory grow in proportion to a text's length, also if it has no spaces.
    """

    # One function does both: chained functions would encode twice, or take a second worker with its own model.
    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        model = unigram_model(path or tokenizer_file(file))
        ids = [own for i in range(0, len(texts), TEXTS_AT_ONCE) for own in model.encode(texts[i:i + TEXTS_AT_ONCE].to_pylist())]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(model.decode, ids), pa.string())], ["ids", "decoded"])

    return docs.select("doc_id", both("text").alias("pieces")).select("doc_id", "pieces.ids", "pieces.decoded")
