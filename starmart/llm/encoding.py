"""Token ids of whole texts with a public tokenizer file, fast on large corpora.

Most of a corpus is made of few words.  A text is cut where a single space stands between
two other characters, at which these tokenizers always start a new word, and each piece
is encoded once and remembered.  The ids equal those of encoding the text in one call.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

#: Pieces remembered in one Python worker, about 200 bytes each; then it starts afresh.
REMEMBERED = 500_000
#: New pieces encoded, and texts cut, in one go.
AT_ONCE = 4096
TEXTS_AT_ONCE = 256

#: How byte-level tokenizers split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Settings of the tokenizers that ``WordEncoder`` is for.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
WORD_SPLIT = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
WORD_END = "</w>"

#: Texts of ASCII characters, Western European letters and common signs, and the words of ``WORD_SPLIT`` in them.
_PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ“”‘’–—…•€£§«»]*")
_PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")

_SPACE_RUN = re.compile(r"\s \s?| \s|^ | $")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class PieceEncoder:
    """Encodes texts with the tokenizer in the JSON file at ``path``.

    No special tokens are added, and their strings in a text are ordinary text.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; none for an empty or null text."""
        cut = [_SINGLE_SPACE.split(t) if _SPACE_RUN.search(t) else t.split(" ") for t in (t or "" for t in texts)]
        # A text's first piece follows no space, which may change its ids.
        first = [self._tokenizer.encode(pieces.pop(0), add_special_tokens=False).ids for pieces in cut]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set().union(*cut).difference(self._known))
        for i in range(0, len(new), AT_ONCE):
            self._learn(new[i:i + AT_ONCE])
        known = self._known.__getitem__
        return [array("I", head).tobytes() + b"".join(map(known, pieces)) for head, pieces in zip(first, cut)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that follow a space in one call, and tell by the offsets whose each id is."""
        encoded = self._tokenizer.encode(" " + " ".join(pieces), add_special_tokens=False)
        ends = np.cumsum([len(p) + 1 for p in pieces])
        starts = np.fromiter((max(a, b - 1) for a, b in encoded.offsets), np.int64, len(encoded))
        cuts = 4 * np.searchsorted(starts, ends)
        ids, begin = array("I", encoded.ids).tobytes(), 0
        for piece, end in zip(pieces, cuts.tolist()):
            self._known[piece] = ids[begin:end]
            begin = end


class WordEncoder(PieceEncoder):
    """A faster ``PieceEncoder`` for tokenizers whose words don't depend on what stands around them.

    These lower-case a text, split it where letters, digits, signs and white space meet, and mark
    the last id of each word.  There are fewer different words than pieces between spaces, so less
    is encoded.  Texts with characters other than ``_PLAIN`` has are cut into pieces.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._words: dict[str, bytes] = {}
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True

    @staticmethod
    def fits(path: str) -> bool:
        """Whether the tokenizer at ``path`` has the settings that this class is for."""
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        return (settings.get("normalizer"), settings.get("pre_tokenizer"), settings["model"].get("end_of_word_suffix")) == (
            LOWER_CASE, WORD_SPLIT, WORD_END)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        texts = [t or "" for t in texts]
        split = [_PLAIN_WORD.findall(t.lower()) if _PLAIN.fullmatch(t) else None for t in texts]
        if len(self._words) + len(self._known) > REMEMBERED:
            self._words.clear()
            self._known.clear()
        new = list(set().union(*filter(None, split)).difference(self._words))
        for i in range(0, len(new), AT_ONCE):
            self._learn_words(new[i:i + AT_ONCE])
        others = iter(super().encode([t for t, words in zip(texts, split) if words is None]))
        known = self._words.__getitem__
        return [next(others) if words is None else b"".join(map(known, words)) for words in split]

    def _learn_words(self, words: list[str]) -> None:
        """Encode words in one call, and tell by the last ids of words whose each id is."""
        ids = np.array(self._model.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends, data, begin = 4 * (np.flatnonzero(self._ends_word[ids]) + 1), ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self._words[word] = data[begin:end]
            begin = end


class RankEncoder:
    """Encodes texts with the byte-level ranks in the .tiktoken file at ``path``.

    This is faster on unseen words, and gives the ids that a JSON file of the same
    vocabulary gives.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; none for an empty or null text."""
        return [array("I", self._encode(t)).tobytes() if t else b"" for t in texts]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder | RankEncoder:
    """This process's encoder for a tokenizer file, with what it remembers.

    Spark runs a worker for each core, so the library's own threads are switched off.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path.endswith(".tiktoken"):
        return RankEncoder(path)
    return WordEncoder(path) if WordEncoder.fits(path) else PieceEncoder(path)


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names on this machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column, path: str | None, file: str, end_id: int) -> Column:
    """Each text's ids followed by ``end_id``, as a binary of little-endian unsigned 32-bit numbers.

    ``path`` is the tokenizer's .json or .tiktoken file; if it is None, ``file`` in TOKENIZER_DIR is used.
    Every executor must have it.  A null text counts as empty.
    """
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        own = encoder(path or tokenizer_file(file))
        return pa.array([ids + end for i in range(0, len(texts), TEXTS_AT_ONCE)
                         for ids in own.encode(texts[i:i + TEXTS_AT_ONCE].to_pylist())], pa.binary())

    return of(text)
