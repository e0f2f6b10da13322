"""Conversations as training text, with a mask of what the model should learn to say.

A turn becomes ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new line.
Control strings that a text itself contains get a backslash after their first character,
or one more if they have some, so that they can't pass for marks and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: The control strings of common chat templates after their first character.
_TAIL = r"(\||/?s>|/?SYS>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)" + _TAIL
TO_ESCAPE = r"([<\[])(\\*)" + _TAIL
#: Turns assembled at once.  A longer conversation is continued in further rows.
TURNS_AT_ONCE = 4096
FORMATTED = "conv_id long, part long, formatted string, loss array<struct<start: long, end: long>>"
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _scatter(target: np.ndarray, at: np.ndarray, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy segment i of ``source`` to ``target[at[i]:]``, for all i at once."""
    before = np.cumsum(lengths) - lengths
    steps = np.arange(lengths.sum())
    target[steps + np.repeat(at - before, lengths)] = source[steps + np.repeat(starts - before, lengths)]


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column with the start and length of each value."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets[:-1], np.diff(offsets)


def assemble(turns: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All turns as one column of formatted conversations, cut where conv_id changes.

    Also the first turn of each conversation, and by turn where its text starts and ends
    within its conversation (in bytes).
    """
    # A role stands on a line of its own.
    role = pc.replace_substring(pc.replace_substring(turns["role"].combine_chunks(), "\\", "\\\\"), "\n", "\\n")
    role = pc.replace_substring_regex(role, TO_ESCAPE, r"\1\\\2\3")
    text = pc.replace_substring_regex(turns["text"].combine_chunks(), TO_ESCAPE, r"\1\\\2\3")
    n = len(turns)
    fixed = [np.frombuffer(s.encode(), np.uint8) for s in (BEGIN, "\n", END)]
    columns = [(fixed[0], 0), _buffer(role), (fixed[1], 0), _buffer(text), (fixed[2], 0)]
    lengths = np.stack([c[2] if len(c) == 3 else np.full(n, len(c[0])) for c in columns], axis=1)
    ends = np.cumsum(lengths).reshape(n, -1)
    at = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for k, column in enumerate(columns):
        _scatter(out, at[:, k], column[0], column[1] if len(column) == 3 else np.zeros(n, np.int64), lengths[:, k])

    conv = turns["conv_id"].combine_chunks()
    first = np.flatnonzero(np.concatenate(([True], ~_same(conv[1:], conv[:-1]))))
    cuts = np.concatenate((at[first, 0], ends[-1:, -1]))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(cuts.tobytes()), pa.py_buffer(out))
    base = np.repeat(at[first, 0], np.diff(np.append(first, n)))
    return formatted, first, np.stack([at[:, 3] - base, ends[:, 3] - base], axis=1)


def _same(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Where two columns are equal; null equals null."""
    both_null = pc.and_(a.is_null(), b.is_null())
    return pc.or_(pc.fill_null(pc.equal(a, b), False), both_null).to_numpy(zero_copy_only=False)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows: conv_id, part, formatted, loss.

    Turns are ordered by ``turn``, then role and text.  Null roles and texts count as empty,
    other columns are ignored, and rows that repeat a turn are turns of their own.  ``loss``
    has the byte ranges of ``formatted`` that hold the assistant's texts.  A conversation has
    one row, with part 0; only one of thousands of turns goes on in parts 1, 2, ..., so that
    no task needs to hold it.  Its rows stay together, in order.
    """
    ordered = (conversations.selectExpr("CAST(conv_id AS long) AS conv_id", "turn", "coalesce(role, '') AS role",
                                        "coalesce(text, '') AS text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part_of, part = None, (), 0

        def rows(turns: pa.Table) -> pa.RecordBatch:
            nonlocal part_of, part
            out, first, spans = assemble(turns)
            learned = pc.equal(turns["role"], "assistant").to_numpy()
            ids = turns["conv_id"].combine_chunks().take(pa.array(first))
            parts = np.zeros(len(first), np.int64)
            parts[0] = part + 1 if part_of == (ids[0].as_py(),) else 0
            part_of, part = (ids[-1].as_py(),), int(parts[-1])
            loss = [[{"start": a, "end": b} for a, b in spans[i:j][learned[i:j]].tolist()]
                    for i, j in zip(first, [*first[1:], len(turns)])]
            return pa.RecordBatch.from_arrays([ids, pa.array(parts), out.cast(pa.string()), pa.array(loss, _LOSS)],
                                              ["conv_id", "part", "formatted", "loss"])

        for batch in batches:
            for i in range(0, len(batch), TURNS_AT_ONCE):
                some = pa.Table.from_batches([batch.slice(i, TURNS_AT_ONCE)])
                waiting = pa.concat_tables([waiting, some]) if waiting else some
                conv = waiting["conv_id"].combine_chunks()
                changes = np.flatnonzero(~_same(conv[1:], conv[:-1]))
                # The last conversation may go on in the next rows.
                whole = int(changes[-1]) + 1 if len(changes) else len(waiting) if len(waiting) >= TURNS_AT_ONCE else 0
                if whole:
                    yield rows(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting:
            yield rows(waiting)

    return ordered.mapInArrow(formatted, FORMATTED)


_TURN = re.compile(re.escape(BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
_UNESCAPE = re.compile(ESCAPED)


def unescape(text: str) -> str:
    """The text as it was before formatting."""
    return _UNESCAPE.sub(r"\1\2\3", text)


def _role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def summarize_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row of counts and digests for each.

    ``turns_sha256`` covers role, new line, text and new line of every turn, ``loss_sha256``
    and ``loss_chars`` the text under the loss mask, with control strings restored.  The rows
    must lie as ``format_chats`` leaves them.
    """
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []

        def closed() -> tuple:
            conv_id, turns, said, n, loss_chars, chars = now
            return conv_id, n, turns.hexdigest(), loss_chars, said.hexdigest(), chars

        for batch in batches:
            for conv_id, part, text, loss in zip(*(c for c in batch.columns)):
                if part.as_py() == 0:
                    out += [closed()] if now else []
                    now = [conv_id.as_py(), hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                text = text.as_py()
                for role, own in _TURN.findall(text):
                    now[1].update(f"{_role(role)}\n{unescape(own)}\n".encode())
                    now[3] += 1
                data = text.encode()
                for span in loss.as_py():
                    own = unescape(data[span["start"]:span["end"]].decode())
                    now[2].update(own.encode())
                    now[4] += len(own)
                now[5] += len(text)
            yield _summary(out)
            out = []
        if now:
            yield _summary([closed()])

    return formatted.select("conv_id", "part", "formatted", "loss").mapInArrow(
        summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _summary(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds.values())], list(kinds))
