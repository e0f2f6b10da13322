"""Words of very long texts, without holding them all as Python objects."""

from __future__ import annotations

from collections.abc import Iterator

#: About so many bytes are split into words at once.
SPLIT_AT_ONCE = 1 << 20


def words_in_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``, in order, in lists of bounded size.

    Words are what lies between spaces; the text should hold no other white space.
    """
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + SPLIT_AT_ONCE)
        stop = stop if stop >= 0 else len(text)
        yield text[start:stop].split()
        start = stop
