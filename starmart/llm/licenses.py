"""Licence notices in texts, by the Dice coefficient over word bigrams.

A text becomes a row of lower-case words, and every licence template looks for the windows
that are most like it, so a notice may share its line with other text, be wrapped, or stand
in a comment.  Licences of one family differ in few words, so these have to agree too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices and headers as their licences recommend them.
HEADERS = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Creative Commons CC0 1.0 Universal",
    ),
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    ),
}

#: How notices name a licence.
NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Unlicense": ("Unlicense",),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache License 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal License"),
}
GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",)),
       "LGPL ": ("Library General", ("2",))}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: How older Creative Commons licences spell the same words.
OLDER = (("NoDerivatives", "NoDerivs"), ("NoDerivatives", "No Derivative Works"), ("ShareAlike", "Share Alike"))

#: Words that tell licences apart.  A notice has the same ones as its template, and the same digits.
TELLING = frozenset(
    "mit isc unlicense apache mozilla mpl bsd cc0 gnu gpl lgpl agpl gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv3 lesser library affero "
    "cc sa nc nd attribution sharealike alike noncommercial commercial noderivatives noderivs derivative derivatives".split())
_TELLING_DIGIT = re.compile(r"v?\d")

#: Words that a licence's full text must have, and words of close relatives that it must not have.
TEXT_WORDS = {
    "BSD-2-Clause": ("", "endorse advertising"),
    "BSD-3-Clause": ("endorse", "advertising"),
    "BSD-4-Clause": ("endorse advertising", ""),
    "CC-BY-SA-4.0": ("sharealike", "noncommercial noderivatives"),
    "GPL-3.0": ("", "remotely"),
    "ISC": ("appear", ""),
}
THRESHOLD = 0.8
_WORD = re.compile(r"\w+")
FOUND = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("dice", pa.float64())]))


def notices() -> dict[str, tuple[str, ...]]:
    """``HEADERS`` and the usual sentences around each licence's names."""
    known = {name: list(texts) for name, texts in HEADERS.items()}

    def add(name: str, ways: tuple[str, ...], *others: str) -> None:
        known.setdefault(name, []).extend(
            [f"{start} {way}" for way in ways for start in ("Licensed under the", "Released under the", "under the terms of the")]
            + [f"SPDX-License-Identifier: {name}", *others])

    for name, ways in NAMES.items():
        add(name, ways)
    for short, (kind, versions) in GNU.items():
        short, full = short.strip(), f"GNU {kind} Public License"
        free = lambda which: (f"you can redistribute it and/or modify it under the terms of the {full} as published by the "
                              f"Free Software Foundation{which}")
        add(short, (full, short, f"GNU {short}"), free(""))
        for v in versions:
            name = f"{short}-{v if '.' in v else v + '.0'}"
            add(name, (f"{full}, version {v}", f"{full} v{v}", f"{short} version {v}", f"{short} {v}", f"{short} v{v}", f"{short}v{v}",
                       f"{short}-{v}.0"),
                f"This work is licensed under the {full}, version {v}.",
                free(f", either version {v} of the License, or (at your option) any later version."),
                free(f"; version {v} of the License."))
    for short, kind in CREATIVE_COMMONS.items():
        for v, place in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            add(f"CC-{short}-{v}", (), f"Licensed under CC {short} {v}.", f"Licensed under the CC {short} {v} license.",
                *(text for spelled in (kind, *(kind.replace(*pair) for pair in OLDER)) for text in (
                    f"This work is licensed under a Creative Commons {spelled} {v} {place} License.",
                    f"Creative Commons {spelled} {v} {place} Public License")))
    return {name: tuple(dict.fromkeys(texts)) for name, texts in known.items()}


#: Notices by SPDX name.  GPL, LGPL, AGPL and BSD without a number stand for those that don't say which version.
TEMPLATES = notices()


def full_texts() -> dict[str, str]:
    """The whole licences in the folder ``license_texts``, by SPDX name."""
    folder = resources.files(__package__) / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


def telling(words: list[str]) -> set[str]:
    return {w for w in words if w in TELLING or _TELLING_DIGIT.fullmatch(w)}


class Template(NamedTuple):
    license: str
    grams: frozenset[tuple[str, str]]
    first: tuple[str, ...]
    length: int
    #: The telling words of a notice; None for a full text, which has ``needed`` and ``barred`` words.
    telling: set[str] | None
    needed: frozenset[str] = frozenset()
    barred: frozenset[str] = frozenset()

    def agrees(self, words: list[str], start: int, end: int) -> bool:
        """Whether the words from ``start`` to before ``end`` may be this licence and no relative of it."""
        if self.telling is not None:
            return telling(words[start:end]) == self.telling
        # What a relative has besides may stand just outside the part that is alike.
        missing = max(0, self.length - (end - start))
        around = set(words[max(0, start - missing):end + missing])
        return self.needed <= around and not self.barred & around


class Match(NamedTuple):
    gain: int
    dice: float
    license: str
    start: int
    end: int


class LicenseMatcher:
    """Compares texts with templates; a match needs a coefficient of ``threshold`` or more."""

    def __init__(self, templates: dict[str, tuple[str, ...]] = TEMPLATES, texts: dict[str, str] | None = None,
                 threshold: float = THRESHOLD):
        self.threshold = threshold
        self.templates = []
        for name, text in [(name, t) for name, own in templates.items() for t in own]:
            words = _WORD.findall(text.lower())
            self.templates.append(Template(name, bigrams(text), tuple(words[:2]), len(words), telling(words)))
        for name, text in (full_texts() if texts is None else texts).items():
            words = _WORD.findall(text.lower())
            needed, barred = (frozenset(w.split()) for w in TEXT_WORDS.get(name, ("", "")))
            self.templates.append(Template(name, bigrams(text), tuple(words[:2]), len(words), None, needed, barred))
        self.known = frozenset().union(*(t.grams for t in self.templates))

    def match(self, passage: str) -> tuple[str, float] | None:
        """The licence most like the whole passage and its coefficient; ties go to the first name."""
        words, grams = _WORD.findall(passage.lower()), bigrams(passage)
        scored = [(-2 * len(grams & t.grams) / (len(grams) + len(t.grams)), t.license) for t in self.templates
                  if grams and t.agrees(words, 0, len(words))]
        best = min(scored, default=(0.0, ""))
        return (best[1], -best[0]) if -best[0] >= self.threshold else None

    def scan(self, text: str | None) -> list[dict]:
        """All notices and licences in a text; ``line`` counts from 0 and is where one starts.

        Where windows overlap, the one with the most bigrams in common counts, less those that differ.
        """
        words, ends = [], []
        for line in (text or "").lower().split("\n"):
            words += _WORD.findall(line)
            ends.append(len(words))
        grams = list(zip(words, words[1:]))
        present = self.known.intersection(grams)
        # 2 c / (a + b) >= t and b >= c give the least number c of common bigrams.
        share = self.threshold / (2 - self.threshold)
        matches = [m for t in self.templates if len(present) >= share * len(t.grams)
                   and len(present & t.grams) >= share * len(t.grams) - 1e-9 for m in self._windows(t, words, grams)]
        found = []
        taken = bytearray(len(words))
        for m in sorted(matches, key=lambda m: (-m.gain, m.license, m.start)):
            if not any(taken[m.start:m.end]):
                taken[m.start:m.end] = b"\1" * (m.end - m.start)
                found.append(m)
        return [{"license": m.license, "line": bisect_right(ends, m.start), "dice": m.dice} for m in sorted(found, key=lambda m: m.start)]

    def _windows(self, template: Template, words: list[str], grams: list[tuple[str, str]]) -> list[Match]:
        """The best window from each place where one may start.

        The best windows start and end with a run of the template's bigrams; a second copy may continue a run.
        """
        own, size, t = template.grams, len(template.grams), self.threshold
        hits = [i for i, g in enumerate(grams) if g in own]
        runs = [i for k, i in enumerate(hits) if not k or hits[k - 1] != i - 1 or grams[i] == template.first]
        reach, found = int(template.length * (2 - t) / t) + 1, []
        for start in runs:
            if found and found[-1].dice == 1 and start < found[-1].end - 1:
                continue
            if bisect_left(hits, start + reach) - bisect_left(hits, start) < t / (2 - t) * size - 1e-9:
                continue
            common, others, best = set(), set(), None
            for i in range(start, min(len(grams), start + reach)):
                gram = grams[i]
                if gram in own:
                    common.add(gram)
                    c, b = len(common), len(common) + len(others)
                    dice = 2 * c / (size + b)
                    if dice >= t and (best is None or dice > best.dice) and (
                            i + 1 == len(grams) or grams[i + 1] not in own or c == size) and template.agrees(words, start, i + 2):
                        best = Match(3 * c - size - b, dice, template.license, start, i + 2)
                    if c == size:
                        break
                else:
                    others.add(gram)
                    # Words that lower the coefficient so far are better left out.
                    if (2 - t) * len(common) < t * len(others):
                        break
            if best:
                found.append(best)
        return found


def licenses(text: Column, matcher: LicenseMatcher | None = None) -> Column:
    """Licence notices of each text as an array of (license, line, dice); empty for null texts."""
    matcher = matcher or LicenseMatcher()

    @F.arrow_udf("array<struct<license: string, line: int, dice: double>>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([matcher.scan(t.as_py()) for t in texts], FOUND)

    return of(text)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses) for each row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", licenses(F.col("text")).alias("licenses"))
