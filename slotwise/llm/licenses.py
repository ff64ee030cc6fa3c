"""Licence statements in texts, found by Dice similarity of word bigrams to templates."""

from __future__ import annotations

import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotwise.llm.frames import map_texts

#: Names of the GNU licences by version.
GNU = [("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Library General Public License", ("2",)),
       ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", ("3",))]
#: Names of the Creative Commons licences, and what their versions are called.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
EDITIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: Standard statements by SPDX identifier; a licence may have several.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, f"This project is licensed under the {title} - see the LICENSE file for details.") for name, title in (
        ("MIT", "MIT License"), ("Apache-2.0", "Apache License 2.0"), ("ISC", "ISC License"), ("Unlicense", "Unlicense"),
        ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License 2.0"),
        ("GPL-2.0", "GNU General Public License v2.0"), ("GPL-3.0", "GNU General Public License v3.0"))),
    *((f"CC-{short}-{version}", text) for short, name in COMMONS.items() for version, edition in EDITIONS.items() for text in (
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {edition} License.")),
    *((f"{short}-{version if '.' in version else version + '.0'}", text) for short, name, versions in GNU for version in versions for text in (
        f"This work is licensed under the GNU {name}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation.")),
]
#: Words that tell licences, versions and variants apart.  A notice is only found where the passage has the same
#: ones, if it has any; whole licences are exempt, as they mention others and number their sections.
VARIANTS = frozenset(b"1 2 3 4 5 v1 v2 v3 affero lesser library nc sa nd noncommercial commercial sharealike alike "
                     b"noderivatives noderivs derivatives derivative mit isc apache mozilla unlicense bsd".split())
#: Dice similarity from which a passage counts as a statement of the licence.
SIMILARITY = 0.8
#: Words that stand for the ends of sentences and of lines.
SENTENCE, LINE = b"\x01", b"\x02"
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                        string.ascii_lowercase.encode() + b" " * len(string.punctuation))
#: What the Affero licence says where the GPL has its section 13.
REMOTE_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software.
"""
#: The clause that the original BSD licence has before its last one.
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization.
4. Neither the name"""


@cache
def full_texts() -> list[tuple[str, str]]:
    """Whole licences by SPDX identifier.  AGPL-3.0 and BSD-4-Clause are put together from their
    relatives, close enough to be told apart from them."""
    texts = {path.stem: path.read_text() for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
    before, rest = texts["GPL-3.0"].split("13. Use with the GNU Affero General Public License.")
    rest = rest[rest.index("14. Revised Versions"):]
    for name in ("GNU General Public License", "GNU GENERAL PUBLIC LICENSE", "GNU\nGeneral Public License"):
        before, rest = (x.replace(name, "GNU Affero General Public License") for x in (before, rest))
    texts["AGPL-3.0"] = before + REMOTE_USE + rest
    texts["BSD-4-Clause"] = texts["BSD-3-Clause"].replace("3. Neither the name", ADVERTISING)
    return list(texts.items())


class Scanner:
    def __init__(self, notices: list[tuple[str, str]], whole: list[tuple[str, str]], similarity: float):
        given = [*((*x, True) for x in notices), *((*x, False) for x in whole)]
        given = sorted(((name, [w for w in _words(text.encode()) if w not in (SENTENCE, LINE)], notice) for name, text, notice in given),
                       key=lambda x: len(x[1]))
        texts = [x[:2] for x in given]
        self.similarity = similarity
        #: Even the smallest passage that can match has this share of a template's pairs, all in common.
        self.least = similarity / (2 - similarity)
        self.words = {w: i + 1 for i, w in enumerate(sorted({w for _, x in texts for w in x} | VARIANTS))}
        self.variants = np.array(sorted(self.words[w] for w in VARIANTS))
        self.words |= {SENTENCE: -1, LINE: -2}
        self.span = len(self.words) + 1
        numbers = [np.array([self.words[w] for w in words]) for _, words in texts]
        pairs = [np.unique(self._pairs(x), return_counts=True) for x in numbers]
        self.known = np.unique(np.concatenate([x for x, _ in pairs]))
        self.names = [name for name, _ in texts]
        self.marks = [notice and self._marks(x) for x, (_, _, notice) in zip(numbers, given, strict=True)]
        self.sizes = np.array([len(x) - 1 for x in numbers])
        self.starts = np.cumsum([0, *(len(x) for x, _ in pairs)])
        self.pairs = np.searchsorted(self.known, np.concatenate([x for x, _ in pairs]))
        self.counts = np.concatenate([x for _, x in pairs])

    def _pairs(self, numbers: np.ndarray) -> np.ndarray:
        return numbers[:-1] * self.span + numbers[1:]

    def _marks(self, numbers: np.ndarray) -> frozenset[int]:
        return frozenset(numbers[np.isin(numbers, self.variants)].tolist())

    def scan(self, text: bytes) -> list[dict]:
        """The passages most similar to templates, best first.

        Of passages in the same place, which share more than half of the longer one, only the best counts."""
        numbers = np.fromiter(map(self.words.get, _words(text), repeat(0)), np.int64)
        marks = np.flatnonzero(numbers < 0)
        ends = marks - np.arange(len(marks))
        numbers = numbers[numbers >= 0]
        if len(numbers) < 2:
            return []
        pairs = self._pairs(numbers)
        at = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        places = np.flatnonzero(self.known[at] == pairs)
        own = at[places]
        # Templates of which the whole text has too little need no search.
        fits = int(np.searchsorted(self.sizes, min(len(pairs), len(places)) / self.least, "right"))
        if not fits:
            return []
        flat = slice(0, self.starts[fits])
        common = np.minimum(np.bincount(own, minlength=len(self.known))[self.pairs[flat]], self.counts[flat])
        enough = np.add.reduceat(common, self.starts[:fits]) >= self.least * self.sizes[:fits] - 1e-9
        bounds = np.unique([0, *ends.tolist(), len(numbers)])
        found = [{"license": self.names[k], "similarity": dice, "first_word": a, "words": b - a}
                 for k in np.flatnonzero(enough).tolist() for dice, a, b in self._passages(k, numbers, places, own, bounds)]
        found.sort(key=lambda x: (-x["similarity"], x["first_word"], x["license"], x["words"]))
        # Passages in the same place are less than twice as long as one another, so only those of about the
        # same size that begin nearby need a look, and few of these are ever kept.
        best, kept = [], defaultdict(list)
        for match in found:
            a, n = match["first_word"], match["words"]
            near = ((b, m) for k in range(n.bit_length() - 1, n.bit_length() + 2) for cell in range((a >> k) - 1, (a + n >> k) + 1)
                    for b, m in kept.get((k, cell), ()))
            if all(2 * (min(a + n, b + m) - max(a, b)) <= max(n, m) for b, m in near):
                best.append(match)
                kept[n.bit_length(), a >> n.bit_length()].append((a, n))
        return best

    def _passages(self, k: int, numbers: np.ndarray, places: np.ndarray, own: np.ndarray,
                  bounds: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Passages similar to template ``k`` that do not overlap, each the best of those around it.

        A pair counts in a passage unless the passage already had it as often as the template.  So
        for each pair the place of its last occurrence but so many tells from which starts it counts."""
        size, flat = int(self.sizes[k]), slice(self.starts[k], self.starts[k + 1])
        times = np.zeros(len(self.known), np.int64)
        times[self.pairs[flat]] = self.counts[flat]
        inside = times[own] > 0
        places, own = places[inside], own[inside]
        order = np.argsort(own, kind="stable")
        earlier = np.arange(len(own)) - times[own[order]]
        repeated = (earlier >= 0) & (own[order[earlier]] == own[order])
        before = np.full(len(own), -1)
        before[order[repeated]] = places[order[earlier[repeated]]]
        shortest, longest = int(np.ceil(self.least * size - 1e-9)), int(size / self.least + 1e-9)
        low, high = np.searchsorted(places, bounds), np.searchsorted(places, bounds + longest)
        first, last = np.searchsorted(bounds, bounds + 1 + shortest), np.searchsorted(bounds, bounds + 1 + longest, "right")
        spans = []
        for i in np.flatnonzero((high - low >= shortest) & (last > first)).tolist():
            a, b = bounds[i], bounds[first[i]:last[i]]
            some = slice(low[i], high[i])
            dice = 2 * np.searchsorted(places[some][before[some] < a], b - 1) / (size + b - a - 1)
            close = dice >= self.similarity
            if close.any():
                spans.append(np.stack([dice[close], np.full(close.sum(), a), b[close]]))
        if not spans:
            return
        dice, a, b = np.concatenate(spans, axis=1)
        if self.marks[k]:
            same = [self._marks(numbers[x:y]) == self.marks[k] for x, y in zip(a.astype(int).tolist(), b.astype(int).tolist(), strict=True)]
            dice, a, b = dice[same], a[same], b[same]
        order = np.lexsort((b - a, a, -dice))
        # Bounds of the passages taken so far, in order; they don't overlap.
        taken: list[int] = []
        for share, begin, end in zip(dice[order].tolist(), a[order].astype(int).tolist(), b[order].astype(int).tolist(), strict=True):
            i = bisect_right(taken, begin)
            if i % 2 == 0 and (i == len(taken) or taken[i] >= end):
                taken[i:i] = [begin, end]
                yield share, begin, end


def _words(text: bytes) -> list[bytes]:
    marked = text.translate(None, SENTENCE + LINE).replace(b". ", b" \x01 ").replace(b"\n", b" \x01 \x02 ")
    return marked.translate(PLAIN).split()


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = TEMPLATES,
                  whole: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``matches``) of every row: licence statements in its text, most similar first.

    Texts are compared in lower case (A-Z) without ASCII punctuation.  Every passage that begins
    and ends with a sentence or a line is compared with the templates of a size from which the
    similarity can be reached, so statements may run over lines and sentences.  Templates are short ``notices``,
    which must agree in the words that tell licences apart, and ``whole`` licences (default: those of
    ``full_texts``), each a list of (name, text).  A match has the
    licence, the similarity, and the place of the passage in words.  Null and empty texts have no
    matches.
    """
    scanner = Scanner(notices, full_texts() if whole is None else whole, similarity)
    kind = pa.list_(pa.struct({"license": pa.string(), "similarity": pa.float64(), "first_word": pa.int64(), "words": pa.int64()}))
    return map_texts(docs, id_col, text_col,
                     "matches array<struct<license string, similarity double, first_word long, words long>>",
                     lambda texts: [pa.array([scanner.scan(x) for x in texts], kind)])
