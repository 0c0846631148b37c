"""Finding license notices in texts by patience alignment with templates."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")
_BSD_ADVERTISING = (
    "{All advertising materials} mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder. ")
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "{products derived from this software} without specific prior written permission. ")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so")
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted")

#: Notices by SPDX identifier: the one-line forms and the standard headers or texts, of long licenses the title.
#: Words in braces tell a license from others with the same wording; a match has them all, unbroken.
_TEXTS = {
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied.",
        "{Apache License Version 2.0, January 2004}"),
    "MIT": (
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        _MIT_GRANT + ", subject to the following conditions:"),
    "MIT-0": (_MIT_GRANT + ". {THE SOFTWARE IS PROVIDED} \"AS IS\"",),
    "BSD-2-Clause": (_BSD_TERMS + _BSD_DISCLAIMER,),
    "BSD-3-Clause": ("Licensed under the {BSD 3-Clause} License.", _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    "BSD-4-Clause": (_BSD_TERMS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,),
    "ISC": (_ISC_GRANT + ", provided that the above copyright notice and this {permission notice appear in all copies}.",),
    "0BSD": (_ISC_GRANT + ". {THE SOFTWARE IS PROVIDED} \"AS IS\"",),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
        "this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions:",),
    "BSL-1.0": (
        "Distributed under the {Boost Software License, Version 1.0}.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
        "{Mozilla Public License Version 2.0} 1. Definitions"),
    "MPL-1.1": (
        "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may "
        "not use this file except in compliance with the License.",),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "v1.0} which accompanies this distribution",),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "2.0} which is available at",),
    "CC0-1.0": ("{CC0 1.0 Universal}",),
    "Artistic-2.0": ("{Artistic License 2.0} Copyright (c) 2000-2006, The Perl Foundation.",),
    "GPL-2.0-only": ("{GNU General Public License Version 2, June 1991}",),
    "GPL-3.0-only": ("This work is licensed under the {GNU General Public License, version 3}.",
                     "{GNU General Public License Version 3, 29 June 2007}"),
    "LGPL-2.0-only": ("{GNU Library General Public License Version 2, June 1991}",),
    "LGPL-2.1-only": ("{GNU Lesser General Public License Version 2.1, February 1999}",),
    "LGPL-3.0-only": ("{GNU Lesser General Public License Version 3, 29 June 2007}",),
    "AGPL-3.0-only": ("{GNU Affero General Public License Version 3, 19 November 2007}",),
    "CC-BY-4.0": ("Licensed under {CC BY 4.0}.",
                  "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    "CC-BY-SA-4.0": ("Licensed under {CC BY-SA 4.0}.",
                     "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."),
    "CC-BY-NC-4.0": ("Licensed under {CC BY-NC 4.0}.",
                     "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International "
                     "License."),
}

#: What licenses are called in notices such as "Released under the MIT License."
_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause", "4-Clause BSD"),
    "ISC": ("ISC License",),
    "Zlib": ("Zlib License",),
    "BSL-1.0": ("Boost Software License 1.0", "Boost Software License, Version 1.0"),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0",
                "MPL 2.0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
}
_GNU = (("GPL", "General", ("2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")),
        ("AGPL", "Affero General", ("3",)))
_LATER = ("or later", "or any later version", "or (at your option) any later version")
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _notices() -> dict[str, tuple[str, ...]]:
    """The texts above, the headers of the GNU licenses, and one-line notices by name."""
    out = {license: list(forms) for license, forms in _TEXTS.items()}

    def add(license: str, *forms: str) -> None:
        known = out.setdefault(license, [])
        known.extend(f for f in forms if f not in known)

    def add_names(license: str, names: Iterable[str]) -> None:
        for name in names:
            add(license, f"Licensed {{under}} the {{{name}}}", f"{{under}} {{{name}}}",
                f"{{under}} the terms of the {{{name}}}")

    for license, names in _NAMES.items():
        add_names(license, names)
    for short, kind, versions in _GNU:
        full = f"GNU {kind} Public License"
        for v in versions:
            spdx = f"{short}-{v if '.' in v else v + '.0'}"
            header = ("This program is free software; you can redistribute it and/or modify it under the terms of the "
                      f"{{{full}}} as published by the Free Software Foundation; ")
            add(f"{spdx}-or-later", f"{header}either {{version {v}}} of the License, or (at your option) "
                                    "{any later version}.")
            add(f"{spdx}-only", f"{header}{{version {v}}} of the License.",
                header.replace(f"{full}}}", f"{full} version {v}}}"),
                header.replace(f"{full}}}", f"{full}, version {v},}}"))
            numbers = dict.fromkeys((v, v if "." in v else v + ".0"))
            names = [f"{name} {style}{n}" for name in (full, f"GNU {short}", short) for n in numbers
                     for style in ("version ", "v", "")] + [f"{name}v{n}" for name in (f"GNU {short}", short) for n in numbers]
            add_names(f"{spdx}-only", names)
            add_names(f"{spdx}-or-later", [f"{name}{later}" for name in names for later in ("+", *(" " + w for w in _LATER))])
    for short, kind in _CREATIVE_COMMONS.items():
        for v in ("3.0", "4.0"):
            add_names(f"CC-{short}-{v}", (f"CC {short} {v}", f"Creative Commons {kind} {v}"))
    return {license: tuple(forms) for license, forms in out.items()}


# A plus sign after a version means "or later".
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*(?:(?<=[0-9])\+)?")

TEMPLATES = _notices()


@dataclass(frozen=True)
class Template:
    license: str
    words: tuple[str, ...]
    names: tuple[tuple[int, int], ...] = ()     # first and end position of the words in braces, longest first


def templates(notices: dict[str, tuple[str, ...]] = TEMPLATES) -> list[Template]:
    out = []
    for license, forms in notices.items():
        for form in forms:
            words, names = [], []
            for k, part in enumerate(re.split("[{}]", form.lower())):
                found = _WORD.findall(part)
                if k % 2 and found:
                    names.append((len(words), len(words) + len(found)))
                words += found
            names.sort(key=lambda n: n[0] - n[1])
            out.append(Template(license, tuple(words), tuple(names)))
    return out


def rising(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops, piles, below = [], [], []
    for i, v in enumerate(values):
        p = bisect_left(tops, v)
        below.append(piles[p - 1] if p else -1)
        if p == len(tops):
            tops.append(v), piles.append(i)
        else:
            tops[p], piles[p] = v, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = below[i]
    return out[::-1]


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Positions (text, template) of matching words, in order in both.

    Words that occur once in each are anchors, of which the longest increasing subsequence is
    kept; the gaps between anchors are aligned the same way.  A gap without anchors matches
    the words its two sides begin and end with.
    """
    out, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once_a, once_b = (Counter(side) for side in (text[a:a_end], template[b:b_end]))
        where = {template[j]: j for j in range(b, b_end) if once_b[template[j]] == 1}
        pairs = [(i, where[text[i]]) for i in range(a, a_end) if once_a[text[i]] == 1 and text[i] in where]
        anchors = [pairs[k] for k in rising([j for _, j in pairs])]
        if anchors:
            out += anchors
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            todo += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(edges, edges[1:])]
    return sorted(out)


class Scanner:
    """Finds notices with at least ``coverage`` of their template's words and all of its names."""

    def __init__(self, forms: list[Template], coverage: float, slack: float = 0.25):
        self.forms, self.slack = forms, slack
        self.least = [max(1, math.ceil(coverage * len(t.words) - 1e-9)) for t in forms]
        self.distinct = [frozenset(t.words) for t in forms]
        common = Counter(w for words in self.distinct for w in words)
        # A match has every name, and else at least one of any words that are more than it may miss: the rarest of
        # those seed the windows.
        self.seeds: dict[str, list[tuple[int, int]]] = {}
        for k, t in enumerate(forms):
            among, n = (range(*t.names[0]), 1) if t.names else (range(len(t.words)), len(t.words) - self.least[k] + 1)
            for j in sorted(among, key=lambda j: (-len(t.words[j]), common[t.words[j]], j))[:n]:
                self.seeds.setdefault(t.words[j], []).append((k, j))

    def _enough(self, k: int, words: Iterable[str]) -> bool:
        """Whether ``words`` lack no more of the template's words than a match may miss."""
        lacking = len(self.distinct[k]) - len(self.distinct[k].intersection(words))
        return lacking <= len(self.forms[k].words) - self.least[k]

    def _match(self, words: list[str], k: int, at: int) -> list[tuple[int, int]]:
        """Matching positions (text, template) for a template that would begin near ``at``, or none."""
        t = self.forms[k]
        slack = 1 + int(self.slack * len(t.words))
        start, stop = max(0, at - slack), min(len(words), at + len(t.words) + slack)
        a, b = t.names[0] if t.names else (0, 0)
        if a < b and (at + a < 0 or tuple(words[at + a:at + b]) != t.words[a:b]):
            return []
        if not self._enough(k, words[start:stop]):
            return []
        if a == b:
            pairs = [(start + i, j) for i, j in align(words[start:stop], t.words)]
        else:       # the name is in place: align what is before and after it
            pairs = [(start + i, j) for i, j in align(words[start:at + a], t.words[:a])]
            pairs += [(at + j, j) for j in range(a, b)]
            pairs += [(at + b + i, b + j) for i, j in align(words[at + b:stop], t.words[b:])]
        place = {j: i for i, j in pairs}
        whole = all(place.get(j, -1) == place.get(a, -2) + j - a for a, b in t.names for j in range(a, b))
        return pairs if whole and len(pairs) >= self.least[k] else []

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, coverage, and first and end character of each notice; where notices overlap, the best."""
        low = text.lower()
        if len(low) != len(text):   # a few capitals lower to two characters
            low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        words = _WORD.findall(low)
        present = set(words)
        seeds = self.seeds.keys() & present
        possible = {k for k in {k for w in seeds for k, _ in self.seeds[w]} if self._enough(k, present)}
        if not possible:
            return []
        live = {w: [s for s in self.seeds[w] if s[0] in possible] for w in seeds}
        spans = [m.span() for m in _WORD.finditer(low)]
        found, tried = [], set()
        for i, word in enumerate(words):
            for k, j in live.get(word, ()):
                if (k, i - j) in tried:
                    continue
                tried.add((k, i - j))
                pairs = self._match(words, k, i - j)
                if pairs:
                    n, first, last = len(self.forms[k].words), pairs[0][0], pairs[-1][0]
                    # Matching words less those that only the template or only the text has.
                    score = 3 * len(pairs) - n - (last - first + 1)
                    found.append((score, n, -first, last, self.forms[k].license, len(pairs) / n))
        kept: list[tuple[int, int, str, float]] = []
        for _, n, first, last, name, share in sorted(found, key=lambda f: (-f[0], -f[1], -f[2], f[4])):
            if all(last < a or -first > b for a, b, _, _ in kept):
                kept.append((-first, last, name, share))
        return [(name, share, spans[a][0], spans[b][1]) for a, b, name, share in sorted(kept)]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", coverage: float = 0.8,
         notices: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """``id_col``, ``license``, ``coverage``, ``start`` and ``stop`` (characters) of every notice.

    Whole texts are searched and may hold several notices.  Texts without one, null and empty
    texts return no row; repeated rows return their notices again.
    """
    forms = templates(notices)
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(forms, coverage)
        for batch in batches:
            rows = [(i, *hit) for i, t in enumerate(batch[1]) for hit in scanner.scan(t.as_py() or "")]
            at, name, share, start, stop = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([
                batch[0].take(pa.array(at, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()),
                pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                [id_col, "license", "coverage", "start", "stop"])

    return docs.select(id_col, F.col(text_col)).mapInArrow(
        find, f"`{id_col}` {kind}, license string, coverage double, start int, stop int")
