"""License notices found by patience alignment with templates.

Words that occur once in both text and template anchor the alignment; the
longest increasing run of anchors is kept, and the gaps between them are
aligned in the same way. The share of the template's words that align is its
coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from importlib.resources import files
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import id_type, narrow, read_table

TOKEN = re.compile(r"\w+")
MIN_COVERAGE = 0.8
# Usual short notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
# The usual headers of source files. Many files hold only the first sentence of the GNU header.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
GNU_WARRANTY = """ This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} License for more details."""
GNU_KINDS = (("GPL-2.0", "program", "General Public", "2"), ("GPL-3.0", "program", "General Public", "3"),
             ("LGPL-2.1", "library", "Lesser General Public", "2.1"), ("LGPL-3.0", "library", "Lesser General Public", "3"),
             ("AGPL-3.0", "program", "Affero General Public", "3"))


def all_templates() -> list[tuple[str, str]]:
    """``(name, text)`` of the short notices, the file headers and the whole licenses in ``license_texts``."""
    headers = [("Apache-2.0", APACHE_HEADER), *((name, text.format(work=work, kind=kind, version=version))
               for name, work, kind, version in GNU_KINDS for text in (GNU_HEADER, GNU_HEADER + GNU_WARRANTY))]
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
             for f in files("logweave.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return [*TEMPLATES.items(), *headers, *sorted(whole)]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by first place, whose second places rise."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [b], [i]
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(pairs[i])
        i = back[i]
    return run[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Aligned places of two word lists."""
    out: list[tuple[int, int]] = []
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {w: i for i, w in enumerate(b[b0:b1], b0) if once_b[w] == 1}
        anchors = _rising([(i, places[w]) for i, w in enumerate(a[a0:a1], a0) if once_a[w] == 1 and w in places])
        if anchors:
            out += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            waiting += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if p + 1 < r and q + 1 < s]
    return sorted(out)


class Template:
    """A tokenised template; ``uses`` counts words in all templates and tells which are rare."""

    def __init__(self, name: str, words: list[str], uses: Counter):
        self.name, self.words = name, words
        self.need = ceil(MIN_COVERAGE * len(words) - 1e-9)
        self.spare = len(words) - self.need
        # A notice lacks at most ``spare`` words, so it holds one of any ``spare + 1``: the rarest start the search.
        rarity = lambda w: (uses[w], -len(w), w)
        self.counts = sorted(Counter(words).items(), key=lambda c: rarity(c[0]))
        self.cues: dict[str, list[int]] = {}
        for place in sorted(range(len(words)), key=lambda i: rarity(words[i]))[:self.spare + 1]:
            self.cues.setdefault(words[place], []).append(place)
        # Starts that lie close together in a long template share one alignment.
        self.step = max(1, self.spare // 2)
        self.margin = max(3, self.spare)
        # "Released under the X License" is not the MIT notice, however many words agree.
        self.named = set(re.findall("[a-z]+", name.lower())) & set(words)

    def may_stand_in(self, words: set[str]) -> bool:
        """Whether enough of the template's words are there, in any order."""
        missing = 0
        for word, count in self.counts:
            if word not in words:
                missing += count
                if missing > self.spare:
                    return False
        return True

    def find(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """``(aligned words, first, last)`` for each place where the template has enough coverage."""
        starts = {(at - place) // self.step * self.step for at, word in enumerate(words) for place in self.cues.get(word, ())}
        for start in sorted(starts):
            low = max(0, start - self.margin)
            part = words[low:start + self.step - 1 + len(self.words) + self.margin]
            if self.may_stand_in(set(part)):
                pairs = align(part, self.words)
                if len(pairs) >= self.need and self.named <= {self.words[b] for _, b in pairs}:
                    yield len(pairs), low + pairs[0][0], low + pairs[-1][0]


class Templates:
    """All templates that a text is searched for."""

    def __init__(self, texts: Iterable[tuple[str, str]]):
        tokenised = [(name, TOKEN.findall(text.lower())) for name, text in texts]
        uses = Counter(w for _, words in tokenised for w in words)
        self.templates = [Template(name, words, uses) for name, words in tokenised if words]

    def notices(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """``(template, coverage, start, end)`` of each notice; where several fit, the one with most aligned and fewest missing words."""
        words = list(map(str.lower, TOKEN.findall(text)))
        have, found = set(words), []
        for template in self.templates:
            if len(words) >= template.need and template.may_stand_in(have):
                size = len(template.words)
                found += [(2 * n - size, n, template.name, first, last, n / size) for n, first, last in template.find(words)]
        spans, until = None, -1
        groups: list[list[tuple]] = []
        for hit in sorted(found, key=lambda h: h[3:5]):
            if hit[3] > until:
                groups.append([])
            groups[-1].append(hit)
            until = max(until, hit[4])
        for group in groups:
            # Neighbouring notices may touch by a few stray words; more than half in common is the same notice.
            chosen: list[tuple] = []
            for hit in sorted(group, reverse=True):
                if all(2 * (min(hit[4], c[4]) - max(hit[3], c[3]) + 1) <= min(hit[4] - hit[3], c[4] - c[3]) + 1 for c in chosen):
                    chosen.append(hit)
            for _, _, name, first, last, coverage in sorted(chosen, key=lambda h: h[3]):
                spans = spans or [m.span() for m in TOKEN.finditer(text)]
                yield name, coverage, spans[first][0], spans[last][1]


def _scan(batches: Iterator[pa.RecordBatch], templates: Templates) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key.as_py(), *hit) for key, text in zip(batch.column(0), batch.column(1))
                for hit in templates.notices(text.as_py() or "")]
        types = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["id", "license", "coverage", "start", "end"])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    templates: dict[str, str] | None = None) -> DataFrame:
    """``(id, license, coverage, start, end)`` for each license notice in a text.

    ``coverage`` is the share of the template's words found in order, at least
    ``MIN_COVERAGE`` and with the license's name if the template has it; the offsets count characters. Null and empty texts have
    no notices; repeated rows each get their own; an empty table gives no rows.
    """
    known = Templates(all_templates() if templates is None else templates.items())
    return narrow(docs, id_col, text_col).mapInArrow(
        partial(_scan, templates=known), f"id {id_type(docs, id_col)}, license string, coverage double, start long, end long")


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its template, coverage and offsets."""
    return license_notices(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
