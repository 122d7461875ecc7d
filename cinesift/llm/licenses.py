"""License notices inside documents.

Winnowed fingerprints (three-word runs) of license templates form an inverted
index, with every two-word run of one-line notices.  Where a document repeats one, the template is laid against the words
around it by a banded alignment, which tells how much of the template is
there, in order, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cinesift.llm.contamination import words
from cinesift.llm.texts import slices
from cinesift.tables import read_table

RUN, WINDOW, BAND = 3, 3, 8
SHORT = 20  # words of a one-line notice at most
# The only words that a one-line notice may lack: others tell licenses apart.
FILLERS = set(b"a international is license licensed released the this under version work".split())
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")

_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_3 = _BSD_2 + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu(name: str, version: str, what: str = "program") -> list[str]:
    return [f"This work is licensed under the GNU {name}, version {version}.",
            f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version."]


def _creative_commons(code: str, name: str) -> list[str]:
    return [f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


# Published notices and short licenses, by SPDX identifier.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": _gnu("General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD-2-Clause": [_BSD_2, _BSD_2 + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_3, _BSD_3 + _BSD_DISCLAIMER],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}


TEMPLATES["MIT"].append(
    TEMPLATES["MIT"][-1] + " The above copyright notice and this permission notice shall be included in all copies or "
    'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR '
    "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
TEMPLATES["ISC"].append(
    TEMPLATES["ISC"][-1] + ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
    "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH "
    "THE USE OR PERFORMANCE OF THIS SOFTWARE.")


class TemplateIndex:
    """Fingerprint -> (template, place) for every winnowed run of the templates, and for every two words of short ones."""

    def __init__(self, templates: Mapping[str, list[str]]) -> None:
        self.templates = [(name, words(text)) for name, texts in templates.items() for text in texts]
        self.number = {w: k for k, w in enumerate(sorted({w for _, t in self.templates for w in t}), 1)}
        self.size = len(self.number) + 1
        places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for k, (_, template) in enumerate(self.templates):
            numbers = np.array([self.number[w] for w in template])
            if len(template) <= SHORT:
                for at, code in enumerate(self.codes(numbers, 2).tolist()):
                    places[code].add((k, at))
                continue
            codes = self.codes(numbers)
            ranks = [crc32(int(c).to_bytes(8, "little")) for c in codes]
            for start in range(max(1, len(codes) - WINDOW + 1)):
                if len(codes):
                    at = min(range(start, min(start + WINDOW, len(codes))), key=lambda i: (ranks[i], -i))
                    places[int(codes[at])].add((k, at))
        self.places = dict(places)
        self.prints = np.array(sorted(self.places), np.int64)

    def codes(self, numbers: np.ndarray, run: int = RUN) -> np.ndarray:
        """One number for each run of words, another for each length, -1 where a word is in no template."""
        if len(numbers) < run:
            return np.zeros(0, np.int64)
        codes, known = np.zeros(len(numbers) - run + 1, np.int64), True
        for i in range(run):
            word = numbers[i:len(numbers) - run + 1 + i]
            codes, known = codes * self.size + word, known & (word > 0)
        return np.where(known, codes, -1)

    def candidates(self, tokens: list[bytes]) -> set[tuple[int, int]]:
        """(template, place where it would begin) of the fingerprints found; one start stands for those within half a band after it."""
        numbers = np.fromiter((self.number.get(t, 0) for t in tokens), np.int64, len(tokens))
        found: dict[int, list[int]] = defaultdict(list)
        for run in (2, RUN):
            codes = self.codes(numbers, run)
            places = np.flatnonzero(codes >= 0)
            for at in places[np.isin(codes[places], self.prints)].tolist():
                for template, place in self.places[int(codes[at])]:
                    found[template].append(at - place)
        kept = []
        for template, starts in found.items():
            last = None
            for start in sorted(starts):
                if last is None or start - last > BAND // 2:
                    last = start
                    kept.append((template, start))
        return set(kept)


def align(template: list[bytes], tokens: list[bytes], start: int) -> list[int]:
    """Places in ``tokens`` of the template's words, in order, as many as a
    path allows that stays within BAND words of the diagonal from ``start``."""
    low, width = start - BAND, 2 * BAND + 1
    scores = [[0] * (width + 1)]
    for i, word in enumerate(template):  # column k of row i stands for the token at low + i + k
        above, row = scores[-1], [0] * (width + 1)
        for k in range(width):
            at = low + i + k
            same = 0 <= at < len(tokens) and tokens[at] == word
            row[k] = max(above[k] + same, above[k + 1], row[k - 1] if k else 0)
        row[width] = row[width - 1]
        scores.append(row)
    places, i, k = [], len(template), width - 1
    while i and scores[i][k]:
        at, best = low + i - 1 + k, scores[i][k]
        same = 0 <= at < len(tokens) and tokens[at] == template[i - 1] and scores[i - 1][k] + 1 == best
        if same and places or not (k and scores[i][k - 1] == best) and scores[i - 1][k + 1] < best:
            places.append(at)
            i -= 1
        elif k and scores[i][k - 1] == best:
            k -= 1
        else:
            i, k = i - 1, min(k + 1, width - 1)
    return places[::-1]


def notices(text: str, index: TemplateIndex, least: float) -> list[tuple[str, float, int, int]]:
    """(license, share of its template, first and last character + 1); of overlapping finds the longest match."""
    tokens = words(text)
    found = []
    for template, start in index.candidates(tokens):
        name, wanted = index.templates[template]
        places = align(wanted, tokens, start)
        told = len(wanted) > SHORT or FILLERS.issuperset(set(wanted) - {tokens[at] for at in places})
        if told and len(places) >= least * len(wanted):
            found.append((-len(places), -len(places) / len(wanted), name, places[0], places[-1]))
    kept: list[tuple] = []
    for one in sorted(set(found)):
        if all(one[4] < other[3] or one[3] > other[4] for other in kept):
            kept.append(one)
    if not kept:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    return [(name, -share, spans[first][0], spans[last][1]) for _, share, name, first, last in sorted(kept, key=lambda x: x[3])]


def find_licenses(documents: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each notice: ``id_col``, license, coverage, start, end (characters) and notice, the text between.

    Documents without a notice, without text or NULL give no row; repeated
    rows give repeated notices.
    """
    index = TemplateIndex(templates)
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    schema = StructType([rows.schema[0], StructField("license", StringType()), StructField("coverage", DoubleType()),
                         StructField("start", LongType()), StructField("end", LongType()), StructField("notice", StringType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            hits = [(k, *n, text[n[2]:n[3]]) for k, text in enumerate(batch.column(1).to_pylist()) for n in notices(text, index, least)]
            if hits:
                where, *columns = zip(*hits)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(where, pa.int64())), *map(pa.array, columns)], names=schema.names)

    return rows.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in ``documents``."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
