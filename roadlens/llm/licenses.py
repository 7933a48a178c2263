"""Licence scan by canonical texts.

A text is brought into a canonical form (lower case, no copyright lines, one spelling of
words that licences spell in several ways, no punctuation, single blanks).  Runs of its
words that are as long as a known licence text are hashed, and the digests are joined with
those of the known texts.  A run begins and ends with a line; it may go on over any number
of lines and paragraphs.  Where copies fill in names, the fixed parts around them are hashed
by themselves and have to follow one another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from importlib.resources import files
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.tables import read_table
from roadlens.llm.words import Words, chunks, mix
from roadlens.session import ship_package

#: In a known text, stands for any words or none: names, addresses and list numbers that each copy fills in.
ANY = "anywordshere"
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

_BSD_2 = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: {ANY} Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. {ANY} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = f"""{_BSD_2} {ANY} Neither the name of {ANY} may be used to endorse or promote products derived from this software without
specific prior written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {ANY} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {ANY} BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

#: SPDX identifier, file, and the lines around the terms of licences whose full text is in a file.  The full text of a GNU
#: licence doesn't say whether later versions are allowed; it counts as the version alone.
FULL_TEXTS = (
    ("Apache-2.0", "Apache-2.0", "1. Definitions.", "END OF TERMS AND CONDITIONS"),
    ("Artistic-1.0-Perl", "Artistic", "Preamble", "The End"),
    ("CC0-1.0", "CC0-1.0", "Statement of Purpose", ""),
    ("GFDL-1.2-only", "GFDL-1.2", "0. PREAMBLE", "ADDENDUM: How to use"),
    ("GFDL-1.3-only", "GFDL-1.3", "0. PREAMBLE", "ADDENDUM: How to use"),
    ("GPL-1.0-only", "GPL-1", "Preamble", "END OF TERMS AND CONDITIONS"),
    ("GPL-2.0-only", "GPL-2", "Preamble", "END OF TERMS AND CONDITIONS"),
    ("GPL-3.0-only", "GPL-3", "Preamble", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.0-only", "LGPL-2", "Preamble", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.1-only", "LGPL-2.1", "Preamble", "END OF TERMS AND CONDITIONS"),
    ("LGPL-3.0-only", "LGPL-3", "This version of the GNU Lesser", ""),
    ("MPL-1.1", "MPL-1.1", "1. Definitions.", "EXHIBIT A"),
    ("MPL-2.0", "MPL-2.0", "1. Definitions", "Exhibit A - "),
)
_ADDRESS = re.compile(r"5[19] (?:Franklin|Temple)[^.<>]*?USA")


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The sentence by which files are put under a GNU licence, in its usual forms."""
    for short, name, versions in (("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                                  ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))):
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            for thing in ("program", "library", "file", "software"):
                for by in ("as published by the Free Software Foundation", f"version {version} as published by the Free Software Foundation"):
                    begin = f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License {by}"
                    if "version" in by:
                        yield f"{spdx}-only", f"{begin}."
                        continue
                    yield f"{spdx}-only", f"{begin}, version {version}."
                    yield f"{spdx}-only", f"{begin}; version {version} of the License."
                    for either in ("either version", "version"):
                        yield f"{spdx}-or-later", f"{begin}; {either} {version} of the License, or (at your option) any later version."


def full_texts() -> Iterator[tuple[str, str]]:
    """Each licence in a file: the whole text, and its terms alone."""
    for spdx, name, first, after in FULL_TEXTS:
        text = files("roadlens.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")
        text = _ADDRESS.sub(ANY, text)
        yield spdx, text
        terms = text[text.index(first):]
        yield spdx, terms[:terms.rindex(after)] if after else terms


#: SPDX identifier and text of short licences and of the notices that stand for licences; :func:`full_texts` has the long ones.
KNOWN_TEXTS = (
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License " + _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_DISCLAIMER}"),
    ("0BSD", f"{_GRANT}. {_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", f"{_BSD_2} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_3} {_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *_gnu_notices(),
)
#: Words that licence texts spell in several ways, the left one written as the right one.  Hyphens don't count at all.
SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"), ("merchantibility", "merchantability"),
    ("owner", "holder"), ("owners", "holders"), ("favour", "favor"), ("organisation", "organization"), ("whilst", "while"),
    ("https", "http"),
)
#: Not lines of running text that happen to begin with the word.
_DROPPED_LINE = (r"^[\s*#/;-]*(?:copyright\b(?!\s*(?:$|[,.;)]|(?:notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interests?|rights?|"
                 r"treaty|and|or|in|on|to|of|by|for|is|as|status|permission|disclaimers?|infringement)\b))|\(c\)\s*(?:copyright|\d{4})|©|all rights reserved)")


def _lines(text: Column) -> Column:
    """The canonical lines of a text in lower case; copyright lines are empty."""
    def canonical(line: Column) -> Column:
        words = F.concat(F.lit(" "), F.regexp_replace(F.replace(line, F.lit("-"), F.lit("")), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
        alike = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SPELLINGS, words)
        return F.when(line.rlike(_DROPPED_LINE), "").otherwise(F.trim(alike))

    return F.transform(F.split(text, "\n"), canonical)


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences in documents: ``doc_id``, ``license_id``, ``scope``, ``text_sha256``.

    ``known`` has the columns ``license_id`` and ``text`` and is small enough for every
    task to hold; ``text_sha256`` is the digest of the known text in canonical form.
    ``scope`` is the largest part of the document with that text: ``document``,
    ``paragraph``, ``lines`` (any other run of lines) or ``line``.  A licence that a
    document repeats gives one row for each known text.  A notice inside the text of
    another licence, as in an appendix on how to apply it, doesn't count.  Null and empty
    texts match nothing, and so do known texts without words; further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    joined = lambda lines, by: F.array_join(F.filter(lines, lambda line: line != ""), by)
    listed = sorted({(r.license_id, r.text) for r in known.select("license_id", joined(_lines(F.lower("text")), " ").alias("text")).collect() if r.text})
    parts = []
    for number, (license_id, text) in enumerate(listed):
        fixed = [part.strip() for part in text.split(ANY) if part.strip()]
        parts += [(number, license_id, hashlib.sha256(text.encode()).hexdigest(), i, len(fixed), part) for i, part in enumerate(fixed)]
    digests = spark.createDataFrame([(*part[:5], hashlib.sha256(part[5].encode()).hexdigest()) for part in parts],
                                    "known int, license_id string, text_sha256 string, part int, parts int, digest string")
    text = F.regexp_replace(F.lower(text_col), "\r\n?", "\n")
    paragraphs = F.transform(F.split(text, r"\n\s*\n"), lambda paragraph: joined(_lines(paragraph), "\n"))
    canonical = docs.select(F.col(id_col).alias("doc_id"), F.array_join(F.filter(paragraphs, lambda p: p != ""), "\n\n").alias("text"))
    id_type = canonical.schema["doc_id"].dataType.simpleString()
    hashed = [(i == 0, i == n - 1, part) for *_, i, n, part in parts]

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, row = _Runs(hashed), TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                owner, columns = lookup(texts)
                ids = batch.column(0).slice(at, len(texts)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([ids, pa.array(owner + row + at), *columns.values()], ["doc_id", "row", *columns])
                at += len(texts)
            row += len(batch)

    runs = canonical.mapInArrow(hash_runs, f"doc_id {id_type}, row long, {_PLACES}, digest string")
    return (runs.join(digests, "digest").groupBy("doc_id", "row").applyInArrow(
                _whole_texts, f"doc_id {id_type}, license_id string, text_sha256 string, scope int")
            .groupBy("doc_id", "license_id", "text_sha256").agg(F.min("scope").alias("scope"))
            .select("doc_id", "license_id", F.get(F.array(*map(F.lit, SCOPES)), F.col("scope")).alias("scope"), "text_sha256"))


SCOPES = ("document", "paragraph", "lines", "line")
#: Of a run: its first word and the one after its last, the lines and paragraphs of its ends, and the document's words and
#: whether the run begins or ends with a line or paragraph.
_PLACES = ("start long, end long, first_line long, last_line long, first_paragraph long, last_paragraph long, words long, "
           "opens_line boolean, closes_line boolean, opens_paragraph boolean, closes_paragraph boolean")
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _run_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``hashes`` weighted by place, and what takes the place out of a difference of two."""
    powers, back = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), base, np.uint64)])) for base in (_STEP, _BACK))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])]), back


class _Runs:
    """Finds the runs of words that may be one of ``parts`` (first of its text, last of its text, words) and hashes them.

    A rolling hash, which costs the same for any length, picks the runs to compute digests of.
    """

    def __init__(self, parts: list[tuple[bool, bool, str]]):
        words = Words([part for *_, part in parts], lower=False)
        hashes, lengths = words.hashes(), words.per_doc
        begin = np.cumsum(lengths) - lengths
        sums, back = _run_sums(hashes)
        self.rolling = np.unique(mix((sums[begin + lengths] - sums[begin]) * back[begin])) if len(parts) else np.zeros(0, np.uint64)
        rows = sorted({(int(hashes[b]), int(n), first, last) for b, n, (first, last, _) in zip(begin, lengths, parts)})
        self.word = np.array([r[0] for r in rows], np.uint64)
        self.length = np.array([r[1] for r in rows], np.int64)
        self.first, self.last = (np.array([r[k] for r in rows], bool) for k in (2, 3))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, dict[str, pa.Array]]:
        words = Words(texts, lower=False)
        hashes, count = words.hashes(), len(words.starts)
        new_doc = np.diff(words.doc, prepend=-1) > 0
        before = words.data[words.starts - 1] == 10
        opens_line = new_doc | before
        opens_paragraph = new_doc | (before & (words.data[np.maximum(words.starts - 2, 0)] == 10))
        closes_line, closes_paragraph = np.append(opens_line[1:], True), np.append(opens_paragraph[1:], True)
        doc_end = np.cumsum(words.per_doc)[words.doc]
        # every word with all the parts that begin with it
        low, high = np.searchsorted(self.word, hashes), np.searchsorted(self.word, hashes, side="right")
        at = np.flatnonzero(high > low)
        each = (high - low)[at]
        start = np.repeat(at, each)
        part = np.arange(len(start)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low[at], each)
        end = start + self.length[part]
        fits = end <= doc_end[start]
        fits &= opens_line[start] | ~self.first[part]
        fits &= closes_line[np.minimum(end, count) - 1] | ~self.last[part]
        start, end = start[fits], end[fits]
        sums, back = _run_sums(hashes)
        alike = np.isin(mix((sums[end] - sums[start]) * back[start]), self.rolling)
        start, end = np.unique(np.stack([start[alike], end[alike]], axis=1), axis=0).T
        last = end - 1
        line, paragraph, origin = np.cumsum(opens_line), np.cumsum(opens_paragraph), (doc_end - words.per_doc[words.doc] if count else doc_end)
        digests = [hashlib.sha256(b" ".join(words.data[a:b].tobytes().split())).hexdigest()
                   for a, b in zip(words.starts[start].tolist(), (words.starts[last] + words.sizes[last]).tolist())]
        return words.doc[start], {name: pa.array(column, pa.string() if name == "digest" else None) for name, column in {
            "start": start - origin[start], "end": end - origin[start], "first_line": line[start], "last_line": line[last],
            "first_paragraph": paragraph[start], "last_paragraph": paragraph[last], "words": words.per_doc[words.doc[start]],
            "opens_line": opens_line[start], "closes_line": closes_line[last], "opens_paragraph": opens_paragraph[start],
            "closes_paragraph": closes_paragraph[last], "digest": digests}.items()}


def _whole_texts(runs: pa.Table) -> pa.Table:
    """The known texts that the ``runs`` of one document make up: all parts in their order, from line to line."""
    found = []
    for _, own in groupby(sorted(runs.to_pylist(), key=itemgetter("known", "start", "end")), itemgetter("known")):
        begun: dict[int, dict] = {}       # by the number of parts found so far, the run that the latest such text begins with
        ends: dict[int, int] = {}
        for run in own:
            part = run["part"]
            if part == 0 and run["opens_line"]:
                begun[1], ends[1] = run, run["end"]
            elif part in begun and run["start"] >= ends[part]:
                begun[part + 1], ends[part + 1] = begun[part], run["end"]
            else:
                continue
            if part == run["parts"] - 1 and run["closes_line"]:
                found.append((begun[part + 1], run))
                if part:
                    begun, ends = {}, {}
    rows = []
    farthest: dict[str, tuple[int, int]] = {}      # of two licences, the text before that reaches farthest
    for first, last in sorted(found, key=lambda pair: (pair[0]["start"], -pair[1]["end"])):
        start, end, license_id = first["start"], last["end"], last["license_id"]
        if not any(end <= reach and other != license_id and (begin, reach) != (start, end) for other, (begin, reach) in farthest.items()):
            whole = first["opens_paragraph"] and last["closes_paragraph"] and first["first_paragraph"] == last["last_paragraph"]
            scope = 0 if end - start == last["words"] else 1 if whole else 2 if last["last_line"] > first["first_line"] else 3
            rows.append({"doc_id": last["doc_id"], "license_id": license_id, "text_sha256": last["text_sha256"], "scope": scope})
        if end > farthest.get(license_id, (0, 0))[1]:
            farthest[license_id] = start, end
            farthest = dict(sorted(farthest.items(), key=lambda entry: -entry[1][1])[:2])
    return pa.Table.from_pylist(rows, pa.schema([("doc_id", runs.schema.field("doc_id").type), ("license_id", pa.string()),
                                                 ("text_sha256", pa.string()), ("scope", pa.int32())]))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices in all ``documents``."""
    known = spark.createDataFrame([*KNOWN_TEXTS, *full_texts()], "license_id string, text string")
    return find_licenses(read_table(spark, folder, "documents"), known)
