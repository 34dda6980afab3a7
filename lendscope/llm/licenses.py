"""Find license notices in documents and tell which license each one names.

Full license texts and usual file headers are found by the runs of three words that they
share with a text, however its lines are wrapped or commented. In the rest, sentences that
speak of rights are candidates. Each is compressed with every short notice as its dictionary. The
notices are ranked by the bytes that they save, and the differences in wording confirm or reject them
in this order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache, lru_cache
from importlib.resources import files

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual short notices by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("BSD-2-Clause", "Redistribution and use are permitted under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Redistribution and use are permitted under the BSD 3-Clause License."),
    *((f"{name}-{kind}", f"This work is licensed under the {words}, version {name.split('-')[1]}{more}.")
      for name, long, short in (
          ("GPL-1.0", "GNU General Public License", "GPL"), ("GPL-2.0", "GNU General Public License", "GPL"),
          ("GPL-3.0", "GNU General Public License", "GPL"), ("LGPL-2.0", "GNU Lesser General Public License", "LGPL"),
          ("LGPL-2.1", "GNU Lesser General Public License", "LGPL"),
          ("LGPL-3.0", "GNU Lesser General Public License", "LGPL"),
          ("AGPL-3.0", "GNU Affero General Public License", "AGPL"))
      for words in (long, short) for kind, more in (("only", ""), ("or-later", " or later"))),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 license."),
    *((f"CC-{kind}-4.0", text) for kind, long in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in (f"Licensed under CC {kind} 4.0.", f"Licensed under a Creative Commons {long} 4.0 International License.")),
)
#: Licenses whose full texts lie in the folder license_texts.
FULL_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only",
              "LGPL-2.1-only", "LGPL-3.0-only", "MIT", "MPL-2.0")
#: Licenses that share most of another one's full text, by a phrase that only they hold.
VARIANTS = {
    "GPL-3.0-only": (("remote network interaction", "AGPL-3.0-only"),),
    "CC-BY-SA-4.0": (("attribution noncommercial sharealike 4.0 international public", "CC-BY-NC-SA-4.0"),
                     ("attribution noncommercial noderivatives 4.0 international public", "CC-BY-NC-ND-4.0"),
                     ("attribution noncommercial 4.0 international public", "CC-BY-NC-4.0"),
                     ("attribution noderivatives 4.0 international public", "CC-BY-ND-4.0"),
                     ("attribution 4.0 international public", "CC-BY-4.0")),
}
#: Usual file headers; the license and version that they name are read like those of short notices.
HEADERS = (
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
    details. You should have received a copy of the GNU General Public License along with this program.""",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.""",
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
)
CUE = (r"licen[cs]|copyright|\u00a9|rights[^a-z0-9]+reserved|hereby[^a-z0-9]+granted|redistribut|spdx"
       r"|public[^a-z0-9]+domain|creative[^a-z0-9]+commons|\bcc0\b|\bcc[ -]by\b|\b[al]?gpl")
TAG = re.compile(r"SPDX-License-Identifier:\s*(\(*[\w.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[\w.+-]+\)*)*)")
#: Sentences within a line; a dot inside a version number ends nothing.
SENTENCE = re.compile(r"\S(?:[^\n.!?]|[.!?](?!\s|$))*[.!?]*")
WORD = re.compile(r"[A-Za-z0-9]+(?:\.[0-9]+)*")
#: Words of a notice that don't tell one license from another.
COMMON = frozenset("""a and are by commons dedicated domain file international is library license licensed of permitted
program public redistribution released subject terms the this to under use version work""".split())
#: Words that end no sentence and words that start none, so a line break beside them is a wrapped line.
OPEN, GOING_ON = frozenset("a an and by its of or the this to under".split()), frozenset("and by of or to under".split())
#: Share of a text's runs of words that must be there, and words that may stand between two of them.
COVERED, GAP = 0.6, 25
#: Words after a "not" that it may deny.
DENIED = 8


@cache
def _compressors() -> tuple[zstandard.ZstdCompressor, list[tuple[str, list[str], zstandard.ZstdCompressor]]]:
    def of(template: str) -> zstandard.ZstdCompressor:
        raw = zstandard.ZstdCompressionDict(template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=raw)

    return zstandard.ZstdCompressor(), [(name, _wording(text), of(text)) for name, text in TEMPLATES]


def _wording(text: str) -> list[str]:
    """Words in lower case, with versions and names of licenses written in one way."""
    text = text.lower().replace("licence", "license").replace("library general", "lesser general")
    text = re.sub(r"(?<=\d)\+", " or later", re.sub(r"\b([al]?gpl)v?(?=\d)", r"\1 ", text))
    return [re.sub(r"^v(?=\d)|(?<=\d)\.0$", "", w) for w in re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text)]


def _differences(wording: list[str], words: list[str]) -> list[str]:
    missing, added = [], []
    for kind, a, b, c, d in SequenceMatcher(None, wording, words, autojunk=False).get_opcodes():
        if kind != "equal":
            missing += wording[a:b]
            added += words[c:d]
    return ["-" + w for w in missing] + ["+" + w for w in added]


@lru_cache(maxsize=1000)
def name_license(notice: str) -> tuple[str | None, int, list[str]]:
    """License that a short notice names, the bytes its template saves and the words that differ.

    Differing words are marked - if only the template has them and + if only the notice has.
    An SPDX tag names its license itself. A template is confirmed when all its naming words stand in the
    notice, none of them denied. Several licenses are joined by AND, or by OR where the notice leaves a
    choice; bytes and differences are those of the one that saves most. None if none is confirmed.
    """
    if tag := TAG.search(notice):
        return " ".join(tag[1].rstrip(".").split()), 0, []
    plain, templates = _compressors()
    data, words = notice.encode("utf-8", "replace"), _wording(notice)
    there, alone = set(words), len(plain.compress(data))
    ranked = sorted(((alone - len(c.compress(data)), name, wording) for name, wording, c in templates),
                    key=lambda x: (-x[0], x[1]))
    # A single naming word, such as MIT, may be a word of another language.
    licensed = any(w.startswith("licens") for w in there)
    fitting = [(saved, name, wording, naming) for saved, name, wording in ranked
               if (naming := set(wording) - COMMON) <= there and (len(naming) > 1 or licensed)]
    denied, won, used = _denied(words), [], set()
    for saved, name, wording, naming in fitting:
        names = {w for w in naming if w[0].isalpha()} - {"or", "later"}
        # Words that this template lacks may name a narrower license, and a better one may have won these names.
        if not (names & (denied | used) or name in [w[2] for w in won] or any(naming < other for *_, other in fitting)):
            won.append((min(words.index(w) for w in names), saved, name, wording))
            used |= names
    if not won:
        return None, 0, []
    _, saved, _, wording = won[0]
    choice = any(w == "or" and after not in ("later", "at", "any") for w, after in zip(words, words[1:], strict=False))
    return (" OR " if choice else " AND ").join(name for _, _, name, _ in sorted(won)), saved, _differences(wording, words)


def _denied(words: list[str]) -> set[str]:
    """Words that a "not" before them denies, as in "not under the MIT License"."""
    found: set[str] = set()
    for i, word in enumerate(words):
        if word in ("not", "never") and words[i + 1:i + 2] != ["only"]:
            reach = words[i + 1:i + 1 + DENIED]
            found.update(reach[:reach.index("but")] if "but" in reach else reach)
    return found


@cache
def _long_texts() -> tuple[list[tuple[str | None, str, int]], dict[tuple[str, ...], list[tuple[int, int]]], set[tuple[str, str]]]:
    """Full texts and headers with their numbers of runs; where each run stands; word pairs of short notices."""
    folder = files("lendscope.llm") / "license_texts"
    texts = [(name, (folder / f"{name}.txt").read_text("utf-8")) for name in FULL_TEXTS] + [(None, h) for h in HEADERS]
    known, places = [], defaultdict(list)
    for k, (name, text) in enumerate(texts):
        words, at = [w.lower() for w in WORD.findall(text)], {}
        for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)):
            at[run] = -1 if run in at else i
        known.append((name, text, len(at)))
        for run, i in at.items():
            places[run].append((k, i))
    short = [[w.lower() for w in WORD.findall(t)] for t in (*HEADERS, *(t for _, t in TEMPLATES), "All rights reserved")]
    return known, dict(places), {pair for words in short for pair in zip(words, words[1:], strict=False)}


def _long_notices(text: str) -> list[tuple[int, int, int]]:
    """Start, end and number of the full texts and headers in a text; the longest wins where they overlap."""
    known, places, _ = _long_texts()
    found = list(WORD.finditer(text))
    words = [m[0].lower() for m in found]
    hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)):
        for k, at in places.get(run, ()):
            hits[k].append((i, at))
    spans = []
    for k, met in hits.items():
        size, first, last, reached, runs = known[k][2], met[0][0], met[0][0], -1, set()
        for i, at in [*met, (len(words) + GAP + 1, -1)]:
            # A jump back to the beginning starts another copy.
            if i - last > GAP or 0 <= at < reached - size // 2:
                if len(runs) >= COVERED * size:
                    spans.append((len(runs), len(runs) / size, first, last + 2, k))
                first, reached, runs = i, -1, set()
            last, reached = i, max(at, reached)
            runs.add(tuple(words[i:i + 3]))
    taken: list[tuple[int, int, int]] = []
    for _, _, a, b, k in sorted(spans, reverse=True):
        if all(b < c or a > d for c, d, _ in taken):
            taken.append((a, b, k))
    return sorted((found[a].start(), found[b].end(), k) for a, b, k in taken)


@lru_cache(maxsize=200)
def _name_long(notice: str, k: int) -> tuple[str | None, int, list[str]]:
    name, text, _ = _long_texts()[0][k]
    if name is None:
        return name_license(notice)
    words = [w.lower() for w in WORD.findall(notice)]
    joined = " ".join(words)
    name = next((other for phrase, other in VARIANTS.get(name, ()) if phrase in joined), name)
    raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = notice.encode("utf-8", "replace")
    saved = len(zstandard.compress(data)) - len(zstandard.ZstdCompressor(dict_data=raw).compress(data))
    return name, saved, _differences([w.lower() for w in WORD.findall(text)], words)


def _sentences(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Sentences between two places; those of license notices go on over wrapped lines."""
    pairs, a, b = _long_texts()[2], -1, -1
    for m in SENTENCE.finditer(text, start, end):
        if a >= 0:
            wrapped = False
            if (text[b - 1].isalnum() or text[b - 1] in ",;:)") and text.count("\n", b, m.start()) == 1:
                before, after = WORD.findall(text, max(a, b - 40), b), WORD.search(text, m.start(), m.end())
                if before and after:
                    wrapped = (before[-1].lower() in OPEN or after[0] in GOING_ON
                               or (before[-1].lower(), after[0].lower()) in pairs)
            if not wrapped:
                yield a, b
                a = m.start()
        else:
            a = m.start()
        b = m.end()
    if a >= 0:
        yield a, b


def find_notices(text: str) -> list[tuple[int, int, str | None, int, list[str]]]:
    """Start, end, license, saved bytes and differences of every notice in a text."""
    cue, rows, at = re.compile(CUE, re.IGNORECASE), [], 0
    for start, end, k in [*_long_notices(text), (len(text), len(text), -1)]:
        rows += [(a, b, *name_license(text[a:b])) for a, b in _sentences(text, at, start) if cue.search(text, a, b)]
        if k >= 0:
            rows.append((start, end, *_name_long(text[start:end], k)))
        at = end
    return rows


def _notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc_id.as_py(), *notice) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                for notice in find_notices(text.as_py())]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
            ["doc_id", "start", "end", "license", "saved_bytes", "differences"])


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per full license text, file header or sentence that speaks of rights, in whole texts.

    Returns doc_id, start and end (code points, end exclusive), license (an SPDX
    expression, or null if none is named, as in 'All rights reserved.'), saved_bytes and differences. Null texts and
    texts without a notice give no rows, repeated rows give repeated ones; further columns
    are ignored; an empty table gives no rows.
    """
    return docs.select("doc_id", "text").where(F.col("text").rlike(f"(?i){CUE}")).mapInArrow(
        _notices, "doc_id long, start long, end long, license string, saved_bytes long, differences array<string>")
