"""Quality rules, personal data, license notices and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import time
from collections import Counter
from pathlib import Path

import zstandard

from lendscope.llm import licenses, pii, quality, suffixes


def made_texts(count: int, seed: int) -> dict[int, str]:
    """Made-up texts that share lines, with few words so that windows repeat."""
    draw = random.Random(seed)
    lines = ["".join(draw.choice("ab \né#") for _ in range(draw.randint(40, 300))) for _ in range(12)]
    lines += ["a" * 150, "the cat and the dog of the house " * 4, "x\0" * 80]
    return {i: "".join(draw.choice(lines)[draw.randint(0, 30):] for _ in range(draw.randint(0, 9))) for i in range(count)}


def frame(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


def plain_quality(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    met = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if met[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark):
    texts = made_texts(120, 1)
    for r in quality.quality_report(frame(spark, texts)).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == plain_quality(texts[r.doc_id])
        assert r.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert not (r.base_failed and r.kept)


def test_quality_verdict(spark):
    good = "The river runs through the old town and turns to the sea.\nBoats of every kind are moored on its banks."
    texts = {0: good, 1: good.replace(" ", "### "), 2: " ".join(["wort"] * 40), 3: "Too short."}
    assert [r.doc_id for r in quality.keep_good_documents(frame(spark, texts)).collect()] == [0]


def test_stop_words_count_in_any_case_and_beside_punctuation(spark):
    texts = {
        0: "The boats left Harbour Street early, carrying salt, timber, wool, candles northwards.",
        1: "THE RIVER RUNS THROUGH THE OLD TOWN AND TURNS TO THE SEA BEFORE NIGHT FALLS.",
        2: "Boats carried salt, timber, wool, candles northwards (and, sometimes, heavier cargo).",
        3: "Plusieurs bateaux transportaient sel, bois, laine, bougies, « des » étoffes rares, vin, blé.",
        4: "Boats carried salt, timber, wool, candles northwards, sometimes heavier cargo, theatre andirons.",
    }
    assert {r.doc_id for r in quality.keep_good_documents(frame(spark, texts)).collect()} == {0, 1, 2, 3}


def test_stop_words_bind_only_their_languages(spark):
    text = "Старый город стоит на берегу широкой реки, и каждое утро лодки выходят в море."
    rows = spark.createDataFrame([(1, text, "ru"), (2, text, "en-GB"), (3, text, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.keep_good_documents(rows).collect()] == [1]
    assert {r.doc_id: r.kept for r in quality.quality_report(rows).collect()} == {1: True, 2: False, 3: False}


def passes_luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and passes_luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    )
    return [(kind, m.start(), m.end()) for kind, rule, valid in rules for m in re.finditer(rule, text) if valid(m[0])]


def test_spans_match_patterns():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices("0123456789.+-@ ab()é", k=60))  # made up: random signs
        assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == plain_spans(text)


def test_long_number_tables_take_linear_time():
    def seconds(numbers: int) -> float:
        start = time.perf_counter()
        assert pii.find_spans("1 " * numbers) == []
        return time.perf_counter() - start

    assert seconds(400_000) < 40 * seconds(40_000) + 0.5
    assert pii.find_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]


def test_masking():
    # Made-up addresses and numbers: reserved domains and the usual test numbers.
    text = "é Ask ann@mail.example.org, +1 (201) 555-0123 or IBAN GB82 WEST 1234 5698 7654 32. See http://me:pw@host.example/x"
    assert pii.masked(text) == "é Ask <EMAIL>, <PHONE> or IBAN <ACCOUNT>. See http://<LOGIN>/x"
    assert pii.masked("A version 4.0.1 of 2019, page 12.") == "A version 4.0.1 of 2019, page 12."


def test_license_names(spark):
    texts = {i: f"Some words. {notice} More of them." for i, (_, notice) in enumerate(licenses.TEMPLATES)}
    texts |= {100: "Driving license renewed.", 101: "No notice.", 102: "Licensed under the Foo License 9."}
    found = {r.doc_id: r for r in licenses.license_notices(frame(spark, texts)).collect()}
    assert [found[i].license for i in range(len(licenses.TEMPLATES))] == [name for name, _ in licenses.TEMPLATES]
    assert found[102].license is None and 101 not in found
    assert texts[3][found[3].start:found[3].end] == licenses.TEMPLATES[3][1]


def test_wrapped_and_reworded_licenses():
    # Made-up notices of people and tools that don't exist.
    def commented(text: str) -> str:
        return "x = 1\n" + "".join(f"# {line}\n" for line in textwrap.wrap(" ".join(text.split()), 50)) + "y = 2\n"

    def named(text: str) -> list[str | None]:
        return [license for _, _, license, *_ in licenses.find_notices(text)]

    folder = Path(licenses.__file__).parent / "license_texts"
    full = {name: (folder / f"{name}.txt").read_text() for name in licenses.FULL_TEXTS}
    for name, text in full.items():
        assert named(commented(text)) == [name]
    gnu, apache, mozilla = licenses.HEADERS
    assert named(commented(gnu)) == ["GPL-3.0-or-later"]
    assert named(commented(gnu.replace("General", "Lesser General").replace("version 3", "version 2.1"))) == ["LGPL-2.1-or-later"]
    assert named(commented(apache)) == ["Apache-2.0"] and named(commented(mozilla)) == ["MPL-2.0"]
    untitled = full["MIT"].split("holders>")[1].replace("AUTHORS OR COPYRIGHT HOLDERS", "PEOPLE OF FOO")
    assert named("Some words.\n" + untitled + "\n" + full["BSD-2-Clause"]) == ["MIT", "BSD-2-Clause"]
    assert named("You may use it under the terms of the GNU\nGeneral Public License as published by\nFoo, version 2.") == ["GPL-2.0-only"]
    assert named("// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;") == ["Apache-2.0 OR MIT"]
    assert named("Foo is bar.\nAll rights\nreserved.\nReleased under the MIT License.\nGPLv3 licensed.") == [None, "MIT", "GPL-3.0-only"]


def test_denied_and_double_licenses():
    # Made-up notices.
    def named(text: str) -> str | None:
        return licenses.name_license(text)[0]

    assert named("This file is not under the MIT License.") is None
    assert named("This file is not under the MIT License but under the Apache License, Version 2.0.") == "Apache-2.0"
    assert named("Licensed under either the MIT License or the Apache License, Version 2.0.") == "MIT OR Apache-2.0"
    assert named("Parts are under the GPL, version 2 or later, others under the MIT License.") == "GPL-2.0-or-later AND MIT"
    assert named("Licensed under the GNU Lesser General Public License (LGPL), version 3.") == "LGPL-3.0-only"


def test_license_saves_more_than_all_other_fitting_templates():
    draw = random.Random(4)
    for name, text in licenses.TEMPLATES:
        words = text.rstrip(".").split()
        for _ in range(5):
            at = draw.randint(0, len(words))
            notice = " ".join(["Foo", "tools:", *words[:at], *draw.sample(["hereby", "always", "worldwide"], 2), *words[at:]])
            found, saved, _ = licenses.name_license(notice)
            data = notice.encode()
            gains = {}
            for other, template in licenses.TEMPLATES:
                raw = zstandard.ZstdCompressionDict(template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                gain = len(zstandard.ZstdCompressor().compress(data)) - len(zstandard.ZstdCompressor(dict_data=raw).compress(data))
                gains[other] = max(gain, gains.get(other, gain))
            assert found == name and saved == gains[name]


def plain_removal(texts: dict[int, str]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_passages(spark):
    for seed in (3,):
        texts = made_texts(120, seed)
        rows = suffixes.removal_report(frame(spark, texts)).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_removal(texts)


def test_sorted_runs_hold_equal_suffixes_once():
    import pyarrow as pa

    data = bytes(range(100, 210))
    excerpts = [{"doc_id": d, "start": 5, "data": data, "first": 5, "last": 16} for d in (9, 3, 7, 3)]
    rows = pa.Table.from_batches(suffixes._sort_suffixes([])(iter([pa.RecordBatch.from_pylist(excerpts)]))).to_pandas()
    sent, settled = rows[rows["part"] >= 0], rows[rows["part"] < 0]
    places = [place for r in sent.itertuples() for *_, place in suffixes.read_run(*r[2:])]
    assert places == [(3, k) for k in range(5, 16)]
    found = suffixes._merge_suffixes(settled)
    assert sorted(zip(found["doc_id"], found["first"], strict=True)) == [(d, k) for d in (7, 9) for k in range(5, 16)]


def test_merge_of_front_coded_runs():
    import numpy as np

    draw = random.Random(5)
    runs, every = [], []
    for r in range(5):
        rows = sorted(bytes(draw.choices(b"ab", k=6)) * 17 for _ in range(draw.randint(1, 40)))
        rows = [x[:suffixes.WIDTH] for x in rows]
        places = [(r, k) for k in range(len(rows))]
        every += list(zip(rows, places, strict=True))
        prefixes, tails = suffixes.front_coded(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, suffixes.WIDTH))
        docs, starts = (suffixes._packed(np.array([p[k] for p in places])) for k in (0, 1))
        runs.append(suffixes.read_run(prefixes, tails, docs, starts))
    text = {place: row for row, place in every}
    merged = list(suffixes.merge_runs(runs))
    assert [text[p] for _, p in merged] == sorted(row for row, _ in every)
    for (_, a), (common, b) in zip(merged, merged[1:], strict=False):
        same = [x == y for x, y in zip(text[a], text[b], strict=True)]
        assert common == (same.index(False) if False in same else suffixes.WIDTH)
