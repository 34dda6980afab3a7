"""Find and mask personal data by expanding anchors into validated spans.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits,
schemes and words that announce an account number. From each anchor a small parser
reads outwards to the boundaries of an address, number or account and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed; the last two are found by cue only.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]
SCHEMES = ("://",)
ACCOUNT_CUES = ("iban", "IBAN", "Iban", "SSN", "ssn")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
RUN = re.compile(r"[0-9]+")
DIGITS = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A user name and password in front of a host.
LOGIN = re.compile(r"[A-Za-z0-9._~%+-]+:[^\s/@:]+@[A-Za-z0-9.-]+")
IBAN = re.compile(r"[\s:#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Z0-9])")
SOCIAL = re.compile(r"[\s:#=]{1,3}((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9])")

Span = tuple[str, int, int]


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), *((str(d), "digit") for d in range(10)),
                       *((s, "scheme") for s in SCHEMES), *((c, "cue") for c in ACCOUNT_CUES)]:
        found.add_word(word, kind)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_iban(number: str) -> bool:
    """The remainder test of bank account numbers: letters count from 10, remainder 1 of 97."""
    moved = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in code points, by kind as in KINDS, then by start.

    Spans of one kind never overlap. A candidate that fails its validation is dropped
    whole: no shorter part of it is tried.
    """
    spans: list[Span] = []
    ends = dict.fromkeys(KINDS, 0)
    run_end = 0  # no number starts before the end of the plain run of digits read last

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        ends[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last < run_end:
                continue
            run_end = RUN.match(text, last).end()
            if last >= ends["ip"] and (m := IP.match(text, last)):
                parts = [p.lstrip("0") for p in m[0].split(".")]
                add("ip", last, m.end(), all(len(p) < 4 and int(p or "0") <= 255 for p in parts))
            if last >= ends["card"]:  # a chain of runs is read once, from its first digit
                chain = DIGITS.match(text, last)
                digits = chain[0].replace(" ", "").replace("-", "")
                add("card", last, chain.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = last
            while start > ends["email"] and LOCAL.match(text, start - 1):
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                add("email", start, m.end())
        elif anchor == "plus":
            if last >= ends["phone"] and (m := PHONE.match(text, last)):
                add("phone", last, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "scheme":
            if last >= ends["login"] and (m := LOGIN.match(text, last + 1)):
                add("login", m.start(), m.end())
        elif last >= ends["account"]:
            if m := SOCIAL.match(text, last + 1):
                add("account", m.start(1), m.end(1))
            elif (m := IBAN.match(text, last + 1)) and passes_iban(m[1].replace(" ", "")):
                add("account", m.start(1), m.end(1))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_spans(t.as_py() or "") for t in batch.column("text")]
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in BASE_KINDS]
        base = [hashlib.sha256(listed([s for s in spans if s[0] in BASE_KINDS]).encode()).hexdigest()
                for spans in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *counts, pa.array(base, pa.string()),
             pa.array([listed(s) for s in found], pa.string())],
            ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document, in one pass over the whole texts.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (hash of the list of
    those four kinds) and spans (the list of all kinds). A null text counts as empty
    and has none. Repeated rows give repeated reports; further columns are ignored; an
    empty table gives no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _report, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str) -> str:
    """The text with every span of personal data replaced by its kind, as in <EMAIL>."""
    parts, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if (t := x.as_py()) is None else masked(t) for x in batch.column("text")]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows and columns of `docs` with personal data in `text` masked; `n_chars` follows.

    Null texts stay null.
    """
    out = docs.mapInArrow(_masked, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
