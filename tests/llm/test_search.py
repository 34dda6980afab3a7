"""Ranked search, phrases and packing beside neighbours, against plain versions in Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendscope.llm import neighbours, phrases, ranking
from lendscope.llm.wordids import WordIds

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
#: Made-up texts with empty, blank, accented, repeated and control characters.
ODD_TEXTS = [None, "", " \t ", "ÉTÉ été", "a-b a_b A.B", "tab\there\x1fand\x00there", "x" * 5000, "... !!! ...", "don't Stop, 'S ok).",
             "new\nline\r\nline\x0bline", "no break é ﬁ", "a a a a a a a a a a a a a a"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.8))}" for _ in range(30_000)]
    texts = [*ODD_TEXTS, "red green blue, red green " * 30]
    texts += [draw.choice([" ", ", ", " the "]).join(words[60 * i:60 * i + draw.randint(0, 60)]) for i in range(500)] * 2
    rows = [(i, t, draw.choice(["en", "de", None]), "kept?") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "w1 w2", "en", "x")], "doc_id long, text string, lang string, rank string")


def test_ranking_equals_plain_scores(spark, docs):
    def terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL)))

    queries = [(1, "w1 w1 W2 w77"), (2, "été, a b"), (3, None), (4, "nowhere"), (5, "w5 the"), (5, "w5 the"), (5, "w9"), (None, "w1")]
    items = spark.createDataFrame([(*q, 7) for q in queries], "item_id long, text string, doc_id long")
    held = [(r.doc_id, terms(r.text)) for r in docs.collect()]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = []
    for item, query in {1: terms("w1 w1 w2 w77"), 2: terms("été a b"), 4: terms("nowhere"), 5: terms("w5 the w9")}.items():
        scores = []
        for doc, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, k in query.items() if c[t])
            if score and doc is not None:
                scores.append((-score, doc))
        wanted += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, ranking.rank_documents(docs, items).collect())) == wanted
    assert not ranking.rank_documents(docs, items.limit(0)).count() and not ranking.rank_documents(docs.limit(0), items).count()


def test_items_in_several_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(6)], "item_id long, text string")
    whole = sorted(map(tuple, ranking.rank_documents(docs, items).collect()))
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 2000)
    assert sorted(map(tuple, ranking.rank_documents(docs, items).collect())) == whole


def test_phrases_equal_plain_counts(docs):
    counts, sizes, wanted = defaultdict(Counter), Counter(), []
    for r in docs.collect():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[r.lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[r.lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {part for p, a in common.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * common[part]}
        found = []
        for p in common.keys() - inside:
            a = f[p]
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        wanted += [(lang, rank, p.decode(), -a, left, rest, sizes[lang], -score)
                   for rank, (score, a, p, left, rest) in enumerate(sorted(found)[:40], 1)]
    assert len(wanted) > 60 and any(w[2].count(" ") == 2 for w in wanted)
    assert sorted(map(tuple, phrases.find_phrases(docs, top=40).collect())) == sorted(wanted)
    assert not phrases.find_phrases(docs.limit(0)).count()


def test_tiles_count_every_pair():
    draw = np.random.default_rng(1)
    left, right = (np.concatenate([draw.integers(0, 100, 40_000), draw.integers(0, 20_000, 5_000)]) for _ in range(2))
    lefts, rights, counts, place = phrases.count_tiles(left, right)
    assert dict(zip(zip(lefts.tolist(), rights.tolist(), strict=True), counts.tolist(), strict=True)) == Counter(
        zip(left.tolist(), right.tolist(), strict=True))
    assert (lefts[place] == left).all() and (rights[place] == right).all()


def test_phrase_scores_beyond_64_bits(spark):
    big = 3_000_000_000_000
    row = spark.sql(f"SELECT {big}L AS a, {big + 1}L AS b, {big + 7}L AS c").select(phrases._cut("b", "c", 1).alias("cut")).first()
    assert row.cut.score == 10**6 * big * big // ((big + 1) * (big + 7))


def test_packing_keeps_every_token(spark, docs):
    path = neighbours.default_tokenizer()
    long = spark.createDataFrame([(5000, "Long words, long: " * 3000, "en", "")], docs.schema)
    rows = docs.union(long)
    out = neighbours.pack_with_neighbours(rows, capacity=256, shard_docs=300).toPandas()
    tokenizer = Tokenizer.from_file(path)
    found = {k: g.sort_values("start") for k, g in out.groupby("doc_id", dropna=False)}
    for r in rows.where("doc_id IS NOT NULL").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        pieces = found[r.doc_id]
        assert np.frombuffer(b"".join(map(bytes, pieces["ids"])), "<u4").tolist() == ids
        assert (pieces["doc_tokens"] == len(ids)).all()
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
    placed = out.sort_values(["sequence_id", "offset"])
    sizes = placed.groupby("sequence_id")["length"]
    assert (placed["offset"] == sizes.cumsum() - placed["length"]).all()
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.sum())  # so none is padded
    assert not neighbours.pack_with_neighbours(rows.limit(0)).count()
    with pytest.raises(ValueError):
        neighbours.pack_with_neighbours(rows, capacity=100)


def test_neighbours_share_a_sequence():
    topics = [np.array([100 * (i % 5) + k for k in range(20)]) for i in range(50)]
    index = neighbours.LexicalIndex([(t, np.ones(20, dtype=np.int64)) for t in topics])
    order = neighbours.neighbour_order(np.full(50, 10), index, capacity=100)
    assert sorted(order) == list(range(50))
    assert all(len({doc % 5 for doc in order[k:k + 10]}) == 1 for k in range(0, 50, 10))


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*(t or "" for t in ODD_TEXTS), "<|endoftext|> <|ENDOFTEXT|>. x<|endoftext|>, ǅ İstanbul ΣΑΣ. ª² ½, क्षि. 日本語。"]
    encoder, tokenizer = WordIds(path), Tokenizer.from_file(path)
    ids, _ = encoder.encode([t.encode() for t in texts])
    assert [i.tolist() for i in ids] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_word_ids_learn_capital_letters_with_small_ones():
    encoder = WordIds(neighbours.default_tokenizer())
    (ids,), (terms,) = encoder.encode([b"Loan loan\nLOAN"])
    assert len(set(terms.tolist())) == 1 and len(set(ids.tolist())) == 1
    assert len(encoder.words) == 1 + (b"" in encoder.words)


def test_word_blocks_hold_words_in_order(monkeypatch):
    monkeypatch.setattr(phrases.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    split = []
    monkeypatch.setattr(phrases.pc, "split_pattern", lambda *a, f=phrases.pc.split_pattern: split.append(a) or f(*a))
    texts = pa.record_batch({"lang": ["en", "en", "en"], "text": [b"A\tb  a, c", b"", b" b."]})
    words, sequence = phrases._word_blocks(iter([texts]))
    names = words.column("word").to_pylist()
    codes = np.frombuffer(sequence.column("codes")[0].as_py(), "<i4")
    found = [names[c] if c >= 0 else "/" for c in codes]
    assert "".join(found).replace("//", "/").replace("//", "/") == "aba/c/b/"
    assert dict(zip(names, words.column("n").to_pylist(), strict=True)) == {"a": 2, "b": 2, "c": 1}
    assert split  # whole texts are split at once, not word by word
