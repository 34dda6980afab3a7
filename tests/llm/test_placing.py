"""Shards, source mix, packing, the pipeline, and odd rows in every operator."""

from __future__ import annotations

import os
import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendscope.llm.common import saved
from lendscope.llm import (licenses, mixing, ngrams, packing, pii, quality, sharding, simhash, suffixes)


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_smallest_capacity():
    draw = random.Random(1)
    for _ in range(200):
        sizes, shards = [draw.randint(1, 30) for _ in range(draw.randint(1, 12))], draw.randint(1, 4)

        def best(start: int, left: int) -> int:
            if left == 1 or start == len(sizes):
                return sum(sizes[start:])
            return min(max(sum(sizes[start:k]), best(k, left - 1)) for k in range(start, len(sizes) + 1))

        cuts = [0, *sharding.minimax_cuts(np.array(sizes), shards), len(sizes)]
        assert len(cuts) <= shards + 1 and max(sum(sizes[a:b]) for a, b in pairwise(cuts)) == best(0, shards)


def test_shards(spark):
    texts = [None, "", "é", *(f"text {i % 150} " * (i % 7) for i in range(600))]
    rows = sharding.shard_documents(frame(spark, [(i, t, "a") for i, t in enumerate(texts)]), shards=4).toPandas()
    assert len(rows) == len(texts)
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows.itertuples())
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows.itertuples())
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert rows.groupby("shard")["size"].sum().max() < 1.2 * rows["size"].sum() / 4


def plain_targets(sizes: list[int]) -> list[float]:
    weights, total = [(5, 2, 1)[k % 3] for k in range(len(sizes))], sum(sizes)
    target, full = [0.0] * len(sizes), set()
    while True:
        left = total - sum(3 * sizes[k] for k in full)
        open_weight = sum(w for k, w in enumerate(weights) if k not in full)
        target = [3 * sizes[k] if k in full else left * w / open_weight for k, w in enumerate(weights)]
        above = {k for k, t in enumerate(target) if t > 3 * sizes[k] and k not in full}
        if not above:
            return target
        full |= above


def test_mix(spark):
    draw = random.Random(2)
    names = ["B", "a", "z", "zz", "é", None]
    rows = [(i, "word " * draw.randint(0, 40), names[min(5, int(draw.expovariate(0.7)))]) for i in range(1500)]
    found = mixing.mix_amounts(frame(spark, rows)).toPandas().merge(
        frame(spark, rows).select("doc_id", "source").toPandas()).fillna({"source": "~"})
    sums = found.groupby("source").agg(size=("size", "sum"), whole=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums["whole"]).all()
    order = [n or "~" for n in names if (n or "~") in sums.index]
    assert sums.loc[order, "target"].tolist() == pytest.approx(plain_targets(sums.loc[order, "size"].tolist()))
    assert (abs(sums["taken"] - sums["target"]) <= 0.05 * sums["target"] + 40).all()
    assert (found["taken"] <= 3 * found["size"]).all()
    mixed = mixing.mix_documents(frame(spark, rows))
    assert mixed.columns == ["doc_id", "text", "source"]
    assert mixed.select(mixing.word_count().alias("n")).groupBy().sum("n").first()[0] == found["taken"].sum()


def test_packing(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["the", "river", "Größe", "\n", "42,"], k=int(draw.paretovariate(0.6)) * 9 % 5000)) for _ in range(300)]
    texts += ["", None, " a  b ", "a \n\n b", "<|endoftext|> x", "word" * 900]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(frame(spark, [(i, t, None) for i, t in enumerate(texts)]), capacity=512).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[1:] == 512).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    full = 0
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().iloc[:-1]] and sequence["length"].sum() <= 512
        full += 1
    assert full <= 1.03 * rows["length"].sum() / 512 + 1



ROWS = [(1, None, None, None, 7), (2, "", "", "x", None), (3, "the cat " * 60_000, "a", "y", 3), (4, "the cat " * 30, "a", None, 4),
        (4, "the cat " * 30, "a", None, 4), (None, "of and the " * 20, "b", "z", 5), (6, "\0퟿\U0001F600 MIT License", "b", "z", 5)]
OPERATORS = {
    "shards": (sharding.shard_documents, True), "mix": (mixing.mix_amounts, True), "packing": (packing.pack_documents, False),
    "quality": (quality.quality_report, True), "personal data": (pii.personal_data, True), "masking": (pii.mask_personal_data, True),
    "notices": (licenses.license_notices, False), "near duplicates": (simhash.near_duplicates, True),
    "passages": (suffixes.removal_report, True), "scores": (ngrams.score_documents, True),
}


STAGES = {"good documents": quality.keep_good_documents, "first of each group": simhash.first_of_each_group,
          "mixed documents": mixing.mix_documents}


def test_token_ids_equal_the_tokenizer():
    path = packing.default_tokenizer()
    tokenizer, encoder = Tokenizer.from_file(path), packing.TokenIds(path)
    parts = ["a", "Wor", "é", "'s", "'re", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u0085", "\u3000", ".", ",", "...", "<",
             "<|endoftext|>", "日本", "क्षि", "e\u0301", "12", "½", "—", "“", "×", "\x00", "😀"]
    texts = ["", *map("".join, product(parts, repeat=3))]
    assert [i.tolist() for i in encoder.encode(texts)] == [
        [*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_punctuation_makes_no_new_words():
    encoder = packing.TokenIds(packing.default_tokenizer())
    encoder.encode(["a loan, the loan. One loan\nloan; loan"])
    assert sum(b"loan" in word for word in encoder.known) == 2  # with a space in front and without


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_every_column(spark, name):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, repeat_id string, mix_copy int")
    kept = STAGES[name](docs)
    assert kept.schema.names == docs.schema.names and set(kept.collect()) <= set(docs.collect())
    assert STAGES[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    """Nulls, empty and long texts, repeated rows and columns with the names that operators use."""
    operator, one_row_each = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, shard string, size int")
    rows = operator(docs).collect()
    assert len(rows) == len(ROWS) if one_row_each else rows
    assert operator(docs.limit(0)).collect() == []


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
        assert docs.columns == names and docs.count() > 0, name
    assert corpus_pipeline.run(spark, folder).agg({"length": "sum"}).first()[0] > docs.count()
