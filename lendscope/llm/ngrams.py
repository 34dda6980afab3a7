"""Score documents by an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and word pairs. The counts are stored as sorted arrays in the shared
checkpoint folder: words by their hash, pairs by (number of the first word, number of
the second). Workers map these files into memory, so a model may be larger than a worker's
memory, and look up the sorted keys of a whole block of documents at a time.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import saved
from lendscope.session import checkpoint_root

#: Ends every text; no word holds a space.
END = b" "
#: Tokens handled at a time, and pairs of one shard aimed at, which bound a task's memory.
BLOCK_TOKENS, SHARD_PAIRS = 2_000_000, 4_000_000
CHUNKS = "shard int, keys binary, counts binary"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint folder, as a path that workers can map files from."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = "/" + root[5:].lstrip("/")
    if "://" in root or not root.startswith("/"):
        raise ValueError(f"memory mapping needs a checkpoint folder that is mounted on all workers, not {root}")
    return f"{root}/lendscope-corpus/{name}.{uuid.uuid4().hex}"


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unsqueeze(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _dealt(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted keys with their counts, one row for each shard."""
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(keys) else []
    rows = [(int(shard[a]), _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), _squeeze(counts[a:b]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in
                                      enumerate((pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"])


def _gathered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(_unsqueeze(k), dtype=np.uint64) for k in rows["keys"]]
    return _totals(np.concatenate(keys), np.concatenate([_unsqueeze(c) for c in rows["counts"]]))


def _store(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all; a task that runs twice writes the same again."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, values)
    os.replace(part, f"{folder}/{name}.npy")


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


class SortedArrays:
    """Sorted keys in one file per shard, mapped into memory, and arrays that run beside them."""

    def __init__(self, folder: str, shards: list[int], beside: tuple[str, ...]):
        def mapped(name: str) -> list[np.ndarray]:
            return [np.load(f"{folder}/{name}-{s}.npy", mmap_mode="r") for s in shards]

        self.keys = mapped("keys")
        self.beside = {name: mapped(name) for name in beside}
        self.first = np.array([k[0] for k in self.keys], dtype=np.uint64)
        self.offsets = np.cumsum([0, *map(len, self.keys)])

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Number of each key in the order of all keys, -1 if absent; and the values beside it, or 0.

        `wanted` is sorted, so neighbours touch the same pages.
        """
        number = np.full(len(wanted), -1, dtype=np.int64)
        values = {name: np.zeros(len(wanted), dtype=np.int64) for name in self.beside}
        cuts = [*np.searchsorted(wanted, self.first).tolist(), len(wanted)]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                at = np.minimum(np.searchsorted(self.keys[k], wanted[a:b]), len(self.keys[k]) - 1)
                there = self.keys[k][at] == wanted[a:b]
                number[a:b][there] = at[there] + self.offsets[k]
                for name, found in values.items():
                    found[a:b][there] = self.beside[name][k][at[there]]
        return number, values


class Words(NamedTuple):
    """Where the counted words are stored, how many differ and how many there are."""

    folder: str
    shards: list[int]
    distinct: int
    total: int


class Pairs(NamedTuple):
    """Where the counted pairs are stored, and the discounts of pairs and of continuations."""

    folder: str
    shards: list[int]
    continued: list[int]
    discounts: tuple[float, float, float]
    lower: tuple[float, float, float]
    continuations: int
    lower_weight: float


@lru_cache(maxsize=4)
def _opened(folder: str, shards: tuple[int, ...], beside: tuple[str, ...]) -> SortedArrays:
    return SortedArrays(folder, list(shards), beside)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Rows and their tokens, about BLOCK_TOKENS at a time."""
    for batch in batches:
        start, texts, held = 0, [], 0
        for k, text in enumerate(batch.column("text")):
            texts.append(tokens(text.as_py()))
            held += len(texts[-1])
            if held >= BLOCK_TOKENS or k == batch.num_rows - 1:
                yield batch.slice(start, k + 1 - start), texts
                start, texts, held = k + 1, [], 0


def _word_chunks(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt() -> Iterator[pa.RecordBatch]:
            keys, counts = _totals(_hashes(list(seen)), np.fromiter(seen.values(), np.uint64, len(seen)))
            yield from _dealt(keys, counts, ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32))

        seen: Counter[bytes] = Counter()
        for _, texts in _blocks(batches):
            for words in texts:
                seen.update(words)
            if len(seen) > BLOCK_TOKENS // 2:
                yield from dealt()
                seen = Counter()
        yield from dealt()

    return run


def count_words(docs: DataFrame) -> Words:
    """Count the words of all texts and store them sorted by hash."""
    spark = docs.sparkSession
    folder, shards = shared_folder(spark, "words"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _gathered(rows)
        shard = int(rows["shard"].iloc[0])
        _store(folder, f"counts-{shard}", _small(counts))
        _store(folder, f"keys-{shard}", keys)
        return pd.DataFrame({"shard": [shard], "distinct": [len(keys)], "total": [int(counts.sum())]})

    made = (docs.select("text").mapInArrow(_word_chunks(shards), CHUNKS).groupBy("shard")
            .applyInPandas(store, "shard int, distinct long, total long").toPandas().sort_values("shard"))
    return Words(folder, made["shard"].tolist(), int(made["distinct"].sum()), int(made["total"].sum()))


def _numbered(words: Words, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens in a row: word number, count in training, and number of the word before.

    Words not counted have number `distinct`; before the first word of a text stands `distinct` + 1.
    """
    known = list({w for text in texts for w in text})
    hashes = _hashes(known)
    order = np.argsort(hashes)
    number, beside = (_opened(words.folder, tuple(words.shards), ("counts",)).find(hashes[order]) if words.shards
                      else (np.full(len(known), -1), {"counts": np.zeros(len(known), dtype=np.int64)}))
    place = dict(zip([known[k] for k in order.tolist()], range(len(known)), strict=True))
    at = np.fromiter((place[w] for text in texts for w in text), np.int64, sum(map(len, texts)))
    number = np.where(number < 0, words.distinct, number)[at]
    before = np.r_[0, number[:-1]]
    before[np.cumsum([0, *map(len, texts[:-1])])] = words.distinct + 1
    return number, beside["counts"][at], before


def _pair_chunks(words: Words, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _blocks(batches):
            number, _, before = _numbered(words, texts)
            keys, counts = np.unique(before.astype(np.uint64) << np.uint64(32) | number.astype(np.uint64), return_counts=True)
            first = (keys >> np.uint64(32)).astype(np.int64)
            yield from _dealt(keys, counts, first * shards // (words.distinct + 2))

    return run


def _discounts(met: np.ndarray) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Where one of these is missing, as in tiny corpora, the discount is a half.
    """
    n1, n2, n3, n4 = (float(x) for x in met)
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.5, 0.5
    share = n1 / (n1 + 2 * n2)
    found = 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3
    return tuple(min(max(d, 0.01), k - 0.01) for k, d in enumerate(found, 1))


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _met(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def count_pairs(docs: DataFrame, words: Words) -> Pairs:
    """Count neighbouring words, and in how many different pairs each word comes second."""
    if words.distinct + 2 > 1 << 32:
        raise ValueError(f"{words.distinct} distinct words: a pair of word numbers fits into 64 bits only up to 4 billion")
    spark = docs.sparkSession
    folder = shared_folder(spark, "pairs")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.total // SHARD_PAIRS)

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _gathered(rows)
        shard = int(rows["shard"].iloc[0])
        _store(folder, f"counts-{shard}", _small(counts))
        _store(folder, f"keys-{shard}", keys)
        first = keys >> np.uint64(32)
        start = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        for name, part in (("total", counts), ("one", counts == 1), ("two", counts == 2), ("more", counts > 2)):
            _store(f"{folder}/first", f"{name}-{shard}", _small(np.add.reduceat(part.astype(np.int64), start)))
        _store(f"{folder}/first", f"keys-{shard}", first[start])
        second, times = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        made = pd.concat([b.to_pandas() for b in _dealt(
            second, times, second.astype(np.int64) * shards // (words.distinct + 2))])
        return made.assign(pairs=shard, met=[_met(counts), *[[0] * 4] * (len(made) - 1)])

    def store_seconds(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _gathered(rows)
        shard = int(rows["shard"].iloc[0])
        _store(f"{folder}/second", f"times-{shard}", _small(counts))
        _store(f"{folder}/second", f"keys-{shard}", keys)
        return pd.DataFrame({"shard": [shard], "met": [_met(counts)], "words": [len(keys)], "pairs": [int(counts.sum())]})

    chunks = saved(docs.select("text").mapInArrow(_pair_chunks(words, shards), CHUNKS).groupBy("shard")
                   .applyInPandas(store, f"{CHUNKS}, pairs int, met array<long>"), "pair-seconds")
    stored = chunks.groupBy("pairs").agg(*[F.sum(F.col("met")[k]) for k in range(4)]).toPandas()
    seconds = (chunks.select("shard", "keys", "counts").groupBy("shard")
               .applyInPandas(store_seconds, "shard int, met array<long>, words long, pairs long").toPandas())
    met = np.array(seconds["met"].tolist(), dtype=np.int64).reshape(-1, 4).sum(axis=0)
    lower, rest = _discounts(met), int(seconds["words"].sum() - met[0] - met[1])
    return Pairs(folder, sorted(stored["pairs"]), sorted(seconds["shard"]),
                 _discounts(stored.iloc[:, 1:].to_numpy().sum(axis=0)), lower, int(seconds["pairs"].sum()),
                 float(lower[0] * met[0] + lower[1] * met[1] + lower[2] * rest))


def _looked_up(folder: str, shards: list[int], beside: tuple[str, ...], keys: np.ndarray) -> list[np.ndarray]:
    """The values beside each key, in the order of the keys given."""
    distinct, place = np.unique(keys, return_inverse=True)
    _, values = _opened(folder, tuple(shards), beside).find(distinct.astype(np.uint64))
    return [values[name][place] for name in beside]


def pair_probabilities(words: Words, pairs: Pairs, before: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Probability of each word after the word before it; words never counted share one place."""
    if not pairs.shards:
        return np.ones(len(number))
    times, = _looked_up(f"{pairs.folder}/second", pairs.continued, ("times",), number)
    lower = ((times - _discount(times, pairs.lower)) + pairs.lower_weight / (words.distinct + 1)) / pairs.continuations
    total, one, two, more = _looked_up(f"{pairs.folder}/first", pairs.shards, ("total", "one", "two", "more"), before)
    count, = _looked_up(pairs.folder, pairs.shards, ("counts",), before << 32 | number)
    d1, d2, d3 = pairs.discounts
    seen = np.maximum(total, 1)
    return np.where(total > 0, (count - _discount(count, pairs.discounts)) / seen
                    + (d1 * one + d2 * two + d3 * more) / seen * lower, lower)


def _scores(words: Words, pairs: Pairs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _blocks(batches):
            number, count, before = _numbered(words, texts)
            start = np.cumsum([0, *map(len, texts[:-1])])
            base = np.log10((count + 1) / (words.total + words.distinct + 1))
            score = np.log10(pair_probabilities(words, pairs, before, number))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), rows.column("held_out"), pa.array(map(len, texts), pa.int64()),
                 pa.array(np.add.reduceat((count > 0).astype(np.int64), start)),
                 pa.array([words.total] * len(texts), pa.int64()),
                 pa.array(np.add.reduceat(base, start)), pa.array(np.add.reduceat(score, start))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_documents(docs: DataFrame, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 probability of every whole text, under a model learnt from the other part.

    Texts whose crc32 of the doc_id leaves `held_out` when divided by `parts` are not learnt
    from. Returns doc_id, held_out, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (single words with one added to each count) and score (word pairs). A null or
    empty text is its end token alone. Rows without a doc_id are learnt from; repeated rows count
    each; further columns are ignored; an empty table gives no rows.
    """
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out, F.lit(False))
    rows = docs.select("doc_id", "text", apart.alias("held_out"))
    words = count_words(rows.where("NOT held_out"))
    pairs = count_pairs(rows.where("NOT held_out"), words)
    return rows.mapInArrow(_scores(words, pairs), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                  "train_tokens long, base_score double, score double")
