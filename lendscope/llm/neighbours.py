"""Pack tokenised documents into training sequences next to documents about the same things.

Each worker holds a shard of the documents it reads, with an inverted index of their
words. A document opens a sequence as its seed, and the unused documents that rank
highest for it by BM25 fill the rest. The last of them is cut where the sequence is
full; what is left of it opens the next one and is its seed. So sequences have no
padding, and nothing is shuffled. Documents find neighbours in their own shard only:
to widen the choice, sort or partition the table by topic before packing it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.wordids import gather, word_ids

CAPACITY = 2048
END_ID = 1
#: Documents in a shard, and the rarest words of a seed that are looked up.
SHARD_DOCS, SEED_WORDS = 4096, 32
#: How soon repeats of a word stop counting, and how much long documents are held back.
K1, B = 1.2, 0.75
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class LexicalIndex:
    """An inverted index of a shard: documents and BM25 weights of each word."""

    def __init__(self, words: list[tuple[np.ndarray, np.ndarray]]):
        """`words` holds the distinct words of each document and how often they occur."""
        self.size = len(words)
        doc = np.repeat(np.arange(self.size, dtype=np.int32), [len(w) for w, _ in words])
        word = np.unique(np.concatenate([w for w, _ in words]), return_inverse=True)[1].astype(np.int32)
        times = np.concatenate([n for _, n in words]).astype(np.float32)
        self.held = np.bincount(word)
        self.ends = np.cumsum(self.held)
        rare = np.log1p((self.size - self.held + 0.5) / (self.held + 0.5)).astype(np.float32)
        length = np.bincount(doc, times, minlength=self.size)
        spread = (K1 * (1 - B + B * length / max(1.0, length.mean()))).astype(np.float32)
        by_word = np.argsort(word, kind="stable")
        self.docs = doc[by_word]
        self.weights = (rare[word] * times * np.float32(K1 + 1) / (times + spread[doc]))[by_word]
        # The words each document is looked up by: its rarest ones that other documents hold too.
        by_rarity = np.argsort(self.held, kind="stable").astype(np.int32)
        place = np.empty_like(by_rarity)
        place[by_rarity] = np.arange(len(place))
        self.queries = []
        for found in np.split(place[word], np.cumsum([len(w) for w, _ in words])[:-1]):
            found = by_rarity[np.sort(found)]
            self.queries.append(found[self.held[found] > 1][:SEED_WORDS])

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share words with the seed, best first; equal scores in order of the shard."""
        words = self.queries[seed]
        if not len(words):
            return words
        sizes = self.held[words]
        starts = self.ends[words] - sizes
        scores = np.bincount(gather(self.docs, starts, sizes), gather(self.weights, starts, sizes), minlength=self.size)
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def _counted(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and how often each occurs."""
    distinct, times = np.unique(words, return_counts=True)
    return distinct, times.astype(np.int32)


def neighbour_order(lengths: np.ndarray, index: LexicalIndex, capacity: int) -> list[int]:
    """The order in which documents follow each other, so that each sequence holds a seed and its neighbours."""
    unused = np.ones(len(lengths), dtype=bool)
    order: list[int] = []
    filled, first, seed = 0, 0, None
    while len(order) < len(lengths):
        if seed is None:
            first += int(np.argmax(unused[first:]))
            found, seed = [first], first
        else:
            found, seed = index.neighbours(seed, unused), None
        for doc in found:
            order.append(int(doc))
            unused[doc] = False
            before, filled = filled // capacity, filled + int(lengths[doc])
            if filled // capacity > before:
                seed = int(doc) if filled % capacity else None  # what is left of it opens the next sequence
                break
    return order


def sequence_ends(total: int, capacity: int) -> np.ndarray:
    """Where to cut a run of tokens: full sequences, then ever smaller powers of two."""
    full, rest = divmod(total, capacity)
    sizes = [capacity] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return np.cumsum(np.array(sizes, dtype=np.int64))


def _pieces(doc_ids: list, starts: np.ndarray, totals: np.ndarray, ids: list[np.ndarray], ends: np.ndarray,
            first_sequence: int) -> pa.RecordBatch:
    """Runs of ids laid end to end, cut where a run or a sequence ends."""
    run_ends = np.cumsum([len(i) for i in ids])
    cuts = np.union1d(run_ends, ends)
    at = np.concatenate([[0], cuts[:-1]])
    run, sequence = np.searchsorted(run_ends, at, side="right"), np.searchsorted(ends, at, side="right")
    data = np.concatenate(ids).astype("<u4")
    binary = pa.Array.from_buffers(pa.binary(), len(cuts), [
        None, pa.py_buffer(np.concatenate([[0], 4 * cuts]).astype(np.int32)), pa.py_buffer(data)])
    run_starts = np.concatenate([[0], run_ends[:-1]])
    opened = np.concatenate([[0], ends[:-1]])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()).take(pa.array(run)), pa.array(starts[run] + at - run_starts[run]),
         pa.array(cuts - at), binary, pa.array(totals[run]), pa.array(sequence + first_sequence),
         pa.array(at - opened[sequence])],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def _packed(path: str, capacity: int, shard_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence = word_ids(path), TaskContext.get().partitionId() << 32
        shard: list[tuple] = []

        def pack() -> pa.RecordBatch:
            doc_ids, starts, totals, ids, words = zip(*shard, strict=True)
            order = neighbour_order(np.array([len(i) for i in ids]), LexicalIndex(list(words)), capacity)
            return _pieces([doc_ids[k] for k in order], np.array(starts)[order], np.array(totals)[order],
                           [ids[k] for k in order], sequence_ends(sum(map(len, ids)), capacity), next_sequence)

        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                rows = batch.slice(k, 1024)
                encoded = encoder.encode([t.as_py() for t in rows.column("text")])
                for doc_id, ids, terms in zip(rows.column("doc_id").to_pylist(), *encoded, strict=True):
                    ids = np.append(ids, np.array([END_ID], dtype="<u4"))
                    full = len(ids) // capacity * capacity
                    if full:  # a long document fills sequences of its own
                        ends = np.arange(capacity, full + 1, capacity)
                        yield _pieces([doc_id], np.array([0]), np.array([len(ids)]), [ids[:full]], ends, next_sequence)
                        next_sequence += len(ends)
                    if full < len(ids):
                        shard.append((doc_id, full, len(ids), ids[full:], _counted(terms)))
            if len(shard) >= shard_docs:
                pieces = pack()
                yield pieces
                next_sequence = pieces.column("sequence_id")[-1].as_py() + 1
                shard = []
        if shard:
            yield pack()

    return run


def pack_with_neighbours(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                         shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Every document in training sequences of `capacity` tokens, beside documents that share its rare words.

    Returns a row for each piece: doc_id, start (tokens of the document before it), length,
    ids (little-endian, four bytes each), doc_tokens, sequence_id and offset in the sequence.
    A document is its token ids and an end id; null and empty texts are just the end id.
    What is left at the end of a shard goes into shorter sequences whose lengths are powers
    of two, which need no padding. `capacity` has to be a power of two itself.

    Repeated rows are packed each on its own, also those without a doc_id; further columns
    are ignored; an empty table gives no rows. `tokenizer` is the path of a tokenizer file on
    every worker, by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity has to be a power of two")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr("CAST(COALESCE(text, '') AS BINARY)").alias("text"))
    return texts.mapInArrow(_packed(tokenizer or default_tokenizer(), capacity, shard_docs), PIECE_SCHEMA)
