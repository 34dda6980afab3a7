"""Pack tokenised documents into as few training sequences as possible.

Documents above a third of the capacity fit at most twice into one sequence: each is
matched greedily with the largest partner that still fits. Smaller documents then fill
the tightest remaining gap. Only lengths matter for that, so the plan is made on the
counts per length, a table no longer than the capacity, for any number of documents:
one step places a whole run of equal documents into a whole run of equal gaps.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lendscope.llm.common import rank_in_groups, saved
from lendscope.llm.wordids import LATIN, Runs, model_ids, newest, numbering

CAPACITY = 2048
END_ID = 0
END = b"\xff"  # stands behind each text; no UTF-8 text holds this byte
#: Words whose ids a worker remembers; beyond it, it forgets all and starts again.
REMEMBERED = 600_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _borders() -> np.ndarray:
    """For two bytes in a row, whether a byte-level tokenizer starts a token at the first (1) or second (2) of them.

    It does so, whatever else the text holds, at a white-space character in front of a visible one, which
    joins a space only, and where letters or punctuation marks end. "<" can open a special token, and
    some bytes above 127 can open a white-space character, so these don't count as visible.
    """
    borders = np.zeros((256, 256), dtype=np.uint8)
    spaces, breaks, marks = list(b" \t\n\x0b\x0c\r"), list(b"\t\n\x0b\x0c\r"), list(b".,;:!?")
    letters = [b for b in range(128) if chr(b).isalpha()]
    visible = [b for b in range(33, 245) if b != ord("<") and not 127 <= b <= 194 and b not in (0xE1, 0xE2, 0xE3)]
    borders[np.ix_(spaces, visible)] |= 1
    borders[np.ix_(breaks, visible)] |= 2
    borders[np.ix_(letters, marks + breaks)] |= 2
    borders[np.ix_(marks, breaks)] |= 2
    borders[END[0]] |= 2
    borders[:, END[0]] |= 2
    return borders.ravel()


class TokenIds:
    """Ids of texts under a byte-level tokenizer, which encodes each new stretch between sure borders only once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.borders = Tokenizer.from_file(path), _borders()
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = numbering(), Runs()
        self.known[END]
        self.ids.add(np.array([END_ID], dtype="<u4"), np.array([1]))

    def _learn(self, new: list[bytes]) -> None:
        words = [w.decode() for w in new]
        plain = [bool(LATIN.fullmatch(w, w[:1] == " ")) for w in words]
        order = np.argsort(~np.array(plain), kind="stable")
        whole, sizes = model_ids(self.tokenizer, [w for w, p in zip(words, plain, strict=True) if p])
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(
            [w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False)]
        self.ids.add(np.concatenate([whole, np.fromiter(chain.from_iterable(rest), dtype="<u4")]),
                     np.concatenate([sizes, np.fromiter(map(len, rest), dtype=np.int64, count=len(rest))]), order)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text and the end id."""
        if len(self.known) > REMEMBERED:
            self.forget()
        data = np.frombuffer(b"".join([t.encode() + END for t in texts]), dtype=np.uint8)
        border = self.borders[data[:-1].astype(np.uint16) << 8 | data[1:]]
        starts = np.concatenate([[True], border & 2 > 0])
        starts[:-1] |= border & 1 > 0
        starts = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        known = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), dtype=np.int64)
        if len(self.known) > known:
            self._learn(newest(self.known, len(self.known) - known))
        numbers = numbers[words.indices.to_numpy()]
        ends = np.cumsum(self.ids.sizes[numbers])[numbers == 0]
        return np.split(self.ids.take(numbers), ends[:-1])


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of this worker, which keeps what it learns from task to task."""
    return TokenIds(path)


def _pieces_of(path: str, capacity: int):
    """Cut each document into pieces; only the first may be shorter than the capacity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                rows = batch.slice(k, 1024)
                out = defaultdict(list)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), token_ids(path).encode(texts), strict=True):
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        for name, value in (("doc_id", doc_id), ("piece", piece), ("start", a), ("length", b - a),
                                            ("ids_crc32", zlib.crc32(ids[a:b].tobytes()))):
                            out[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["doc_id"], pa.int64()), pa.array(out["piece"], pa.int32()),
                     *(pa.array(out[c], pa.int64()) for c in ("start", "length", "ids_crc32"))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


class Gaps:
    """Runs of sequences with the same room left: room -> [(first sequence, how many)]."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.opened = 0
        self.steps: list[tuple[int, int, int, int, int]] = []
        self.placed: dict[int, int] = defaultdict(int)

    def open(self, count: int) -> None:
        self.runs[self.capacity].append((self.opened, count))
        self.opened += count

    def place(self, length: int, room: int, count: int) -> int:
        """Put one document of `length` into each of up to `count` sequences with `room`."""
        first, many = self.runs[room].pop()
        used = min(count, many)
        if used < many:
            self.runs[room].append((first + used, many - used))
        if not self.runs[room]:
            del self.runs[room]
        self.runs[room - length].append((first, used))
        self.steps.append((length, self.placed[length], used, first, self.capacity - room))
        self.placed[length] += used
        return used


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where documents go, given how many there are of each length.

    Each row places `count` documents of `length`, ranked from `first_rank`, into as
    many sequences from `first_sequence`, at `offset`.
    """
    gaps = Gaps(capacity)
    left = {k: v for k, v in sorted(counts.items(), reverse=True) if v}
    large = [k for k in left if 3 * k > capacity]
    for length in large:
        while left[length]:
            partner = next((k for k in large if k <= length and k + length <= capacity and left[k] > (k == length)), None)
            pairs = 0 if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            alone = pairs or left[length]
            gaps.open(alone)
            left[length] -= gaps.place(length, capacity, alone)
            while pairs:
                done = gaps.place(partner, capacity - length, pairs)
                pairs, left[partner] = pairs - done, left[partner] - done
    for length in (k for k in left if 3 * k <= capacity):
        while left[length]:
            room = min((r for r in gaps.runs if r >= length), default=None)
            if room is None:
                gaps.open(max(1, left[length] // (capacity // length)))
                room = capacity
            left[length] -= gaps.place(length, room, left[length])
    return pd.DataFrame(gaps.steps, columns=["length", "first_rank", "count", "first_sequence", "offset"])


def _places_of(plan: pd.DataFrame):
    plan = plan.sort_values(["length", "first_rank"])
    keys = plan["length"].to_numpy() << 48 | plan["first_rank"].to_numpy()
    first_rank, first_sequence, offset = (plan[c].to_numpy() for c in ("first_rank", "first_sequence", "offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            step = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            place = [pa.array(first_sequence[step] + rank - first_rank[step], pa.int64()),
                     pa.array(offset[step], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *place],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document and its place.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A
    document is its token ids and an end id; null and empty texts are just the end id.
    Only documents above the capacity are cut. Repeated rows are packed each on its own;
    further columns are ignored; an empty table gives no rows. `tokenizer` is the path of
    a tokenizer file on every worker, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    pieces = saved(docs.select("doc_id", "text").mapInArrow(
        _pieces_of(tokenizer or default_tokenizer(), capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "document-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = rank_in_groups(pieces, ["length"], "rank").select(*pieces.columns, "rank")
    return ranked.mapInArrow(
        _places_of(packing_plan(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
