"""Remove passages that occur earlier in the corpus, by sorting suffixes.

A byte goes when any string of WIDTH bytes that covers it also starts earlier. Sorting
every suffix would move the corpus a hundred times over, so whole runs of suffixes are
settled first: each window of WIDTH bytes belongs to the smallest hashed gram in it, and
equal windows belong to equal grams. The windows of one gram form a block. A block that occurs
earlier as a whole is repeated throughout, and one whose gram is found in no other block is new.
What is still open lies at the edges of copied passages. It is cut out and settled once more in
blocks of STEP windows, which share all but a few bytes.

The suffixes in the blocks that remain are sorted by a distributed merge sort. Tasks exchange sorted runs in which each suffix holds
only what follows its common prefix with the one before. Loser trees merge the runs and
remember common prefixes, so no byte known to be equal is compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import saved, small_batches, text_or_empty

WIDTH, GRAM = 100, 32
#: Texts are cut into blocks this many bytes at a time; a position then fits in 20 bits.
SLICE = 1 << 20
#: Windows of a small block, and of the longest excerpt.
STEP, CELL = 8, 4096
#: Suffixes in one sorted run, and excerpts that the borders between the merging tasks are drawn from.
RUN_SUFFIXES, BORDER_EXCERPTS = 200_000, 5000
#: Blocks that a task deals at a time, and bytes of text per shard of blocks aimed at; both bound a task's memory.
PORTION_BLOCKS, SHARD_BYTES = 100_000, 4 << 20

Parts = list[np.ndarray]


def window_owners(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text of up to SLICE windows, where its smallest gram starts; and all grams."""
    grams, span = text.astype(np.uint64) + np.uint64(1), 1
    while span < GRAM:
        grams = grams[:-span] * np.uint64(0x9E3779B97F4A7C15 ^ (span * 0x1F35)) + grams[span:]
        grams ^= grams >> np.uint64(31)
        span *= 2
    lowest = grams & np.uint64(~(SLICE * 2 - 1) & (1 << 64) - 1) | np.arange(len(grams), dtype=np.uint64)
    width, span = WIDTH - GRAM + 1, 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < width:
        lowest = np.minimum(lowest[:span - width], lowest[width - span:])
    return (lowest & np.uint64(SLICE * 2 - 1)).astype(np.int64), grams


def _hashed(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)],
                    dtype=np.uint64)


def _blocks_of(doc_id: int, start: int, data: bytes, step: int | None) -> Iterator[Parts]:
    """Gram, hash, document, start and number of windows of the blocks of a text or excerpt.

    With `step`, a block holds the windows that start up to `step` bytes apart at a fixed
    distance from their gram, and all bytes that these windows share serve as its gram.
    """
    for k in range(0, len(data) - WIDTH + 1, SLICE):
        part = data[k:k + SLICE + WIDTH - 1]
        owner, grams = window_owners(np.frombuffer(part, np.uint8))
        group = owner if step is None else owner - (owner - np.arange(len(owner))) // step * step
        first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])])
        windows = np.diff(np.r_[first, len(owner)])
        # Smallest grams are small numbers; multiplied, they spread evenly over the shards.
        shared = grams[owner[first]] * np.uint64(0x9E3779B97F4A7C15) if step is None else _hashed(part, group[first], group[first] + WIDTH - step + 1)
        yield [shared, _hashed(part, first, first + windows + WIDTH - 1),
               np.full(len(first), doc_id, dtype=np.int64), first + k + start, windows]


def _joined(parts: list[Parts]) -> Parts:
    return [np.concatenate(p) for p in zip(*parts, strict=True)]


def _settled(blocks: Parts) -> tuple[np.ndarray, Parts]:
    """Blocks in order of gram and hash, and which of them have an equal one at an earlier place."""
    grams, hashes, docs, starts, _ = blocks
    order = np.lexsort((starts, docs, hashes, grams))
    blocks = [b[order] for b in blocks]
    grams, hashes, docs, starts, _ = blocks
    new = np.r_[True, (grams[1:] != grams[:-1]) | (hashes[1:] != hashes[:-1])]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (docs != docs[first]) | (starts != starts[first]), blocks


LISTS = {"grams": pa.uint64(), "hashes": pa.uint64(), "docs": pa.int64(), "starts": pa.int64(), "windows": pa.int64()}


def _portions(batches: Iterator[pa.RecordBatch], step: int | None) -> Iterator[Parts]:
    """The blocks of all texts, about PORTION_BLOCKS at a time."""
    found, held = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("doc_id", "start", "data")), strict=True):
            for blocks in _blocks_of(*(x.as_py() for x in row), step):
                found.append(blocks)
                held += len(blocks[0])
                if held >= PORTION_BLOCKS:
                    yield _joined(found)
                    found, held = [], 0
    if found:
        yield _joined(found)


def _deal_blocks(shards: int, step: int | None):
    """Send each distinct block of a portion to the task of its gram; settle its other copies here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches, step):
            repeated, blocks = _settled(portion)
            shard = (blocks[0] >> np.uint64(32)).astype(np.int64) * shards >> 32
            open_shard, *open_blocks = (b[~repeated] for b in (shard, *blocks))
            rows = [(int(open_shard[a]), False, [b[a:z] for b in open_blocks]) for a, z in _runs_of(open_shard)]
            # Copies settled here need no partner, so any task can pass them on.
            rows.append((int(blocks[2].sum() % shards), True, [b[repeated] for b in blocks]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows]),
                 *(pa.array([_packed(r[2][k]) for r in rows], pa.binary()) for k in range(5))],
                ["shard", "repeated", *LISTS])

    return run


def _runs_of(keys: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]).tolist() if len(keys) else []
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, which the shuffle compresses well."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of windows that are repeated, and of those whose suffixes have to be sorted."""
    def spans(blocks: Parts, repeated: bool) -> pd.DataFrame:
        docs, starts, windows = (b.astype(np.int64) for b in blocks[2:])
        order = np.lexsort((starts, docs))
        docs, starts, ends = docs[order], starts[order], (starts + windows)[order]
        new = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1])
                                  | (starts[1:] // CELL != starts[:-1] // CELL)][:len(docs)])
        last = np.r_[new[1:], len(docs)][:len(new)] - 1
        return pd.DataFrame({"doc_id": docs[new], "first": starts[new], "last": ends[last], "repeated": repeated})

    def blocks_of(part: pd.DataFrame) -> Parts:
        return [np.concatenate([np.empty(0, np.uint64), *map(_unpacked, part[c])]) for c in LISTS]

    done = spans(blocks_of(rows[rows["repeated"]]), True)
    blocks = blocks_of(rows[~rows["repeated"]])
    if not len(blocks[0]):
        return done
    repeated, blocks = _settled([*blocks[:2], *(b.astype(np.int64) for b in blocks[2:])])
    _, gram = np.unique(blocks[0], return_inverse=True)
    kinds = np.bincount(gram, weights=np.r_[True, blocks[1][1:] != blocks[1][:-1]] | np.r_[True, gram[1:] != gram[:-1]])
    unsure = ~repeated & (kinds[gram] > 1)
    return pd.concat([done, spans([b[repeated] for b in blocks], True), spans([b[unsure] for b in blocks], False)])


def front_coded(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """For sorted rows of WIDTH bytes: common prefix lengths with the row before, and what follows them."""
    same = np.ones((len(suffixes), WIDTH), dtype=bool)
    same[0] = False
    same[1:] = suffixes[1:] == suffixes[:-1]
    kept = np.logical_and.accumulate(same, axis=1)
    return kept.sum(axis=1).astype(np.uint8).tobytes(), suffixes[~kept].tobytes()


def read_run(prefixes: bytes, tails: bytes, docs: bytes, starts: bytes) -> Iterator[tuple[int, bytes, tuple[int, int]]]:
    """Common prefix with the suffix before, the suffix, and its place, one after another."""
    suffix, at = b"", 0
    places = zip(_unpacked(docs).astype(np.int64).tolist(), _unpacked(starts).tolist(), strict=True)
    for prefix, place in zip(prefixes, places, strict=True):
        suffix = suffix[:prefix] + tails[at:at + WIDTH - prefix]
        at += WIDTH - prefix
        yield prefix, suffix, place


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple[int, int]]]]) -> Iterator[tuple[int, tuple[int, int]]]:
    """All places in the order of their suffixes, with the common prefix with the one before.

    A node of the loser tree keeps the run that lost there. `known` holds for each run how
    long a prefix its suffix shares with the winner it last lost to; the longer one is the
    smaller suffix, and only equal lengths need a look at the bytes behind them.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    known, suffixes, places = [-1] * leaves, [b""] * leaves, [(0, 0)] * leaves
    for k, run in enumerate(runs):
        if (item := next(run, None)) is not None:
            known[k], suffixes[k], places[k] = 0, item[1], item[2]

    def winner(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix becomes the one with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        common = known[a]
        if common < 0 or suffixes[a] == suffixes[b]:
            known[b] = common if common < 0 else WIDTH
            return a, b
        x, y = int.from_bytes(suffixes[a][common:]), int.from_bytes(suffixes[b][common:])
        a, b = (a, b) if x < y else (b, a)
        known[b] = WIDTH - ((x ^ y).bit_length() + 7) // 8
        return a, b

    losers, level = [0] * leaves, list(range(leaves))
    while len(level) > 1:
        half = len(level) // 2
        played = [winner(level[2 * k], level[2 * k + 1]) for k in range(half)]
        for k, (_, loser) in enumerate(played):
            losers[half + k] = loser
        level = [won for won, _ in played]
    top = level[0]
    while known[top] >= 0:
        yield known[top], places[top]
        item = next(runs[top], None)
        known[top], suffixes[top], places[top] = item if item is not None else (-1, b"", (0, 0))
        node = (top + leaves) // 2
        while node:
            top, losers[node] = winner(top, losers[node])
            node //= 2


def _sort_suffixes(borders: list[bytes]):
    """Sorted, front-coded runs of the suffixes in unsettled spans, cut at the borders.

    Of equal suffixes a run holds the earliest. The others are repeated for certain; their
    places come without suffixes, under a negative part, as any task can pass them on.
    """
    def coded(found: list[np.ndarray], docs: list[np.ndarray], starts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        suffixes, docs, starts = np.concatenate(found), np.concatenate(docs), np.concatenate(starts)
        order = np.lexsort((starts, docs))
        order = order[np.argsort(suffixes[order].view(f"V{WIDTH}").ravel(), kind="stable")]
        suffixes, docs, starts = suffixes[order], docs[order], starts[order]
        new = np.r_[True, (suffixes[1:] != suffixes[:-1]).any(axis=1)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (docs != docs[first]) | (starts != starts[first])
        later_docs, later_starts = docs[later], starts[later]
        suffixes, docs, starts = suffixes[new], docs[new], starts[new]
        cuts = [0, *(_position(suffixes, b) for b in borders), len(suffixes)]
        rows = [(k, *front_coded(suffixes[a:z]), _packed(docs[a:z]), _packed(starts[a:z]))
                for k, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < z]
        if len(later_docs):
            part = -1 - int(later_starts.sum() % (len(borders) + 1))
            rows.append((part, b"", b"", _packed(later_docs), _packed(later_starts)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 5))],
            ["part", "prefixes", "tails", "docs", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs, starts, held = [], [], [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("doc_id", "start", "data", "first", "last")), strict=True):
                doc_id, start, data, first, last = (x.as_py() for x in row)
                windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), WIDTH)
                found.append(windows[first - start:last - start])
                starts.append(np.arange(first, last))
                docs.append(np.full(last - first, doc_id, dtype=np.int64))
                held += last - first
                if held >= RUN_SUFFIXES:
                    yield from coded(found, docs, starts)
                    found, docs, starts, held = [], [], [], 0
        if held:
            yield from coded(found, docs, starts)

    return run


def _position(suffixes: np.ndarray, border: bytes) -> int:
    """Number of sorted suffixes before the border."""
    low, high = 0, len(suffixes)
    while low < high:
        middle = (low + high) // 2
        if suffixes[middle].tobytes() < border:
            low = middle + 1
        else:
            high = middle
    return low


def _merge_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows with an equal one at an earlier place."""
    if rows["part"].iloc[0] < 0:
        docs, first = (np.concatenate([_unpacked(x) for x in rows[c]]).astype(np.int64) for c in ("docs", "starts"))
        return pd.DataFrame({"doc_id": docs, "first": first, "last": first + 1, "repeated": True})
    runs = [read_run(*r) for r in rows[["prefixes", "tails", "docs", "starts"]].itertuples(index=False, name=None)]
    later, earliest = [], None
    for common, place in merge_runs(runs):
        if common < WIDTH or earliest is None:
            earliest = place
        elif place != earliest:
            later.append(max(place, earliest))
            earliest = min(place, earliest)
    found = pd.DataFrame(later, columns=["doc_id", "first"], dtype="int64")
    return found.assign(last=found["first"] + 1, repeated=True)


SPANS = "doc_id long, first long, last long, repeated boolean"
EXCERPTS = "doc_id long, start long, data binary"


def _zipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = [zstandard.compress(x.as_py()) for x in batch.column("data")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "data"])


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Compressed texts and the list of their spans; compressed, as whole texts are shuffled here."""
    listed = spans.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("data"))
    return (texts.mapInArrow(_zipped, "doc_id long, data binary")
            .join(listed, F.col("doc_id") == F.col("id"), how).select("doc_id", "data", "spans"))


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    united: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if united and first <= united[-1][1]:
            united[-1] = united[-1][0], max(united[-1][1], last)
        else:
            united.append((first, last))
    return united


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the windows of each span, one excerpt for each cell of CELL window starts."""
    for batch in batches:
        rows = []
        for doc_id, data, spans in zip(*(batch.column(c) for c in ("doc_id", "data", "spans")), strict=True):
            text = zstandard.decompress(data.as_py())
            for first, last in _united([(s["first"], min(s["last"], len(text) - WIDTH + 1)) for s in spans.as_py()]):
                cuts = [first, *range((first // CELL + 1) * CELL, last, CELL), last]
                rows += [(doc_id.as_py(), a, text[a:b + WIDTH - 1]) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in
                                          enumerate((pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "data"])


def _settle_blocks(texts: DataFrame, step: int | None) -> DataFrame:
    size = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shards = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    dealt = texts.mapInArrow(_deal_blocks(shards, step),
                             "shard int, repeated boolean, " + ", ".join(f"{c} binary" for c in LISTS))
    return saved(dealt.groupBy("shard").applyInPandas(_compare_blocks, SPANS), "block-spans")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Spans of window starts (doc_id, first, last; last excluded) whose windows all occur earlier."""
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    large = _settle_blocks(texts.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("start"),
                                        F.col("text").cast("binary").alias("data")), None)
    excerpts = saved(_with_spans(texts, large.where("NOT repeated"), "inner").mapInArrow(_cut_out, EXCERPTS), "excerpts")
    small = _settle_blocks(excerpts, STEP)
    drawn = excerpts.orderBy(F.xxhash64("doc_id", "start")).limit(BORDER_EXCERPTS).toPandas()["data"]
    sample = sorted({d[k:k + WIDTH] for d in drawn for k in range(0, len(d) - WIDTH + 1, 97)})
    borders = sample[::max(1, len(sample) // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))][1:]
    cell = (F.col("first") / CELL).cast("long")
    unsure = small.where("NOT repeated").select(F.col("doc_id").alias("id"), cell.alias("cell"), "first", "last")
    inside = ((F.col("doc_id") == F.col("id")) & ((F.col("start") / CELL).cast("long") == F.col("cell"))
              & (F.col("first") >= F.col("start")) & (F.col("last") <= F.col("start") + F.length("data") - WIDTH + 1))
    runs = excerpts.join(unsure, inside).select("doc_id", "start", "data", "first", "last").mapInArrow(
        _sort_suffixes(borders), "part int, prefixes binary, tails binary, docs binary, starts binary")
    merged = runs.groupBy("part").applyInPandas(_merge_suffixes, SPANS)
    found = large.where("repeated").union(small.where("repeated")).union(merged)
    return saved(found.select("doc_id", "first", "last"), "repeated-windows")


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
        out = []
        for doc_id, zipped, spans in zip(*(batch.column(c) for c in ("doc_id", "data", "spans")), strict=True):
            data, kept, at = zstandard.decompress(zipped.as_py()), [], 0
            runs = _united([(s["first"], min(s["last"] + WIDTH - 1, len(data))) for s in spans.as_py() or ()])
            for first, last in runs:
                kept.append(data[at:first])
                at = last
            kept = b"".join([*kept, data[at:]])
            out.append((doc_id.as_py(), len(data), len(data) - len(kept), len(runs), kept))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([r[k] for r in out], pa.int64()) for k in range(4)), pa.array([r[4] for r in out], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the
    remaining bytes). Earlier means a smaller doc_id, or an earlier start in the same
    document. A null text counts as empty. Rows without a doc_id stay whole and no other text is
    compared with them; rows that repeat a doc_id and its text count as one document and are
    returned each. Further columns are ignored; an empty table gives no rows.
    """
    with small_batches(docs.sparkSession):
        spans = repeated_windows(docs)
    return _with_spans(docs, spans, "left").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """`remove_repeats` with the SHA-256 of the remaining bytes in their place."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
