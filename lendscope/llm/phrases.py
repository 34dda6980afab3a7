"""Phrases whose words occur together more often than apart, per language.

Words are numbered by frequency, so the pairs that occur most lie in a few tiles of the
table (left word, right word). Such a tile is counted at its own addresses with one
dense bincount; all other tiles are too thin for that and are counted as sorted
coordinates. Frequent pairs are then numbered by frequency in turn, and neighbours among
them are counted in the same way: two pairs that share a word make a phrase of three.

Texts are turned into numbers once, in blocks. A block brings its own symbols (words,
later pairs) and learns the corpus-wide number of each from a join, so neither the
words nor the pairs of the corpus have to fit into one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.common import little_disk, rank_in_groups, saved, small_batches

#: Words in a block; a longer document makes a longer block.
BLOCK_WORDS = 1_000_000
#: Numbers on each side of a tile, and how many tiles on each side can be dense.
TILE, HEAD_TILES = 256, 16
#: A tile is dense when a block holds more pairs of it than this part of its cells.
DENSE_SHARE = 1 / 8
GAP = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
PIECE_ENDS = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCK_SCHEMA = "block long, symbol int, {keys}, n long, codes binary"


class BlockNumbers:
    """Numbers for the blocks of a task, apart from those of all other tasks."""

    def __init__(self):
        self.last = TaskContext.get().partitionId() << 32

    def next(self) -> int:
        self.last += 1
        return self.last


def _rows(block: int, keys: list[tuple[str, pa.Array]], counts: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each symbol of a block, and one more that holds the block's sequence of symbols."""
    many = len(counts)
    names = ["block", "symbol", *(k for k, _ in keys), "n", "codes"]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(many, block)), pa.array(np.arange(many, dtype=np.int32)), *(v for _, v in keys),
         pa.array(counts.astype(np.int64)), pa.nulls(many, pa.binary())], names)
    yield pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.nulls(1, pa.int32()), *(pa.nulls(1, v.type) for _, v in keys), pa.nulls(1, pa.int64()),
         pa.array([codes.astype("<i4").tobytes()], pa.binary())], names)


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of words, one language each; -1 stands between pieces."""
    def closed(lang: str) -> Iterator[pa.RecordBatch]:
        coded = pa.concat_arrays(open_blocks.pop(lang)).dictionary_encode()
        is_word = pc.not_equal(coded.dictionary, GAP)
        number = np.where(is_word, np.cumsum(is_word) - 1, -1)
        codes = number[coded.indices.to_numpy()]
        words = coded.dictionary.filter(is_word).cast(pa.string())
        langs = pa.array([lang]).take(pa.array(np.zeros(len(words), dtype=np.int64)))
        yield from _rows(numbers.next(), [("lang", langs), ("word", words)],
                         np.bincount(codes[codes >= 0], minlength=len(words)), codes)

    numbers, open_blocks, size = BlockNumbers(), defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            spaced = text.as_py().translate(PIECE_ENDS).replace(GAP, b" \xff ") + b" \xff"
            words = pc.split_pattern(pa.array([spaced], pa.binary()), " ").flatten()
            words = words.filter(pc.not_equal(words, b""))
            open_blocks[lang].append(words)
            size[lang] += len(words)
            if size[lang] >= BLOCK_WORDS:
                del size[lang]
                yield from closed(lang)
    for lang in list(open_blocks):
        yield from closed(lang)


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (left, right), how often each occurs, and the place of each given pair among them."""
    band_l, band_r = left // TILE, right // TILE
    head = (band_l < HEAD_TILES) & (band_r < HEAD_TILES)
    tile = np.where(head, band_l * HEAD_TILES + band_r, HEAD_TILES * HEAD_TILES)
    filled = np.bincount(tile, minlength=HEAD_TILES * HEAD_TILES + 1)
    dense = np.flatnonzero(filled[:-1] > DENSE_SHARE * TILE * TILE)
    place = np.empty(len(left), dtype=np.int64)
    lefts, rights, counts, before = [], [], [], 0
    for t in dense:
        rows = np.flatnonzero(tile == t)
        address = left[rows] % TILE * TILE + right[rows] % TILE
        cells = np.bincount(address, minlength=TILE * TILE)
        full = np.flatnonzero(cells)
        number = np.zeros(TILE * TILE, dtype=np.int64)
        number[full] = np.arange(len(full)) + before
        place[rows] = number[address]
        lefts.append(t // HEAD_TILES * TILE + full // TILE)
        rights.append(t % HEAD_TILES * TILE + full % TILE)
        counts.append(cells[full])
        before += len(full)
    thin = np.flatnonzero(~np.isin(tile, dense))
    order = thin[np.lexsort((right[thin], left[thin]))]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (left[order][1:] != left[order][:-1]) | (right[order][1:] != right[order][:-1])
    place[order] = np.cumsum(first) - 1 + before
    starts = np.flatnonzero(first)
    lefts.append(left[order[starts]])
    rights.append(right[order[starts]])
    counts.append(np.diff(np.append(starts, len(order))))
    return np.concatenate(lefts), np.concatenate(rights), np.concatenate(counts), place


def _pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of pairs, from blocks whose rows arrive together: numbers of symbols, then the sequence."""
    symbols, ids = [], []
    for batch in batches:
        block, codes = batch.column("block"), batch.column("codes")
        symbol, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("symbol", "id"))
        start = 0
        for end in [*np.flatnonzero(codes.is_valid().to_numpy(zero_copy_only=False)), batch.num_rows]:
            symbols.append(symbol[start:end])
            ids.append(number[start:end])
            start = end + 1
            if end == batch.num_rows:
                break
            sequence = np.frombuffer(codes[end].as_py(), dtype="<i4")
            known = np.full(max(0, sequence.max(initial=-1)) + 2, -1, dtype=np.int64)  # its last place is for -1
            known[np.concatenate(symbols).astype(np.int64)] = np.concatenate(ids).astype(np.int64)
            symbols, ids = [], []
            numbers = known[sequence]
            both = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
            left, right, counts, place = count_tiles(numbers[both], numbers[both + 1])
            pairs = np.full(len(sequence), -1, dtype=np.int64)
            pairs[both] = place
            yield from _rows(block[end].as_py(), [("left", pa.array(left)), ("right", pa.array(right))], counts, pairs)


def _numbered(blocks: DataFrame, keys: list[str], least: int, name: str) -> DataFrame:
    """Symbols that occur at least `least` times in all, numbered by frequency: keys, f, id.

    Numbers follow the frequency to the nearest power of two, so no task has to sort all symbols.
    """
    total = (blocks.where("codes IS NULL").groupBy(*keys).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
             .withColumn("band", F.floor(F.log2("f")).cast("int")))
    ranked = saved(rank_in_groups(total, ["band"], "rank"), name)
    starts, start = {}, 0
    for band, size in sorted(map(tuple, ranked.groupBy("band").count().collect()), reverse=True):  # at most 63 rows
        starts[band], start = start, start + size
    shift = F.coalesce(*[F.when(F.col("band") == b, F.lit(s)) for b, s in starts.items()], F.lit(0))
    return ranked.select(*keys, "f", (F.col("rank") + shift).cast("long").alias("id"))


def _paired(blocks: DataFrame, numbered: DataFrame, keys: list[str]) -> DataFrame:
    """The next blocks: neighbours among the numbered symbols, as symbols of their own."""
    known = (blocks.where("codes IS NULL").join(numbered, keys)
             .select("block", "symbol", "id", F.lit(None).cast("binary").alias("codes")))
    sequences = blocks.where("codes IS NOT NULL").select("block", "symbol", F.lit(None).cast("long").alias("id"), "codes")
    together = known.union(sequences).repartition("block").sortWithinPartitions("block", F.col("codes").isNotNull())
    return together.mapInArrow(_pair_blocks, BLOCK_SCHEMA.format(keys="left long, right long"))


def _cut(first: str, rest: str, place: int):
    """The score of cutting a phrase after its first `place` words, in whole numbers of up to 38 digits."""
    exact = "CAST({} AS DECIMAL(38,0))".format
    score = F.expr(f"(1000000BD * {exact('a')} * {exact('a')}) div ({exact(first)} * {exact(rest)})")
    return F.struct(score.alias("score"), F.lit(place).alias("k"), F.col(first).alias("l"), F.col(rest).alias("r"))


def find_phrases(docs: DataFrame, top: int = 2000, least: int = 10, absorbed: int = 50) -> DataFrame:
    """The `top` phrases of two or three words per language: lang, rank, phrase, a, l, r, n, score.

    Words are small-lettered (A to Z only), and phrases don't cross punctuation or line
    breaks. A phrase has to occur `least` times: `a`. It's cut where it holds together
    worst, into parts that occur `l` and `r` times, which gives its score a*a / (l*r) in
    millionths. A pair is left out where a phrase of three words accounts for at least
    `absorbed` percent of it. `n` counts all words of the language.

    Null texts are empty, and a null lang is `und`. Repeated documents count each time.
    Further columns are ignored; an empty table gives no rows.
    """
    with little_disk(docs.sparkSession):
        return _top_phrases(docs, top, least, absorbed)


def _top_phrases(docs: DataFrame, top: int, least: int, absorbed: int) -> DataFrame:
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.expr("CAST(COALESCE(text, '') AS BINARY)").alias("text"))
    with small_batches(docs.sparkSession):
        blocks = saved(texts.mapInArrow(_word_blocks, BLOCK_SCHEMA.format(keys="lang string, word string")), "word-blocks")
    words = _numbered(blocks, ["lang", "word"], least, "words")
    pair_blocks = saved(_paired(blocks, words, ["lang", "word"]), "pair-blocks")
    pairs = _numbered(pair_blocks, ["left", "right"], least, "pairs")
    triples = saved(_paired(pair_blocks, pairs, ["left", "right"]).where("codes IS NULL")
                    .groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "triples")

    def word(name: str) -> DataFrame:
        return words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("f").alias(f"{name}_f"))

    named = saved(pairs.join(word("left").join(words.select(F.col("id").alias("left"), "lang"), "left"), "left")
                  .join(word("right"), "right")
                  .select("id", "lang", F.col("f").alias("a"), "left_word", "left_f", "right_word", "right_f"), "named-pairs")
    covered = (triples.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("longer"))
               .groupBy("id").agg(F.max("longer").alias("longer")))
    twos = (named.join(covered, "id", "left")
            .where(100 * F.coalesce("longer", F.lit(0)) < absorbed * F.col("a"))
            .select("lang", F.concat_ws(" ", "left_word", "right_word").alias("phrase"), "a",
                    _cut("left_f", "right_f", 1).alias("cut")))
    threes = (triples.join(named.select(F.col("id").alias("left"), "lang", F.col("a").alias("left_a"), "left_word", "left_f"),
                           "left")
              .join(named.select(F.col("id").alias("right"), F.col("a").alias("right_a"),
                                 F.concat_ws(" ", "left_word", "right_word").alias("rest"), "right_f"), "right")
              .select("lang", F.concat_ws(" ", "left_word", "rest").alias("phrase"), "a",
                      F.least(_cut("left_f", "right_a", 1), _cut("left_a", "right_f", 2)).alias("cut")))
    sizes = blocks.where("codes IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = (twos.union(threes).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
              .join(sizes, "lang")
              .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")))
    return saved(ranked, "phrases")
