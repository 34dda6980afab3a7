"""Rank all documents for each item of a query table by BM25, without an index of the documents.

The terms of all items form one Aho-Corasick automaton, sent to the workers. A term is
stored with a blank on either side, and so is every run of letters and digits in a
text, so the automaton finds whole terms only. The documents are read twice: once for
the statistics of the corpus, once for the scores, where each term found leads to the
items that hold it. A worker keeps the best documents of each item seen so far, so
few rows are shuffled, however many documents there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lendscope.llm.common import saved, small_batches

#: Items are taken in blocks of about this many bytes of text, which bounds the automaton.
BLOCK_BYTES = 8_000_000
#: Documents scored together, and the scores that one step may hold.
BATCH_ROWS, SCORE_CELLS = 256, 4_000_000
#: Letters A to Z become small; all other ASCII characters but digits and small letters separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
TEXT_BYTES = "CAST(COALESCE(text, '') AS BINARY)"


def spaced_terms(text: bytes) -> bytes:
    """The text as terms with single bytes for blanks, and one more at each end."""
    return b" " + text.translate(TERM_BYTES) + b" "


class TermScanner:
    """Finds the terms of a block of items in texts, and knows the items of each term."""

    def __init__(self, items: list[Row]):
        self.ids = [r["item_id"] for r in items]
        held = [Counter(t for text in r["texts"] for t in spaced_terms(bytes(text)).split()) for r in items]
        self.terms = sorted(set().union(*held)) if held else []
        place = {t: k for k, t in enumerate(self.terms)}
        links = np.array([(place[t], i, n) for i, terms in enumerate(held) for t, n in terms.items()],
                         dtype=np.int64).reshape(-1, 3)
        links = links[np.argsort(links[:, 0], kind="stable")]
        self.starts = np.searchsorted(links[:, 0], np.arange(len(self.terms) + 1))
        self.items, self.repeats = links[:, 1], links[:, 2]
        self.automaton = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            # One character for each byte, so that scanning needs no decoding.
            self.automaton.add_word(f" {term.decode('latin-1')} ", k)
        if self.terms:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, Counter]:
        """How many terms the text has, and how often each term of the items occurs."""
        spaced = spaced_terms(text)
        found = Counter(map(itemgetter(1), self.automaton.iter(spaced.decode("latin-1")))) if self.terms else Counter()
        return len(spaced.split()), found


def _statistics(scanner):
    """Per task: documents with a term (-1), terms in all (-2), documents with each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column("text"):
                terms, found = scanner.value.scan(text.as_py())
                total[-1] += terms > 0
                total[-2] += terms
                total.update(found.keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(total.keys()), pa.int32()),
                                          pa.array(list(total.values()), pa.int64())], ["term", "n"])

    return run


class Best:
    """The highest-scoring documents of each item so far."""

    def __init__(self, items: int, top: int):
        self.top, self.rows, self.least = top, np.zeros((3, 0), dtype=np.int64), np.ones(items, dtype=np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Take in scores of documents (rows) for items (columns)."""
        doc, item = np.nonzero(scores >= self.least)
        rows = np.hstack([self.rows, [item, scores[doc, item], doc_ids[doc]]])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        rank = np.arange(len(first)) - first
        self.rows = rows[:, rank < self.top]
        last = rows[:, rank == self.top - 1]
        self.least[last[0]] = last[1]


def _scores(scanner, documents: int, terms: int, weights: np.ndarray, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = scanner.value
        best = Best(len(block.ids), top)
        step = max(1, min(BATCH_ROWS, SCORE_CELLS // max(1, len(block.ids))))
        for batch in batches:
            for k in range(0, batch.num_rows, step):
                part = batch.slice(k, step)
                doc, term, times, lengths = [], [], [], []
                for i, text in enumerate(part.column("text")):
                    n, found = block.scan(text.as_py())
                    lengths.append(25 + 75 * n * documents // terms)
                    doc += [i] * len(found)
                    term += found.keys()
                    times += found.values()
                doc, term, times = (np.array(x, dtype=np.int64) for x in (doc, term, times))
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.array(lengths)[doc]))
                # Each term found leads to all items that hold it.
                many = block.starts[term + 1] - block.starts[term]
                link = np.arange(many.sum()) + np.repeat(block.starts[term] - np.cumsum(many) + many, many)
                scores = np.zeros((part.num_rows, len(block.ids)), dtype=np.int64)
                np.add.at(scores, (np.repeat(doc, many), block.items[link]), np.repeat(gain, many) * block.repeats[link])
                best.add(scores, part.column("doc_id").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best.rows], ["item", "score", "doc_id"])

    return run


def _rank_block(docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    spark = docs.sparkSession
    block = TermScanner(items)
    scanner = spark.sparkContext.broadcast(block)
    texts = docs.select("doc_id", F.expr(TEXT_BYTES).alias("text"))
    with small_batches(spark):
        counts = dict(texts.select("text").mapInArrow(_statistics(scanner), "term int, n long")
                      .groupBy("term").agg(F.sum("n")).collect())  # a row for each term of the block
        documents, terms = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(k, 0) + 1)))
                            for k in range(len(block.terms))], dtype=np.int64)
        found = texts.where("doc_id IS NOT NULL").mapInArrow(
            _scores(scanner, documents, max(1, terms), weights, top), "item long, score long, doc_id long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(block.ids)), "item long, item_id long")
        return saved(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The `top` documents of each item: item_id, rank from 1, doc_id, score.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; A to Z
    count as small letters. Scores are whole numbers, so equal ones are ties for
    certain and go to the smaller doc_id. Only scores above 0 are returned.

    Null texts have no terms. Documents without a doc_id count in the statistics but
    aren't ranked; repeated documents are each ranked. Rows of `items` that share an
    item_id are read as one item, equal ones once; those without an id are left out.
    Further columns are ignored, and an empty table on either side gives no rows.
    """
    rows = (items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id"))
            .agg(F.sort_array(F.collect_set(F.expr(TEXT_BYTES))).alias("texts")))
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    block, size = [], 0
    for row in rows.orderBy("item_id").toLocalIterator():
        block.append(row)
        size += sum(map(len, row["texts"])) + 1000
        if size >= BLOCK_BYTES:
            ranked = ranked.union(_rank_block(docs, block, top))
            block, size = [], 0
    return ranked.union(_rank_block(docs, block, top)) if block else ranked
