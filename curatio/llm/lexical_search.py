"""Ranked lexical search for a fixed set of items over a corpus of any size.

The search runs in reverse: the items are indexed, not the documents.  Each document's term
counts stream through the items' inverted index, and every task keeps the best documents of
each item in a heap of fixed size.  The heaps are then merged.  Items are taken in blocks of
``BLOCK_TERMS`` different terms, so what is sent to the tasks is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.arrays import flat_text
from curatio.workspace import materialize

BLOCK_TERMS = 2_000_000
"""Most terms of items, counted once per item, that one index holds."""

SALTS = 32
"""Groups in which each item's heaps are merged first."""

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
"""ASCII letters and digits and all bytes over 127 make up terms, A-Z in lower case."""


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split(b" ")


def _item_blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """``(item_id, its distinct terms)``, in blocks that are fetched one by one."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        terms = sorted(set(split_terms((row["text"] or "").encode())) - {b""})
        if block and size + len(terms) > block_terms:
            yield block
            block, size = [], 0
        block.append((row["item_id"], terms))
        size += len(terms)
    if block:
        yield block


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, times)``: each document's length, and how often it has the numbered terms."""
    held = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = held.value.get
        for b in batches:
            for part in (b.slice(at, 512) for at in range(0, len(b), 512)):
                data, offsets = flat_text(part.column(1))
                plain, edges = data.tobytes().translate(TERM_BYTES), offsets.tolist()
                lengths, terms, times = [], [], []
                for start, end in zip(edges, edges[1:]):
                    words = plain[start:end].split()
                    own, counts = np.unique(np.array([k for k in map(number, words) if k is not None], np.int32), return_counts=True)
                    lengths.append(len(words))
                    terms.append(own)
                    times.append(counts)
                ends = pa.array(np.concatenate(([0], np.cumsum([len(t) for t in terms]))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(terms)),
                     pa.ListArray.from_arrays(ends, np.concatenate(times).astype(np.int32))], ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Index:
    """Weighted inverted index over the terms of some items."""

    def __init__(self, items: list[tuple[int, list[bytes]]], numbers: dict[bytes, int], weights: np.ndarray):
        self.items = np.array([i for i, _ in items], np.int64)
        term = np.array([numbers[t] for _, own in items for t in own], np.int64)
        order = np.argsort(term, kind="stable")
        self.postings = np.repeat(np.arange(len(items)), [len(own) for _, own in items])[order]
        self.first = np.searchsorted(term[order], np.arange(len(numbers) + 1))
        self.weights = weights


def _keep_best(best: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` first rows of each item in ``(item, -score, doc_id)`` order, of both arrays."""
    both = np.concatenate((best, found))
    both = both[np.lexsort((both[:, 2], both[:, 1], both[:, 0]))]
    start = np.searchsorted(both[:, 0], both[:, 0])
    return both[np.arange(len(both)) - start < k]


def best_per_task(counted: DataFrame, index: Index, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: each task's ``k`` best documents of every item."""
    held = counted.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        best = np.zeros((0, 3), np.int64)  # item, negative score, document
        floor = np.zeros(len(index.items))  # score of each item's k-th document so far
        for b in batches:
            size = max(1, 2_000_000 // len(index.items))
            for part in (b.slice(at, size) for at in range(0, len(b), size)):
                ids, lengths = part.column(0).to_numpy(), part.column(1).to_numpy()
                term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                doc = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                rarity = 10 + 90 * lengths * n_docs // n_terms
                worth = index.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * rarity[doc]))
                many = index.first[term + 1] - index.first[term]
                at = np.repeat(index.first[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
                # Sums stay below 2 ** 53, where doubles are exact.
                scores = np.bincount(np.repeat(doc, many) * len(index.items) + index.postings[at], np.repeat(worth, many),
                                     len(part) * len(index.items)).reshape(len(part), -1)
                row, item = np.nonzero((scores >= floor) & (scores > 0))
                if len(row):
                    best = _keep_best(best, np.stack((item, -scores[row, item].astype(np.int64), ids[row]), 1), k)
                    items, first, filled = np.unique(best[:, 0], return_index=True, return_counts=True)
                    full = filled == k
                    floor[items[full]] = -best[first[full] + k - 1, 1]
        yield pa.RecordBatch.from_arrays([pa.array(index.items[best[:, 0]]), pa.array(best[:, 2]), pa.array(-best[:, 1])],
                                         ["item_id", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "n", "terms", "times").mapInArrow(
        run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each item, best first.

    A document scores by the item's terms that it holds: each counts by its rarity in the
    corpus and, with falling gain, by how often it occurs, less in long documents.  Equal
    scores go by ``doc_id``.  An item without terms, or whose terms no document holds, gets no
    rows.  Null texts have no terms, and documents without ``doc_id`` count for the statistics
    but are not returned.  Rows that repeat are ranked one by one.  Empty tables give an empty
    result, and other columns are ignored.
    """
    spark, results = docs.sparkSession, []
    for block in _item_blocks(items, block_terms):
        numbers = {t: k for k, t in enumerate(sorted({t for _, own in block for t in own}))}
        counted = materialize(count_terms(docs, numbers), "term-counts")
        n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs or not numbers:
            continue
        weights = np.zeros(len(numbers), np.int64)
        for term, held_by in counted.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():  # bounded as the index
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1)))
        results.append(materialize(best_per_task(counted, Index(block, numbers, weights), n_docs, n_terms, k), "best-documents"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = results[0]
    for more in results[1:]:
        best = best.unionAll(more)
    for keys in ([F.col("item_id"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))], [F.col("item_id")]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
