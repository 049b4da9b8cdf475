"""Finding stretches of text that documents share, without comparing documents in pairs.

Every window of a fixed length is anchored on the least seed hash in it, so equal windows
have equal anchors.  Neighbouring windows with one anchor form a run, and only runs whose
anchor occurs again can hold repeated windows.  Equal runs are collapsed first: what is left
to compare is a small part of the corpus, however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.arrays import Rolling, chunks, flat_text, winnowed_runs
from curatio.workspace import materialize

SLOTS = 1 << 20
"""Most values that are broadcast to keep untouched texts out of a shuffle."""

Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Turns texts ``(bytes, offsets)`` into one value per symbol and each text's first symbol."""


def find_runs(docs: DataFrame, symbols: Symbols, window: int, seed: int) -> DataFrame:
    """``(anchor, span, doc_id, start, windows)``: all runs of every text in ``docs``.

    ``span`` hashes all symbols that the run's windows cover; with the anchor it identifies
    their content by 128 bits.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(0).to_numpy()
            data, offsets = flat_text(b.column(1))
            for first, last in chunks(offsets):
                values, edges = symbols(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
                sequence = Rolling(values)
                doc, start, windows, anchor = winnowed_runs(sequence, edges, window, seed)
                span = sequence.stretches(start, start + windows + window - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(span.view(np.int64)), pa.array(ids[first + doc]),
                     pa.array((start - edges[doc]).astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["anchor", "span", "doc_id", "start", "windows"])

    return docs.select("doc_id", "text").mapInArrow(
        runs, "anchor long, span long, doc_id long, start int, windows int")


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once, and whether its runs differ (``varied``)."""
    runs = materialize(runs, "runs")
    anchors = runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
    # Read back from files, both sides are shuffled anew and Spark can split a hot anchor.
    again = materialize(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied")), "anchors")
    return materialize(runs.join(again, "anchor"), "shared-runs")


def slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))


def with_details(docs: DataFrame, details: DataFrame) -> DataFrame:
    """Documents that have a row in ``details`` (one per ``doc_id``), with its columns.

    Only texts whose id falls in a slot that ``details`` uses are shuffled.
    """
    used = F.broadcast(details.select(slot(F.col("doc_id")).alias("slot")).distinct())
    near = docs.join(used, slot(docs["doc_id"]) == used["slot"], "left_semi")
    return near.join(details, "doc_id")


def with_cuts(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``(doc_id, text, row, cuts)`` for all documents: ``cuts`` lists ``[start, end)`` stretches.

    ``cuts`` holds rows ``(doc_id, start, end)``; a document without any gets a null list.
    ``row`` is the whole input row, so its columns can't clash with those added here.
    """
    cuts = materialize(cuts, "cuts")
    details = cuts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    used = F.broadcast(cuts.select(slot(F.col("doc_id")).alias("slot")).distinct())
    docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    kind = details.schema["cuts"].dataType
    near = docs.join(used, slot(docs["doc_id"]) == used["slot"], "left_semi").join(details, "doc_id", "left")
    far = docs.join(used, slot(docs["doc_id"]) == used["slot"], "left_anti").withColumn("cuts", F.lit(None).cast(kind))
    return near.unionByName(far)


def cover(length: int, cuts: pa.Scalar) -> np.ndarray:
    """Marks of the symbols that ``cuts`` cover."""
    steps = np.zeros(length + 1, np.int64)
    if cuts.is_valid:
        start, end = (cuts.values.field(k).to_numpy() for k in (0, 1))
        np.add.at(steps, start, 1)
        np.add.at(steps, end, -1)
    return np.cumsum(steps[:length]) > 0


def window_digests(docs: DataFrame, runs: DataFrame, symbols: Symbols, window: int) -> DataFrame:
    """``(anchor, digest, doc_id, start)`` of every single window in the given runs."""
    wanted = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, offsets = flat_text(b.column(1))
            for i in range(len(b)):
                values, _ = symbols(data[offsets[i]: offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]))
                start, count, anchor = (b.column(2)[i].values.field(k).to_numpy() for k in range(3))
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                digest = Rolling(values).stretches(at, at + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(anchor, count)), pa.array(digest.view(np.int64)),
                     pa.repeat(b.column(0)[i], len(at)), pa.array(at.astype(np.int32))],
                    ["anchor", "digest", "doc_id", "start"])

    found = with_details(docs.select("doc_id", "text"), wanted).select("doc_id", "text", "runs")
    return found.select("doc_id", "text", "runs").mapInArrow(
        digests, "anchor long, digest long, doc_id long, start int")
