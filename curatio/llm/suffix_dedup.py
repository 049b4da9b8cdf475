"""Removing every byte of text that occurs anywhere else, with sharded suffix arrays.

All places that can hold equal ``window``-byte strings meet in one shard, by a common anchor.
Each shard's suffix array comes from induced sorting, and its permuted common prefixes tell
which strings of ``window`` bytes occur twice.  Stretches with equal content enter a shard
once: they are known to be repeated, and serve there only as partners for others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.arrays import BYTE_VALUES, flat_text
from curatio.llm.repeats import cover, find_runs, shared_runs, window_digests, with_cuts, with_details
from curatio.llm.suffix_array import permuted_prefixes, suffix_array
from curatio.workspace import materialize

WINDOW_BYTES = 200
SEED_BYTES = 64

SHARD_BYTES = 1_000_000
"""Text sorted at once; a shard ends with the anchor that passes this size."""

GROUP_STRETCHES = 4_000
"""Most stretches of one anchor that go to a shard together.  The windows of larger groups
are dealt out over all tasks by their content instead."""


def byte_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], offsets


def repeated_starts(stretches: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For each stretch, marks of the bytes where a ``window``-byte string starts that occurs again."""
    sizes = np.array([len(s) for s in stretches])
    edges = np.concatenate(([0], np.cumsum(sizes + 1)))
    text = np.ones(edges[-1] + 1, np.uint16)  # 1 parts stretches, 0 ends the text
    text[-1] = 0
    for s, at in zip(stretches, edges):
        text[at: at + len(s)] = s.astype(np.uint16) + 2
    previous, common = permuted_prefixes(text, suffix_array(text, window))
    long = np.flatnonzero(common >= window)
    found = np.zeros(len(text), bool)
    found[long] = True
    found[previous[long]] = True
    return [found[at: at + max(0, size - window + 1)] for at, size in zip(edges, sizes)]


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    steps = np.diff(np.concatenate(([0], marks.view(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _stretch_texts(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """``(anchor, doc_id, start, lone, content)``: the bytes of each stretch."""
    wanted = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "lone")).alias("parts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, offsets = flat_text(b.column(1))
            parts = b.column(2).flatten()
            start, windows, anchor, lone = (parts.field(k) for k in range(4))
            owner = np.repeat(np.arange(len(b)), np.diff(b.column(2).offsets.to_numpy()))
            first = offsets[owner] + start.to_numpy()
            last = first + windows.to_numpy() + window - 1
            content = pa.array([data[i:j].tobytes() for i, j in zip(first.tolist(), last.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([anchor, b.column(0).take(pa.array(owner)), start, lone, content],
                                             ["anchor", "doc_id", "start", "lone", "content"])

    return with_details(docs.select("doc_id", "text"), wanted).select("doc_id", "text", "parts").mapInArrow(
        read, "anchor long, doc_id long, start int, lone boolean, content binary")


def _search_shards(stretches: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, end)``: repeated bytes of the lone stretches, found shard by shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, anchor = 0, None
        for b in batches:
            for row in zip(*(b.column(k).to_pylist() for k in range(5))):
                if size >= SHARD_BYTES and row[0] != anchor:
                    yield _search_shard(held, window)
                    held, size = [], 0
                held.append(row)
                anchor, size = row[0], size + len(row[4])
        if held:
            yield _search_shard(held, window)

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "doc_id long, start long, end long")


def _search_shard(rows: list[tuple], window: int) -> pa.RecordBatch:
    marks = repeated_starts([np.frombuffer(r[4], np.uint8) for r in rows], window)
    ids, starts, ends = [], [], []
    for (_, doc_id, at, lone, _), found in zip(rows, marks):
        if lone and found.any():
            first, last = _ranges(found)
            ids.append(np.full(len(first), doc_id))
            starts.append(at + first)
            ends.append(at + last + window - 1)
    columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ids, starts, ends)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])


def repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES, group_stretches: int = GROUP_STRETCHES
) -> DataFrame:
    """``(doc_id, start, end)``: byte ranges covered by strings of ``window`` bytes that occur again."""
    docs = docs.where("doc_id IS NOT NULL")
    runs = shared_runs(find_runs(docs, byte_values, window, seed))
    contents = materialize(
        runs.groupBy("anchor", "span", "varied").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("at")),
        "contents")
    end = F.col("start") + F.col("windows") + (window - 1)
    copied = runs.join(contents.where("n > 1").select("anchor", "span"), ["anchor", "span"], "left_semi").select(
        "doc_id", F.col("start").cast("long"), end.cast("long").alias("end"))

    varied = contents.where("varied").select("anchor", "at.*", (F.col("n") == 1).alias("lone"))
    large = varied.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_stretches).select("anchor")
    found = _search_shards(_stretch_texts(docs, varied.join(large, "anchor", "left_anti"), window), window)

    spread = materialize(window_digests(docs, varied.join(large, "anchor", "left_semi"), byte_values, window), "windows")
    again = spread.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = spread.join(materialize(again, "shared-windows"), ["anchor", "digest"], "left_semi").select(
        "doc_id", F.col("start").cast("long"), (F.col("start") + window).cast("long").alias("end"))
    return copied.unionAll(found).unionAll(shared)


def cut_bytes(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each text's UTF-8 bytes outside ``ranges``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, offsets = flat_text(b.column(1))
            removed, spans, kept = [], [], []
            for i, cuts in enumerate(b.column(2)):
                own = data[offsets[i]: offsets[i + 1]]
                gone = cover(len(own), cuts)
                removed.append(int(gone.sum()))
                spans.append(len(_ranges(gone)[0]))
                kept.append((own[~gone] if removed[-1] else own).tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_cuts(docs, ranges).select("doc_id", "text", "cuts").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """Cut every byte that a ``window``-byte string covers which also starts somewhere else.

    The other place may be in the same text and may overlap; strings never cross texts and
    are judged on the input, so all copies go, the first too.  ``kept`` is binary, as a cut
    may fall inside a character.  A null text has no bytes, a text shorter than ``window``
    loses none, and an empty table gives an empty result.  Rows that repeat a ``doc_id`` are
    judged as parts of one document; a row without ``doc_id`` keeps all its bytes.  Other
    columns are ignored.
    """
    return cut_bytes(docs, repeated_bytes(docs, window, seed))
