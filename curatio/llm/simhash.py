"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

The 64 bits are cut into just so many segments that of two fingerprints within the distance
one segment differs in a single bit at most.  Each segment is indexed once per bit, with that
bit left out, so such a pair always shares an entry.  Whatever shares an entry is verified on
all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.components import connected_components
from curatio.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

BUCKET_ROWS = 250_000
"""Most fingerprints of one index entry that a task compares; larger entries are cut again."""

PAIRED_ROWS = 32
"""Entries up to this size are compared in pairs, larger ones by growing spanning trees."""


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (A-Z lower-cased), with XXH64 and seed 42."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at: at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _variants(bits: list[int], parts: int) -> list[tuple[int, int, int]]:
    """``(segment, left-out bit, mask)`` for each bit, with ``bits`` cut into ``parts`` segments."""
    edges = [len(bits) * i // parts for i in range(parts + 1)]
    return [(s, bit, _signed(sum(1 << b for b in bits[edges[s]: edges[s + 1]] if b != bit)))
            for s in range(parts) for bit in bits[edges[s]: edges[s + 1]]]


def _entries(variants: list[tuple[int, int, int]], *more: Column) -> Column:
    """One index key per variant: its segment without the left-out bit."""
    return F.array(*(F.struct(F.lit(s).alias("segment"), F.xxhash64(
        F.lit(bit), F.col("fingerprint").bitwiseAND(F.lit(mask)), *more).alias("key")) for s, bit, mask in variants))


def index_entries(prints: DataFrame, distance: int, bucket_rows: int) -> DataFrame:
    """``(key, fingerprint)``: the one-wildcard segment variants of distinct fingerprints."""
    parts = distance // 2 + 1
    entries = prints.select("fingerprint", F.explode(_entries(_variants(list(range(64)), parts))).alias("e")).select(
        "e.segment", "e.key", "fingerprint")
    if prints.count() > bucket_rows:  # otherwise no entry can be larger
        large = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_rows).select("key")
        whole = entries.join(large, "key", "left_anti")
        # The bits outside the shared segment differ no more, so they are cut by the same rule.
        edges = [64 * i // parts for i in range(parts + 1)]
        finer = F.array().cast("array<struct<segment:int,key:bigint>>")
        for s in range(parts):
            rest = [b for b in range(64) if not edges[s] <= b < edges[s + 1]]
            if rest:
                finer = F.when(F.col("segment") == s, _entries(_variants(rest, parts), F.col("key"))).otherwise(finer)
        split = entries.join(large, "key", "left_semi").select("fingerprint", F.explode(finer).alias("e"))
        entries = whole.select("key", "fingerprint").unionAll(split.select("e.key", "fingerprint"))
    return entries.select("key", "fingerprint")


def _spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` that are connected, one fewer than members each."""
    while len(prints):
        waiting, prints = [prints[0]], prints[1:]
        while waiting and len(prints):
            one = waiting.pop()
            near = np.bitwise_count(prints ^ one) <= distance
            if near.any():
                found, prints = prints[near], prints[~near]
                yield np.full(len(found), one), found
                waiting += list(found)


def links_in_entries(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among fingerprints of equal key; ``keys`` is sorted."""
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    left, right = [prints[:0]], [prints[:0]]
    small = np.repeat((sizes > 1) & (sizes <= PAIRED_ROWS), sizes)
    few, of = prints[small], keys[small]
    for step in range(1, min(PAIRED_ROWS, len(few))):
        near = (of[step:] == of[:-step]) & (np.bitwise_count(few[step:] ^ few[:-step]) <= distance)
        left.append(few[:-step][near])
        right.append(few[step:][near])
    for k in np.flatnonzero(sizes > PAIRED_ROWS):
        for a, b in _spanning_links(prints[edges[k]: edges[k + 1]], distance):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        ended = False
        while not ended:
            b = next(batches, None)
            ended = b is None
            if b is not None:
                keys = np.concatenate((keys, b.column(0).to_numpy()))
                prints = np.concatenate((prints, b.column(1).to_numpy().view(np.uint64)))
            # The last key may go on in the next batch.
            whole = len(keys) if ended or not len(keys) else int(np.searchsorted(keys, keys[-1]))
            if whole:
                a, c = links_in_entries(keys[:whole], prints[:whole], distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(c.view(np.int64))], ["a", "b"])
                keys, prints = keys[whole:], prints[whole:]

    entries = index_entries(prints, distance, bucket_rows)
    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    A text of fewer than ``shingle`` words is one shingle; null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Repeated rows share a component.  A row
    without ``doc_id`` links texts but is never the smallest.  Other columns are ignored.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), distance, bucket_rows))
    placed = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    placed = materialize(placed, "placed-fingerprints")
    least = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component = placed.join(least, "root").select("fingerprint", "component_id")
    return rows.join(materialize(component, "components"), "fingerprint").select("doc_id", "fingerprint", "component_id")
