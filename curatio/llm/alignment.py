"""Aligning the tokens that two tokenizers give a corpus, with corpus-wide counts of pairs.

Two tokens are linked where their bytes overlap.  Each pair of ids has an inverted list: the
documents that link it, as compressed bitmaps over blocks of documents.  Blocks share no
document, so a pair's union over all blocks has as many members as its bitmaps have bits
together.  Further bitmaps, the multiplicity planes, hold how often a document links the
pair.  Once counts are known, the lists carry them back to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.bitmaps import BLOCK_DOCS, pack_sets, unpack_sets
from curatio.llm.token_pairs import PAIR_BITS, Aligner, load_aligner
from curatio.workspace import materialize

BLOCK_CHARS = 6_000_000
"""A block is closed once it holds this much text, if not full before."""

KNOWN_STRETCHES = 600_000
"""Aligned stretches that a Python worker remembers; at this number it closes its block and starts afresh."""

_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_LISTS = f"block long, pair long, plane int, n int, docs binary, place int, {_DOC}"


def _inverted(aligner: Aligner, docs: list[list[int]]) -> Iterator[tuple[np.ndarray, int, np.ndarray, pa.Array]]:
    """``(pairs, plane, sizes, bitmaps)`` of a block, whose documents are lists of stretches.

    Plane 0 has every document that links a pair.  Its further links are a binary number in
    planes 1, 2, 4 and so on: each has the documents whose number contains that power of two.
    """
    links, counts = np.concatenate(aligner.links), aligner.sizes[:, 3]
    first = np.concatenate(([0], np.cumsum(counts)))
    stretch = np.array([k for own in docs for k in own], np.int64)
    own = counts[stretch]
    at = np.repeat(first[stretch] - np.cumsum(own) + own, own) + np.arange(own.sum())
    place = np.repeat(np.repeat(np.arange(len(docs)), [len(d) for d in docs]), own)
    found, times = np.unique(links[at] * BLOCK_DOCS + place, return_counts=True)
    for plane in [0, *(1 << k for k in range(int(times.max(initial=1) - 1).bit_length()))]:
        chosen = found[(times - 1) & plane > 0] if plane else found
        if len(chosen):
            pairs, sizes = np.unique(chosen // BLOCK_DOCS, return_counts=True)
            yield pairs, plane, sizes, pack_sets(chosen % BLOCK_DOCS, sizes)


def inverted_pairs(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Each block's inverted lists, and a row for each of its documents (``pair`` is null there)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_level_file, piece_file)
        names = [c.split()[0] for c in _LISTS.split(", ")]
        number = TaskContext.get().partitionId() << 32
        ids, rows, held, chars = [], [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            lists = [[pa.array(pairs), pa.repeat(pa.scalar(plane, pa.int32()), len(pairs)), pa.array(sizes.astype(np.int32)),
                      sets.cast(pa.binary()), *[pa.nulls(len(pairs), k) for k in [pa.int32(), *[pa.int64()] * 5, pa.string()]]]
                     for pairs, plane, sizes, sets in (_inverted(aligner, held) if any(held) else ())]
            lists.append([*[pa.nulls(len(ids), k) for k in (pa.int64(), pa.int32(), pa.int32(), pa.binary())],
                          pa.array(range(len(ids)), pa.int32()), pa.array(ids, pa.int64()),
                          *[pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]], pa.array([r[4] for r in rows])])
            for columns in lists:
                yield pa.RecordBatch.from_arrays([pa.repeat(number, len(columns[0])), *columns], names)

        for b in batches:
            for part in (b.slice(at, 256) for at in range(0, len(b), 256)):
                if len(aligner.place) > KNOWN_STRETCHES:
                    if ids:
                        yield from close()
                        number, ids, rows, held, chars = number + 1, [], [], [], 0
                    aligner.forget()
                cut = [aligner.stretches(t) if t else [] for t in part.column(1).to_pylist()]
                new = list({s for own in cut for s in own if s not in aligner.place})
                if new:
                    aligner.learn(new)
                for doc_id, own in zip(part.column(0).to_pylist(), cut):
                    known = list(map(aligner.place.__getitem__, own))
                    texts = list(map(aligner.text.__getitem__, known))
                    if not known or None in texts:
                        known, row = [], (0, 0, 0, 0, "")
                    else:
                        row = (*aligner.sizes[known].sum(0).tolist(), hashlib.sha256("".join(texts)[:-1].encode()).hexdigest())
                    ids.append(doc_id)
                    rows.append(row)
                    held.append(known)
                    chars += sum(map(len, own))
                    if len(ids) == BLOCK_DOCS or chars > BLOCK_CHARS:
                        yield from close()
                        number, ids, rows, held, chars = number + 1, [], [], [], 0
        if ids:
            yield from close()

    return docs.select("doc_id", "text").mapInArrow(run, _LISTS)


def pair_counts(lists: DataFrame) -> DataFrame:
    """``(pair, count, best)``: the documents that link each pair, and whether no pair of its first id has more."""
    counts = lists.where("plane = 0").groupBy("pair").agg(F.sum("n").alias("count"))
    # As many rows as the second tokenizer has ids, at most.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", PAIR_BITS)))
    return counts.select("pair", "count", (F.col("count") == highest).alias("best"))


def _return_scores(block: pa.Table) -> pa.Table:
    """The documents of one block with what their pairs' lists bring them."""
    docs = block.filter(pc.is_valid(block["place"])).sort_by("place")
    lists = block.filter(pc.is_null(block["place"]))
    best, total = np.zeros((2, len(docs)), np.int64)
    if len(lists):
        row, place = unpack_sets(lists["docs"])
        links = np.maximum(lists["plane"].to_numpy(), 1)[row].astype(np.int64)
        np.add.at(best, place, links * lists["best"].to_numpy()[row])
        np.add.at(total, place, links * lists["count"].to_numpy()[row])
    return docs.select([c.split()[0] for c in _DOC.split(", ")]).append_column("n_best", pa.array(best)).append_column(
        "count_sum", pa.array(total))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers' tokens of every document and weigh their links by corpus-wide counts.

    Returns ``doc_id``, tokens by either (``n_a``, ``n_b``), groups between common token ends
    (``n_groups``, and ``groups_sha256`` over their ids), links (``n_links``), links whose pair no
    other pair of the same first id outnumbers (``n_best``), and all links' counts added
    (``count_sum``).  Texts are encoded after a space.  A null or empty text, or one that a tokenizer
    doesn't give back byte for byte, has no tokens: zeros and ''.  Rows that repeat count one by
    one, an empty table gives an empty result, and other columns are ignored.
    """
    lists = materialize(inverted_pairs(docs, byte_level_file, piece_file), "pair-lists")
    counts = materialize(pair_counts(lists), "pair-counts")
    # Pairs grow with the corpus, so both sides are always shuffled.
    counted = lists.where("pair IS NOT NULL").join(counts.hint("merge"), "pair")
    rows = lists.where("pair IS NULL").withColumns({"count": F.lit(None).cast("long"), "best": F.lit(None).cast("boolean")})
    return counted.unionByName(rows).drop("pair", "n").groupBy("block").applyInArrow(
        _return_scores, f"{_DOC}, n_best long, count_sum long")
