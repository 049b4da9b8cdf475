"""Packing tokenized documents into as few fixed-length training sequences as possible.

Every document becomes its token ids and a closing id; only documents longer than a sequence
are cut.  The histogram of piece lengths is all that the placing needs.  A configuration
linear program over it, priced by a knapsack and solved by multiplicative weights, says how
many sequences hold which lengths (see ``patterns``).  Each task then finds its pieces' places
from their rank among the pieces of equal length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curatio.llm.patterns import fill_sequences
from curatio.workspace import materialize

SEQUENCE_TOKENS = 4096
CLOSING_ID = 1

CACHED_WORDS = 700_000
"""Words whose ids a Python worker remembers; at this number it starts afresh."""

_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
"""Latin letters, then ASCII signs but the apostrophe: the tokenizer splits these just there."""


def _byte_letters() -> dict[int, str]:
    """Byte-level alphabet: printable Latin-1 stands for itself, other bytes follow from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, computed when first asked for.

    The tokenizer drops white space and never merges across it, so a text's ids are those of
    its words in a row.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = _byte_letters()

    def _merge(self, part: str) -> list[int]:
        symbols = "".join(map(self.letters.__getitem__, part.lower().encode()))
        return [t.id for t in self.tokenizer.model.tokenize(symbols)] if part else []

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN_WORD.fullmatch(text)
        if plain:
            ids = self._merge(plain[1]) + self._merge(plain[2])
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = np.array(ids, "<u4").tobytes()
        return value


@lru_cache(maxsize=2)
def load_words(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids cut into pieces of at most ``capacity`` tokens.

    ``part`` and ``place`` number the pieces of equal length within each task.
    """
    closing = np.array([CLOSING_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = load_words(tokenizer_file), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = b"".join(map(words.__getitem__, (text.as_py() or "").encode().split())) + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at: at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: a place for every piece.

    Pieces of a sequence follow each other without gaps from offset 0.  A null or empty text
    is its closing id alone; repeated rows are packed one by one; an empty table gives no
    pieces.  Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity), "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row["length"]] = row["n"]
    placed, _ = fill_sequences(histogram, capacity)
    placed = placed[np.lexsort((placed[:, 1], placed[:, 0]))]
    held = spark.sparkContext.broadcast((placed, np.searchsorted(placed[:, 0], np.arange(capacity + 2))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed, edges = held.value
        for b in batches:
            length, rank = b.column(3).to_numpy(), b.column(5).to_numpy()
            row = np.zeros(len(b), np.int64)
            for n in np.unique(length):
                own = length == n
                row[own] = edges[n] + np.searchsorted(placed[edges[n]: edges[n + 1], 1], rank[own], side="right") - 1
            sequence = placed[row, 3] + rank - placed[row, 1]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(sequence), pa.array(placed[row, 4])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pieces.join(ranks, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("place")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
