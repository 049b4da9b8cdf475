"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Very long texts are cut before encoding, at places where the split pattern always starts a
new match, so memory stays bounded and the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Split pattern of the rank file's vocabulary; every match is merged on its own."""

PIECE_CHARS = 100_000

_SAFE = re.compile(r"(?<=[^\W_])(?= )")
"""Between a letter or digit and a space: no match of the pattern spans it."""


LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
"""White space too long for the split pattern, which would run out of stack."""


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def split_long(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Pieces of at least ``size`` characters (but the last), cut at safe places only."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start: cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None, size: int = PIECE_CHARS) -> list[int]:
    """Token ids of a text, without special tokens; null is empty."""
    ids: list[int] = []
    for piece in split_long(text or "", size):
        start = 0
        for blank in LONG_BLANK.finditer(piece):
            # The pattern takes such a run as one match, but leaves its last character to a text that follows.
            end = blank.end() - (blank.end() < len(piece))
            ids += encoding.encode_ordinary(piece[start: blank.start()]) + encoding._encode_single_piece(piece[blank.start(): end])
            start = end
        ids += encoding.encode_ordinary(piece[start:])
    return ids


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text.

    ``rank_file`` is opened by every task, so it must exist on every machine.  Null and empty
    texts give an empty list, repeated rows are encoded one by one, and other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for b in batches:
            for part in (b.slice(at, 256) for at in range(0, len(b), 256)):
                ids = [encode(encoding, t.as_py()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the raw bytes that each row's ``ids`` stand for; null ids give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for b in batches:
            decoded = [encoding.decode_bytes(ids.as_py() or []) for ids in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
