"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter and its two neighbours are
bound to one vector: the product of their vectors, each rotated by its place.  A text's
profile is the sum over its letters, a language's prototype the sum over its texts, and a
text goes to the language whose prototype has the highest cosine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.arrays import chunks, flat_text

UNKNOWN = "und"
"""Given to texts without letters."""

SIZE = 1024
"""Dimensions of all vectors."""

MAX_LANGUAGES = 10_000
"""Most languages to tell apart; their prototypes are sent to every task."""

_TEXTS, _BYTES, _BLOCK = 256, 1_000_000, 4096


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every character: 2 for a letter, 1 for a mark on one, 0 for what ends a word."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


@lru_cache(maxsize=50_000)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([2, code]).integers(0, 2, SIZE).astype(np.int8) * 2 - 1


def trigram_counts(texts: list[str], rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(trigrams, counts, letters)``: how often each row's texts have each trigram, and letters in all.

    A trigram is a letter between its neighbours, where anything but letters and marks is a blank.
    """
    texts = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    codes = np.where(kinds > 0, codes, 0x20)
    known = np.flatnonzero(np.bincount(codes))
    number = np.zeros(known[-1] + 1, np.int64)
    number[known] = np.arange(len(known))
    codes = number[codes]
    at = np.flatnonzero(kinds)
    row = np.repeat(rows, [len(t) for t in texts])[at]
    keys = (codes[at - 1] * len(known) + codes[at]) * len(known) + codes[at + 1]
    if len(known) ** 3 <= 1 << 24:
        found = np.flatnonzero(np.bincount(keys))
        place = np.zeros(len(known) ** 3, np.int32)
        place[found] = np.arange(len(found))
        keys = place[keys]
    else:
        found, keys = np.unique(keys, return_inverse=True)
    counts = np.bincount(row * len(found) + keys, minlength=n_rows * len(found)).reshape(n_rows, len(found))
    parts = [found // len(known) ** 2, found // len(known) % len(known), found % len(known)]
    letters = np.bincount(row[kinds[at] == 2], minlength=n_rows)
    return np.stack([known[p] for p in parts]), counts, letters


def profiles(trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add up the bound vectors of each row's trigrams."""
    total = np.zeros((len(counts), SIZE))
    letters, place = np.unique(trigrams, return_inverse=True)
    place = place.reshape(trigrams.shape)
    vectors = np.stack([letter_vector(int(c)) for c in letters]) if len(letters) else np.zeros((0, SIZE), np.int8)
    rotated = [np.roll(vectors, turn, axis=1) for turn in (2, 1, 0)]
    for start in range(0, trigrams.shape[1], _BLOCK):
        bound = np.ones((1, SIZE), np.int8)
        for turned, own in zip(rotated, place[:, start: start + _BLOCK]):
            bound = bound * turned[own]
        total += counts[:, start: start + _BLOCK].astype(np.float32) @ bound.astype(np.float32)
    return total


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that bound both texts and bytes; the text is its last column."""
    for part in (batch.slice(at, _TEXTS) for at in range(0, len(batch), _TEXTS)):
        for first, last in chunks(flat_text(part.column(part.num_columns - 1))[1], _BYTES):
            yield part.slice(first, last - first)


def learn_languages(known: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``known`` (``lang``, ``text``) and their prototypes; rows without either don't count."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in (p for b in batches for p in _parts(b)):
            names = part.column(0).dictionary_encode()
            rows = names.indices.to_numpy()
            trigrams, counts, _ = trigram_counts(part.column(1).to_pylist(), rows, len(names.dictionary))
            for name, profile in zip(names.dictionary.to_pylist(), profiles(trigrams, counts)):
                sums[name] = sums.get(name, 0) + profile.astype(np.int64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * SIZE), pa.array(range(SIZE), pa.int32()), pa.array(total)],
                                             ["lang", "place", "value"])

    known = known.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sums = known.mapInArrow(bundle, "lang string, place int, value long").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = sums.limit(MAX_LANGUAGES * SIZE + 1).toPandas()
    if len(found) > MAX_LANGUAGES * SIZE:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = found.pivot(index="lang", columns="place", values="value").sort_index()
    return list(table.index), table.to_numpy(float).reshape(-1, SIZE)


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs``, from its whole text.

    ``score`` is the cosine between the text's profile and its language's prototype, at least 0.
    A text that is null or has no letter gets ``und`` and 0, and so does every text when no
    language was learnt.  Repeated rows are handled one by one, and other columns are ignored.
    """
    names, prototypes = model
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    held = docs.sparkSession.sparkContext.broadcast((np.array([*names, UNKNOWN], object), prototypes / np.maximum(lengths, 1)))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, prototypes = held.value
        for part in (p for b in batches for p in _parts(b)):
            trigrams, counts, letters = trigram_counts([t or "" for t in part.column(1).to_pylist()], np.arange(len(part)), len(part))
            own = profiles(trigrams, counts)
            cosines = own @ prototypes.T / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1)
            cosines = np.column_stack((cosines, np.full(len(part), -2.0)))  # the last place is for the unknown
            best = np.where(letters > 0, cosines.argmax(1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(part)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
