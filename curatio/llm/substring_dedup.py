"""Removing passages that an earlier document already holds, by shared seeds and window hashes.

Documents meet on winnowed anchors: short word sequences that equal passages always select
alike.  Around a shared anchor every window of ``window`` words is hashed, windows of equal
hash are repeats, and overlapping ones join to maximal repeats.  Shorter repeats don't count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.arrays import BYTE_VALUES, Rolling, split_words
from curatio.llm.repeats import cover, find_runs, shared_runs, window_digests, with_cuts
from curatio.workspace import materialize

WINDOW_WORDS = 50
SEED_WORDS = 16


LONG_WORD = 256
"""Bytes from which a word gets a hash of its own: polynomials modulo 2**64 confuse some very
long regular sequences."""


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the first word of each text."""
    starts, ends, first = split_words(data, offsets)
    values = Rolling(BYTE_VALUES[data]).stretches(starts, ends)
    for k in np.flatnonzero(ends - starts >= LONG_WORD):
        values[k] = xxhash.xxh3_64_intdigest(data[starts[k]: ends[k]])
    return values, first


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``(doc_id, start, end)``: word ranges whose windows also start in a smaller ``doc_id``."""
    runs = shared_runs(find_runs(docs.where("doc_id IS NOT NULL"), word_values, window, seed))
    # Written out, the smaller side of each join is shuffled anew, so Spark can split hot keys.
    first = materialize(runs.groupBy("anchor", "span").agg(F.min("doc_id").alias("first_doc")), "first-runs")
    runs = materialize(runs.join(first, ["anchor", "span"]), "placed-runs")
    copied = runs.where("doc_id > first_doc").select("doc_id", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    # The first holders of each distinct run may still share single windows with one another.
    windows = materialize(window_digests(docs, runs.where("doc_id = first_doc AND varied"), word_values, window), "windows")
    earliest = (windows.groupBy("anchor", "digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                .where("first_doc < last_doc").drop("last_doc"))
    partial = windows.join(materialize(earliest, "first-windows"), ["anchor", "digest"]).where("doc_id > first_doc")
    return copied.unionAll(partial.select("doc_id", "start", (F.col("start") + window).alias("end")))


_CUT = "n_words long, n_removed long, kept_text string"


def cut_words(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Each text's words outside its ``cuts``, joined by one space, with their counts."""
    total, removed, kept = [], [], []
    for text, own in zip(texts, cuts):
        words = (text.as_py() or "").encode().split()
        gone = cover(len(words), own)
        total.append(len(words))
        removed.append(int(gone.sum()))
        kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words).decode())
    return pa.StructArray.from_arrays(
        [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
        ["n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``(row, n_words, n_removed, kept_text)`` for every row of ``docs``; ``row`` is the row itself.

    Cuts every passage of ``window`` or more words that a smaller ``doc_id`` also holds.

    Words are runs of anything but ASCII white space.  Windows are judged on the input, so a
    removed passage still counts as the first for later ones.  A null text has no words, a
    text shorter than ``window`` loses none, and an empty table gives an empty result.  Rows
    that repeat a ``doc_id`` are judged as parts of one document; a row without ``doc_id``
    keeps all its words.  Other columns only pass along in ``row``.
    """
    marked = with_cuts(docs, repeated_passages(docs, window, seed))
    # Called deterministic, it would run a second time for every filter on its counts.
    cut = F.arrow_udf(cut_words, _CUT).asNondeterministic()
    return marked.select("row", cut("text", "cuts").alias("cut")).select("row", "cut.*")
