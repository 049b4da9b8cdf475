"""Sets of documents as compressed bitmaps over blocks of ``BLOCK_DOCS`` places.

A small set is a list of 16-bit places, a large one a plain bit field; the length of the
bytes tells them apart.  The functions turn whole columns of sets to flat arrays and back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from curatio.llm.arrays import flat_text

BLOCK_DOCS = 2048
_FIELD = BLOCK_DOCS // 8


def pack_sets(places: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One bitmap for each run of ``sizes`` sorted ``places``."""
    dense = sizes >= _FIELD // 2
    lengths = np.where(dense, _FIELD, 2 * sizes)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    data = np.empty(offsets[-1], np.uint8)
    of_dense = np.repeat(dense, sizes)
    fields = np.zeros((int(dense.sum()), BLOCK_DOCS), bool)
    fields[np.repeat(np.arange(len(fields)), sizes[dense]), places[of_dense]] = True
    in_dense = np.repeat(dense, lengths)
    data[in_dense] = np.packbits(fields, axis=1).ravel()
    data[~in_dense] = places[~of_dense].astype("<u2").view(np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def unpack_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, place)`` of every member of every set."""
    data, offsets = flat_text(sets)
    lengths = np.diff(offsets)
    dense = lengths == _FIELD
    in_dense = np.repeat(dense, lengths)
    rows, places = np.nonzero(np.unpackbits(data[in_dense].reshape(-1, _FIELD), axis=1))
    few = np.repeat(np.flatnonzero(~dense), lengths[~dense] // 2)
    return (np.concatenate((few, np.flatnonzero(dense)[rows])),
            np.concatenate((data[~in_dense].view("<u2").astype(np.int64), places)))
