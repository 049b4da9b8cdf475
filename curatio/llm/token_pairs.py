"""Aligning two tokenizers' tokens of the same text, word by word.

Neither tokenizer merges anything across the start of a white space that follows a word, so
a text's alignment is that of its stretches in a row, and each stretch is aligned only once.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from curatio.llm.packing import _byte_letters

STRETCH = re.compile(r"[ \n]\s*+\S*+(?:[^\S \n]\s*+\S*+)*+")
"""From a space or line end after a word up to the next such place."""

PAIR_BITS = 24
"""Bits for the second id in a pair's number."""

_SPANNING = re.compile(r"[^\s▁][▁\n]")


class Aligner:
    """Token pairs of stretches, kept until ``forget`` is called.

    ``text[k]`` lists the aligned groups of stretch ``k``, or is None where a tokenizer does
    not give back its bytes.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        self.first = Tokenizer.from_file(byte_level_file)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        values = {letter: byte for byte, letter in _byte_letters().items()}
        with open(byte_level_file, encoding="utf-8") as lines:
            added = {t["id"] for t in json.load(lines)["added_tokens"]}
        self.first_bytes = {i: bytes(map(values.__getitem__, t)) for t, i in self.first.get_vocab().items() if i not in added}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(map(_SPANNING.search, pieces)):
            raise ValueError(f"{piece_file} has pieces that span words")
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.blank = self.second.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.text: list[str | None] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups and links of each stretch
        self.links: list[np.ndarray] = []

    def _pieces(self, stretches: list[str]) -> list[list[int]]:
        """The second tokenizer puts a space before a text, which stands for the stretch's own."""
        spaced = [s[0] == " " for s in stretches]
        found = self.second.encode([s[1:] if own else s for s, own in zip(stretches, spaced)], num_threads=1)
        return [(ids or [self.blank]) if own else ids[1:] for ids, own in zip(found, spaced)]

    def learn(self, stretches: list[str]) -> None:
        """Align stretches that are not known yet."""
        firsts = [e.ids for e in self.first.encode_batch_fast(stretches, add_special_tokens=False)]
        seconds = self._pieces(stretches)
        whole = []
        for k, s in enumerate(stretches):
            data = s.encode()
            same = (b"".join(map(self.first_bytes.__getitem__, firsts[k])) == data
                    and b"".join(map(self.second_bytes.__getitem__, seconds[k])) == data)
            whole.append(same)
            if not same:
                firsts[k], seconds[k] = [], []
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in (firsts, seconds))
        a_ends = np.cumsum([len(self.first_bytes[i]) for i in a.tolist()], dtype=np.int64)
        b_ends = np.cumsum([len(self.second_bytes[i]) for i in b.tolist()], dtype=np.int64)
        # Between two neighbouring token ends lies exactly one overlapping pair.
        ends, shared = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
        self.links.append(a[np.searchsorted(a_ends, ends)] << PAIR_BITS | b[np.searchsorted(b_ends, ends)])
        counts = np.array([[len(x) for x in firsts], [len(x) for x in seconds]])
        edges = np.concatenate(([0], a_ends))[np.concatenate(([0], np.cumsum(counts[0])))]
        more = [np.diff(np.searchsorted(e, edges, side="right")) for e in (shared, ends)]
        self.sizes = np.concatenate((self.sizes, np.vstack((counts, more)).T))

        # Write every group as its first ids, a bar, its second ids and a semicolon.
        group = np.concatenate((2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1))
        order = np.argsort(group, kind="stable")
        last = np.append(np.diff(group[order]) > 0, True)[: len(order)]
        marks = np.where(last, np.where(group[order] % 2, 2, 1), 0)
        written = [f"{i}{',|;'[m]}" for i, m in zip(np.concatenate((a, b))[order].tolist(), marks.tolist())]
        at = np.concatenate(([0], np.cumsum(counts.sum(0)))).tolist()
        self.text += ["".join(written[i:j]) if same else None for i, j, same in zip(at, at[1:], whole)]
        self.place |= zip(stretches, range(len(self.place), len(self.place) + len(stretches)))

    def stretches(self, text: str) -> list[str]:
        return STRETCH.findall(" " + text)


@lru_cache(maxsize=1)
def load_aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)
