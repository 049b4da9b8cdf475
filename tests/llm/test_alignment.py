"""Token alignment against a plain version that encodes whole texts, and the bitmaps it rests on."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from curatio.llm import alignment
from curatio.llm.bitmaps import BLOCK_DOCS, pack_sets, unpack_sets
from curatio.llm.packing import _byte_letters
from curatio.llm.queries import tokenizer_path

FILES = (tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def _texts() -> list[str | None]:
    """Made-up texts with odd white space, signs that a tokenizer changes, and control strings."""
    rng = random.Random(9)
    words = ["the", "and", "Straße", "don't", "naïve", "中文", "x1,", "…", "tokenization", "1234567", "<s>", "<|endoftext|>"]
    blanks = [" ", " ", " ", "  ", "\n", "\n\n ", "\t", " \t ", " ", "  ", "\x1c", "\r\n"]
    mixed = ["".join(w + rng.choice(blanks) for w in rng.choices(words, k=60)) for _ in range(60)]
    return [None, "", " ", "\n", "a", " a", "the the the", "the the the", "x▁y and", "▁", "ab " * 9000, " " * 50_000 + "b", *mixed]


def _plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    values = {letter: byte for byte, letter in _byte_letters().items()}
    links, shown, counts = {}, {}, Counter()
    for doc, text in texts.items():
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        sides = [[(i, bytes(values[c] for c in first.id_to_token(i))) for i in a],
                 [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode()) for i in b]]
        if text and any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            sides = [[], []]
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
        groups, own, at, done = [], Counter(), [0, 0], [0, 0]
        while at[0] < len(sides[0]):
            own[sides[0][at[0]][0], sides[1][at[1]][0]] += 1
            x, y = ends[0][at[0]], ends[1][at[1]]
            at = [at[0] + (x <= y), at[1] + (y <= x)]
            if x == y:
                groups.append("|".join(",".join(str(i) for i, _ in side[s:e]) for side, s, e in zip(sides, done, at)))
                done = at
        links[doc] = own
        counts.update(own.keys())
        shown[doc] = (len(sides[0]), len(sides[1]), len(groups), own.total(),
                      hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return {doc: (*shown[doc], sum(n for p, n in own.items() if counts[p] == highest[p[0]]),
                  sum(n * counts[p] for p, n in own.items())) for doc, own in links.items()}


@pytest.mark.parametrize("known", [alignment.KNOWN_STRETCHES, 50])
def test_alignment(spark, monkeypatch, known):
    monkeypatch.setattr(alignment, "KNOWN_STRETCHES", known)
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, 1, "p", None) for i, t in texts.items()],
                                 "doc_id long, text string, block int, pair string, docs string").repartition(3)
    got = {r[0]: (*r[1:5], *r[5:]) for r in map(tuple, alignment.align_tokens(docs, *FILES).collect())}
    assert got == _plain(texts)
    assert got[6] == got[7] and got[8] == (0, 0, 0, 0, "", 0, 0)


def test_alignment_of_repeated_rows_and_nothing(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "one")], "doc_id long, text string")
    rows = alignment.align_tokens(docs, *FILES).orderBy("doc_id").collect()
    assert rows[1] == rows[2] and rows[0]["doc_id"] is None and rows[0]["n_a"] == 1
    assert rows[1]["count_sum"] == 3 + 2  # " one" is linked in all rows, " text" in two
    assert alignment.align_tokens(docs.limit(0), *FILES).count() == 0


def test_bitmaps():
    rng = np.random.default_rng(4)
    sets = [np.sort(rng.choice(BLOCK_DOCS, n, replace=False)) for n in (1, 127, 128, 129, BLOCK_DOCS, 3)]
    packed = pack_sets(np.concatenate(sets), np.array([len(s) for s in sets]))
    rows, places = unpack_sets(packed)
    assert [np.sort(places[rows == k]).tolist() for k in range(len(sets))] == [s.tolist() for s in sets]
    assert max(len(s.as_py()) for s in packed) == BLOCK_DOCS // 8
