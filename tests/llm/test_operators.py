"""Every corpus operator against a plain version, on small rows that hold the odd cases.

The texts are made up for the tests: nulls, blanks, repeats, a very long text, shared
passages, and extra columns whose names the operators also use.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curatio.llm import byte_bpe, exact_dedup, line_dedup, packing, simhash, substring_dedup, suffix_dedup, topk_search
from curatio.llm.components import connected_components
from curatio.llm.patterns import fill_sequences
from curatio.llm.suffix_array import permuted_prefixes, suffix_array

SCHEMA = "doc_id long, text string, row string, cuts int, kept string, anchor string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Straße", "naïve", "don't", "x1,", "…"]
    passage = " ".join(rng.choices(words, k=80))
    long = " ".join(rng.choices(words, k=30_000))
    own = [" ".join(rng.choices(words, k=90)) for _ in range(12)]
    mixed = [f"{a} {passage} {b}" for a, b in zip(own[:4], own[4:8])]
    near = [own[8] + f" {i}" for i in range(40)]
    return [None, "", " \t", "\n", "a", "A", "a a", long, long, passage, "ab " * 300, *mixed, *near, own[9], own[9].replace(" ", "\n"),
            own[10] + "\x1c" + own[11], "a b", "é" * 400]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    texts = _texts()
    return list(zip(random.Random(6).sample(range(1000), len(texts)), texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "r", 1, "k", None) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(docs, nothing, rows):
    groups: dict[str, list[int]] = {}
    content = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    for i, text in content.items():
        groups.setdefault(text, []).append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in content.items()}
    assert set(map(tuple, exact_dedup.find_copies(docs).collect())) == want
    assert exact_dedup.find_copies(nothing).count() == 0


def test_repeated_passages(docs, nothing, rows):
    first: dict[tuple, int] = {}
    for i, text in sorted(rows):
        words = _words(text)
        for p in range(len(words) - 49):
            first.setdefault(tuple(words[p:p + 50]), i)
    want = {}
    for i, text in rows:
        words = _words(text)
        gone = np.zeros(len(words), bool)
        for p in range(len(words) - 49):
            if first[tuple(words[p:p + 50])] < i:
                gone[p:p + 50] = True
        want[i] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    got = substring_dedup.remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept_text")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert sum(w[1] for w in want.values()) > 30_000
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("group_stretches", [suffix_dedup.GROUP_STRETCHES, 2])
def test_repeated_bytes(docs, rows, group_stretches):
    short = docs.withColumn("text", F.expr("CASE WHEN octet_length(text) > 12000 THEN left(text, 9000) ELSE text END"))
    short_rows = [(i, t[:9000] if t and len(t.encode()) > 12_000 else t) for i, t in rows]
    seen = Counter(b[p:p + 200] for _, t in short_rows for b in [(t or "").encode()] for p in range(len(b) - 199))
    want = {}
    for i, text in short_rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 199):
            if seen[data[p:p + 200]] > 1:
                gone[p:p + 200] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = suffix_dedup.repeated_bytes(short, group_stretches=group_stretches)
    assert {r[0]: (*tuple(r)[1:4], bytes(r[4])) for r in suffix_dedup.cut_bytes(short, found).collect()} == want


def test_suffix_arrays():
    rng = np.random.default_rng(1)
    for _ in range(80):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0).astype(np.uint16)
        plain = text.tolist()
        want = sorted(range(len(plain)), key=lambda i: plain[i:])
        assert suffix_array(text, 1000).tolist() == want
        previous, common = permuted_prefixes(text, np.array(want))
        for before, at in zip(want, want[1:]):
            length = next(k for k in range(len(plain)) if plain[at + k] != plain[before + k])
            assert (previous[at], common[at]) == (before, length)


@pytest.mark.parametrize("bucket_rows", [simhash.BUCKET_ROWS, 3])
def test_near_duplicates(docs, nothing, rows, bucket_rows):
    def plain(text: str | None) -> int:
        words = _words((text or "").encode().lower().decode())
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in rows}
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if least[b] < least[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    least[a], changed = least[b], True
    got = simhash.near_duplicate_groups(docs, bucket_rows=bucket_rows).collect()
    assert {r[0]: (r[1] % (1 << 64), r[2]) for r in got} == {i: (prints[i], least[i]) for i in prints}
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_top_products(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 500)]
    odd = [(500, None), (550, [None] + [1.0] * 5), (600, [float("nan")] * 6), (650, [float("inf")] * 6), (700, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = np.floor(256 * np.array([np.float32(v) for _, v in vectors], float)).astype(int)
    want = set()
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(500), -scores)) if j != q][:5]
        want |= {(q, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(best)}
    for shard_rows, query_rows in ((10_000, 10_000), (90, 3)):
        got = topk_search.top_products(table, F.col("vec_id") % 50 == 0, 5, shard_rows, query_rows)
        assert set(map(tuple, got.collect())) == want
    assert topk_search.top_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_boilerplate(spark):
    pages = [(i, "big", ["menu", "menu", f"text {i}", None]) for i in range(10)] + [(20, "small", ["menu"]), (21, None, None)]
    table = spark.createDataFrame(pages, "page_id long, host string, lines array<string>")
    got = {r["page_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in line_dedup.drop_boilerplate(table).collect()}
    assert got == {i: (3, 2, f"text {i}") for i in range(10)} | {20: (1, 0, "menu"), 21: (0, 0, "")}
    html = "<html><head><title>t</title></head><body><p>One <b>two</b></p><script>x<p>y</script>three<br>four</body></html>"
    row = spark.createDataFrame([(html, "HTTPS://u@Example.com:80/a")], "h string, u string").select(
        line_dedup.html_lines(F.col("h")), line_dedup.url_host(F.col("u"))).first()
    assert tuple(row) == (["One two", "three", "four"], "example.com")


def test_byte_bpe(docs, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding: tiktoken.Encoding = byte_bpe.load_encoding(ranks)
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        assert bytes(r["decoded"]) == (texts[r["doc_id"]] or "").encode()
        assert list(r["ids"]) == encoding.encode_ordinary(texts[r["doc_id"]] or "")
    for _, text in rows:
        if text and len(text) < 2000:
            assert byte_bpe.encode(encoding, text, 5) == encoding.encode_ordinary(text)


def test_byte_bpe_of_long_blanks():
    """Long white space is merged apart from the split pattern, with the same ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(ranks)
    for blank in (" ", "\n", " \n\t", "\u3000 "):
        text = blank * 3_000_000 + "word" + blank * 5 + "!"
        assert encoding.decode(byte_bpe.encode(encoding, text)) == text
        for text in (f"a{blank * 60_000}word", f"a.{blank * 60_000}", f"{blank * 60_000}{blank[0]}1 b", blank * 60_000):
            assert byte_bpe.encode(encoding, text) == encoding.encode_ordinary(text)


def test_passages_of_regular_long_words(spark):
    """Two words of 0 and 1 in Thue-Morse order and its complement, which weak hashes take for equal."""
    word = "".join(str(i.bit_count() % 2) for i in range(1024))
    other = word.translate({48: "1", 49: "0"})
    rest = " ".join(f"w{i}" for i in range(49))
    docs = spark.createDataFrame([(1, f"{word} {rest}"), (2, f"{other} {rest}"), (3, f"{word} {rest}")], "doc_id long, text string")
    got = substring_dedup.remove_repeated_passages(docs).select("row.doc_id", "n_removed")
    assert {tuple(r) for r in got.collect()} == {(1, 0), (2, 0), (3, 50)}


def test_packing(docs, nothing, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, want = Tokenizer.from_file(path), {}
    for i, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 4096):
            part = np.array(ids[at: at + 4096], "<u4")
            want[i, at // 4096] = (at, len(part), zlib.crc32(part.tobytes()))
    got = packing.pack_documents(docs, path).collect()
    assert {(r[0], r[1]): tuple(r)[2:5] for r in got} == want and len(got) == len(want)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) <= sum(n for _, n, _ in want.values()) // 4096 + 2
    assert packing.pack_documents(nothing, path).count() == 0


def test_sequences_take_every_item_once():
    rng = np.random.default_rng(3)
    for _ in range(10):
        histogram = rng.integers(0, 40, 129)
        histogram[0] = 0
        placed, total = fill_sequences(histogram, 128)
        items = Counter((n, r + k) for n, r, count, _, _ in placed.tolist() for k in range(count))
        assert items == Counter((n, r) for n in range(129) for r in range(histogram[n]))
        # No packing needs fewer: all tokens must fit, and no two items over half can share.
        least = max((histogram * np.arange(129)).sum() / 128, histogram[65:].sum())
        assert total <= 1.03 * least + 2
