"""Ranked search against a plain version, and language identification on made-up languages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from curatio.llm.language_id import identify_languages, learn_languages
from curatio.llm.lexical_search import rank_documents, split_terms

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return _TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _rank(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = {i: Counter(_terms(t)) for i, t in docs}
    lengths = {i: c.total() for i, c in counts.items() if c}
    n_docs, n_terms = len(lengths), sum(lengths.values())
    held_by = Counter(t for c in counts.values() for t in c)
    want = set()
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            score = 0
            for t in set(_terms(text)) & own.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
                score += weight * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * (10 + 90 * lengths[doc] * n_docs // n_terms)))
            if score:
                scores.append((-score, doc))
        want |= {(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])}
    return want


@pytest.mark.parametrize("block_terms", [1_000_000, 30])
def test_ranked_documents(spark, block_terms):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(400)] + ["Été", "été", "ÉTÉ", "中文", "İ", "ABC", "abc"]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "_", " "]) for _ in range(n))

    docs = [(i, text(rng.randint(1, 80))) for i in range(250)]
    docs += [(i, docs[0][1]) for i in range(250, 290)] + [(300, None), (301, ""), (302, "?!"), (303, text(30_000)), (-5, docs[0][1])]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "..."), (22, "nowhere"), (23, docs[0][1]), (-1, "abc ABC")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(4)
    queries = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id long, text string, score int")
    got = rank_documents(table, queries, 10, block_terms)
    assert set(map(tuple, got.collect())) == _rank(docs, items, 10)
    assert got.count() > 200


def test_ranked_documents_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "a")], "item_id long, text string")
    assert [r["doc_id"] for r in rank_documents(docs, items).collect()] == [1]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_terms():
    text = "A-b_C9 été\x7f中文 \x00x"
    assert [t.decode() for t in split_terms(text.encode()) if t] == _terms(text)


def test_languages(spark):
    """Made-up languages that share most syllables, in two scripts."""
    rng = random.Random(2)
    shared = ["ka", "lo", "mi", "te", "su", "no"]
    own = {"xa": ["sha", "ing"], "xb": ["cht", "ei"], "xc": ["ção", "ou"], "xd": ["ние", "ст"]}

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(shared + 2 * own[lang], k=3)) for _ in range(words))

    rows = [(i, text(lang, rng.randint(8, 200)), lang, 1.0) for i, lang in enumerate(rng.choices(list(own), k=800))]
    odd = [(900, None, "xa", None), (901, "", "xa", None), (902, " 12, 34! ", "xb", None), (903, text("xd", 40_000), None, None),
           (904, text("xc", 50).upper(), None, None), (904, text("xb", 50), None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double").repartition(3)
    model = learn_languages(docs.where("doc_id < 400"))
    assert model[0] == sorted(own)
    found = [tuple(r) for r in identify_languages(docs, model).collect()]
    assert len(found) == len(rows + odd) and all(0 <= s <= 1 for _, _, s in found)
    lang = {i: name for i, _, name, _ in rows}
    right = [lang[i] == name for i, name, _ in found if 400 <= i < 800]
    assert sum(right) > 0.98 * len(right)
    assert sorted(r[:2] for r in found if r[0] >= 900) == [
        (900, "und"), (901, "und"), (902, "und"), (903, "xd"), (904, "xb"), (904, "xc")]


def test_languages_of_nothing(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = learn_languages(spark.createDataFrame([(None, "text"), ("xa", None)], "lang string, text string"))
    assert [tuple(r) for r in identify_languages(docs, model).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), model).count() == 0
