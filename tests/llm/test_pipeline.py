"""The corpus pipeline: rows that repeat a ``doc_id`` are judged one by one, whole runs, odd columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from curatio.workspace import fresh_dir, materialize


def _text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def test_repeated_ids(spark):
    rng = random.Random(11)
    a, b, c, passage, d, e = (_text(rng, n) for n in (90, 80, 70, 60, 40, 100))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (4, f"{passage} {d}"), (5, f"{e} {passage}"), (5, d), (None, a)]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string"), "rows")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_shared_passages):
        docs = materialize(stage(spark, docs, ""), "stage")
    assert docs.columns == ["doc_id", "text"]
    assert sorted(map(tuple, docs.collect())) == sorted([(1, a), (2, b), (3, c), (4, f"{passage} {d}"), (5, e), (5, d)])


def test_passages_are_cut_once(spark):
    """The filter on what is left of a text doesn't run the cutting again."""
    docs = materialize(spark.createDataFrame([(1, "a b", 3)], "doc_id long, text string, n_chars long"), "rows")
    plan = corpus_pipeline.cut_shared_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("kept", [True, False])
def test_whole_run(spark, monkeypatch, kept):
    """All stages over made-up documents, some with a stand-in for an insult, or over none."""
    rng = random.Random(12)
    passage, copied = _text(rng, 60), _text(rng, 70)
    texts = [_text(rng, 60) + " grobnik grobnik schlumpfel" * (i % 3 == 0) for i in range(300)]
    texts += [copied, copied, copied + " z", f"{_text(rng, 50)} {passage}", f"{_text(rng, 45)} {passage}", None, ""]
    rows = [(i, t, "k", "o", "p", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, original string, place string, n_chars long")
    folder = fresh_dir(spark, "tables")
    docs.where(f"{kept}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    stages = []

    def seen(stage):
        def run(spark, docs, tables_dir):
            stages.append(docs)
            return stage(spark, docs, tables_dir)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, seen(stage)) for name, stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder)
    assert [s.columns for s in stages] == [docs.columns] * 5
    left = {r["doc_id"]: r for r in stages[-1].collect()}
    assert {r["doc_id"] for r in packed.collect()} == set(left)
    if kept:
        assert sum(i in left for i in range(0, 300, 3)) < 5 and sum(i in left for i in range(300) if i % 3) > 190
        assert {300, 303, 304} <= set(left) and not {301, 302} & set(left)
        assert left[304]["n_chars"] == len(left[304]["text"]) == len(texts[304]) - len(passage) - 1
        assert tuple(left[303]) == rows[303]
