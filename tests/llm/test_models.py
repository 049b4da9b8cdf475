"""Toxicity and quality models: accuracy on made-up texts that were not learnt from."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from curatio.llm.quality import score_quality
from curatio.llm.toxicity import fit, score_toxicity

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "se", "ti", "vo", "zu"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented words; class 1 holds a few stand-ins for insults, partly misspelt."""
    rng = random.Random(3)
    bad = ["grobnik", "schlumpfel", "warkstein", "drexhoff"]
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(40, 300))]
        for _ in range(len(words) // 20 if toxic else 0):
            word = rng.choice(bad)
            at = rng.randrange(1, len(word))
            words.insert(rng.randrange(len(words)), word[:at] + word[at] + word[at:] if i % 2 else word)
        text = " ".join(words)
        rows.append((i, text.upper() + "!!!" if i % 5 == 0 else text, "en", f"s{i % 4}", int(toxic), int(i % 5 != 0)))
    rows += [(900, None, None, None, None, None), (901, "", "en", "s1", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")


def _accuracy(scores, labelled, column: str) -> float:
    both = scores.select("doc_id", "predicted").join(labelled, "doc_id").where("doc_id >= 600 AND doc_id < 900")
    return both.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_toxicity(labelled):
    model = fit(labelled, labelled.where("doc_id < 600").select("doc_id", F.col("toxic").alias("label")))
    scores = score_toxicity(labelled, model)
    assert _accuracy(scores, labelled, "toxic") > 0.9
    assert scores.where("score BETWEEN 0 AND 1").count() == 902
    assert score_toxicity(labelled.limit(0), model).count() == 0


def test_toxicity_without_labels(labelled):
    model = fit(labelled, labelled.where("doc_id >= 900").select("doc_id", F.col("toxic").alias("label")))
    assert score_toxicity(labelled, model).where("predicted = 1").count() == 0
    labels = labelled.select((F.col("doc_id") + 5000).alias("doc_id"), F.col("toxic").alias("label"))
    assert score_toxicity(labelled, fit(labelled, labels)).where("predicted = 1").count() == 0


def test_quality(labelled):
    labels = labelled.where("doc_id < 500").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(labelled.drop("quality", "toxic"), labels)
    assert _accuracy(scores, labelled, "quality") > 0.9
    assert scores.where("score BETWEEN 0 AND 1").count() == 902
    assert score_quality(labelled, labels.limit(0)).where("score = 0.5").count() == 902


def test_quality_learns_from_every_unlabelled_page(spark):
    """Words that stand on a few unlabelled pages only count by what those pages' source tells."""
    rng = random.Random(5)

    def text(syllables: list[str]) -> str:
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(60))

    rows = [(i, text(SYLLABLES[:7] if i % 4 in (0, 3) else SYLLABLES[3:]), ("good", "bad", "mixed", "mixed")[i % 4],
             int(i % 4 in (0, 3))) for i in range(400)]
    rows += [(i, text(SYLLABLES), "mixed", None) for i in range(400, 12_000)]
    rows += [(i, text(["glon", "prif"] if i % 2 else ["chud", "wepf"]), "good" if i % 2 else "bad", None)
             for i in range(12_000, 12_012)]
    rows += [(12_012, text(["chud", "wepf"]), "mixed", None), (12_013, text(["glon", "prif"]), "mixed", None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, label int")
    scores = score_quality(pages.drop("label"), pages.select("doc_id", "label"))
    bad, good = (r["text_score"] for r in scores.where("doc_id >= 12012").orderBy("doc_id").collect())
    assert good > bad + 0.1
