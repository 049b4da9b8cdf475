"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its character n-grams, and a softmax layer turns
that mean into the probability of being toxic.  Embeddings and layer are trained together.
Since unseen misspellings share n-grams with the words they hide, they score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm.arrays import flat_text
from curatio.llm.subwords import BUCKETS, bag_means, bags

TRAINING_ROWS = 3_000
"""Most labelled texts of each class that the model is fitted on."""

SCALE = 100.0
"""Factor on the mean embedding: a toxic text holds few toxic words among many others."""


def train_softmax(
    samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 4, epochs: int = 10,
    batch: int = 128, rate: float = 0.01, decay: float = 1e-4, least_texts: int = 4, seed: int = 7,
) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax layer on bags of n-grams by mini-batch Adam.

    N-grams of fewer than ``least_texts`` texts stay at zero.  Two classes and a linear layer
    on a mean leave one number per n-gram that matters, its pull towards class 1; returned
    are these weights and the offset.
    """
    rng = np.random.default_rng(seed)
    common = np.bincount(np.concatenate([b for b, _ in samples]), minlength=BUCKETS) >= least_texts
    place = np.cumsum(common) - 1
    samples = [(place[b[common[b]]], SCALE * s[common[b]]) for b, s in samples]
    params = [rng.normal(0, 0.01, (common.sum(), size)), rng.normal(0, 0.5, (size, 2)), np.zeros(2)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for at in range(0, len(order), batch):
            chosen = order[at: at + batch]
            buckets = np.concatenate([samples[i][0] for i in chosen])
            shares = np.concatenate([samples[i][1] for i in chosen])
            rows = np.repeat(np.arange(len(chosen)), [len(samples[i][0]) for i in chosen])
            vectors, layer, bias = params
            hidden = np.stack([np.bincount(rows, shares * vectors[buckets, k], len(chosen)) for k in range(size)], 1)
            scores = hidden @ layer + bias
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - np.eye(2)[labels[chosen]]) / len(chosen)
            back = error @ layer.T
            slopes = [np.stack([np.bincount(buckets, shares * back[rows, k], len(vectors)) for k in range(size)], 1)
                      + decay * vectors, hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate / (1 - 0.9**step) * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
    vectors, layer, bias = params
    weights = np.zeros(BUCKETS, np.float32)
    weights[common] = SCALE * vectors @ (layer[:, 1] - layer[:, 0])
    return weights, float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on the texts of ``docs`` that ``labels`` (``doc_id``, ``label``) marks, and fold the model for scoring.

    At most ``rows_per_class`` labels of each class are used, chosen by a hash of their id, and
    only the texts of these are read.  The softmax is linear in the mean, so the model folds to
    one weight per n-gram bucket and an offset, which also carries the classes' true shares.
    Labels other than 0 and 1 don't count, and of several for one id the highest does.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label"))
    shares = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(shares) < 2:
        return np.zeros(BUCKETS, np.float32), (-20.0 if 1 not in shares else 20.0)
    mixed = F.xxhash64("doc_id", F.lit("training"))
    chosen = [known.where(F.col("label") == label).orderBy(mixed).limit(rows_per_class) for label in (1, 0)]
    # A few thousand ids; of rows that repeat an id one text is taken.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, labels = [], []
        for b in batches:
            samples += bags(*flat_text(b.column(0)))
            labels.append(b.column(1).to_numpy())
        labels = np.concatenate(labels or [np.zeros(0, int)])
        if not 0 < labels.sum() < len(labels):  # ``docs`` lacks the labelled documents of a class
            return
        weights, offset = train_softmax(samples, labels)
        offset += np.log(shares[1] / shares[0]) - np.log(labels.sum() / (len(labels) - labels.sum()))
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "offset": [float(offset)]})

    ordered = sample.repartition(1).sortWithinPartitions("doc_id").select("text", "label")
    model = ordered.mapInArrow(train, "weights binary, offset double").first()
    return (np.frombuffer(model["weights"], np.float32), model["offset"]) if model else (np.zeros(BUCKETS, np.float32), -20.0)


def toxicity(model: tuple[np.ndarray, float], text: Column | str) -> Column:
    """``struct<score, predicted>`` of a text, read to its end; only the text goes through Python.

    ``score`` is the probability of being toxic, ``predicted`` 1 from 0.5 on.  A null or
    empty text has no n-grams and gets the score of an empty bag.
    """
    held = SparkSession.active().sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        weights, offset = held.value
        logits = bag_means(*flat_text(texts), weights) + offset
        scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["score", "predicted"])

    return F.arrow_udf(score, "score double, predicted int")(text)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row of ``docs``; see :func:`toxicity`.

    Repeated rows are scored one by one, and other columns are ignored.
    """
    return docs.select("doc_id", toxicity(model, "text").alias("found")).select("doc_id", "found.*")
