"""Quality scores by co-training two views of a page: its text and its metadata.

The text view sees the character n-grams of the content.  The metadata view sees only the
page's language, source, length and layout figures.  Over several rounds both views score all
unlabelled pages, each labels those it is surest about, and the other view learns from them.
A view is fitted on shards of its pages side by side, and the weights are averaged.  At the
end both are calibrated on labelled pages that neither was fitted on, and every page gets a
combined score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.arrays import chunks, flat_text
from curatio.llm.subwords import BUCKETS, bag_means, bags
from curatio.llm.toxicity import train_softmax
from curatio.operators.lookup import sized_broadcast
from curatio.workspace import materialize

LABELLED_ROWS = 3_000
"""Most labelled pages that the views are fitted and calibrated on."""

SHARD_BYTES = 10_000_000
"""Text that one task fits the views on."""

ROUNDS = 3
EXCHANGED = 0.1
"""Share of all unlabelled pages that each view labels after the first round; it grows by as much each round."""

HASHED = 32
STEPS = 12

_KINDS = np.array([next((k for k, kind in enumerate(("\n", string.ascii_uppercase, string.punctuation, string.digits))
                         if chr(b) in kind), 4) for b in range(256)], np.uint8)
"""Line ends, capitals, signs, digits, and 4 for any other byte."""


def layout(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: log length, then its shares of line ends, capitals, signs and digits."""
    out = np.zeros((len(offsets) - 1, 5))
    sizes = np.maximum(np.diff(offsets), 1)
    out[:, 0] = np.log(sizes)
    for first, last in chunks(offsets):
        part, edges = _KINDS[data[offsets[first]: offsets[last]]], offsets[first: last + 1] - offsets[first]
        for k in range(4):
            out[first:last, 1 + k] = np.diff(np.searchsorted(np.flatnonzero(part == k), edges))
    out[:, 1:] /= sizes[:, None]
    return out


def metadata_features(codes: np.ndarray, figures: np.ndarray) -> np.ndarray:
    """Indicators for hashed language and source, and for the step each layout figure is on."""
    n = np.arange(len(codes))
    out = np.zeros((len(codes), 2 * HASHED + 5 * (STEPS + 1)))
    for k in range(2):
        out[n, k * HASHED + codes[:, k]] = 1
    scaled = np.column_stack([figures[:, 0] / 16, np.sqrt(figures[:, 1:])])
    for k in range(5):
        out[n, 2 * HASHED + k * (STEPS + 1) + np.clip(scaled[:, k] * STEPS, 0, STEPS).astype(int)] = 1
    return out


def logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the offset last, by Newton steps."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + decay * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) / len(y) + decay * w)
    return w


def view_scores(texts: pa.Array, codes: pa.Array, model: dict) -> np.ndarray:
    """Uncalibrated scores of each page by its text and by its metadata."""
    data, offsets = flat_text(texts)
    features = metadata_features(np.array(codes.to_pylist()).reshape(-1, 2), layout(data, offsets))
    return np.stack([bag_means(data, offsets, model["text"][0]) + model["text"][1],
                     features @ model["page"][:-1] + model["page"][-1]])


def learn(lessons: DataFrame, size: int) -> dict:
    """Fit both views on ``lessons``, which hold ``size`` bytes of text.

    The text view learns from the pages with a ``text_mark``, the metadata view from those
    with a ``page_mark``.  Shards are random parts of the pages; each counts by its pages.
    """
    shards = max(1, math.ceil(size / SHARD_BYTES))
    ends = np.cumsum([BUCKETS + 1, 1, 2 * HASHED + 5 * (STEPS + 1) + 1])

    def train(pages: pa.Table) -> pa.Table:
        pages = pages.sort_by("page")
        data, offsets = flat_text(pages["text"])
        by_text, by_page = (pages[c].to_numpy() for c in ("text_mark", "page_mark"))
        sums = np.zeros(ends[-1] + 1)
        rows = np.flatnonzero(by_text >= 0)
        if len(rows):
            texts = [bag for bag, mark in zip(bags(data, offsets), by_text) if mark >= 0]
            weights, offset = train_softmax(texts, by_text[rows], epochs=4)
            sums[: ends[1]] = len(rows) * np.concatenate([weights, [offset, 1]])
        rows = np.flatnonzero(by_page >= 0)
        if len(rows):
            features = metadata_features(np.array(pages["codes"].to_pylist()), layout(data, offsets))
            sums[ends[1]:] = len(rows) * np.append(logistic(features[rows], by_page[rows]), 1)
        # Whole numbers, so that the total doesn't depend on the order of the shards.
        return pa.table({"sums": [np.rint(sums * 2**20).astype(np.int64).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1] + 1, np.int64)
        for b in batches:
            for sums in b.column(0):
                total += np.frombuffer(sums.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    shard = F.pmod(F.xxhash64("page", F.lit("shard")), F.lit(shards))
    sums = lessons.groupBy(shard.alias("shard")).applyInArrow(train, "sums binary")
    for tasks in (math.isqrt(shards), 1):
        sums = sums.repartition(tasks).mapInArrow(add, "sums binary")
    total = np.frombuffer(sums.first()["sums"], np.int64) / 2**20
    text, page = total[: ends[0]] / total[ends[0]], total[ends[1]: -1] / total[-1]
    return {"text": (text[:-1].astype(np.float32), float(text[-1])), "page": page}


def surest_pages(docs: DataFrame, known: DataFrame, model: dict, exchanged: float, share: float) -> DataFrame:
    """The share ``exchanged`` of all unlabelled pages that each view is surest about.

    Returns ``(page, size, text_mark, page_mark)``: marks for the text view come from the
    metadata view and the other way round, -1 for none.  ``share`` of the marks are 1.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), *map(pa.array, view_scores(b.column(2), b.column(3), held.value))],
                ["page", "size", "by_text", "by_page"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
    scored = materialize(docs.select("page", size, "text", "codes").mapInArrow(
        score, "page long, size long, by_text double, by_page double"), "scores")
    # Many pages share their metadata and so their score: the page's hash decides between them.
    pool = scored.join(known, "page", "left_anti").select(
        "page", "size", *((F.col(c) + F.col("page") * F.lit(1e-25)).alias(c) for c in ("by_text", "by_page")))
    ends = F.array(F.lit(exchanged * (1 - share)), F.lit(1 - exchanged * share))
    bounds = pool.agg(*(F.percentile_approx(c, ends, 100_000).alias(c) for c in ("by_text", "by_page"))).first()

    def mark(name: str) -> Column:
        low, high = bounds[name] or (None, None)
        return F.when(F.col(name) < F.lit(low), 0).when(F.col(name) > F.lit(high), 1).otherwise(-1)

    marks = pool.select("page", "size", mark("by_page").alias("text_mark"), mark("by_text").alias("page_mark"))
    return marks.where("text_mark >= 0 OR page_mark >= 0").distinct()


def fit_quality(docs: DataFrame, labels: DataFrame) -> dict | None:
    """Co-train on a bounded sample of the labelled pages and on all unlabelled pages.

    ``docs`` has ``(page, doc_id, text, codes)``, where ``page`` is a hash of the whole row.
    Returns None if the labels do not hold both classes.
    """
    known = materialize(docs.join(labels.where(F.col("label").isin(0, 1)), "doc_id").groupBy("page").agg(
        F.max("label").cast("int").alias("label")), "labelled")
    chosen = known.orderBy(F.xxhash64("page", F.lit("quality"))).limit(LABELLED_ROWS).withColumn(
        "held", F.pmod(F.xxhash64("page", F.lit("held")), F.lit(4)) == 0)
    sample = materialize(docs.join(F.broadcast(chosen), "page"), "labelled")
    groups = {(r["held"], r["label"]) for r in sample.select("held", "label").distinct().collect()}
    if len({label for _, label in groups}) < 2:
        return None
    fit, check = (sample.where("NOT held"), sample.where("held")) if len(groups) == 4 else (sample, sample)
    share, labelled_size = fit.agg(F.avg("label"), F.sum(F.octet_length("text"))).first()
    columns = ("page", "text", "codes", "text_mark", "page_mark")
    lessons = fit.withColumns({"text_mark": F.col("label"), "page_mark": F.col("label")}).select(*columns)

    model = learn(lessons, labelled_size or 0)
    for number in range(1, ROUNDS):
        marks = surest_pages(docs, known, model, number * EXCHANGED, share)
        size = marks.agg(F.sum("size")).first()[0] or 0
        marked = docs.join(sized_broadcast(marks.drop("size")), "page").select(*columns)
        model = learn(lessons.unionAll(marked), (labelled_size or 0) + size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, view_scores(b.column(0), b.column(1), model)), b.column(2)], ["text", "page", "label"])

    rows = np.array(check.select("text", "codes", "label").mapInArrow(score, "text double, page double, label int").collect())
    calibration = [logistic(rows[:, v: v + 1], rows[:, 2], 1e-4) for v in range(2)]
    return model | {"calibration": calibration, "prior": float(np.log(share / (1 - share)))}


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text_score, metadata_score, score, predicted)`` of every row of ``docs``.

    ``labels`` has ``(doc_id, label)`` with 1 for good pages; null labels are ignored.
    Scores are calibrated chances of being good, and ``predicted`` is 1 from 0.5 on.  Null
    and empty texts are scored by their metadata and an empty bag; an unknown or absent
    language or source is a value of its own.  Without labels of both classes every score is
    0.5.  Repeated rows are scored one by one.  Other columns are ignored.
    """

    def code(name: str) -> Column:
        value = F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")
        return F.pmod(F.xxhash64(value), F.lit(HASHED)).cast("int")

    codes = F.array(code("lang"), code("source"))
    pages = docs.select(F.xxhash64("doc_id", "text", codes).alias("page"), "doc_id", "text", codes.alias("codes"))
    held = docs.sparkSession.sparkContext.broadcast(fit_quality(pages, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for b in batches:
            logits = np.zeros((3, len(b)))
            if model is not None and len(b):
                raw = view_scores(b.column(1), b.column(2), model)
                for v, (slope, offset) in enumerate(model["calibration"]):
                    logits[v] = slope * raw[v] + offset
                logits[2] = logits[0] + logits[1] - model["prior"]
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *map(pa.array, scores), pa.array((scores[2] >= 0.5).astype(np.int32))],
                ["doc_id", "text_score", "metadata_score", "score", "predicted"])

    return pages.drop("page").mapInArrow(
        score, "doc_id long, text_score double, metadata_score double, score double, predicted int")
