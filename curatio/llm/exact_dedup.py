"""Exact deduplication of texts that stays even when one text makes up much of the corpus.

Equal texts are combined three times, each time on their full content: inside every input
task, then among groups of tasks under a salted digest, then over all.  A text with any
number of copies thus reaches the last step as at most ``SALTS`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.workspace import materialize

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Of the rows with equal normalised text the one with the smallest ``doc_id`` is kept;
    ``group_size`` counts them all.  Null, empty and blank texts are texts like any other
    (null equals empty, a run of blanks equals one blank).  A row without ``doc_id`` is kept
    only if no equal text has one.  Rows that repeat a ``doc_id`` and its text are marked
    alike.  Other columns are ignored.
    """
    content = normalised(F.col("text"))
    salted = docs.select("doc_id", content.alias("content"), F.sha2(content, 256).alias("digest"),
                         (F.spark_partition_id() % SALTS).alias("salt"))
    # The partial aggregate of this grouping combines equal texts inside each task.
    winners = salted.groupBy("digest", "salt", "content").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = winners.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    by_digest = groups.groupBy("digest").agg(
        F.count(F.lit(1)).alias("contents"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    sole = by_digest.select(
        "digest", "keep_id",
        F.when(F.col("contents") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest")).cast("long")).alias("group_size"))
    rows = docs.select("doc_id", F.sha2(content, 256).alias("digest"))
    # Read back from files, both sides are shuffled anew and Spark can split the copies of a hot text.
    return rows.join(materialize(sole, "texts"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
