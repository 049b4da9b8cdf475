"""Cleaning a corpus end to end: filter, deduplicate three ways, and pack for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``, works on all
rows that the one before kept, and returns the documents it keeps, with the columns of its
input; the last returns the packed sequences.

Deduplication tells rows apart by a key of their own, not by ``doc_id``, which a table may
repeat.  ``docs`` must be a written table, so that its rows are read in the same order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm.exact_dedup import find_copies
from curatio.llm.packing import pack_documents
from curatio.llm.queries import tokenizer_path, toxicity_model
from curatio.llm.simhash import near_duplicate_groups
from curatio.llm.substring_dedup import remove_repeated_passages
from curatio.llm.toxicity import toxicity
from curatio.operators.lookup import sized_broadcast
from curatio.sources.tables import read_table
from curatio.workspace import fresh_dir


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, original)``: every row under a key of its own in place of its ``doc_id``.

    The first row of each ``doc_id`` has that id as its key.  Rows that repeat one or have
    none come after all others.  ``original`` is the whole row.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text", F.struct("*").alias("original"))
    places = rows.select("doc_id", "place")
    first = places.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("place").alias("place"))
    more = places.join(first.select("place"), "place", "left_anti").select("place", F.lit(True).alias("more"))
    last = places.agg(F.max("doc_id")).first()[0] or 0
    key = F.when(F.col("more"), F.col("place") + F.lit(last + 1)).otherwise(F.col("doc_id"))
    return rows.join(sized_broadcast(more), "place", "left").select(key.alias("doc_id"), "text", "original")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The original rows but for those whose key is in ``dropped``."""
    return rows.join(dropped.select("doc_id"), "doc_id", "left_anti").select("original.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject."""
    model = toxicity_model(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(model, "text")["predicted"] == 0)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = with_row_keys(docs)
    return _without(rows, find_copies(rows).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = with_row_keys(docs)
    return _without(rows, near_duplicate_groups(rows).where("doc_id != component_id"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and bring ``n_chars`` up to date.

    Texts that lose nothing stay as they are, white space included; a document left without
    any words is dropped.
    """
    cut = remove_repeated_passages(with_row_keys(docs)).where("n_removed = 0 OR n_removed < n_words")
    columns = {c: F.col("row.original").getField(c) for c in docs.columns}
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return cut.select(*(
        F.when(F.col("n_removed") > 0, changed[c].cast(docs.schema[c].dataType)).otherwise(own).alias(c) if c in changed
        else own.alias(c) for c, own in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("passage dedup", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet before the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
