"""The corpus jobs as functions of ``(spark, tables_dir)``, each over a whole table.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm.alignment import align_tokens
from curatio.llm.byte_bpe import decode_ids, encode_texts
from curatio.llm.exact_dedup import find_copies
from curatio.llm.language_id import identify_languages, learn_languages
from curatio.llm.lexical_search import rank_documents
from curatio.llm.line_dedup import drop_boilerplate, html_lines, url_host
from curatio.llm.packing import pack_documents
from curatio.llm.quality import score_quality
from curatio.llm.simhash import near_duplicate_groups
from curatio.llm.substring_dedup import remove_repeated_passages
from curatio.llm.suffix_dedup import remove_repeated_bytes
from curatio.llm.topk_search import top_products
from curatio.llm.toxicity import fit, score_toxicity
from curatio.sources.tables import read_table


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels no model is fitted on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame):
    """The toxicity model, learnt from the labelled documents that aren't held out."""
    return fit(documents, labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learnt from the labels."""
    documents = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(documents, toxicity_model(documents, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find for every document the one that stands for its text."""
    return find_copies(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality from its content and its metadata."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = score_quality(read_table(spark, tables_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return scores.withColumn("held_out", held_out(F.col("doc_id")))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document holds."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def boilerplate_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each web page's text without the lines that its site repeats."""
    pages = read_table(spark, tables_dir, "pages")
    return drop_boilerplate(pages.select("page_id", url_host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE and decode the ids again."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    coded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every byte covered by a 200-byte string that occurs anywhere else."""
    cut = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer over all documents."""
    return align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers),
                        tokenizer_path("piece_bpe_32k.model", tokenizers))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def detected_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell the language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(documents, learn_languages(documents.where(~unseen)))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")
