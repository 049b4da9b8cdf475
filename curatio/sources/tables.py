"""Input tables, one Parquet file or folder per table under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UPLOAD_COLUMNS = [
    "dataset_accession",
    "tool_name",
    "canned_analysis_url",
    "metadata",
    "canned_analysis_title",
    "canned_analysis_description",
    "canned_analysis_preview_url",
]
"""The seven columns an upload file carries; a row missing any of them is incomplete."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy access to the raw tables under one folder, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
