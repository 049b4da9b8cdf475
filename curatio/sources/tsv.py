"""Headed tab-separated files, the staging and review format of the catalog jobs.

Values are quoted when they hold a tab, quote or line break, quotes are doubled, and
nothing is trimmed, so any text survives a round trip.  A null is written as an empty
cell and '' as a quoted empty cell ``""``.  On reading, an empty cell and the usual
"not available" spellings become null, as spreadsheet-style readers do; '-' stays text.
An exact read (no NA spellings) keeps the two apart: empty cell null, ``""`` as ''.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

EXACT_NULL = "\u0000"
"""Reader null marker for exact reads: a cell holding only NUL, which staged text never has."""

NA_VALUES = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"]
"""Cell texts read as null."""

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              compression: str = "none") -> None:
    """Write ``df`` as headed TSV part files under the folder ``path``.

    ``single_file`` gives one part file, for small review copies meant for people.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_COMMON).option("lineSep", "\n").csv(path, compression=compression)


def null_na_values(df: DataFrame, na_values: list[str] = NA_VALUES) -> DataFrame:
    """Turn the NA spellings into null in every string column."""
    cols = [
        F.when(F.col(f.name).isin(*na_values), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def scan_tsv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    na_values: list[str] | None = NA_VALUES,
    with_file: bool = False,
) -> DataFrame:
    """Read headed TSV files that share one header.

    Columns are matched to ``schema`` by header name, whatever their order in the file.
    Without a schema every column is a string.  ``with_file`` adds ``source_path``.
    Files are read whole (``multiLine``) so that quoted line breaks stay inside values.
    With ``na_values=None`` the read is exact: an empty cell is null and ``""`` is ''.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true").option("mode", "FAILFAST")
    if na_values is None:
        # By default the reader also turns a quoted empty cell into null.
        reader = reader.option("nullValue", EXACT_NULL)
    if schema is not None:
        wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        kinds = {f.name: f.dataType for f in wanted.fields}
        header = reader.csv(path).columns or wanted.names
        reader = reader.schema(StructType([StructField(c, kinds.get(c, StringType())) for c in header]))
    df = reader.csv(path)
    if schema is not None:
        df = df.select(*wanted.names, *([F.col("_metadata")] if with_file else []))
    if with_file:
        df = df.withColumn("source_path", F.col("_metadata.file_path"))
    return null_na_values(df, na_values) if na_values is not None else df


def file_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(file_path, header)``: the first line of every file under ``path``.

    Only the first block of each file is read, in one distributed pass.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
        F.monotonically_increasing_id().alias("line_id"),
    )
    return (
        lines.where(F.col("block") == 0)
        .groupBy("file_path")
        .agg(F.min_by("value", "line_id").alias("header"))
    )


def scan_tsv_many(
    spark: SparkSession, path: str | list[str], na_values: list[str] | None = NA_VALUES
) -> DataFrame:
    """Read TSV files whose headers differ, aligning columns by name, never by position.

    Files are grouped by header (a listing-sized collect); each group is one scan, and
    the scans are unioned by name with nulls for absent columns.  ``source_path`` names
    each row's file.
    """
    groups: dict[str, list[str]] = {}
    for row in file_headers(spark, path).collect():
        groups.setdefault(row["header"], []).append(row["file_path"])
    scans = [
        scan_tsv(spark, sorted(files), na_values=na_values, with_file=True)
        for _, files in sorted(groups.items())
    ]
    if not scans:
        raise FileNotFoundError(f"no TSV files under {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
