"""Loads into the development catalog, featured-table loads, and upload payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from curatio.operators.numbering import assign_ids
from curatio.plans.actions import run_together
from curatio.plans.schedules import FEATURED_ANALYSES_SQL, FEATURED_DATASETS_SQL, FEATURED_TOOLS_SQL
from curatio.sources.catalog import Catalog
from curatio.sources.tables import UPLOAD_COLUMNS
from curatio.sources.tsv import scan_tsv, write_tsv

SCRIPT_COLUMNS = ["script_name", "tool_name", "language", "script_url", "description"]


def load_processed_datasets(catalog: Catalog, processed: DataFrame, batch_id: int) -> DataFrame:
    """Append the processed-dataset register unchanged as one batch; replaying the batch
    replaces its own rows.  Returns the table as read back."""
    catalog.append(processed, "processed_dataset", batch_id)
    return catalog.read("processed_dataset")


def number_scripts(sheet: DataFrame) -> DataFrame:
    """Script rows with ids 1..n in sheet order, replacing the sheet's own ids."""
    return assign_ids(sheet.drop("id"), ["src_ord"]).select(F.col("id").cast("long"), *SCRIPT_COLUMNS)


def load_scripts(catalog: Catalog, sheet: DataFrame) -> DataFrame:
    """Replace the script table, schema included, with the renumbered sheet."""
    catalog.replace(number_scripts(sheet), "script")
    return catalog.read("script")


# ---------------------------------------------------------------- featured tables

FEATURED_FILES = {
    "featured-analysis": "canned_analysis_fk",
    "featured-dataset": "dataset_fk",
    "featured-tool": "tool_fk",
}
"""Staged schedule file stem -> its key column."""


def typed_by_name(columns: list[str]) -> StructType:
    """Column types of a staged schedule: a name containing 'fk' is an integer key,
    every other column a date."""
    return StructType(
        [StructField(c, LongType() if "fk" in c else DateType(), True) for c in columns]
    )


def stage_schedules(schedules: dict[str, DataFrame], staged_dir: str) -> dict[str, str]:
    """Write each schedule as a headed TSV folder named by its stem; returns stem -> path."""
    paths = {stem: f"{staged_dir}/{stem}" for stem in schedules}
    run_together([(lambda df=df, path=paths[stem]: write_tsv(df, path, single_file=True))
                  for stem, df in schedules.items()])
    return paths


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """A staged schedule with types given by its column names."""
    return scan_tsv(spark, path, schema=typed_by_name(scan_tsv(spark, path).columns))


def load_featured(spark: SparkSession, catalog: Catalog, paths: dict[str, str], batch_id: int) -> DataFrame:
    """Append each staged schedule to the table its file stem names ('-' read as '_').

    Returns what the tables then hold: table_name, fk, start_day and end_day (null for daily
    schedules)."""
    tables = {stem.replace("-", "_"): read_schedule(spark, path) for stem, path in paths.items()}
    # The tables are independent; append them side by side.
    run_together([lambda df=df, table=table: catalog.append(df, table, batch_id) for table, df in tables.items()])
    result = None
    for table, df in tables.items():
        fk = next(c for c in df.columns if "fk" in c)
        start = "day" if "day" in df.columns else "start_day"
        end = F.col("end_day") if "end_day" in df.columns else F.lit(None).cast("date")
        rows = catalog.read(table).select(F.lit(table).alias("table_name"), F.col(fk).alias("fk"), F.col(start).alias("start_day"),
                                          end.alias("end_day"))
        result = rows if result is None else result.unionByName(rows)
    return result


# ---------------------------------------------------------------- upload payloads

PAYLOAD_CHUNK_ROWS = 10_000
"""Rows serialised together before a file's pieces are joined."""


def upload_payloads(uploads: DataFrame, chunk_rows: int = PAYLOAD_CHUNK_ROWS) -> DataFrame:
    """Each upload file as one JSON payload: ``{column: {row index: value}}``.

    Row index = file_row - 1.  Rows are serialised in chunks in parallel (a large file
    spreads over many tasks), then each file's chunk texts are joined.  Nulls stay JSON
    null; text is kept exactly.
    """
    rows = uploads.select(
        "source_file",
        F.floor((F.col("file_row") - 1) / chunk_rows).alias("chunk"),
        (F.col("file_row") - 1).cast("string").alias("idx"),
        *UPLOAD_COLUMNS,
    )
    pieces = rows.groupBy("source_file", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        *[
            # '{"0":"a","1":null}' -> '"0":"a","1":null': the members of one chunk.
            F.regexp_replace(
                F.to_json(F.map_from_entries(F.collect_list(F.struct("idx", c)))), r"^\{|\}$", ""
            ).alias(c)
            for c in UPLOAD_COLUMNS
        ],
    )
    per_file = pieces.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"),
        *[F.array_join(F.collect_list(c), ",").alias(c) for c in UPLOAD_COLUMNS],
    )
    body = F.concat(
        F.lit("{"),
        F.concat_ws(
            ",", *[F.concat(F.lit(f'"{c}":{{'), F.col(c), F.lit("}")) for c in UPLOAD_COLUMNS]
        ),
        F.lit("}"),
    )
    return per_file.select("source_file", F.col("n_rows").cast("long"), body.alias("payload"))


# ---------------------------------------------------------------- TSV round trip

def tsv_round_trip(spark: SparkSession, uploads: DataFrame, path: str) -> DataFrame:
    """Write the uploads as headed TSV files and read them back with the same names and
    types.  Blank cells and NA spellings read back as null."""
    write_tsv(uploads, path)
    schema = StructType(
        [StructField(f.name, f.dataType, True) for f in uploads.schema.fields]
    )
    return scan_tsv(spark, path, schema=schema)


# ---------------------------------------------------------------- reference SQL
# The same results stated in SQL over the input tables (DuckDB dialect); tests compare.

LOAD_SCRIPTS_SQL = """
SELECT row_number() OVER (ORDER BY src_ord) AS id, script_name, tool_name, language, script_url, description
FROM script_sheet
"""

LOAD_PROCESSED_DATASETS_SQL = """
SELECT src_ord, dataset_accession, processed_url, file_format, n_samples, uploaded_at FROM processed_uploads
"""

_NA = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A', '<NA>')"

TSV_ROUND_TRIP_SQL = (
    "SELECT src_ord, "
    + ", ".join(
        f"CASE WHEN {c} IN {_NA} THEN NULL ELSE {c} END AS {c}"
        for c in ["source_file"]
    )
    + ", file_row, received_at, "
    + ", ".join(f"CASE WHEN {c} IN {_NA} THEN NULL ELSE {c} END AS {c}" for c in UPLOAD_COLUMNS)
    + " FROM analysis_uploads"
)

LOAD_FEATURED_TABLES_SQL = (
    "SELECT 'featured_analysis' AS table_name, canned_analysis_fk AS fk, day AS start_day, "
    "CAST(NULL AS DATE) AS end_day FROM (" + FEATURED_ANALYSES_SQL + ") "
    "UNION ALL SELECT 'featured_dataset', dataset_fk, day, CAST(NULL AS DATE) FROM (" + FEATURED_DATASETS_SQL + ") "
    "UNION ALL SELECT 'featured_tool', tool_fk, start_day, end_day FROM (" + FEATURED_TOOLS_SQL + ")"
)
