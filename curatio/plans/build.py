"""Run loads in order, skipping those whose inputs have not changed since they last finished.

Two builds are defined: the tool, repository and dataset dimensions, and the featured
schedules with the development tables.  A journal under the catalog root records each task
before and after its load, with a fingerprint of its input files (paths, sizes and
modification times, read from Spark's file metadata, never from the data itself) and the
batch it writes.  A task runs again when its fingerprint differs, when its table is missing,
or when it never finished.  A task that was stopped uses its batch again, so tables that are
appended to hold no row twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.plans import dimensions as dims
from curatio.plans import ingest, loads, schedules
from curatio.plans.actions import run_together
from curatio.schemas import CATALOG
from curatio.sources.catalog import Catalog
from curatio.sources.journal import Journal
from curatio.sources.tables import Inputs, read_table
from curatio.sources.tsv import scan_tsv, write_tsv


def _reload(catalog: Catalog, rows: DataFrame, table: str, batch_id: int) -> None:
    catalog.reload(rows, table)


def _replace(catalog: Catalog, rows: DataFrame, table: str, batch_id: int) -> None:
    catalog.replace(rows, table)


@dataclass
class Task:
    name: str  # table written
    inputs: list[str]  # input tables
    build: Callable[[Callable[[str], DataFrame], str], DataFrame]  # (read, scratch dir) -> rows
    load: Callable[[Catalog, DataFrame, str, int], None] = _reload


def input_fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """A hash of the files behind the input tables.  Selecting only file metadata reads
    Parquet footers, not column data."""
    parts = []
    for name in names:
        meta = read_table(spark, tables_dir, name).select(
            F.lit(name).alias("t"),
            F.col("_metadata.file_path").alias("p"),
            F.col("_metadata.file_size").alias("s"),
            F.col("_metadata.file_modification_time").alias("m"),
        ).distinct()
        parts.append(meta)
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("t", "p", "s", "m")).alias("h"),
    ).first()
    return f"{row['n']}:{row['h']}"


def _build_datasets(read: Callable[[str], DataFrame], scratch: str) -> DataFrame:
    spark = read("api_pages").sparkSession
    geo = dims.geo_dataset_rows(read("analysis_uploads"), read("geo_search"), read("geo_summary"))
    api = dims.api_dataset_rows(read("api_pages"))
    run_together([lambda: write_tsv(geo, f"{scratch}/geo-datasets"),
                  lambda: write_tsv(api, f"{scratch}/api-datasets")])
    geo_back = scan_tsv(spark, f"{scratch}/geo-datasets", schema=geo.schema, na_values=[""])
    api_back = scan_tsv(spark, f"{scratch}/api-datasets", schema=api.schema, na_values=[""])
    return dims.number_datasets(dims.merge_dataset_rows(geo_back, api_back))


TASKS = [
    Task("tool", ["tool_sheet"], lambda read, _: dims.conform_tools(read("tool_sheet"))),
    Task("repository", ["repository_pages"], lambda read, _: dims.repositories_from_pages(read("repository_pages"))),
    Task("dataset", ["analysis_uploads", "geo_search", "geo_summary", "api_pages"], _build_datasets),
]
"""The dimensions, in dependency order."""


def _schedule(stem: str, draw: Callable[[Callable[[str], DataFrame]], DataFrame]) -> Callable[..., DataFrame]:
    """Draw a schedule, stage it as a file and read it back."""

    def build(read: Callable[[str], DataFrame], scratch: str) -> DataFrame:
        drawn = draw(read)
        return loads.read_schedule(drawn.sparkSession, loads.stage_schedules({stem: drawn}, scratch)[stem])

    return build


FEATURED_TASKS = [
    Task("featured_analysis", ["analysis_catalog"],
         _schedule("featured-analysis", lambda read: schedules.featured_analyses(read("analysis_catalog"))), Catalog.append),
    Task("featured_dataset", ["analysis_catalog", "dataset_catalog"],
         _schedule("featured-dataset", lambda read: schedules.featured_datasets(read("analysis_catalog"), read("dataset_catalog"))),
         Catalog.append),
    Task("featured_tool", ["analysis_catalog"],
         _schedule("featured-tool", lambda read: schedules.featured_tools(read("analysis_catalog"))), Catalog.append),
    Task("processed_dataset", ["processed_uploads"], lambda read, _: read("processed_uploads"), Catalog.append),
    Task("script", ["script_sheet"], lambda read, _: loads.number_scripts(read("script_sheet")), _replace),
]
"""The featured schedules, then the development tables."""


def build_catalog(spark: SparkSession, tables_dir: str, catalog: Catalog, stop_after: int | None = None,
                  tasks: list[Task] = TASKS) -> DataFrame:
    """Run the tasks that are out of date; return (table_name, n_rows) per table.

    ``stop_after`` ends the run after that many tasks have run, leaving the rest
    unfinished, as an interrupted run would.
    """
    journal = Journal(spark, f"{catalog.root}/_journal/build")
    ran = 0
    for task in tasks:
        fingerprint = input_fingerprint(spark, tables_dir, task.inputs)
        last = next((r for r in reversed(journal.records()) if r["task"] == task.name), {"finished": True, "batch": 0, "fingerprint": None})
        if last["finished"] and last["fingerprint"] == fingerprint and catalog.exists(task.name):
            continue
        if stop_after is not None and ran >= stop_after:
            break
        batch = last["batch"] + 1 if last["finished"] else last["batch"]
        journal.add(task=task.name, fingerprint=fingerprint, batch=batch, finished=False)
        # Each run stages in a folder of its own, so it never reads what a stopped one left.
        rows = task.build(lambda n: read_table(spark, tables_dir, n), f"{catalog.root}/_scratch/{task.name}-{journal.records()[-1]['n']}")
        task.load(catalog, rows, task.name, batch)
        journal.add(task=task.name, fingerprint=fingerprint, batch=batch, finished=True)
        ran += 1
    counts = [
        catalog.read(t.name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t.name).alias("table_name"), "n_rows"
        )
        for t in tasks
        if catalog.exists(t.name)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def bootstrap_catalog(spark: SparkSession, tables_dir: str, catalog: Catalog, batch_id: int = 1) -> None:
    """Fill an empty catalog from the raw inputs alone.

    Dimensions come first, then every accepted upload row with its terms and metadata as batch
    ``batch_id``, then the featured schedules drawn from what was loaded.  The change set stays
    staged under the catalog's ``_staged`` folder, where ``quarantine`` holds the rows of rejected
    files with their reasons.  After a stop, or on inputs that haven't changed, another call gives
    the same tables.
    """
    src = Inputs(spark, tables_dir)
    build_catalog(spark, tables_dir, catalog)
    for table in ("term", "canned_analysis", "canned_analysis_metadata"):
        if not catalog.exists(table):
            catalog.reload(spark.createDataFrame([], CATALOG[table]), table)
    staged = f"{catalog.root}/_staged/{batch_id}"
    ingest.stage_change_set(ingest.build_change_set(
        src.analysis_uploads, ingest.catalog_state(catalog, src.geo_search, src.geo_summary, batch_id)), staged)
    ingest.publish_change_set(spark, catalog, staged, batch_id)
    analyses = catalog.read("canned_analysis")
    drawn = {
        "featured-analysis": schedules.featured_analyses(analyses),
        "featured-dataset": schedules.featured_datasets(analyses, catalog.read("dataset")),
        "featured-tool": schedules.featured_tools(analyses),
    }
    loads.load_featured(spark, catalog, loads.stage_schedules(drawn, f"{staged}/featured"), batch_id)


def loaded_analyses(catalog: Catalog) -> DataFrame:
    """Every analysis with the upload row it came from, its number of metadata rows and the day it is featured."""
    uploaded = catalog.read(ingest.LINEAGE_TABLE).select("id", "src_ord")
    metadata = catalog.read("canned_analysis_metadata").groupBy(F.col("canned_analysis_fk").alias("id")).agg(
        F.count(F.lit(1)).alias("n_metadata"))
    featured = catalog.read("featured_analysis").select(F.col("canned_analysis_fk").alias("id"), F.col("day").alias("featured_day"))
    return (
        catalog.read("canned_analysis").join(uploaded, "id", "left").join(metadata, "id", "left").join(featured, "id", "left")
        .select("id", "src_ord", "dataset_fk", "tool_fk", *ingest.ANALYSIS_TEXT,
                F.coalesce("n_metadata", F.lit(0)).alias("n_metadata"), "featured_day")
    )
