"""Upkeep of a catalog in use: reloads, refreshes, clean-ups and redone uploads.

Each job computes new rows from the published ones, writes them beside the old, and makes
them count in one step (see ``sources.catalog``), so a stop never leaves tables that
contradict each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import is_geo, lower_name
from curatio.operators.lookup import lowest_id_per_key, sized_broadcast
from curatio.operators.numbering import assign_ids
from curatio.plans import ingest
from curatio.plans.actions import run_together
from curatio.plans.dimensions import API_FIELDS, API_REPOSITORY_FK, DATASET_TEXT, LOAD_DATE, annotate_geo
from curatio.sources.api import ABSENT, flatten_documents
from curatio.sources.catalog import BATCH, Catalog
from curatio.sources.tables import UPLOAD_COLUMNS
from curatio.workspace import fresh_dir, materialize

ANALYSIS_KEYS = {
    "canned_analysis": "id",
    "canned_analysis_metadata": "canned_analysis_fk",
    ingest.LINEAGE_TABLE: "id",
}
"""Tables with rows of single analyses, and the column that holds the analysis's id."""

FILE_TABLE = "ingested_file"
"""Catalog table with the content digest of every upload file, as last ingested or rejected."""


def reload_datasets(catalog: Catalog, datasets: DataFrame) -> None:
    """Replace the dataset table by freshly numbered rows and move the analyses to the new ids.

    An analysis follows its dataset's accession.  Where the old key points at no row, or the
    new table lacks the accession, its key becomes null.
    """
    datasets = materialize(datasets, "new-datasets")
    fresh = lowest_id_per_key(datasets, "dataset_accession", key_name="dataset_accession", out_id="new_fk")
    before = catalog.read("dataset").groupBy(F.col("id").alias("dataset_fk")).agg(F.min("dataset_accession").alias("dataset_accession"))
    moved = sized_broadcast(before.join(fresh, "dataset_accession").select("dataset_fk", "new_fk"))
    analyses = catalog.read("canned_analysis").join(moved, "dataset_fk", "left").withColumn("dataset_fk", F.col("new_fk"))
    catalog.swap({"dataset": datasets, "canned_analysis": analyses})


def refresh_annotations(catalog: Catalog, geo_search: DataFrame, geo_summary: DataFrame) -> None:
    """Bring title, description and landing URL of GEO datasets up to date with the latest responses.

    A failed lookup, or an item that the response lacks, leaves the stored value as it is.
    """
    datasets = catalog.read("dataset")
    found = annotate_geo(datasets.where(is_geo("dataset_accession")), geo_search, geo_summary).where("dataset_landing_url != ''")
    columns = ["dataset_title", "dataset_description", "dataset_landing_url"]
    found = found.select("dataset_accession", F.struct(*columns).alias("found"))
    catalog.swap({"dataset": datasets.join(found, "dataset_accession", "left").withColumns(
        {c: F.coalesce(F.col("found")[c], F.col(c)) for c in columns})})


def latest_api_datasets(api_pages: DataFrame) -> DataFrame:
    """The latest document of each accession in the stored API responses.

    Documents whose accession is null, blank or absent name no dataset and are left out.
    """
    documents = flatten_documents(api_pages, API_FIELDS, keep=("fetched_at", "response_id"))
    named = documents.where(~F.col("dataset_accession").isin("", ABSENT))
    return named.groupBy("dataset_accession").agg(
        F.max_by(F.struct(*DATASET_TEXT[1:]), F.struct("fetched_at", "response_id", "position")).alias("found"))


def sync_api_datasets(catalog: Catalog, api_pages: DataFrame) -> None:
    """Bring the dataset table up to date with the stored API responses, without renumbering it.

    Known datasets take the values that their latest document holds; GEO datasets are annotated
    from elsewhere and stay as they are.  Unknown ones are added after the highest id ever given,
    in order of accession.
    """
    datasets = catalog.read("dataset")
    latest = materialize(latest_api_datasets(api_pages), "api-datasets")
    known = datasets.join(sized_broadcast(latest.where(~is_geo("dataset_accession"))), "dataset_accession", "left")
    given = {c: F.col("found")[c] for c in DATASET_TEXT[1:]}
    updated = known.withColumns({
        **{c: F.when(~value.isin("", ABSENT), value).otherwise(F.col(c)) for c, value in given.items()},
        "repository_fk": F.when(F.col("found").isNotNull(), F.lit(API_REPOSITORY_FK)).otherwise(F.col("repository_fk"))})
    unknown = latest.join(datasets.select("dataset_accession").distinct(), "dataset_accession", "left_anti")
    highest = ingest.scalar(catalog.read("dataset", with_retired=True), F.max("id"))
    added = assign_ids(unknown, ["dataset_accession"], offset=highest).withColumns({
        **{c: F.nullif(value, F.lit("")) for c, value in given.items()},
        "repository_fk": F.lit(API_REPOSITORY_FK), "date": F.lit(LOAD_DATE)})
    catalog.swap({"dataset": updated.select(*datasets.columns).unionByName(added.select(*datasets.columns))})


# ---------------------------------------------------------------- duplicates


REFERRING_TABLES = {
    "dataset_fk": ["canned_analysis", "featured_dataset"],
    "tool_fk": ["canned_analysis", "featured_tool"],
}
"""Key column -> the tables that point at a dimension with it."""


def repeated_names(dimension: DataFrame, key: Column | str) -> DataFrame:
    """``(id, kept_id)`` of every row whose key a row with a lower id has too.  Null equals nothing."""
    rows = dimension.select("id", F.col(key).alias("key") if isinstance(key, str) else key.alias("key"))
    kept = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
    return rows.join(sized_broadcast(kept.where("n > 1").drop("n")), "key").where("id != kept_id").select("id", "kept_id")


def merge_dimension_duplicates(catalog: Catalog) -> None:
    """Keep one dataset per accession and one tool per name, and move all keys to the rows kept.

    The row with the lowest id stays as it is.  All tables change together, so no key ever
    points at a removed row.  Keys that pointed at no row before still do.
    """
    new: dict[str, DataFrame] = {}
    for table, key, name in (("dataset", "dataset_fk", "dataset_accession"), ("tool", "tool_fk", lower_name("tool_name"))):
        removed = materialize(repeated_names(catalog.read(table), name), f"repeated-{table}s")
        if removed.isEmpty():
            continue
        moved = sized_broadcast(removed.withColumnRenamed("id", key))
        new[table] = catalog.read(table).join(sized_broadcast(removed.select("id")), "id", "left_anti")
        for referring in REFERRING_TABLES[key]:
            if referring in new or catalog.exists(referring):
                rows = new[referring] if referring in new else catalog.read(referring)
                new[referring] = rows.join(moved, key, "left").withColumn(key, F.coalesce("kept_id", key)).drop("kept_id")
    if new:
        catalog.swap(new)


def duplicate_analyses(analyses: DataFrame, metadata: DataFrame) -> DataFrame:
    """``(id, kept_id)`` of every analysis that a lower id equals in all columns and in its set of metadata.

    Analyses meet on a digest of their content, never in pairs; nulls are equal to nulls.
    """
    pair = F.sha2(F.to_json(F.struct("term_fk", "value")), 256)
    sets = metadata.groupBy(F.col("canned_analysis_fk").alias("id")).agg(F.array_sort(F.collect_set(pair)).alias("pairs"))
    own = F.to_json(F.struct("dataset_fk", "tool_fk", *ingest.ANALYSIS_TEXT))
    digests = materialize(
        analyses.select("id", F.sha2(own, 256).alias("own")).join(sets, "id", "left")
        .select("id", F.sha2(F.concat_ws(" ", "own", "pairs"), 256).alias("digest")), "analysis-digests")
    kept = digests.groupBy("digest").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Read back from files, both sides are shuffled anew and Spark can split a very common analysis.
    return digests.join(materialize(kept, "kept-analyses"), "digest").where("id != kept_id").select("id", "kept_id")


def rewrite_without(catalog: Catalog, removed: DataFrame) -> tuple[list[int], list[tuple[str, int]]]:
    """Write the batches that hold analyses in ``removed`` (``id``) anew without them.

    Only these batches are read and written.  Returns the new batch and the old ones, for
    ``Catalog.finish``; nothing has changed for readers until then.
    """
    ids = sized_broadcast(removed.select("id"))
    held = catalog.read("canned_analysis", keep_batch=True).join(ids, "id", "left_semi")
    old = [r[BATCH] for r in held.select(BATCH).distinct().collect()]
    if not old:
        return [], []
    new, tables = catalog.rewrite_batch_id(), [t for t in ANALYSIS_KEYS if catalog.exists(t)]
    catalog.begin(new, tables)

    def rewrite(table: str) -> None:
        rows = catalog.read(table, keep_batch=True).where(F.col(BATCH).isin(*old)).drop(BATCH)
        key = ids.withColumnRenamed("id", ANALYSIS_KEYS[table])
        catalog.append(rows.join(key, ANALYSIS_KEYS[table], "left_anti").select(*rows.columns), table, new)

    run_together([lambda table=table: rewrite(table) for table in tables])
    return [new], [(table, batch) for table in tables for batch in old]


def merge_duplicates(catalog: Catalog) -> DataFrame:
    """Remove analyses that repeat an earlier one, with their metadata; returns ``(id, kept_id)``."""
    removed = materialize(duplicate_analyses(catalog.read("canned_analysis"), catalog.read("canned_analysis_metadata")), "duplicates")
    new, old = rewrite_without(catalog, removed)
    if new:
        catalog.finish(new, old)
    return removed


# ---------------------------------------------------------------- export


SEARCH_DOCUMENT = (
    "id long, canned_analysis_url string, canned_analysis_title string, canned_analysis_description string, "
    "canned_analysis_preview_url string, tool_name string, dataset_accession string, dataset_title string, "
    "dataset_description string, metadata array<struct<term_name: string, value: string>>")


def search_documents(catalog: Catalog) -> DataFrame:
    """One self-contained document per analysis: its texts, tool, dataset and metadata by term name."""
    terms = sized_broadcast(catalog.read("term").select(F.col("id").alias("term_fk"), "term_name"))
    metadata = catalog.read("canned_analysis_metadata").join(terms, "term_fk", "left").groupBy(
        F.col("canned_analysis_fk").alias("id")).agg(F.array_sort(F.collect_list(F.struct("term_name", "value"))).alias("metadata"))
    tools = sized_broadcast(catalog.read("tool").select(F.col("id").alias("tool_fk"), "tool_name"))
    datasets = sized_broadcast(catalog.read("dataset").select(
        F.col("id").alias("dataset_fk"), "dataset_accession", "dataset_title", "dataset_description"))
    none = F.array().cast("array<struct<term_name: string, value: string>>")
    return (
        catalog.read("canned_analysis").join(metadata, "id", "left").join(tools, "tool_fk", "left").join(datasets, "dataset_fk", "left")
        .withColumn("metadata", F.coalesce("metadata", none))
        .select(*[c.split()[0] for c in SEARCH_DOCUMENT.split(", ")[:9]], "metadata")
    )


# ---------------------------------------------------------------- changed files


def file_digests(uploads: DataFrame) -> DataFrame:
    """``(source_file, n_rows, digest)``: a digest of each file's rows and their order."""
    row = F.xxhash64("file_row", *UPLOAD_COLUMNS, *[F.col(c).isNull() for c in UPLOAD_COLUMNS])
    return uploads.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(row.cast("decimal(38,0)")).cast("string").alias("digest"))


def changed_files(catalog: Catalog, uploads: DataFrame) -> DataFrame:
    """Files of ``uploads`` that are new or differ from when they were last ingested or rejected."""
    files = file_digests(uploads)
    if not catalog.exists(FILE_TABLE):
        return files
    known = catalog.read(FILE_TABLE, keep_batch=True).groupBy("source_file").agg(
        F.max_by(F.struct("n_rows", "digest"), BATCH).alias("known"))
    same = F.struct("n_rows", "digest").eqNullSafe(F.col("known"))
    return files.join(known, "source_file", "left").where(~same).drop("known")


def ingest_changed_files(catalog: Catalog, uploads: DataFrame, geo_search: DataFrame, geo_summary: DataFrame,
                         batch_id: int) -> bool:
    """Ingest the new and changed files of a delivery, and replace what changed ones gave before.

    A changed file that is now rejected keeps its old analyses.  New analyses are numbered after
    the highest id ever given.  Readers see old and new versions change places in one step; after
    a stop the same call starts afresh.  Returns whether there was anything to do.
    """
    ingest.recover_publishes(catalog)
    changed = materialize(changed_files(catalog, uploads), "changed-files")
    if changed.isEmpty():
        return False
    rows = uploads.join(sized_broadcast(changed.select("source_file")), "source_file", "left_semi")
    changes = ingest.build_change_set(rows, ingest.catalog_state(catalog, geo_search, geo_summary, batch_id))
    ingest.stage_tables(changes, fresh_dir(catalog.spark, "changed-files"), ingest.REJECTED_TABLES)
    new, old = [], []
    if catalog.exists(ingest.LINEAGE_TABLE):
        redone = changed.join(changes.rejected_files, "source_file", "left_anti")
        before = catalog.read(ingest.LINEAGE_TABLE, without_batch=batch_id)
        new, old = rewrite_without(catalog, materialize(
            before.join(sized_broadcast(redone.select("source_file")), "source_file", "left_semi").select("id"), "old-analyses"))
    catalog.begin(batch_id, [*ingest.PUBLISHED_TABLES, FILE_TABLE])
    ingest.append_changes(catalog, changes, batch_id)
    catalog.append(changed, FILE_TABLE, batch_id)
    catalog.finish([*new, batch_id], old)
    return True
