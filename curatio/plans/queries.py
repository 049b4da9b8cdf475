"""Runnable jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and
returns a DataFrame.

Jobs that write (staged files, catalog tables) do so under a fresh folder below the
shared checkpoint root and return what they read back, so every call is independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.plans import build as build_plan
from curatio.plans import dimensions as dims
from curatio.plans import ingest, loads, maintenance, reports, schedules
from curatio.plans.actions import run_together
from curatio.sources.catalog import Catalog
from curatio.sources.responses import parsed_search, parsed_summary
from curatio.sources.listing import extract_listing
from curatio.operators.lookup import sized_broadcast
from curatio.sources.tables import Inputs
from curatio.sources.tsv import scan_tsv, scan_tsv_many, write_tsv
from curatio.workspace import fresh_dir

# ---------------------------------------------------------------- dimensions


def load_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the tool table from the tool sheet and return the table as stored."""
    src = Inputs(spark, tables_dir)
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    catalog.reload(dims.conform_tools(src.tool_sheet), "tool")
    return catalog.read("tool")


def load_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the repository table from the saved listing pages."""
    src = Inputs(spark, tables_dir)
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    catalog.reload(dims.repositories_from_pages(src.repository_pages), "repository")
    return catalog.read("repository")


def extract_repository_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable row of the listing pages, before de-duplication or URL rewriting."""
    return extract_listing(Inputs(spark, tables_dir).repository_pages)


def parse_geo_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored search response parsed into its first id and id count."""
    return parsed_search(Inputs(spark, tables_dir).geo_search)


def parse_geo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored summary response parsed into the fields of its first DocSum."""
    return parsed_summary(Inputs(spark, tables_dir).geo_summary)


def annotate_accessions_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw annotation (title, summary, taxon, type) of every catalog accession."""
    src = Inputs(spark, tables_dir)
    return dims.annotate_full(src.dataset_catalog, src.geo_search, src.geo_summary)


def annotation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GEO accessions of the uploads whose stored responses give no annotation, with the
    step that failed."""
    src = Inputs(spark, tables_dir)
    return dims.annotation_failures(src.analysis_uploads.where(F.col("dataset_accession").isNotNull()),
                                    src.geo_search, src.geo_summary)


def stale_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog datasets whose stored annotation differs from their latest stored responses."""
    src = Inputs(spark, tables_dir)
    return dims.stale_annotations(src.dataset_catalog, src.geo_search, src.geo_summary)


def _stage_geo(spark: SparkSession, src: Inputs, staged: str) -> str:
    path = f"{staged}/geo-datasets"
    write_tsv(dims.geo_dataset_rows(src.analysis_uploads, src.geo_search, src.geo_summary), path)
    return path


def _stage_api(spark: SparkSession, src: Inputs, staged: str) -> str:
    path = f"{staged}/api-datasets"
    write_tsv(dims.api_dataset_rows(src.api_pages), path)
    return path


_GEO_READ = "dataset_accession string, dataset_title string, dataset_description string, " \
            "dataset_landing_url string, repository_fk long, first_src_ord long"
_API_READ = "response_id long, position int, dataset_accession string, dataset_title string, " \
            "dataset_description string, dataset_landing_url string, repository_fk long"


def annotate_geo_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate the accessions used by uploads; staged as TSV and read back exactly."""
    src = Inputs(spark, tables_dir)
    path = _stage_geo(spark, src, fresh_dir(spark, "staged"))
    return scan_tsv(spark, path, schema=_GEO_READ, na_values=None).drop("first_src_ord")


def import_api_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the dataset-API responses; staged as TSV and read back exactly."""
    src = Inputs(spark, tables_dir)
    path = _stage_api(spark, src, fresh_dir(spark, "staged"))
    return scan_tsv(spark, path, schema=_API_READ, na_values=None)


def _merged(spark: SparkSession, src: Inputs) -> DataFrame:
    """Stage both sources, read them back as staged files (blank cells become null),
    merge, and stage the merged rows."""
    staged = fresh_dir(spark, "staged")
    # The two sources are independent; stage them side by side.
    run_together([lambda: _stage_geo(spark, src, staged), lambda: _stage_api(spark, src, staged)])
    geo = scan_tsv(spark, f"{staged}/geo-datasets", schema=_GEO_READ, na_values=[""])
    api = scan_tsv(spark, f"{staged}/api-datasets", schema=_API_READ, na_values=[""])
    merged = dims.merge_dataset_rows(geo, api)
    out = f"{staged}/merged-datasets"
    merged.select(*dims.DATASET_STAGED, "merge_order.*").write.mode("overwrite").parquet(out + ".parquet")
    write_tsv(spark.read.parquet(out + ".parquet"), out)
    return spark.read.parquet(out + ".parquet").select(
        *dims.DATASET_STAGED, F.struct("src", "k1", "k2").alias("merge_order")
    )


def merge_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row per accession over the GEO-annotated then the API-imported rows."""
    return _merged(spark, Inputs(spark, tables_dir)).drop("merge_order")


def load_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial load of the dataset table from the merged rows."""
    src = Inputs(spark, tables_dir)
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    catalog.reload(dims.number_datasets(_merged(spark, src)), "dataset")
    return catalog.read("dataset")


def scan_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage GEO rows as one TSV file and API rows as several with shuffled column
    orders, then read them all back aligned by header name."""
    src = Inputs(spark, tables_dir)
    staged = fresh_dir(spark, "staged")
    geo = dims.geo_dataset_rows(src.analysis_uploads, src.geo_search, src.geo_summary)
    write_tsv(geo.select(*dims.DATASET_STAGED), f"{staged}/geo", single_file=True)
    api = dims.api_dataset_rows(src.api_pages).select(*dims.DATASET_STAGED)
    orders = [
        dims.DATASET_STAGED,
        list(reversed(dims.DATASET_STAGED)),
        dims.DATASET_STAGED[2:] + dims.DATASET_STAGED[:2],
    ]
    # Spread the API rows over three files whose headers list the columns differently.
    bucket = F.pmod(F.xxhash64(*dims.DATASET_STAGED), F.lit(len(orders)))
    for i, cols in enumerate(orders):
        write_tsv(api.where(bucket == i).select(*cols), f"{staged}/api-{i}", single_file=True)
    rows = scan_tsv_many(spark, [f"{staged}/geo"] + [f"{staged}/api-{i}" for i in range(len(orders))],
                         na_values=[""])
    folder = staged.rsplit("/", 1)[-1]
    source = F.when(F.col("source_path").contains(f"/{folder}/geo/"), F.lit("geo")).otherwise(F.lit("api"))
    return rows.select(
        source.alias("source"),
        *dims.DATASET_TEXT,
        F.col("repository_fk").cast("long").alias("repository_fk"),
    )


# ---------------------------------------------------------------- ingest


def _catalogued(src: Inputs) -> ingest.Catalogued:
    return ingest.Catalogued(
        tool_sheet=src.tool_sheet,
        datasets=src.dataset_catalog,
        analyses=src.analysis_catalog,
        terms=src.term_catalog,
        repositories=dims.repositories_from_pages(src.repository_pages),
        geo_search=src.geo_search,
        geo_summary=src.geo_summary,
    )


def _staged_ingest(spark: SparkSession, tables_dir: str, lower_keys: bool = True) -> str:
    src = Inputs(spark, tables_dir)
    changes = ingest.build_change_set(src.analysis_uploads, _catalogued(src), lower_keys)
    staged = fresh_dir(spark, "ingest")
    ingest.stage_change_set(changes, staged)
    return staged


def ingest_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload files rejected whole, with counts of unknown tools and bad metadata.

    Their rows are quarantined with their reasons under the shared folder.
    """
    src = Inputs(spark, tables_dir)
    return ingest.quarantine_uploads(src.analysis_uploads, src.tool_sheet, fresh_dir(spark, "quarantine"))


def resolve_upload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete upload row with its tool and dataset keys (null when unknown)."""
    src = Inputs(spark, tables_dir)
    rows = ingest.checked_rows(src.analysis_uploads, src.tool_sheet)
    keys = ingest.lowest_id_per_key(src.dataset_catalog, "dataset_accession",
                                    key_name="dataset_accession", out_id="dataset_fk")
    return rows.join(sized_broadcast(keys), "dataset_accession", "left").select(
        F.col("src_ord").cast("long"), F.col("tool_fk").cast("long"), F.col("dataset_fk").cast("long")
    )


def ingest_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship ingest: new canned-analysis rows from the accepted uploads (staged)."""
    return ingest.read_staged(spark, _staged_ingest(spark, tables_dir), "analyses")


def ingest_new_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessions of accepted uploads that the catalog lacks, registered and annotated."""
    return ingest.read_staged(spark, _staged_ingest(spark, tables_dir), "new_datasets")


def ingest_new_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata keys of accepted uploads matching no stored term, case-insensitively."""
    return ingest.read_staged(spark, _staged_ingest(spark, tables_dir), "new_terms")


def ingest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity-attribute-value rows of the accepted uploads' metadata, published after their
    analyses and terms."""
    return _publish(spark, tables_dir, True, times=1).read("canned_analysis_metadata")


def ingest_terms_keep_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New terms under case-keeping matching: capitalised keys never match stored names."""
    src = Inputs(spark, tables_dir)
    cat = _catalogued(src)
    checked = ingest.checked_rows(src.analysis_uploads, cat.tool_sheet)
    accepted = ingest.accepted_rows(checked, ingest.rejected_files(checked))
    pairs = accepted.select(
        F.col("src_ord").alias("canned_analysis_fk"),
        F.explode(ingest.metadata_pairs("metadata", lower_keys=False)).alias("p"),
    ).select("canned_analysis_fk", "p.name", "p.value")
    new_terms, _ = ingest.register_terms(pairs, cat.terms)
    return new_terms


def ingest_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one ingest, as one row, read from its staged change set."""
    src = Inputs(spark, tables_dir)
    staged = _staged_ingest(spark, tables_dir)
    names = ingest.CHANGE_TABLES + ["quarantine", "rejected_files", "lineage"]
    return ingest.load_report(src.analysis_uploads, {n: ingest.read_staged(spark, staged, n) for n in names})


def seed_catalog(spark: SparkSession, src: Inputs) -> Catalog:
    """A fresh catalog holding the existing dimension and fact tables as batch 0."""
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    empty = spark.createDataFrame([], "canned_analysis_fk long, term_fk long, value string")
    tables = {
        "tool": dims.conform_tools(src.tool_sheet),
        "repository": dims.repositories_from_pages(src.repository_pages),
        "dataset": src.dataset_catalog,
        "term": src.term_catalog,
        "canned_analysis": src.analysis_catalog,
        "canned_analysis_metadata": empty,
    }
    run_together([(lambda df=df, name=name: catalog.reload(df, name)) for name, df in tables.items()])
    return catalog


def _publish(spark: SparkSession, tables_dir: str, commit: bool, times: int, batch_id: int = 1) -> Catalog:
    src = Inputs(spark, tables_dir)
    catalog = seed_catalog(spark, src)
    changes = ingest.build_change_set(
        src.analysis_uploads, ingest.catalog_state(catalog, src.geo_search, src.geo_summary, batch_id))
    staged = fresh_dir(spark, "ingest")
    ingest.stage_change_set(changes, staged)
    for _ in range(times):
        ingest.publish_change_set(spark, catalog, staged, batch_id, commit=commit)
    return catalog


def publish_change_set(spark: SparkSession, tables_dir: str, commit: bool = True) -> DataFrame:
    """Publish one ingest to a catalog seeded with the existing tables; return the
    canned-analysis table as read back."""
    return _publish(spark, tables_dir, commit, times=1).read("canned_analysis")


def republish_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the same change set twice under one batch id; return the dataset table."""
    return _publish(spark, tables_dir, True, times=2).read("dataset")


# ---------------------------------------------------------------- schedules, loads, reports



def featured_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,500 analyses in seeded order, one a day from 2017-05-02; staged as TSV."""
    src = Inputs(spark, tables_dir)
    path = fresh_dir(spark, "staged") + "/featured-analysis"
    write_tsv(schedules.featured_analyses(src.analysis_catalog), path, single_file=True)
    return scan_tsv(spark, path, schema="canned_analysis_fk long, day date")


def featured_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,500 titled analysed datasets in seeded order, one a day from 2017-05-01; staged."""
    src = Inputs(spark, tables_dir)
    path = fresh_dir(spark, "staged") + "/featured-dataset"
    write_tsv(schedules.featured_datasets(src.analysis_catalog, src.dataset_catalog), path, single_file=True)
    return scan_tsv(spark, path, schema="dataset_fk long, day date")


def featured_datasets_draft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draft dataset schedule: no title filter, from 2017-05-02."""
    return schedules.featured_datasets_draft(Inputs(spark, tables_dir).analysis_catalog)


def featured_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every used tool once per round for 50 rounds, a week each from 2017-05-01; staged."""
    src = Inputs(spark, tables_dir)
    path = fresh_dir(spark, "staged") + "/featured-tool"
    write_tsv(schedules.featured_tools(src.analysis_catalog), path, single_file=True)
    return scan_tsv(spark, path, schema="tool_fk long, start_day date, end_day date")


def shuffle_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog analysis with its place in the seeded permutation."""
    return schedules.shuffle_positions(Inputs(spark, tables_dir).analysis_catalog)


def load_featured_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the three schedules as files and append each to the table its name gives."""
    src = Inputs(spark, tables_dir)
    staged = fresh_dir(spark, "staged")
    paths = loads.stage_schedules(
        {
            "featured-analysis": schedules.featured_analyses(src.analysis_catalog),
            "featured-dataset": schedules.featured_datasets(src.analysis_catalog, src.dataset_catalog),
            "featured-tool": schedules.featured_tools(src.analysis_catalog),
        },
        staged,
    )
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    return loads.load_featured(spark, catalog, paths, batch_id=1)


def load_processed_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the processed-dataset register to an empty development catalog."""
    catalog = Catalog(spark, fresh_dir(spark, "dev-catalog"))
    return loads.load_processed_datasets(catalog, Inputs(spark, tables_dir).processed_uploads, batch_id=1)


def load_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the development catalog's script table with the renumbered sheet."""
    catalog = Catalog(spark, fresh_dir(spark, "dev-catalog"))
    return loads.load_scripts(catalog, Inputs(spark, tables_dir).script_sheet)


def upload_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload file serialised as its JSON upload payload."""
    return loads.upload_payloads(Inputs(spark, tables_dir).analysis_uploads)


def tsv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploads written as TSV and read back."""
    return loads.tsv_round_trip(spark, Inputs(spark, tables_dir).analysis_uploads,
                                fresh_dir(spark, "staged") + "/uploads")


def orphan_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog analyses whose dataset or tool key points at no row."""
    src = Inputs(spark, tables_dir)
    return reports.orphan_analyses(src.analysis_catalog, src.dataset_catalog, src.tool_sheet)


def duplicate_catalog_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension names held by several rows, with the id lookups keep."""
    src = Inputs(spark, tables_dir)
    return reports.duplicate_catalog_names(src.tool_sheet, src.dataset_catalog, src.term_catalog)


def daily_upload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload files and rows per day on a gap-free calendar."""
    return reports.daily_upload_counts(Inputs(spark, tables_dir).analysis_uploads)


def upload_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day, with sketched distinct accessions and tools."""
    return reports.upload_counts_approx(Inputs(spark, tables_dir).analysis_uploads)


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the three dimensions into a fresh catalog, then run again to show that
    nothing is rewritten when inputs are unchanged."""
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    build_plan.build_catalog(spark, tables_dir, catalog)
    return build_plan.build_catalog(spark, tables_dir, catalog)


def build_featured_and_dev_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the featured schedules and the development tables into an empty catalog, then run
    again to show that nothing is appended twice when inputs are unchanged."""
    catalog = Catalog(spark, fresh_dir(spark, "dev-catalog"))
    build_plan.build_catalog(spark, tables_dir, catalog, tasks=build_plan.FEATURED_TASKS)
    return build_plan.build_catalog(spark, tables_dir, catalog, tasks=build_plan.FEATURED_TASKS)


def bootstrap_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an empty catalog from the raw inputs alone; return its analyses as loaded."""
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    build_plan.bootstrap_catalog(spark, tables_dir, catalog)
    return build_plan.loaded_analyses(catalog)


# ---------------------------------------------------------------- upkeep


def reload_datasets_keeping_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the dataset table of a catalog in use and move its analyses to the new ids."""
    src = Inputs(spark, tables_dir)
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    run_together([lambda: catalog.reload(src.dataset_catalog, "dataset"),
                  lambda: catalog.reload(src.analysis_catalog, "canned_analysis")])
    maintenance.reload_datasets(catalog, dims.number_datasets(_merged(spark, src)))
    return catalog.read("canned_analysis")


def refresh_dataset_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring all catalogued GEO datasets up to date with their latest stored responses."""
    src = Inputs(spark, tables_dir)
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    catalog.reload(src.dataset_catalog, "dataset")
    maintenance.refresh_annotations(catalog, src.geo_search, src.geo_summary)
    return catalog.read("dataset")


def sync_api_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring new and changed datasets of the stored API responses into the dataset table."""
    src = Inputs(spark, tables_dir)
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    catalog.reload(src.dataset_catalog, "dataset")
    maintenance.sync_api_datasets(catalog, src.api_pages)
    return catalog.read("dataset")


def merge_duplicate_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge repeated datasets and tools of a catalog in use; return the analyses with their new keys."""
    src = Inputs(spark, tables_dir)
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    run_together([lambda: catalog.reload(src.dataset_catalog, "dataset"),
                  lambda: catalog.reload(dims.conform_tools(src.tool_sheet), "tool"),
                  lambda: catalog.reload(src.analysis_catalog, "canned_analysis")])
    maintenance.merge_dimension_duplicates(catalog)
    return catalog.read("canned_analysis")


def merge_duplicate_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove analyses loaded more than once from the published catalog; return what was merged."""
    return maintenance.merge_duplicates(_publish(spark, tables_dir, True, times=1))


def export_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the published catalog as gzipped JSON lines, one document per analysis, and read them back."""
    path = fresh_dir(spark, "search-documents")
    maintenance.search_documents(_publish(spark, tables_dir, True, times=1)).write.json(path, compression="gzip")
    return spark.read.schema(maintenance.SEARCH_DOCUMENT).json(path)
