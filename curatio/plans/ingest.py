"""Ingest of uploaded canned analyses into the catalog.

An upload file holds rows of (accession, tool name, URLs, title, description, metadata
JSON).  Ingest turns accepted rows into a change set of four tables:

* new datasets  - accessions the catalog lacks, annotated from stored GEO responses;
* analyses      - one new canned-analysis row per accepted upload row;
* new terms     - metadata keys that match no stored term (case-insensitively);
* metadata      - one (analysis, term, value) row per distinct key of each analysis.

Rows missing any of the seven upload columns are dropped.  A file with an unknown tool
or invalid metadata JSON in any complete row is rejected whole and quarantined.  The
change set is staged (Parquet plus TSV review copies) before anything is published, and
publishing writes parents before children under one batch id, so a replay replaces
rather than duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions.metadata import is_json_object, metadata_pairs
from curatio.functions.text import (
    GEO_REPOSITORY_NAME,
    is_geo,
    lower_name,
    repository_key,
    strip_non_ascii,
)
from curatio.operators.lookup import lowest_id_per_key, sized_broadcast
from curatio.operators.numbering import assign_ids, assign_ids_in_place
from curatio.plans.actions import run_together
from curatio.plans.dimensions import annotate_geo
from curatio.sources.catalog import Catalog
from curatio.sources.tables import UPLOAD_COLUMNS
from curatio.sources.tsv import write_tsv
from curatio.workspace import materialize

ANALYSIS_TEXT = [
    "canned_analysis_url",
    "canned_analysis_title",
    "canned_analysis_description",
    "canned_analysis_preview_url",
]

LINEAGE_TABLE = "ingest_lineage"
"""Catalog table linking each published analysis to its upload row and file."""

CHANGE_TABLES = ["new_datasets", "analyses", "metadata", "new_terms"]
REJECTED_TABLES = ["quarantine", "rejected_files"]


class IngestValidationError(ValueError):
    """The upload batch cannot be ingested; nothing has been written."""


def require_columns(df: DataFrame, names: list[str] = UPLOAD_COLUMNS) -> None:
    """Raise before any work when an upload column is missing."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise IngestValidationError(
            "upload columns must include: " + ", ".join(names)
            + "; missing: " + ", ".join(missing)
            + "; found: " + ", ".join(df.columns)
        )


def complete_rows(uploads: DataFrame) -> DataFrame:
    """Rows with all seven upload columns present ('' counts as present)."""
    return uploads.na.drop(how="any", subset=UPLOAD_COLUMNS)


def scalar(df: DataFrame, expr: F.Column, default: int = 0) -> int:
    """A one-number aggregate, fetched to the driver (e.g. the current largest id)."""
    value = df.agg(expr.alias("v")).first()["v"]
    return default if value is None else int(value)


def tool_keys(tool_sheet: DataFrame) -> DataFrame:
    """``(tool_key, tool_fk)``: lowest sheet id per lower-cased tool name."""
    return lowest_id_per_key(tool_sheet, lower_name("name"), key_name="tool_key", out_id="tool_fk")


def checked_rows(uploads: DataFrame, tool_sheet: DataFrame) -> DataFrame:
    """Complete rows with their ``tool_fk`` (null when unknown) and ``metadata_ok``."""
    keys = sized_broadcast(tool_keys(tool_sheet))
    rows = complete_rows(uploads).withColumn("tool_key", lower_name("tool_name"))
    return (
        rows.join(keys, "tool_key", "left")
        .drop("tool_key")
        .withColumn("metadata_ok", is_json_object("metadata"))
    )


def rejected_files(checked: DataFrame) -> DataFrame:
    """One row per file with an unknown tool or invalid metadata in a complete row.

    Counting combines map-side per file; only distinct unknown names are gathered.
    """
    unknown = F.col("tool_fk").isNull()
    counts = checked.groupBy("source_file").agg(
        F.sum(unknown.cast("long")).alias("n_unknown_tools"),
        F.sum((~F.col("metadata_ok")).cast("long")).alias("n_bad_metadata"),
    )
    names = (
        checked.where(unknown)
        .select("source_file", "tool_name")
        .distinct()
        .groupBy("source_file")
        .agg(F.sort_array(F.collect_list("tool_name")).alias("unknown_tools"))
    )
    bad = counts.where((F.col("n_unknown_tools") > 0) | (F.col("n_bad_metadata") > 0))
    return bad.join(names, "source_file", "left").select(
        "source_file",
        "n_unknown_tools",
        "n_bad_metadata",
        F.coalesce("unknown_tools", F.array().cast("array<string>")).alias("unknown_tools"),
    )


def quarantined_rows(checked: DataFrame, rejected: DataFrame) -> DataFrame:
    """Complete rows of rejected files, each with its own reasons."""
    files = sized_broadcast(rejected.select("source_file"))
    return checked.join(files, "source_file", "left_semi").select(
        *[c for c in checked.columns if c not in ("tool_fk", "metadata_ok", "pairs")],
        F.col("tool_fk").isNull().alias("unknown_tool"),
        (~F.col("metadata_ok")).alias("bad_metadata"),
    )


def quarantine_uploads(uploads: DataFrame, tool_sheet: DataFrame, folder: str) -> DataFrame:
    """Write the rows of rejected files to ``folder`` with their reasons; returns the file list."""
    require_columns(uploads)
    checked = materialize(checked_rows(uploads, tool_sheet), "checked-uploads")
    rejected = materialize(rejected_files(checked), "rejected-files")
    quarantined_rows(checked, rejected).write.parquet(folder)
    return rejected


def accepted_rows(checked: DataFrame, rejected: DataFrame) -> DataFrame:
    """Complete rows of files that were not rejected.

    The rejected-file list is one row per file, so it is broadcast after a size check: a
    shuffle on ``source_file`` would put all rows of one large file into one task.
    """
    files = sized_broadcast(rejected.select("source_file"))
    return checked.join(files, "source_file", "left_anti").drop("metadata_ok")


@dataclass
class Catalogued:
    """The existing catalog an ingest resolves against."""

    tool_sheet: DataFrame
    datasets: DataFrame  # id, dataset_accession
    analyses: DataFrame  # id
    terms: DataFrame  # id, term_name
    repositories: DataFrame  # id, repository_name
    geo_search: DataFrame
    geo_summary: DataFrame


def catalog_state(catalog: Catalog, geo_search: DataFrame, geo_summary: DataFrame,
                  without_batch: int | None = None) -> Catalogued:
    """The catalog as an ingest should see it; a replayed batch leaves out its own rows.

    Removed analyses stay in, since only their ids are looked at and none is given again.
    """
    return Catalogued(
        tool_sheet=catalog.read("tool").select("id", F.col("tool_name").alias("name")),
        datasets=catalog.read("dataset", without_batch=without_batch),
        analyses=catalog.read("canned_analysis", without_batch=without_batch, with_retired=True),
        terms=catalog.read("term", without_batch=without_batch),
        repositories=catalog.read("repository"),
        geo_search=geo_search,
        geo_summary=geo_summary,
    )


@dataclass
class ChangeSet:
    rejected_files: DataFrame
    quarantine: DataFrame
    accepted: DataFrame
    new_datasets: DataFrame
    analyses: DataFrame
    new_terms: DataFrame
    metadata: DataFrame
    lineage: DataFrame | None = None  # id, src_ord, source_file, received_at, accession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def geo_repository_id(repositories: DataFrame) -> int | None:
    """Id of the repository whose normalised name is the GEO name (lowest if several)."""
    hits = repositories.where(repository_key("repository_name") == F.lit(GEO_REPOSITORY_NAME))
    value = hits.agg(F.min("id").alias("v")).first()["v"]
    return None if value is None else int(value)


def register_datasets(accepted: DataFrame, cat: Catalogued) -> tuple[DataFrame, DataFrame]:
    """New dataset rows for unseen accessions, and the accession -> dataset_fk map.

    New ids continue after the largest catalog id, in code-point order of accession.
    GEO accessions point at the GEO repository; others at none.  Existing rows are
    never changed.
    """
    existing = lowest_id_per_key(cat.datasets, "dataset_accession", key_name="dataset_accession",
                                 out_id="dataset_fk")
    used = accepted.select("dataset_accession").distinct()
    unseen = used.join(existing, "dataset_accession", "left_anti")
    start = scalar(cat.datasets, F.max("id"))
    geo_repo = geo_repository_id(cat.repositories)
    # Only names are numbered; the annotation runs once, when the new rows are written.
    numbered = assign_ids(unseen, ["dataset_accession"], offset=start)
    new_datasets = annotate_geo(numbered, cat.geo_search, cat.geo_summary).join(numbered, "dataset_accession").select(
        F.col("id").cast("long").alias("id"),
        "dataset_accession",
        "dataset_title",
        "dataset_description",
        "dataset_landing_url",
        F.when(is_geo("dataset_accession"), F.lit(geo_repo)).cast("long").alias("repository_fk"),
        F.lit(None).cast("date").alias("date"),
    )
    keys = existing.unionByName(numbered.select("dataset_accession", F.col("id").alias("dataset_fk")))
    return new_datasets, keys


ROWS_PER_RANGE = 1_000_000
"""Upload rows per numbering partition; rows carry text and metadata, so this bounds a
partition to the low GBs whatever the shuffle partition setting."""


def number_analyses(
    accepted: DataFrame, cat: Catalogued, order: list[str] | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Accepted rows with ``id`` = largest analysis id + rank in ``order`` (``src_ord``).

    Upload rows are wide; in their usual order they are numbered where they are.
    """
    highest = scalar(cat.analyses, F.max("id"))
    if order is None:
        return assign_ids_in_place(accepted, "src_ord", offset=highest, num_partitions=num_partitions)
    return assign_ids(accepted, order, offset=highest, num_partitions=num_partitions)


def analysis_rows(numbered: DataFrame, dataset_keys: DataFrame) -> DataFrame:
    """New canned-analysis rows; text columns lose their non-ASCII characters.

    ``dataset_keys`` should already be size-checked for broadcast (:func:`sized_broadcast`).
    """
    resolved = numbered.join(dataset_keys, "dataset_accession", "left")
    return resolved.select(
        F.col("id").cast("long").alias("id"),
        F.col("src_ord").cast("long").alias("src_ord"),
        F.col("dataset_fk").cast("long").alias("dataset_fk"),
        F.col("tool_fk").cast("long").alias("tool_fk"),
        *[strip_non_ascii(c).alias(c) for c in ANALYSIS_TEXT],
    )


def metadata_rows(numbered: DataFrame) -> DataFrame:
    """``(canned_analysis_fk, name, value)``: one row per distinct term name per analysis."""
    return numbered.select(F.col("id").alias("canned_analysis_fk"), F.explode("pairs").alias("p")).select(
        "canned_analysis_fk", "p.name", "p.value")


def register_terms(names: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New term rows for names matching no stored term, and the name -> term_fk map.

    Stored names match lower-cased.  New ids continue after the largest term id, in
    code-point order of name, with a blank description.
    """
    existing = lowest_id_per_key(terms, lower_name("term_name"), key_name="name", out_id="term_fk")
    unknown = names.select("name").distinct().join(existing, "name", "left_anti")
    start = scalar(terms, F.max("id"))
    new_terms = assign_ids(unknown, ["name"], offset=start).select(
        F.col("id").cast("long").alias("id"),
        F.col("name").alias("term_name"),
        F.lit("").alias("term_description"),
    )
    keys = existing.unionByName(new_terms.select(F.col("term_name").alias("name"), F.col("id").alias("term_fk")))
    return new_terms, keys


def require_valid_files(rejected: DataFrame, max_names: int = 20) -> None:
    """Raise when any file is rejected, naming up to ``max_names`` unknown tools and files.

    Tools are never created by an ingest; a strict load stops here, before anything is
    staged.  Only a bounded sample of names reaches the driver.
    """
    if rejected.isEmpty():
        return
    tools = (
        rejected.select(F.explode("unknown_tools").alias("tool")).distinct()
        .orderBy("tool").limit(max_names).collect()
    )
    files = rejected.select("source_file").orderBy("source_file").limit(max_names).collect()
    raise IngestValidationError(
        "upload files rejected: " + ", ".join(r["source_file"] for r in files)
        + "; unknown tools: " + (", ".join(r["tool"] for r in tools) or "none")
    )


def build_change_set(
    uploads: DataFrame, cat: Catalogued, lower_keys: bool = True, order: list[str] | None = None,
    strict: bool = False,
) -> ChangeSet:
    """The whole ingest as lazy frames; numbering steps checkpoint as they go.

    ``order`` ranks accepted rows for analysis ids (default: ``src_ord``).  With
    ``strict`` any rejected file fails the whole batch instead of being quarantined.
    """
    require_columns(uploads)
    # Every later step reads the checked rows; parse the metadata and resolve tools once.
    pairs = metadata_pairs("metadata", lower_keys)
    checked = materialize(checked_rows(uploads, cat.tool_sheet).withColumn("pairs", pairs), "ingest-checked")
    rejected = materialize(rejected_files(checked), "rejected-files")
    if strict:
        require_valid_files(rejected)
    # A count of materialised Parquet comes from file footers; it bounds the accepted rows.
    shuffle_parts = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(shuffle_parts, -(-checked.count() // ROWS_PER_RANGE))
    accepted = accepted_rows(checked, rejected).drop("metadata")
    # Datasets, analysis ids and terms are registered independently; their Spark jobs
    # run side by side.  Term names need only the accepted rows, not the new ids.
    names_only = accepted.select(F.explode("pairs.name").alias("name"))

    def sized_keys(registered: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
        rows, keys = registered
        return rows, sized_broadcast(keys)

    (new_datasets, dataset_keys), numbered, (new_terms, term_keys) = run_together([
        lambda: sized_keys(register_datasets(accepted, cat)),
        lambda: number_analyses(accepted, cat, order, ranges),
        lambda: sized_keys(register_terms(names_only, cat.terms)),
    ])
    analyses = analysis_rows(numbered, dataset_keys)
    metadata = metadata_rows(numbered).join(term_keys, "name", "left").select(
        "canned_analysis_fk", F.col("term_fk").cast("long").alias("term_fk"), "value"
    )
    return ChangeSet(
        rejected_files=rejected,
        quarantine=quarantined_rows(checked, rejected),
        accepted=accepted,
        new_datasets=new_datasets,
        analyses=analyses,
        new_terms=new_terms,
        metadata=metadata,
        lineage=numbered.select(
            F.col("id").cast("long").alias("id"), "src_ord", "source_file", "received_at", "dataset_accession"
        ),
    )


# ---------------------------------------------------------------- staging and publishing


def stage_tables(changes: ChangeSet, staged_dir: str, names: list[str]) -> None:
    """Write some tables of a change set as Parquet, side by side."""
    run_together([
        (lambda name=name: changes.table(name).write.mode("overwrite").parquet(f"{staged_dir}/{name}"))
        for name in names
    ])


def stage_change_set(changes: ChangeSet, staged_dir: str, review: bool = True) -> None:
    """Write the four change tables (Parquet), the quarantine, and gzipped TSV review copies."""
    lineage = [] if changes.lineage is None else ["lineage"]
    stage_tables(changes, staged_dir, [*CHANGE_TABLES, *REJECTED_TABLES, *lineage])
    if review:
        spark = changes.analyses.sparkSession
        run_together([
            (lambda name=name: write_tsv(spark.read.parquet(f"{staged_dir}/{name}"), f"{staged_dir}/review/{name}",
                                         compression="gzip"))
            for name in CHANGE_TABLES
        ])


def read_staged(spark: SparkSession, staged_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{staged_dir}/{name}")


PUBLISH_STEPS = [
    {"dataset": "new_datasets", "term": "new_terms"},
    {"canned_analysis": "analyses", LINEAGE_TABLE: "lineage"},
    {"canned_analysis_metadata": "metadata"},
]
"""Catalog table -> staged table, in the order of publishing: parents before children."""

PUBLISHED_TABLES = [table for step in PUBLISH_STEPS for table in step]


def append_staged(catalog: Catalog, staged_dir: str, batch_id: int, written: set[str] = frozenset()) -> None:
    """Append the staged tables that aren't ``written`` yet, and note each step once it is done."""
    for step in PUBLISH_STEPS:
        todo = {table: name for table, name in step.items() if table not in written}
        if not todo:
            continue
        run_together([
            (lambda table=table, name=name: catalog.append(read_staged(catalog.spark, staged_dir, name), table, batch_id))
            for table, name in todo.items()
        ])
        if step is not PUBLISH_STEPS[-1]:
            catalog.journal.add(event="written", batch=batch_id, tables=list(todo))


def append_changes(catalog: Catalog, changes: ChangeSet, batch_id: int) -> None:
    """Write a change set straight into the catalog as a begun batch, for loads that start afresh after a stop."""
    for step in PUBLISH_STEPS:
        run_together([
            (lambda table=table, name=name: catalog.append(changes.table(name), table, batch_id))
            for table, name in step.items()
        ])


def publish_change_set(
    spark: SparkSession, catalog: Catalog, staged_dir: str, batch_id: int, commit: bool = True
) -> bool:
    """Append the staged change set to the catalog as batch ``batch_id``.

    Datasets and terms go first, then analyses, then metadata.  Readers see the batch once all
    of it is written; after a stop, :func:`recover_publishes` finishes it.  With ``commit``
    false nothing is written.  Publishing the same batch again replaces that batch's rows in
    every table.
    """
    if not commit:
        return False
    if isinstance(catalog, Catalog):
        catalog.begin(batch_id, PUBLISHED_TABLES, staged=staged_dir)
        append_staged(catalog, staged_dir, batch_id)
        catalog.finish([batch_id])
    else:
        # A SQL database has no journal; its readers see each table as soon as it is written.
        for step in PUBLISH_STEPS:
            for table, name in step.items():
                if table != LINEAGE_TABLE:
                    catalog.append(read_staged(spark, staged_dir, name), table, batch_id)
    return True


def recover_publishes(catalog: Catalog) -> list[int]:
    """Finish every publish that stopped half-way, from what it had staged; returns their batches.

    Tables that were fully written are left as they are; the one that was being written is
    replaced.  Run it before the next ingest, which would otherwise number its rows without
    those still to come.
    """
    open_publishes: dict[int, tuple[str, set[str]]] = {}
    for r in catalog.journal.records():
        if r["event"] == "begin" and r.get("staged"):
            open_publishes[r["batch"]] = (r["staged"], set())
        elif r["event"] == "written" and r["batch"] in open_publishes:
            open_publishes[r["batch"]][1].update(r["tables"])
        elif r["event"] == "finish":
            open_publishes = {b: o for b, o in open_publishes.items() if b not in r["batches"]}
    for batch_id, (staged_dir, written) in open_publishes.items():
        append_staged(catalog, staged_dir, batch_id, written)
        catalog.finish([batch_id])
    return list(open_publishes)


# ---------------------------------------------------------------- load report

REPORT_COLUMNS = [
    "n_input_rows",
    "n_incomplete_rows",
    "n_rejected_files",
    "n_rejected_rows",
    "n_analyses",
    "n_tools",
    "n_datasets",
    "n_new_datasets",
    "n_terms",
    "n_new_terms",
    "n_metadata_rows",
]


def load_report(uploads: DataFrame, staged: dict[str, DataFrame]) -> DataFrame:
    """One row of counts for an ingest, from its staged change set.

    ``staged`` holds the staged tables by name (analyses, lineage, new_datasets,
    new_terms, metadata, quarantine, rejected_files); only the input and incomplete
    counts read the uploads, and only their seven upload columns.  Each count is its own
    small aggregate; the results are stacked and pivoted into one row inside the JVM.
    """
    def metric(name: str, df: DataFrame, expr: F.Column) -> DataFrame:
        return df.agg(expr.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")

    n = F.count(F.lit(1))
    incomplete = F.greatest(*[F.col(c).isNull() for c in UPLOAD_COLUMNS])
    parts = [
        uploads.agg(
            n.cast("long").alias("n_input_rows"), F.count_if(incomplete).cast("long").alias("n_incomplete_rows")
        ).select(F.expr("stack(2, 'n_input_rows', n_input_rows, 'n_incomplete_rows', n_incomplete_rows)")
                 .alias("metric", "value")),
        metric("n_rejected_files", staged["rejected_files"], n),
        metric("n_rejected_rows", staged["quarantine"], n),
        metric("n_analyses", staged["analyses"], n),
        metric("n_tools", staged["analyses"], F.count_distinct("tool_fk")),
        metric("n_datasets", staged["lineage"], F.count_distinct("dataset_accession")),
        metric("n_new_datasets", staged["new_datasets"], n),
        # Each distinct term name maps to exactly one term id.
        metric("n_terms", staged["metadata"], F.count_distinct("term_fk")),
        metric("n_new_terms", staged["new_terms"], n),
        metric("n_metadata_rows", staged["metadata"], n),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    wide = stacked.groupBy().pivot("metric", REPORT_COLUMNS).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in REPORT_COLUMNS])


# ---------------------------------------------------------------- reference SQL
# The same results stated in SQL over the input tables (DuckDB dialect); tests compare.

_ACCEPTED_SQL = r"""
WITH complete AS (
  SELECT * FROM analysis_uploads
  WHERE dataset_accession IS NOT NULL AND tool_name IS NOT NULL AND canned_analysis_url IS NOT NULL
    AND metadata IS NOT NULL AND canned_analysis_title IS NOT NULL
    AND canned_analysis_description IS NOT NULL AND canned_analysis_preview_url IS NOT NULL
), tool_keys AS (
  SELECT lower(name) AS k, min(id) AS fk FROM tool_sheet WHERE name IS NOT NULL GROUP BY 1
), checked AS (
  SELECT c.*, t.fk AS tool_fk,
         coalesce(json_valid(c.metadata) AND json_type(c.metadata) = 'OBJECT', false) AS metadata_ok
  FROM complete c LEFT JOIN tool_keys t ON lower(c.tool_name) = t.k
), rejected AS (
  SELECT source_file,
         count(*) FILTER (WHERE tool_fk IS NULL) AS n_unknown_tools,
         count(*) FILTER (WHERE NOT metadata_ok) AS n_bad_metadata,
         coalesce(list_sort(list(DISTINCT tool_name) FILTER (WHERE tool_fk IS NULL)), []) AS unknown_tools
  FROM checked GROUP BY source_file
  HAVING count(*) FILTER (WHERE tool_fk IS NULL) > 0 OR count(*) FILTER (WHERE NOT metadata_ok) > 0
), accepted AS (
  SELECT * FROM checked WHERE source_file NOT IN (SELECT source_file FROM rejected)
), numbered AS (
  SELECT *, (SELECT coalesce(max(id), 0) FROM analysis_catalog) + row_number() OVER (ORDER BY src_ord) AS id
  FROM accepted
), dataset_keys AS (
  SELECT dataset_accession AS k, min(id) AS fk FROM dataset_catalog GROUP BY 1
), new_dataset_keys AS (
  SELECT k, (SELECT coalesce(max(id), 0) FROM dataset_catalog) + row_number() OVER (ORDER BY k) AS fk
  FROM (SELECT DISTINCT dataset_accession AS k FROM accepted
        WHERE dataset_accession NOT IN (SELECT k FROM dataset_keys))
), all_dataset_keys AS (
  SELECT * FROM dataset_keys UNION ALL SELECT * FROM new_dataset_keys
), entries AS (
  SELECT n.id AS canned_analysis_fk, e.key AS raw_key, e.id AS pos,
         CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL
              ELSE CAST(e.value AS VARCHAR) END AS raw_value
  FROM numbered n, json_each(n.metadata) e
), term_keys AS (
  SELECT lower(term_name) AS k, min(id) AS fk FROM term_catalog GROUP BY 1
)"""

INGEST_REJECTED_FILES_SQL = _ACCEPTED_SQL + """
SELECT source_file, n_unknown_tools, n_bad_metadata, unknown_tools FROM rejected
"""

RESOLVE_UPLOAD_KEYS_SQL = _ACCEPTED_SQL + """
SELECT c.src_ord, c.tool_fk, d.fk AS dataset_fk
FROM checked c LEFT JOIN dataset_keys d ON c.dataset_accession = d.k
"""

INGEST_ANALYSES_SQL = _ACCEPTED_SQL + r"""
SELECT n.id, n.src_ord, d.fk AS dataset_fk, n.tool_fk,
       regexp_replace(n.canned_analysis_url, '[^\x00-\x7F]', '', 'g') AS canned_analysis_url,
       regexp_replace(n.canned_analysis_title, '[^\x00-\x7F]', '', 'g') AS canned_analysis_title,
       regexp_replace(n.canned_analysis_description, '[^\x00-\x7F]', '', 'g') AS canned_analysis_description,
       regexp_replace(n.canned_analysis_preview_url, '[^\x00-\x7F]', '', 'g') AS canned_analysis_preview_url
FROM numbered n LEFT JOIN all_dataset_keys d ON n.dataset_accession = d.k
"""

PUBLISH_CHANGE_SET_SQL = """
SELECT id, dataset_fk, tool_fk, canned_analysis_url, canned_analysis_title,
       canned_analysis_description, canned_analysis_preview_url FROM analysis_catalog
UNION ALL
SELECT id, dataset_fk, tool_fk, canned_analysis_url, canned_analysis_title,
       canned_analysis_description, canned_analysis_preview_url
FROM (""" + INGEST_ANALYSES_SQL + ")"

_NEW_TERMS_TAIL = r"""
, names AS (
  SELECT DISTINCT {name} AS name FROM entries
)
SELECT (SELECT coalesce(max(id), 0) FROM term_catalog) + row_number() OVER (ORDER BY name) AS id,
       name AS term_name, '' AS term_description
FROM names WHERE name NOT IN (SELECT k FROM term_keys)
"""

INGEST_NEW_TERMS_SQL = _ACCEPTED_SQL + _NEW_TERMS_TAIL.format(
    name=r"lower(regexp_replace(raw_key, '[^\x00-\x7F]', '', 'g'))"
)

INGEST_TERMS_KEEP_CASE_SQL = _ACCEPTED_SQL + _NEW_TERMS_TAIL.format(
    name=r"regexp_replace(raw_key, '[^\x00-\x7F]', '', 'g')"
)

INGEST_METADATA_SQL = _ACCEPTED_SQL + r"""
, named AS (
  SELECT canned_analysis_fk, lower(regexp_replace(raw_key, '[^\x00-\x7F]', '', 'g')) AS name, pos,
         regexp_replace(raw_value, '[^\x00-\x7F]', '', 'g') AS value
  FROM entries
), latest AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY canned_analysis_fk, name ORDER BY pos DESC) = 1
), new_terms AS (
  SELECT name AS k, (SELECT coalesce(max(id), 0) FROM term_catalog) + row_number() OVER (ORDER BY name) AS fk
  FROM (SELECT DISTINCT name FROM named) WHERE name NOT IN (SELECT k FROM term_keys)
)
SELECT l.canned_analysis_fk, coalesce(t.fk, nt.fk) AS term_fk, l.value
FROM latest l LEFT JOIN term_keys t ON l.name = t.k LEFT JOIN new_terms nt ON l.name = nt.k
"""

INGEST_LOAD_REPORT_SQL = _ACCEPTED_SQL + f"""
SELECT
  (SELECT count(*) FROM analysis_uploads) AS n_input_rows,
  (SELECT count(*) FROM analysis_uploads) - (SELECT count(*) FROM complete) AS n_incomplete_rows,
  (SELECT count(*) FROM rejected) AS n_rejected_files,
  (SELECT count(*) FROM checked WHERE source_file IN (SELECT source_file FROM rejected)) AS n_rejected_rows,
  (SELECT count(*) FROM accepted) AS n_analyses,
  (SELECT count(DISTINCT tool_fk) FROM accepted) AS n_tools,
  (SELECT count(DISTINCT dataset_accession) FROM accepted) AS n_datasets,
  (SELECT count(*) FROM new_dataset_keys) AS n_new_datasets,
  (SELECT count(DISTINCT lower(regexp_replace(raw_key, '[^\\x00-\\x7F]', '', 'g'))) FROM entries) AS n_terms,
  (SELECT count(*) FROM ({INGEST_NEW_TERMS_SQL})) AS n_new_terms,
  (SELECT count(*) FROM ({INGEST_METADATA_SQL})) AS n_metadata_rows
"""
