"""Dimension builds: tools, repositories and datasets.

The dataset dimension is assembled from two sources.  GEO accessions used by uploads are
annotated from stored search and summary responses; dataset-API responses are flattened.
Both are staged, merged (first row per accession wins) and numbered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import (
    GEO_REPOSITORY_NAME,
    clean_annotation,
    is_geo,
    landing_url,
    rewrite_icon_url,
)
from curatio.operators.numbering import assign_ids, assign_ids_small
from curatio.sources.api import flatten_documents
from curatio.sources.listing import extract_listing
from curatio.sources.responses import latest_per_key, parse_search, summary_doc, summary_fields

LOAD_DATE = dt.date(2017, 5, 22)
"""Load date stamped on rows of the initial dimension loads."""

GEO_REPOSITORY_FK = 20
"""Repository key staged on GEO-annotated dataset rows."""

API_REPOSITORY_FK = 27
"""Repository key staged on dataset-API rows."""

DATASET_TEXT = ["dataset_accession", "dataset_title", "dataset_description", "dataset_landing_url"]
DATASET_STAGED = DATASET_TEXT + ["repository_fk"]

API_FIELDS = {
    "dataset_accession": "datasetid",
    "dataset_title": "datasetname",
    "dataset_description": "description",
    "dataset_landing_url": "ldplink",
}
"""Dataset column -> key of a dataset-API document."""


def _date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


# ---------------------------------------------------------------- tools


def conform_tools(sheet: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """The tool sheet as tool rows: four headers renamed, seven columns, the load date.

    Nothing is trimmed, shortened or de-duplicated; ids come from the sheet.
    """
    return sheet.select(
        F.col("id").cast("long").alias("id"),
        F.col("name").alias("tool_name"),
        F.col("icon_url").alias("tool_icon_url"),
        F.col("url").alias("tool_homepage_url"),
        F.col("description").alias("tool_description"),
        F.col("tool_screenshot_url"),
        _date(load_date).alias("date"),
    )


# ---------------------------------------------------------------- repositories


def repositories_from_pages(pages: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """One repository per listed name; a later listing row (page, then row order) wins.

    Ids number the names in code-point order.  The listing is hand-kept and small.
    """
    rows = extract_listing(pages)
    latest = rows.groupBy("name").agg(
        F.max_by(F.struct("icon_src", "description"), F.struct("page_id", "row_pos")).alias("r")
    )
    numbered = assign_ids_small(latest, ["name"])
    return numbered.select(
        F.col("id").cast("long").alias("id"),
        F.col("name").alias("repository_name"),
        rewrite_icon_url(F.col("r.icon_src")).alias("repository_icon_url"),
        F.col("r.description").alias("repository_description"),
        F.lit("").alias("repository_homepage_url"),
        _date(load_date).alias("date"),
    )


# ---------------------------------------------------------------- GEO annotation


def _resolve_responses(accessions: DataFrame, geo_search: DataFrame, geo_summary: DataFrame) -> DataFrame:
    """Each accession with its latest search id and the summary document it leads to.

    Only the wanted accessions' latest responses are parsed, after the joins.  Accessions
    without a search id match no summary and are spread by their own name, not put together.
    """
    wanted = geo_search.join(accessions.select("dataset_accession"), "dataset_accession", "left_semi")
    search = latest_per_key(wanted.select("dataset_accession", "response_id", "fetched_at", "xml"), "dataset_accession")
    parsed = parse_search("xml")
    search = search.select(
        "dataset_accession",
        parsed["first_id"].alias("geo_id"),
        parsed["parsed"].alias("search_parsed"),
        F.lit(True).alias("has_search"),
    )
    # Only summaries that a search leads to are shuffled with their text.
    led_to = geo_summary.join(search.select("geo_id").where("geo_id IS NOT NULL"), "geo_id", "left_semi")
    summary = latest_per_key(led_to.select("geo_id", "response_id", "fetched_at", "xml"), "geo_id")
    summary = summary.select(F.col("geo_id").alias("summary_id"), F.col("xml").alias("summary_xml"))
    found = F.col("geo_id").isNotNull()
    spread = F.when(found, F.col("geo_id")).otherwise(F.col("dataset_accession"))
    return (
        accessions.join(search, "dataset_accession", "left")
        .join(summary, found & (spread == F.col("summary_id")), "left")
        .withColumn("doc", F.when(F.col("summary_xml").isNotNull(), summary_doc("summary_xml")))
    )


def annotate_geo(accessions: DataFrame, geo_search: DataFrame, geo_summary: DataFrame) -> DataFrame:
    """Title, summary and landing URL of each accession, as the catalog stores them.

    GEO accessions (GSE/GDS) whose search id leads to a well-formed summary get cleaned
    text (ASCII only, double quotes folded) and the landing URL; an absent item gives
    null.  Any failure along the way, or an empty wanted item, gives '' in all three.
    Other accessions get '' as well.  repository_name is the GEO name for GEO keys.
    """
    resolved = _resolve_responses(accessions.select("dataset_accession").distinct(), geo_search, geo_summary)
    fields = summary_fields(F.col("doc"), {"title": "title", "summary": "summary"}, ["title", "summary"])
    s = resolved.withColumn("s", fields)
    geo = is_geo("dataset_accession")
    ok = geo & F.col("geo_id").isNotNull() & F.coalesce(F.col("s.parsed"), F.lit(False)) & ~F.col("s.any_empty")
    ok = F.coalesce(ok, F.lit(False))
    return s.select(
        "dataset_accession",
        F.when(ok, clean_annotation(F.col("s.title"))).otherwise(F.lit("")).alias("dataset_title"),
        F.when(ok, clean_annotation(F.col("s.summary"))).otherwise(F.lit("")).alias("dataset_description"),
        F.when(ok, landing_url("dataset_accession")).otherwise(F.lit("")).alias("dataset_landing_url"),
        F.when(geo, F.lit(GEO_REPOSITORY_NAME)).otherwise(F.lit("")).alias("repository_name"),
    )


ANNOTATION_STEPS = [
    "no_search_response",
    "malformed_search",
    "no_search_id",
    "no_summary_response",
    "malformed_summary",
    "no_docsum",
    "empty_item",
]
"""Why a GEO lookup failed, in the order the steps run; the first failing step is reported."""


def annotation_failures(accessions: DataFrame, geo_search: DataFrame, geo_summary: DataFrame) -> DataFrame:
    """``(dataset_accession, geo_id, failed_step)`` for each GEO accession whose lookup fails.

    These are the accessions :func:`annotate_geo` stores with blank title, description and
    landing URL; the report says which stored response to re-fetch or repair.  geo_id is
    the search id when one was found.
    """
    resolved = _resolve_responses(accessions.select("dataset_accession").distinct(), geo_search, geo_summary)
    fields = summary_fields(F.col("doc"), {"title": "title"}, ["title", "summary"])
    first_doc = F.try_element_at(F.col("doc")["DocSum"], F.lit(1))
    step = (
        F.when(F.col("has_search").isNull(), F.lit("no_search_response"))
        .when(~F.col("search_parsed"), F.lit("malformed_search"))
        .when(F.col("geo_id").isNull(), F.lit("no_search_id"))
        .when(F.col("summary_xml").isNull(), F.lit("no_summary_response"))
        .when(F.col("doc")["_malformed"].isNotNull(), F.lit("malformed_summary"))
        .when(first_doc.isNull(), F.lit("no_docsum"))
        .when(fields["any_empty"], F.lit("empty_item"))
    )
    return (
        resolved.where(is_geo("dataset_accession"))
        .select("dataset_accession", "geo_id", step.alias("failed_step"))
        .where(F.col("failed_step").isNotNull())
    )


def stale_annotations(datasets: DataFrame, geo_search: DataFrame, geo_summary: DataFrame) -> DataFrame:
    """Catalog GEO datasets whose stored title or description differs from the annotation
    their latest stored responses give now.

    Ingest never rewrites existing rows, so this is the worklist for a re-annotation.
    Only lookups that succeed are compared (failures are reported by
    :func:`annotation_failures`); null and text compare as different.  Each row of the
    catalog is checked on its own, so an accession held twice is checked twice.
    """
    fresh = annotate_geo(datasets.select("dataset_accession").where(F.col("dataset_accession").isNotNull()),
                         geo_search, geo_summary)
    ok = fresh.where(is_geo("dataset_accession") & (F.col("dataset_landing_url") != F.lit("")))
    joined = datasets.select(
        "id", "dataset_accession",
        F.col("dataset_title").alias("stored_title"), F.col("dataset_description").alias("stored_description"),
    ).join(ok.select("dataset_accession", F.col("dataset_title").alias("fresh_title"),
                     F.col("dataset_description").alias("fresh_description")), "dataset_accession")
    changed = ~F.col("stored_title").eqNullSafe(F.col("fresh_title")) | ~F.col("stored_description").eqNullSafe(
        F.col("fresh_description"))
    return joined.where(changed).select(
        F.col("id").cast("long").alias("id"), "dataset_accession", "stored_title", "fresh_title",
        "stored_description", "fresh_description",
    )


def annotate_full(accessions: DataFrame, geo_search: DataFrame, geo_summary: DataFrame) -> DataFrame:
    """Raw annotation of every accession, whatever its prefix: no cleaning, no fallback.

    ok is false without a search response whose first IdList has an Id, or without a
    well-formed summary response that has a DocSum; every other column is then null.
    Items are read raw (Unicode kept); absent or empty items give null.
    """
    resolved = _resolve_responses(accessions.select("dataset_accession").distinct(), geo_search, geo_summary)
    names = {"title": "title", "summary": "summary", "taxon": "taxon", "gds_type": "gdsType"}
    s = resolved.withColumn("s", summary_fields(F.col("doc"), names))
    ok = F.coalesce(F.col("geo_id").isNotNull() & F.col("s.parsed"), F.lit(False))
    return s.select(
        "dataset_accession",
        ok.alias("ok"),
        *[F.when(ok, F.nullif(F.col(f"s.{c}"), F.lit(""))).alias(c) for c in names],
        F.when(ok, landing_url("dataset_accession")).alias("dataset_landing_url"),
        F.when(ok, F.lit(GEO_REPOSITORY_NAME)).alias("repository_name"),
    )


def first_seen(uploads: DataFrame) -> DataFrame:
    """``(dataset_accession, first_src_ord)``: where each accession first occurs."""
    return (
        uploads.where(F.col("dataset_accession").isNotNull())
        .groupBy("dataset_accession")
        .agg(F.min("src_ord").alias("first_src_ord"))
    )


def geo_dataset_rows(uploads: DataFrame, geo_search: DataFrame, geo_summary: DataFrame) -> DataFrame:
    """Staged GEO rows: one per distinct accession of the uploads, repository key 20.

    ``first_src_ord`` keeps the first-seen order for the merge.
    """
    seen = first_seen(uploads)
    annotated = annotate_geo(seen, geo_search, geo_summary)
    return annotated.join(seen, "dataset_accession").select(
        *DATASET_TEXT,
        F.lit(GEO_REPOSITORY_FK).cast("long").alias("repository_fk"),
        "first_src_ord",
    )


# ---------------------------------------------------------------- dataset API


def api_dataset_rows(api_pages: DataFrame) -> DataFrame:
    """Staged dataset-API rows: one per document, repository key 27, '-' for absent fields."""
    flat = flatten_documents(api_pages, API_FIELDS)
    return flat.select(
        "response_id",
        "position",
        *DATASET_TEXT,
        F.lit(API_REPOSITORY_FK).cast("long").alias("repository_fk"),
    )


# ---------------------------------------------------------------- merge and load


def merge_dataset_rows(geo_rows: DataFrame, api_rows: DataFrame) -> DataFrame:
    """First row per accession over GEO rows (first-seen order) then API rows.

    '' in a text column counts as missing (null).  The first row is kept whole even when
    a later one is fuller.  A min-by aggregate combines map-side, so a hot accession is
    no skew.  ``merge_order`` is kept for numbering.
    """
    geo = geo_rows.select(
        *DATASET_STAGED,
        F.struct(F.lit(0).alias("src"), F.col("first_src_ord").cast("long").alias("k1"),
                 F.lit(0).cast("long").alias("k2")).alias("merge_order"),
    )
    api = api_rows.select(
        *DATASET_STAGED,
        F.struct(F.lit(1).alias("src"), F.col("response_id").cast("long").alias("k1"),
                 F.col("position").cast("long").alias("k2")).alias("merge_order"),
    )
    both = geo.unionByName(api).select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in DATASET_TEXT],
        F.col("repository_fk").cast("long").alias("repository_fk"),
        "merge_order",
    )
    payload = [c for c in DATASET_STAGED if c != "dataset_accession"]
    kept = both.groupBy("dataset_accession").agg(
        F.min_by(F.struct(*payload, "merge_order"), F.col("merge_order")).alias("r")
    )
    return kept.select("dataset_accession", *[F.col(f"r.{c}").alias(c) for c in payload], "r.merge_order")


def number_datasets(merged: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Dataset rows numbered 1..n in merge order and stamped with the load date."""
    numbered = assign_ids(merged, [F.col("merge_order")])
    return numbered.select(
        F.col("id").cast("long").alias("id"), *DATASET_STAGED, _date(load_date).alias("date")
    )


# ---------------------------------------------------------------- reference SQL
# The same result stated in SQL over the input tables (DuckDB dialect); tests compare.

LOAD_TOOLS_SQL = """
SELECT id, name AS tool_name, icon_url AS tool_icon_url, url AS tool_homepage_url,
       description AS tool_description, tool_screenshot_url, DATE '2017-05-22' AS date
FROM tool_sheet
"""
