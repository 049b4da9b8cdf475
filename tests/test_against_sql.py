"""Each job whose result SQL can state is compared, row for row, with that SQL run in
DuckDB over the same input tables."""

from __future__ import annotations

import pytest

from curatio.plans import dimensions, ingest, loads, queries, reports, schedules
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("load_tools", queries.load_tools, dimensions.LOAD_TOOLS_SQL),
    ("ingest_rejected_files", queries.ingest_rejected_files, ingest.INGEST_REJECTED_FILES_SQL),
    ("resolve_upload_keys", queries.resolve_upload_keys, ingest.RESOLVE_UPLOAD_KEYS_SQL),
    ("ingest_analyses", queries.ingest_analyses, ingest.INGEST_ANALYSES_SQL),
    ("ingest_new_terms", queries.ingest_new_terms, ingest.INGEST_NEW_TERMS_SQL),
    ("ingest_terms_keep_case", queries.ingest_terms_keep_case, ingest.INGEST_TERMS_KEEP_CASE_SQL),
    ("ingest_metadata", queries.ingest_metadata, ingest.INGEST_METADATA_SQL),
    ("ingest_load_report", queries.ingest_load_report, ingest.INGEST_LOAD_REPORT_SQL),
    ("load_featured_tables", queries.load_featured_tables, loads.LOAD_FEATURED_TABLES_SQL),
    ("publish_change_set", queries.publish_change_set, ingest.PUBLISH_CHANGE_SET_SQL),
    ("load_scripts", queries.load_scripts, loads.LOAD_SCRIPTS_SQL),
    ("load_processed_datasets", queries.load_processed_datasets, loads.LOAD_PROCESSED_DATASETS_SQL),
    ("tsv_round_trip", queries.tsv_round_trip, loads.TSV_ROUND_TRIP_SQL),
    ("orphan_analyses", queries.orphan_analyses, reports.ORPHAN_ANALYSES_SQL),
    ("duplicate_catalog_names", queries.duplicate_catalog_names, reports.DUPLICATE_CATALOG_NAMES_SQL),
    ("daily_upload_counts", queries.daily_upload_counts, reports.DAILY_UPLOAD_COUNTS_SQL),
    ("featured_analyses", queries.featured_analyses, schedules.FEATURED_ANALYSES_SQL),
    ("featured_datasets", queries.featured_datasets, schedules.FEATURED_DATASETS_SQL),
    ("featured_datasets_draft", queries.featured_datasets_draft, schedules.FEATURED_DATASETS_DRAFT_SQL),
    ("featured_tools", queries.featured_tools, schedules.FEATURED_TOOLS_SQL),
    ("shuffle_analyses", queries.shuffle_analyses, schedules.SHUFFLE_ANALYSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    expected = duck(tables).execute(sql).fetchall()
    assert_same_rows(job(spark, tables), expected)
