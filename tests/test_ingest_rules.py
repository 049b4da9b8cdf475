"""Ingest rules on small uploads built here: which rows are complete, which files are
rejected, and the strict mode that fails the batch instead."""

from __future__ import annotations

import datetime as dt

import pytest

from curatio.plans import ingest

UPLOAD_SCHEMA = (
    "src_ord long, source_file string, file_row int, received_at timestamp, dataset_accession string, "
    "tool_name string, canned_analysis_url string, metadata string, canned_analysis_title string, "
    "canned_analysis_description string, canned_analysis_preview_url string"
)
AT = dt.datetime(2020, 1, 1)


def _uploads(spark):
    # Made-up upload rows: a good file, a file with an unknown tool, a file with bad JSON,
    # and an incomplete row that is dropped without rejecting its file.
    rows = [
        (1, "good.tsv", 1, AT, "GSE1", "Enrichr", "u1", '{"Organism":"human"}', "t", "d", ""),
        (2, "good.tsv", 2, AT, "GSE1", "enrichr", "u2", "{}", "", "d", "p"),
        (3, "good.tsv", 3, AT, "GSE2", "Enrichr", None, "{}", "t", "d", "p"),
        (4, "tool.tsv", 1, AT, "GSE3", "Nonesuch", "u4", "{}", "t", "d", "p"),
        (5, "json.tsv", 1, AT, "GSE4", "Enrichr", "u5", '{"a":1} trailing', "t", "d", "p"),
        (6, "json.tsv", 2, AT, "GSE4", "Enrichr", "u6", "['single']", "t", "d", "p"),
    ]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def _tools(spark):
    return spark.createDataFrame([(7, "Enrichr")], "id long, name string")


def test_rejected_files_and_accepted_rows(spark):
    checked = ingest.checked_rows(_uploads(spark), _tools(spark))
    rejected = {r["source_file"]: (r["n_unknown_tools"], r["n_bad_metadata"], r["unknown_tools"])
                for r in ingest.rejected_files(checked).collect()}
    assert rejected == {"tool.tsv": (1, 0, ["Nonesuch"]), "json.tsv": (0, 2, [])}
    accepted = ingest.accepted_rows(checked, ingest.rejected_files(checked))
    assert sorted((r["src_ord"], r["tool_fk"]) for r in accepted.collect()) == [(1, 7), (2, 7)]


def test_strict_mode_names_unknown_tools(spark):
    checked = ingest.checked_rows(_uploads(spark), _tools(spark))
    with pytest.raises(ingest.IngestValidationError, match="unknown tools: Nonesuch"):
        ingest.require_valid_files(ingest.rejected_files(checked))


def test_missing_column_is_reported_before_work(spark):
    with pytest.raises(ingest.IngestValidationError, match="missing: metadata"):
        ingest.require_columns(_uploads(spark).drop("metadata"))


def test_broadcast_only_below_the_row_bound(spark):
    from curatio.operators.lookup import sized_broadcast

    small = spark.range(5)
    assert "broadcast" in small.join(sized_broadcast(small, max_rows=5), "id")._jdf.queryExecution() \
        .analyzed().toString().lower()
    unmarked = small.join(sized_broadcast(small, max_rows=4), "id")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in unmarked.lower()
