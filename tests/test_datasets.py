"""The dataset build and upload payloads, compared with the plain-Python versions in
``tests.brute`` over whole tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from curatio.plans import queries
from curatio.sources.responses import latest_per_key
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_geo_annotation(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = brute.geo_annotation(tables)
    got = queries.annotate_geo_datasets(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r["dataset_title"], r["dataset_description"], r["dataset_landing_url"]) == want[
            r["dataset_accession"]
        ], r["dataset_accession"]
        assert r["repository_fk"] == 20


@pytest.mark.parametrize("folder", FOLDERS)
def test_annotation_failures(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = brute.geo_failures(tables)
    assert want, "the stored responses include failing lookups"
    assert_same_rows(queries.annotation_failures(spark, tables), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stale_annotations(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    search = brute._latest(brute.rows(tables, "geo_search"), "dataset_accession")
    summary = brute._latest(brute.rows(tables, "geo_summary"), "geo_id")
    want = []
    for r in brute.rows(tables, "dataset_catalog"):
        acc = r["dataset_accession"]
        if acc is None or acc[:3] not in ("GSE", "GDS"):
            continue
        failed, _, values = brute._geo_lookup(acc, search, summary)
        if failed is not None:
            continue
        title, desc = brute._clean(values.get("title")), brute._clean(values.get("summary"))
        if (r["dataset_title"], r["dataset_description"]) != (title, desc):
            want.append((r["id"], acc, r["dataset_title"], title, r["dataset_description"], desc))
    assert want, "some stored annotations differ from the latest responses"
    assert_same_rows(queries.stale_annotations(spark, tables), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_api_import(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = {d[:2]: d[2:] for d in brute.api_documents(tables)}
    got = queries.import_api_datasets(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        expected = want[(r["response_id"], r["position"])]
        actual = (r["dataset_accession"], r["dataset_title"], r["dataset_description"], r["dataset_landing_url"])
        assert all(brute.same_value(w, g) for w, g in zip(expected, actual)), (expected, actual)
        assert r["repository_fk"] == 27


def _comparable(row: tuple) -> tuple:
    # Non-string JSON values from the API come back as their JSON text.
    return tuple(v if v is None or isinstance(v, (str, int)) else json.dumps(v) for v in row)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_and_load(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = brute.merged(tables)
    loaded = queries.load_datasets(spark, tables).orderBy("id").collect()
    assert [r["id"] for r in loaded] == list(range(1, len(want) + 1))
    assert all(r["date"] == dt.date(2017, 5, 22) for r in loaded)
    for r, w in zip(loaded, want):
        got = (r["dataset_accession"], r["dataset_title"], r["dataset_description"],
               r["dataset_landing_url"], r["repository_fk"])
        assert all(brute.same_value(a, b) if not isinstance(a, int) else a == b
                   for a, b in zip(w, got)), (w, got)
    merged = queries.merge_datasets(spark, tables)
    assert merged.count() == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_payload(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = brute.upload_payloads(tables)
    got = queries.upload_payload(spark, tables).collect()
    assert {r["source_file"] for r in got} == set(want)
    for r in got:
        n, payload = want[r["source_file"]]
        assert r["n_rows"] == n
        assert json.loads(r["payload"]) == payload


def test_latest_response_is_picked_without_aggregating_xml(spark):
    at = "timestamp'2020-01-0{}'"
    rows = [("'a'", 1, at.format(1), "'old'"), ("'a'", 2, at.format(2), "'new'"), ("'a'", 2, at.format(2), "'new'"),
            ("'b'", 4, "null", "'undated'"), ("null", 5, at.format(3), "'no key'"), ("'c'", 6, at.format(1), "null")]
    values = ", ".join(f"({k}, {i}L, {t}, {x})" for k, i, t, x in rows)
    logged = spark.sql(f"SELECT * FROM VALUES {values} AS t(k, response_id, fetched_at, xml)")
    latest = latest_per_key(logged, "k")
    assert sorted((r["k"], r["response_id"], r["xml"]) for r in latest.collect()) == [
        ("a", 2, "new"), ("b", 4, "undated"), ("c", 6, None)]
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "xml" in line]
