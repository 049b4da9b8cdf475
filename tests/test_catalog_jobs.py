"""Catalog-level jobs: new datasets, load report, raw annotation, repositories, approximate
counts, publishing and replays, featured loads, mixed-header scans and the build ledger.

Expected values come from DuckDB over the input tables (the ingest's reference SQL), from
the plain-Python versions in ``tests.brute``, or from small inputs built here.
"""

from __future__ import annotations

import datetime as dt

import pytest

from curatio.plans import build as build_plan
from curatio.plans import ingest, queries, schedules
from curatio.sources.catalog import Catalog
from curatio.workspace import fresh_dir
from tests import brute
from tests.compare import assert_same_rows, as_bag
from tests.conftest import duck

FOLDERS = ["sf0.01", "odd"]


def _count(con, sql: str) -> int:
    return con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_datasets(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    accepted = ingest._ACCEPTED_SQL + " SELECT DISTINCT dataset_accession FROM accepted"
    unseen = sorted(
        a for (a,) in con.execute(
            f"SELECT dataset_accession FROM ({accepted}) "
            "WHERE dataset_accession NOT IN (SELECT dataset_accession FROM dataset_catalog)"
        ).fetchall()
    )
    start = con.execute("SELECT coalesce(max(id), 0) FROM dataset_catalog").fetchone()[0]
    repos = queries.load_repositories(spark, tables).collect()
    geo_ids = [r["id"] for r in repos
               if r["repository_name"].lower().replace("\u00a0", " ") == "gene expression omnibus"]
    geo_fk = min(geo_ids) if geo_ids else None
    notes = brute.geo_annotation(tables)
    expected = [
        (start + i + 1, a, *notes[a], geo_fk if a[:3] in ("GSE", "GDS") else None, None)
        for i, a in enumerate(unseen)
    ]
    assert_same_rows(queries.ingest_new_datasets(spark, tables), expected)


def test_load_report(spark, data_root):
    tables = f"{data_root}/odd"
    con = duck(tables)
    acc = ingest._ACCEPTED_SQL
    complete = ("SELECT * FROM analysis_uploads WHERE dataset_accession IS NOT NULL AND tool_name IS NOT NULL "
                "AND canned_analysis_url IS NOT NULL AND metadata IS NOT NULL AND canned_analysis_title IS NOT NULL "
                "AND canned_analysis_description IS NOT NULL AND canned_analysis_preview_url IS NOT NULL")
    n_input = _count(con, "SELECT * FROM analysis_uploads")
    want = {
        "n_input_rows": n_input,
        "n_incomplete_rows": n_input - _count(con, complete),
        "n_rejected_files": _count(con, ingest.INGEST_REJECTED_FILES_SQL),
        "n_rejected_rows": con.execute(acc + " SELECT count(*) FROM checked WHERE source_file IN "
                                             "(SELECT source_file FROM rejected)").fetchone()[0],
        "n_analyses": _count(con, ingest.INGEST_ANALYSES_SQL),
        "n_tools": con.execute(acc + " SELECT count(DISTINCT tool_fk) FROM accepted").fetchone()[0],
        "n_datasets": con.execute(acc + " SELECT count(DISTINCT dataset_accession) FROM accepted").fetchone()[0],
        "n_new_datasets": queries.ingest_new_datasets(spark, tables).count(),
        "n_terms": con.execute(f"SELECT count(DISTINCT term_fk) FROM ({ingest.INGEST_METADATA_SQL})").fetchone()[0],
        "n_new_terms": _count(con, ingest.INGEST_NEW_TERMS_SQL),
        "n_metadata_rows": _count(con, ingest.INGEST_METADATA_SQL),
    }
    rows = queries.ingest_load_report(spark, tables).collect()
    assert len(rows) == 1
    assert rows[0].asDict() == want


def test_raw_annotation(spark, data_root):
    tables = f"{data_root}/sf0.01"
    search = brute._latest(brute.rows(tables, "geo_search"), "dataset_accession")
    summary = brute._latest(brute.rows(tables, "geo_summary"), "geo_id")
    names = ["title", "summary", "taxon", "gdsType"]
    expected = []
    for acc in {r["dataset_accession"] for r in brute.rows(tables, "dataset_catalog")}:
        row = (acc, False) + (None,) * 6
        doc = brute._xml(search[acc]["xml"]) if acc in search else None
        ids = [] if doc is None or doc.find("IdList") is None else doc.find("IdList").findall("Id")
        sdoc = brute._xml(summary[ids[0].text or ""]["xml"]) if ids and (ids[0].text or "") in summary else None
        first = None if sdoc is None else sdoc.find("DocSum")
        if first is not None:
            items = first.findall("Item")
            values = []
            for n in names:
                hits = [it.text for it in items if it.get("Name") == n]
                values.append(hits[-1] or None if hits else None)
            row = (acc, True, *values, brute.GEO_URL + acc, "gene expression omnibus")
        expected.append(row)
    assert_same_rows(queries.annotate_accessions_full(spark, tables), expected)


def test_repositories_from_built_pages(spark):
    from curatio.plans.dimensions import repositories_from_pages

    def row(img, name, desc):
        return f'<tr><td><img src="{img}"></td><td><a href="#">{name}</a></td><td>{desc}</td></tr>'

    # Made-up pages: a name listed twice (the later row wins), relative icons, a no-break space.
    page1 = "<table><tr><th>x</th></tr>" + row("./a.png", "Beta", "old") + row("././c.png", "Zed&nbsp;Bank", "z") + "</table>"
    page2 = "<table>" + row("https://x.example.org/b.png", "Beta", "new") + row("./d.png", "alpha", "a") + "</table>"
    pages = spark.createDataFrame([(2, page2), (1, page1)], "page_id long, html string")
    got = [tuple(r) for r in repositories_from_pages(pages).orderBy("id").collect()]
    day = dt.date(2017, 5, 22)
    assert got == [
        (1, "Beta", "https://x.example.org/b.png", "new", "", day),
        (2, "Zed\u00a0Bank", "https://datamed.org/https://datamed.org/c.png", "z", "", day),
        (3, "alpha", "https://datamed.org/d.png", "a", "", day),
    ]


def test_approximate_counts_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = {
        d: (n, a, t)
        for d, n, a, t in duck(tables).execute(
            "SELECT CAST(timezone('UTC', received_at) AS DATE), count(*), count(DISTINCT dataset_accession), "
            "count(DISTINCT lower(tool_name)) FROM analysis_uploads GROUP BY 1"
        ).fetchall()
    }
    got = queries.upload_counts_approx(spark, tables).collect()
    assert {r["day"] for r in got} == set(exact)

    def close(est, true):
        return abs(est - true) <= (2 if true < 40 else 0.05 * true)

    for r in got:
        n, a, t = exact[r["day"]]
        assert r["n_rows"] == n
        assert close(r["approx_accessions"], a) and close(r["approx_tools"], t)


def test_publish_and_replay(spark, data_root):
    tables = f"{data_root}/odd"
    once = queries.publish_change_set(spark, tables)
    untouched = queries.publish_change_set(spark, tables, commit=False)
    catalog = brute.rows(tables, "analysis_catalog")
    assert untouched.count() == len(catalog)
    assert once.count() == len(catalog) + queries.ingest_analyses(spark, tables).count()

    twice = queries.republish_change_set(spark, tables)
    new = queries.ingest_new_datasets(spark, tables)
    existing = spark.read.parquet(f"{tables}/dataset_catalog.parquet")
    assert as_bag(twice.collect()) == as_bag(existing.collect()) + as_bag(new.collect())


def test_featured_tables(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = queries.load_featured_tables(spark, tables)
    src_analyses = spark.read.parquet(f"{tables}/analysis_catalog.parquet")
    src_datasets = spark.read.parquet(f"{tables}/dataset_catalog.parquet")
    expected = (
        [("featured_analysis", r[0], r[1], None) for r in schedules.featured_analyses(src_analyses).collect()]
        + [("featured_dataset", r[0], r[1], None)
           for r in schedules.featured_datasets(src_analyses, src_datasets).collect()]
        + [("featured_tool", r[0], r[1], r[2]) for r in schedules.featured_tools(src_analyses).collect()]
    )
    assert_same_rows(got, expected)


def test_scan_aligns_columns_by_name(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = queries.scan_staged_files(spark, tables)
    geo = queries.annotate_geo_datasets(spark, tables)
    api = queries.import_api_datasets(spark, tables)
    cols = ["dataset_accession", "dataset_title", "dataset_description", "dataset_landing_url"]

    def blank_to_null(df, source):
        return [(source, *[None if r[c] == "" else r[c] for c in cols], r["repository_fk"]) for r in df.collect()]

    assert_same_rows(got, blank_to_null(geo, "geo") + blank_to_null(api, "api"))


def test_build_ledger_skips_and_resumes(spark, data_root):
    tables = f"{data_root}/sf0.001"
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    partial = {r["table_name"]: r["n_rows"] for r in
               build_plan.build_catalog(spark, tables, catalog, stop_after=1).collect()}
    assert set(partial) == {"tool"}
    tool_files = sorted(spark.read.parquet(catalog.path("tool")).inputFiles())

    full = {r["table_name"]: r["n_rows"] for r in build_plan.build_catalog(spark, tables, catalog).collect()}
    assert sorted(spark.read.parquet(catalog.path("tool")).inputFiles()) == tool_files, "finished task redone"
    assert full == {
        "tool": queries.load_tools(spark, tables).count(),
        "repository": queries.load_repositories(spark, tables).count(),
        "dataset": queries.load_datasets(spark, tables).count(),
    }
    files = {t: sorted(spark.read.parquet(catalog.path(t)).inputFiles()) for t in full}
    again = {r["table_name"]: r["n_rows"] for r in build_plan.build_catalog(spark, tables, catalog).collect()}
    assert again == full
    assert {t: sorted(spark.read.parquet(catalog.path(t)).inputFiles()) for t in full} == files
