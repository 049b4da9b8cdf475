"""Syncing and merging dimensions, and filling an empty catalog, against plain versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from curatio.plans import build, dimensions, ingest, maintenance, queries, schedules
from curatio.schemas import CANNED_ANALYSIS, DATASET, FEATURED_TOOL, TOOL
from curatio.sources.catalog import Catalog
from curatio.workspace import fresh_dir
from tests import brute
from tests.compare import as_bag, assert_same_rows
from tests.conftest import duck
from tests.test_maintenance import FOLDERS, Stopped, StoppingCatalog


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_api_datasets(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    fetched = {r["response_id"]: r["fetched_at"] for r in brute.rows(tables, "api_pages")}
    latest = {}
    for response, position, accession, *texts in sorted(brute.api_documents(tables), key=lambda d: (fetched[d[0]], d[0], d[1])):
        if accession not in (None, "", "-"):
            latest[_text(accession)] = [_text(t) for t in texts]
    stored = brute.rows(tables, "dataset_catalog")
    want = []
    for r in stored:
        row = list(r.values())
        if r["dataset_accession"] in latest and r["dataset_accession"][:3] not in ("GSE", "GDS"):
            row[2:5] = [old if new in (None, "", "-") else new for new, old in zip(latest[r["dataset_accession"]], row[2:5])]
            row[5] = 27
        want.append(tuple(row))
    highest = max(r["id"] for r in stored)
    new = sorted(latest.keys() - {r["dataset_accession"] for r in stored})
    want += [(highest + n, a, *[t or None for t in latest[a]], 27, dt.date(2017, 5, 22)) for n, a in enumerate(new, 1)]
    assert new
    assert_same_rows(queries.sync_api_datasets(spark, tables), want)


def _page(response_id, *documents):
    keys = ["datasetid", "datasetname", "description", "ldplink"]
    body = {"results": {"documents": [{k: v for k, v in zip(keys, d) if v != "absent"} for d in documents]}}
    return response_id, dt.datetime(2017, 1, 1 + response_id % 2), json.dumps(body)


def test_sync_of_built_rows(spark):
    """Made-up responses: the later fetch wins over the higher response id, and a second run changes nothing."""
    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    old = [(1, "A", "t", None, "u", 3, None), (5, "A", None, "d", None, None, None), (2, "GSE1", "t", "d", "u", 20, None),
           (3, "a", "t", "d", "u", 3, None)]
    catalog.reload(spark.createDataFrame(old, DATASET), "dataset")
    pages = spark.createDataFrame(
        [_page(1, ("A", "new", "", "absent"), ("GSE1", "x", "x", "x"), ("B", "first", "", "absent"), ("B", "", None, "absent")),
         _page(2, ("A", "older", "older", "older"), ("GSE2", "x", "x", "x"), ("", "x", "x", "x"), (None, "x", "x", "x"), ("absent", "x", "x", "x"))],
        "response_id long, fetched_at timestamp, body string")
    day = dimensions.LOAD_DATE
    want = [(1, "A", "new", None, "u", 27, None), (5, "A", "new", "d", None, 27, None), *old[2:],
            (6, "B", None, None, "-", 27, day), (7, "GSE2", "x", "x", "x", 27, day)]
    for _ in range(2):
        maintenance.sync_api_datasets(catalog, pages)
        assert_same_rows(Catalog(spark, catalog.root).read("dataset"), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_duplicate_dimensions(spark, data_root, folder):
    tables = f"{data_root}/{folder}"

    def kept(rows, key):
        first, out = {}, {}
        for r in sorted(rows, key=lambda r: r["id"]):
            out[r["id"]] = r["id"] if key(r) is None else first.setdefault(key(r), r["id"])
        return out

    datasets = kept(brute.rows(tables, "dataset_catalog"), lambda r: r["dataset_accession"])
    tools = kept(brute.rows(tables, "tool_sheet"), lambda r: r["name"] and r["name"].lower())
    want = [(r["id"], datasets.get(r["dataset_fk"], r["dataset_fk"]), tools.get(r["tool_fk"], r["tool_fk"]),
             *[r[c] for c in ingest.ANALYSIS_TEXT]) for r in brute.rows(tables, "analysis_catalog")]
    assert_same_rows(queries.merge_duplicate_dimensions(spark, tables), want)


def test_merge_of_built_rows_and_stops(spark):
    """Made-up tables: a stop at any table leaves all as they were; null names stay apart."""
    catalog = StoppingCatalog(spark, fresh_dir(spark, "catalog"))
    datasets = [(i, a, f"title {i}", None, None, None, None) for i, a in ((4, "A"), (2, "A"), (3, "a"), (7, None), (8, None))]
    tools = [(i, n, *[None] * 5) for i, n in ((1, "Enrichr"), (2, "ENRICHR"), (3, "Enrichr "), (4, None), (5, None))]
    analyses = [(i, d, t, "u", "t", "d", "p") for i, d, t in ((1, 4, 2), (2, 2, 1), (3, 99, 2), (4, None, None), (5, 8, 5))]
    day = dt.date(2017, 5, 1)
    catalog.reload(spark.createDataFrame(datasets, DATASET), "dataset")
    catalog.reload(spark.createDataFrame(tools, TOOL), "tool")
    catalog.reload(spark.createDataFrame(analyses, CANNED_ANALYSIS), "canned_analysis")
    catalog.append(spark.createDataFrame([(2, day, day), (3, day, day)], FEATURED_TOOL), "featured_tool", 1)
    names = ["dataset", "tool", "canned_analysis", "featured_tool"]

    def state():
        seen = Catalog(spark, catalog.root)
        return [{tuple(r)[:3] for r in seen.read(name).collect()} for name in names]

    before = state()
    for table in names:
        catalog.stop_at = table
        with pytest.raises(Stopped):
            maintenance.merge_dimension_duplicates(catalog)
        assert state() == before
    catalog.stop_at = ""
    for _ in range(2):
        maintenance.merge_dimension_duplicates(catalog)
        got = state()
        assert got[0] == {(i, a, f"title {i}") for i, a in ((2, "A"), (3, "a"), (7, None), (8, None))}
        assert {i for i, *_ in got[1]} == {1, 3, 4, 5}
        assert got[2] == {(1, 2, 1), (2, 2, 1), (3, 99, 1), (4, None, None), (5, 8, 5)}
        assert got[3] == {(1, day, day), (3, day, day)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_bootstrap(spark, data_root, folder):
    """The analyses equal an ingest, stated in SQL, into an empty catalog with freshly loaded datasets."""
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    datasets = queries.load_datasets(spark, tables).toPandas()
    con.register("loaded", datasets)
    con.execute("CREATE OR REPLACE VIEW dataset_catalog AS SELECT * FROM loaded WHERE dataset_accession IS NOT NULL")
    for table in ("analysis_catalog", "term_catalog"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet') WHERE false")
    analyses = con.execute(ingest.INGEST_ANALYSES_SQL).fetchall()
    metadata = Counter(r[0] for r in con.execute(ingest.INGEST_METADATA_SQL).fetchall())
    con.execute("CREATE TABLE new_analyses AS " + ingest.INGEST_ANALYSES_SQL)
    con.execute("CREATE OR REPLACE VIEW analysis_catalog AS SELECT * FROM new_analyses")
    days = defaultdict(lambda: None, con.execute(schedules.FEATURED_ANALYSES_SQL).fetchall())
    want = [(*r, metadata[r[0]], days[r[0]]) for r in analyses]

    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    build.bootstrap_catalog(spark, tables, catalog)
    assert_same_rows(build.loaded_analyses(catalog), want)
    assert as_bag(catalog.read("featured_tool").collect()) == as_bag(con.execute(schedules.FEATURED_TOOLS_SQL).fetchall())
    files = {r["source_file"] for r in ingest.read_staged(spark, f"{catalog.root}/_staged/1", "quarantine").collect()}
    assert files == {r[0] for r in con.execute(ingest.INGEST_REJECTED_FILES_SQL).fetchall()}
    build.bootstrap_catalog(spark, tables, Catalog(spark, catalog.root))
    assert_same_rows(build.loaded_analyses(Catalog(spark, catalog.root)), want)
