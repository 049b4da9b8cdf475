"""Upkeep of a catalog in use, against plain-Python versions, and stops at every step."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curatio.plans import build, ingest, maintenance, queries
from curatio.sources.catalog import Catalog
from curatio.sources.tables import Inputs
from curatio.workspace import fresh_dir, materialize
from tests import brute
from tests.compare import as_bag, assert_same_rows

FOLDERS = ["sf0.001", "odd"]


class Stopped(Exception):
    pass


class StoppingCatalog(Catalog):
    """A catalog whose process ends instead of writing one of its tables."""

    stop_at = ""

    def append(self, df, name, batch_id):
        if name == self.stop_at:
            raise Stopped(name)
        super().append(df, name, batch_id)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reload_datasets(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    accession = {r["id"]: r["dataset_accession"] for r in brute.rows(tables, "dataset_catalog")}
    new = {row[0]: n + 1 for n, row in enumerate(brute.merged(tables))}
    want = [(r["id"], new.get(accession.get(r["dataset_fk"])), r["tool_fk"], *[r[c] for c in ingest.ANALYSIS_TEXT])
            for r in brute.rows(tables, "analysis_catalog")]
    assert_same_rows(queries.reload_datasets_keeping_analyses(spark, tables), want)


def test_stopped_reload_changes_nothing(spark):
    """Made-up tables: the process ends between the two new tables."""
    datasets = "id long, dataset_accession string, dataset_title string, dataset_description string, " \
               "dataset_landing_url string, repository_fk long, date date"
    old = spark.createDataFrame([(1, "A", *[None] * 5), (2, "B", *[None] * 5)], datasets)
    new = spark.createDataFrame([(1, "B", *[None] * 5), (2, "C", *[None] * 5)], datasets)
    analyses = spark.createDataFrame([(k, fk, 1, "u", "t", "d", "p") for k, fk in ((1, 1), (2, 2), (3, 9))],
                                     "id long, dataset_fk long, tool_fk long, " + ", ".join(f"{c} string" for c in ingest.ANALYSIS_TEXT))
    catalog = StoppingCatalog(spark, fresh_dir(spark, "catalog"))
    catalog.reload(old, "dataset")
    catalog.reload(analyses, "canned_analysis")

    def state():
        seen = Catalog(spark, catalog.root)
        return ({tuple(r)[:2] for r in seen.read("dataset").collect()}, {tuple(r)[:2] for r in seen.read("canned_analysis").collect()})

    before = state()
    for table in ("dataset", "canned_analysis"):
        catalog.stop_at = table
        with pytest.raises(Stopped):
            maintenance.reload_datasets(catalog, new)
        assert state() == before
    catalog.stop_at = ""
    maintenance.reload_datasets(catalog, new)
    assert state() == ({(1, "B"), (2, "C")}, {(1, None), (2, 1), (3, None)})
    catalog.reload(old, "dataset")  # a plain reload after that replaces the rows as ever
    assert state()[0] == before[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_annotations(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    search = brute._latest(brute.rows(tables, "geo_search"), "dataset_accession")
    summary = brute._latest(brute.rows(tables, "geo_summary"), "geo_id")
    want = []
    for r in brute.rows(tables, "dataset_catalog"):
        accession = r["dataset_accession"]
        if accession[:3] in ("GSE", "GDS"):
            failed, _, items = brute._geo_lookup(accession, search, summary)
            if not failed:
                for column, item in (("dataset_title", "title"), ("dataset_description", "summary")):
                    r[column] = r[column] if items.get(item) is None else brute._clean(items[item])
                r["dataset_landing_url"] = brute.GEO_URL + accession
        want.append(tuple(r.values()))
    got = queries.refresh_dataset_annotations(spark, tables)
    assert got.columns == list(brute.rows(tables, "dataset_catalog")[0])
    assert_same_rows(got, want)


@pytest.fixture(scope="module", params=FOLDERS)
def published(spark, data_root, request) -> tuple[str, Catalog]:
    tables = f"{data_root}/{request.param}"
    return tables, queries._publish(spark, tables, True, times=1)


def test_search_documents(spark, published):
    tables, catalog = published
    terms = {r["id"]: r["term_name"] for r in catalog.read("term").collect()}
    tools = {r["id"]: r["tool_name"] for r in catalog.read("tool").collect()}
    datasets = {r["id"]: tuple(r)[1:4] for r in catalog.read("dataset").collect()}
    metadata = defaultdict(list)
    for r in catalog.read("canned_analysis_metadata").collect():
        metadata[r["canned_analysis_fk"]].append((terms[r["term_fk"]], r["value"]))
    want = [(r["id"], *tuple(r)[3:], tools.get(r["tool_fk"]), *datasets.get(r["dataset_fk"], (None,) * 3),
             tuple(sorted(metadata[r["id"]], key=lambda m: m[0]))) for r in catalog.read("canned_analysis").collect()]
    documents = queries.export_search_documents(spark, tables)
    assert_same_rows(documents, want)
    assert all(f.endswith(".json.gz") for f in documents.inputFiles())
    assert any(metadata.values())


def test_merge_duplicates(spark, published):
    tables, catalog = published
    analyses, metadata = catalog.read("canned_analysis").collect(), catalog.read("canned_analysis_metadata").collect()
    pairs = defaultdict(set)
    for r in metadata:
        pairs[r["canned_analysis_fk"]].add((r["term_fk"], r["value"]))
    kept, want = {}, {}
    for r in sorted(analyses):
        first = kept.setdefault((tuple(r)[1:], frozenset(pairs[r["id"]])), r["id"])
        if first != r["id"]:
            want[r["id"]] = first
    assert dict(map(tuple, maintenance.merge_duplicates(catalog).collect())) == want and want
    again = Catalog(spark, catalog.root)
    assert as_bag(again.read("canned_analysis").collect()) == as_bag(r for r in analyses if r["id"] not in want)
    assert as_bag(again.read("canned_analysis_metadata").collect()) == as_bag(r for r in metadata if r["canned_analysis_fk"] not in want)
    assert maintenance.merge_duplicates(again).count() == 0
    # An id is never given twice, also when the rows with the highest ids are gone.
    highest = max(r["id"] for r in analyses)
    new, old = maintenance.rewrite_without(again, spark.createDataFrame([(highest,)], "id long"))
    again.finish(new, old)
    src = Inputs(spark, tables)
    state = ingest.catalog_state(again, src.geo_search, src.geo_summary)
    assert again.read("canned_analysis").where(f"id = {highest}").isEmpty()
    assert max(r["id"] for r in state.analyses.select("id").collect()) == highest
    with pytest.raises(ValueError, match="rewritten"):
        again.begin(1, ["canned_analysis"])


def test_duplicates_of_built_rows(spark):
    """Made-up analyses: nulls are equal, order and repeats of metadata don't matter, case and blanks do."""
    texts = ", ".join(f"{c} string" for c in ingest.ANALYSIS_TEXT)
    rows = [(1, None, 1, "u", "t", "d", ""), (2, None, 1, "u", "t", "d", ""), (3, None, 1, "u", "t", "d", None),
            (4, 1, 1, "u", "t", "d", ""), (5, 1, 1, "u", "t", "d", ""), (6, 1, 1, "u", "T", "d", ""), (7, 1, 1, "u", "t", "d", "")]
    metadata = [(4, 1, "x"), (4, 2, None), (5, 2, None), (5, 1, "x"), (5, 1, "x"), (7, 1, "x"), (7, 2, "")]
    got = maintenance.duplicate_analyses(spark.createDataFrame(rows, f"id long, dataset_fk long, tool_fk long, {texts}"),
                                         spark.createDataFrame(metadata, "canned_analysis_fk long, term_fk long, value string"))
    assert {tuple(r) for r in got.collect()} == {(2, 1), (5, 4)}


def test_numbering_leaves_uploads_in_place(spark, data_root):
    """New analyses are read from the checked uploads themselves, neither shuffled nor written again."""
    src = Inputs(spark, f"{data_root}/sf0.001")
    uploads = materialize(src.analysis_uploads.repartition(3), "uploads")
    numbered = ingest.number_analyses(uploads, queries._catalogued(src))
    assert set(uploads.inputFiles()) <= set(numbered.inputFiles())
    assert "rangepartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
    highest = src.analysis_catalog.agg({"id": "max"}).first()[0]
    assert [r["id"] - highest for r in numbered.orderBy("src_ord").collect()] == [*range(1, uploads.count() + 1)]


def test_stopped_changed_files_start_afresh(spark, data_root):
    """A delivery that stops half-way changes nothing for readers; the same call then does all of it."""
    src = Inputs(spark, f"{data_root}/sf0.001")
    names = ["dataset", "term", *maintenance.ANALYSIS_KEYS]
    # The first delivery lacks the last row of every file.
    last = src.analysis_uploads.groupBy("source_file").agg({"src_ord": "max"}).select("max(src_ord)")
    first = src.analysis_uploads.where(~F.col("src_ord").isin([r[0] for r in last.collect()]))

    def deliver(catalog, uploads, batch):
        assert maintenance.ingest_changed_files(catalog, uploads, src.geo_search, src.geo_summary, batch)

    def state(root):
        catalog = Catalog(spark, root)
        return {name: as_bag(catalog.read(name).collect()) for name in names}

    whole, stopped = queries.seed_catalog(spark, src), StoppingCatalog(spark, queries.seed_catalog(spark, src).root)
    for catalog in (whole, stopped):
        deliver(catalog, first, 1)
    before = state(whole.root)
    deliver(whole, src.analysis_uploads, 2)
    stopped.stop_at = "canned_analysis_metadata"
    with pytest.raises(Stopped):
        deliver(stopped, src.analysis_uploads, 2)
    assert state(stopped.root) == before
    deliver(Catalog(spark, stopped.root), src.analysis_uploads, 2)
    assert state(stopped.root) == state(whole.root) != before


def test_stopped_publish_is_finished(spark, data_root):
    tables = f"{data_root}/sf0.001"
    src = Inputs(spark, tables)
    staged = queries._staged_ingest(spark, tables)
    names = ["dataset", "term", "canned_analysis", "canned_analysis_metadata"]

    def state(root):
        catalog = Catalog(spark, root)
        return {name: as_bag(catalog.read(name).collect()) for name in names}

    whole = queries.seed_catalog(spark, src)
    assert not ingest.publish_change_set(spark, whole, staged, 1, commit=False)
    assert ingest.recover_publishes(whole) == []
    before = state(whole.root)
    ingest.publish_change_set(spark, whole, staged, 1)
    after = state(whole.root)
    assert before != after and ingest.recover_publishes(Catalog(spark, whole.root)) == []
    for table in ("dataset", "canned_analysis", "canned_analysis_metadata"):
        catalog = StoppingCatalog(spark, queries.seed_catalog(spark, src).root)
        catalog.stop_at = table
        with pytest.raises(Stopped):
            ingest.publish_change_set(spark, catalog, staged, 1)
        assert state(catalog.root) == before, "readers see a publish that isn't finished"
        assert ingest.recover_publishes(Catalog(spark, catalog.root)) == [1]
        assert state(catalog.root) == after
        assert ingest.recover_publishes(Catalog(spark, catalog.root)) == []


def test_featured_build_survives_stops(spark, data_root):
    """A run stops after each task, and once between a table's rows and their record."""
    tables = f"{data_root}/sf0.001"
    root = fresh_dir(spark, "catalog")
    for n in range(1, len(build.FEATURED_TASKS)):
        build.build_catalog(spark, tables, Catalog(spark, root), stop_after=1, tasks=build.FEATURED_TASKS)
    catalog = Catalog(spark, root)

    def load_and_stop(catalog, rows, table, batch_id):
        catalog.append(rows, table, batch_id)
        raise Stopped(table)

    processed = build.FEATURED_TASKS[3]
    stopping = [build.Task("processed_dataset", processed.inputs + ["script_sheet"], processed.build, load_and_stop)]
    with pytest.raises(Stopped):  # other inputs than before, so the task runs once more
        build.build_catalog(spark, tables, catalog, tasks=stopping)
    stopping[0].load = Catalog.append
    n = len(brute.rows(tables, "processed_uploads"))
    assert build.build_catalog(spark, tables, Catalog(spark, root), tasks=stopping).first()["n_rows"] == 2 * n
    counts = {r["table_name"]: r["n_rows"] for r in queries.build_featured_and_dev_tables(spark, tables).collect()}
    assert counts == {
        "featured_analysis": queries.featured_analyses(spark, tables).count(),
        "featured_dataset": queries.featured_datasets(spark, tables).count(),
        "featured_tool": queries.featured_tools(spark, tables).count(),
        "processed_dataset": n,
        "script": len(brute.rows(tables, "script_sheet")),
    }
