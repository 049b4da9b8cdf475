"""Values and rows that parsing, staging and publishing must neither alter nor lose.

All inputs are made up for the tests, some of them broken on purpose.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from curatio.functions.metadata import metadata_pairs
from curatio.operators.lookup import sized_broadcast
from curatio.plans import ingest
from curatio.plans.reports import orphan_analyses
from curatio.sources.api import flatten_documents
from curatio.sources.catalog import Catalog
from curatio.sources.responses import parse_search, summary_doc, summary_fields
from curatio.sources.tsv import scan_tsv, write_tsv
from curatio.workspace import fresh_dir


def test_metadata_numbers_stay_as_written(spark):
    text = r'{"a": 1.50, "b": 1e5, "c": 0.30000000000000004441, "d": [1, 2.50], "e": "3.10 \" 4.0", "f": {"g": -1.0E+2}, "h1": true}'
    pairs = spark.createDataFrame([(text,)], "t string").select(metadata_pairs("t").alias("p")).first()["p"]
    assert {p["name"]: p["value"] for p in pairs} == {
        "a": "1.50", "b": "1e5", "c": "0.30000000000000004441", "d": "[1,2.50]", "e": '3.10 " 4.0', "f": '{"g":-1.0E+2}', "h1": "true"}


def test_long_metadata_text(spark):
    text = '{"long": "' + "x1 \\n" * 60_000 + '", "n": 2.0}'
    pairs = spark.createDataFrame([(text,)], "t string").select(metadata_pairs("t").alias("p")).first()["p"]
    assert {p["name"]: len(p["value"]) for p in pairs} == {"long": 240_000, "n": 3}


def test_every_api_document_gives_a_row(spark):
    body = '{"results": {"documents": [{"datasetid": "x", "n": 1}, 5, null, "text"]}}'
    rows = flatten_documents(spark.createDataFrame([(1, body)], "response_id long, body string"), {"id": "datasetid"}).collect()
    assert [(r["position"], r["id"]) for r in rows] == [(0, "x"), (1, "-"), (2, "-"), (3, "-")]


def test_staged_columns_match_by_header(spark):
    path = fresh_dir(spark, "staged")
    write_tsv(spark.createDataFrame([("2", 1)], "b string, a int"), path)
    assert [tuple(r) for r in scan_tsv(spark, path, schema="a int, b string").collect()] == [(1, "2")]
    row = scan_tsv(spark, path, schema="a int, b string", with_file=True).first()
    assert row["source_path"].endswith(".csv")


@pytest.mark.parametrize("name", ["dataset", "term", "canned_analysis", "canned_analysis_metadata"])
def test_empty_replay_removes_the_batch(spark, name):
    from curatio.schemas import CATALOG

    catalog = Catalog(spark, fresh_dir(spark, "catalog"))
    one = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in CATALOG[name].fields))
    catalog.reload(one, name)
    catalog.append(one, name, 7)
    assert catalog.read(name).count() == 2
    catalog.append(one.limit(0), name, 7)
    assert catalog.read(name, keep_batch=True).select("batch_id").collect() == [(0,)]


def test_rejected_rows_are_quarantined(spark):
    columns = "src_ord long, source_file string, file_row int, received_at timestamp, dataset_accession string, tool_name string, " \
              "canned_analysis_url string, metadata string, canned_analysis_title string, canned_analysis_description string, " \
              "canned_analysis_preview_url string"
    rows = [(1, "good", 1, None, "A", "t", "u", "{}", "", "", ""), (2, "bad", 1, None, "A", "none", "u", "{x", "", "", ""),
            (3, "bad", 2, None, "A", "t", "u", "{}", "", "", "")]
    folder = fresh_dir(spark, "quarantine")
    files = ingest.quarantine_uploads(spark.createDataFrame(rows, columns), spark.createDataFrame([(1, "T")], "id long, name string"), folder)
    assert [r["source_file"] for r in files.collect()] == ["bad"]
    kept = spark.read.parquet(folder).select("src_ord", "unknown_tool", "bad_metadata").collect()
    assert {tuple(r) for r in kept} == {(2, True, True), (3, False, False)}


@pytest.mark.parametrize("tail", ["", "\n<!-- c --> <?p i?>", "junk<", "<eSearchResult/>", "junk"])
@pytest.mark.parametrize("root", ["<eSearchResult><IdList><Id>1</Id></IdList></eSearchResult>", "<eSearchResult/>",
                                  "<?xml version='1.0'?><!-- <a> --><eSearchResult></eSearchResult>"])
def test_search_is_well_formed_to_the_end(spark, root, tail):
    try:
        ElementTree.fromstring(root + tail)
        want = True
    except ElementTree.ParseError:
        want = False
    got = spark.createDataFrame([(root + tail,)], "x string").select(parse_search("x")["parsed"].alias("p")).first()["p"]
    assert got is want


@pytest.mark.parametrize("text", ["  ", "a<!-- c -->b", " a ", "", "<![CDATA[<!-- kept --> x]]>", "&lt;b&gt;", "1 > 0"])
def test_summary_text_is_exact(spark, text):
    xml = f'<eSummaryResult><DocSum><Id>1</Id><Item Name="title" Type="String">{text}</Item></DocSum></eSummaryResult>'
    want = ElementTree.fromstring(xml).find("DocSum/Item").text
    fields = summary_fields(summary_doc("x"), {"title": "title"}, ["title"])
    row = spark.createDataFrame([(xml,)], "x string").select(fields.alias("s")).select("s.*").first()
    assert (row["parsed"], row["any_empty"], row["title"]) == (True, want is None, want or "")


def test_large_lookups_can_split_a_hot_key(spark):
    dim = spark.range(3000).selectExpr("id AS k").distinct()
    hot = spark.range(200_000).selectExpr("CASE WHEN id % 10 < 9 THEN 1 ELSE id % 3000 END AS k", "uuid() AS v")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = hot.repartition(16).join(sized_broadcast(dim, max_rows=10), "k", "left")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_orphans_keep_their_rule(spark):
    analyses = spark.createDataFrame([(1, 1, 1), (2, 9, 1), (3, 1, 9)], "id long, dataset_fk long, tool_fk long")
    ids = spark.createDataFrame([(1,), (1,)], "id long")
    assert {r["id"] for r in orphan_analyses(analyses, ids, ids).collect()} == {2, 3}


def test_api_values_as_written(spark):
    """A made-up response: numbers keep their digits, and a string that looks like an object is none."""
    body = r'''{"results": {"documents": [
        {"a": 1.50, "b": 1e5, "c": [1, 2.50, "3.10", {"x": -0.0}], "d": "5.50 \"q\" é"},
        "{\"a\": \"x\"}", 7, null, ["a"], {"a": null, "b": true, "c": "", "d": "{1.0}"}]}}'''
    rows = flatten_documents(spark.createDataFrame([(1, body), (2, "{"), (3, None)], "response_id long, body string"),
                             {c: c for c in "abcd"}).collect()
    none = ("-",) * 4
    assert [tuple(r)[1:] for r in sorted(rows)] == [
        (0, "1.50", "1e5", '[1,2.50,"3.10",{"x":-0.0}]', '5.50 "q" é'), (1, *none), (2, *none), (3, *none), (4, *none),
        (5, None, "true", "", "{1.0}")]


def test_root_whose_name_begins_another(spark):
    """Made-up responses: an element's name may begin with the root's, and text after the root is an error."""
    texts = ["<R><Rx>1</Rx><IdList><Id>5</Id></IdList></R>", "<R><IdList><Id>5</Id></IdList></R> <!-- </R> -->\n",
             "<R><Rx>1</Rx></R>x", "<R/>", "<R></R ><R></R>", "<a.b><IdList><Id>5</Id></IdList></a.b >"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, x string").select("n", parse_search("x")).orderBy("n").collect()
    assert [r["search"]["parsed"] for r in rows] == [True, True, False, True, False, True]
    assert [r["search"]["first_id"] for r in rows] == ["5", "5", None, None, None, "5"]
