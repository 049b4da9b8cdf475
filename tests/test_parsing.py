"""Parsers of stored responses and saved pages, checked against plain-Python versions.

The XML parsers are compared row for row with ``xml.etree.ElementTree`` over whole
tables, including truncated documents, external DTDs and repeated items.  The HTML
listing is checked on small pages built here, one per awkward case.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from curatio.sources.listing import extract_listing
from curatio.sources.responses import SUMMARY_FIELDS, parsed_search, parsed_summary
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _parse(text: str):
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def _search_expected(row: dict) -> tuple:
    doc = _parse(row["xml"])
    if doc is None:
        parsed, first_id, n_ids = False, None, None
    else:
        id_list = doc.find("IdList")
        ids = [] if id_list is None else id_list.findall("Id")
        parsed, n_ids = True, len(ids)
        first_id = (ids[0].text or "") if ids else None
    return (row["response_id"], row["dataset_accession"], row["fetched_at"], parsed, first_id, n_ids)


def _summary_expected(row: dict) -> tuple:
    doc = _parse(row["xml"])
    first = None if doc is None else doc.find("DocSum")
    if first is None:
        values = [False] + [None] * len(SUMMARY_FIELDS)
    else:
        items = first.findall("Item")
        values = [True]
        for name in SUMMARY_FIELDS.values():
            hits = [it for it in items if it.get("Name") == name]
            values.append((hits[-1].text or "") if hits else None)
    return (row["response_id"], row["geo_id"], row["fetched_at"], *values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_responses_match_elementtree(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    first_per_id = {r["response_id"]: r for r in _rows(tables, "geo_search")}
    expected = [_search_expected(r) for r in first_per_id.values()]
    got = parsed_search(spark.read.parquet(f"{tables}/geo_search.parquet"))
    assert got.columns == ["response_id", "dataset_accession", "fetched_at", "parsed", "first_id", "n_ids"]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_responses_match_elementtree(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = [_summary_expected(r) for r in _rows(tables, "geo_summary")]
    got = parsed_summary(spark.read.parquet(f"{tables}/geo_summary.parquet"))
    assert_same_rows(got, expected)


def test_search_edge_cases(spark):
    # Made-up responses for the test: empty list, two ids, no list, truncated, a DTD.
    docs = [
        (1, "<eSearchResult><IdList></IdList></eSearchResult>", (True, None, 0)),
        (2, "<eSearchResult><IdList><Id>7</Id><Id>8</Id></IdList></eSearchResult>", (True, "7", 2)),
        (3, "<eSearchResult><Count>0</Count></eSearchResult>", (True, None, 0)),
        (4, "<eSearchResult><IdList><Id>7</Id>", (False, None, None)),
        (5, '<?xml version="1.0"?>\n<!DOCTYPE eSearchResult PUBLIC "-//X//DTD x//EN" '
            '"https://dtd.example.org/x.dtd">\n<eSearchResult><IdList><Id>9</Id></IdList></eSearchResult>',
         (True, "9", 1)),
    ]
    df = spark.createDataFrame(
        [(i, f"GSE{i}", None, x) for i, x, _ in docs],
        "response_id long, dataset_accession string, fetched_at timestamp, xml string",
    )
    got = {r["response_id"]: (r["parsed"], r["first_id"], r["n_ids"]) for r in parsed_search(df).collect()}
    assert got == {i: want for i, _, want in docs}


def test_summary_edge_cases(spark):
    # Made-up summaries: empty and repeated titles, nested items, a second DocSum, entities.
    xml = (
        "<eSummaryResult><DocSum><Id>1</Id>"
        '<Item Name="title">first</Item><Item Name="title">second &amp; last</Item>'
        '<Item Name="summary"></Item>'
        '<Item Name="Samples" Type="List"><Item Name="taxon">nested</Item></Item>'
        "</DocSum>"
        '<DocSum><Item Name="taxon">later docsum</Item></DocSum></eSummaryResult>'
    )
    df = spark.createDataFrame([(1, "1", None, xml), (2, "2", None, "<eSummaryResult/>")],
                               "response_id long, geo_id string, fetched_at timestamp, xml string")
    rows = {r["response_id"]: r for r in parsed_summary(df).collect()}
    one = rows[1]
    assert (one["parsed"], one["title"], one["summary"], one["taxon"]) == (True, "second & last", "", None)
    assert rows[2]["parsed"] is False and rows[2]["title"] is None


def _page(body: str) -> str:
    return f"<html><body>{body}</body></html>"


def test_listing_rows_from_built_pages(spark):
    # Made-up listing pages: one row per case the extraction must handle.
    first_table = (
        "<table>"
        "<tr><th>Logo</th><th>Name</th><th>About</th></tr>"  # header: no a, td or img
        '<tr><td><img src="./img/a.png"></td><td><a href="#">Alpha</a></td><td> first\nrepo </td></tr>'
        '<tr><td></td><td><a href="#">No image</a></td><td>skipped</td></tr>'
        '<tr><td><img src="./b.png"></td><td>no link</td><td>skipped</td></tr>'
        '<tr><td><img alt="x"><img src="./c.png"></td><td><a>NoSrc</a></td><td>skipped</td></tr>'
        '<tr><td><img src="https://x.example.org/d.png"></td>'
        '<td><a href="#"> Gene&nbsp;Expression <b>Omnibus</b></a></td><td>a &amp; b</td></tr>'
        "</table>"
    )
    second_table = '<table><tr><td><img src="./z.png"></td><td><a>Ignored</a></td><td>x</td></tr></table>'
    pages = spark.createDataFrame([(10, _page(first_table + second_table))], "page_id long, html string")
    got = sorted(tuple(r) for r in extract_listing(pages).collect())
    assert got == [
        (10, 1, "Alpha", "./img/a.png", " first\nrepo "),
        (10, 5, " Gene\u00a0Expression Omnibus", "https://x.example.org/d.png", "a & b"),
    ]


def test_listing_of_stored_pages_is_well_formed(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/repository_pages.parquet")
    rows = extract_listing(pages).collect()
    assert rows, "the stored pages list repositories"
    keys = [(r["page_id"], r["row_pos"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["name"] is not None and r["icon_src"] is not None and r["description"] is not None
               for r in rows)
