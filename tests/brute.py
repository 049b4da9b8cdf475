"""Plain-Python statements of what the dataset build and the upload payload compute.

They read the input tables with pyarrow and loop over rows; slow, but independent of
Spark, so the jobs can be compared with them on small tables.
"""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

GEO_URL = "https://www.ncbi.nlm.nih.gov/geo/query/acc.cgi?acc="


def rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _xml(text: str):
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def _latest(items: list[dict], key: str) -> dict:
    best: dict = {}
    for r in items:
        k = r[key]
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def _clean(text: str | None) -> str | None:
    if text is None:
        return None
    return "".join(ch for ch in text if ord(ch) < 128).replace('"', "'")


def _geo_lookup(acc: str, search: dict, summary: dict) -> tuple[str | None, str | None, dict]:
    """(failed step or None, search id, {item name: text}) of one GEO accession."""
    if acc not in search:
        return "no_search_response", None, {}
    doc = _xml(search[acc]["xml"])
    if doc is None:
        return "malformed_search", None, {}
    id_list = doc.find("IdList")
    ids = [] if id_list is None else id_list.findall("Id")
    if not ids:
        return "no_search_id", None, {}
    geo_id = ids[0].text or ""
    if geo_id not in summary:
        return "no_summary_response", geo_id, {}
    sdoc = _xml(summary[geo_id]["xml"])
    if sdoc is None:
        return "malformed_summary", geo_id, {}
    first = sdoc.find("DocSum")
    if first is None:
        return "no_docsum", geo_id, {}
    wanted = [it for it in first.findall("Item") if it.get("Name") in ("title", "summary")]
    if any(not it.text for it in wanted):
        return "empty_item", geo_id, {}
    return None, geo_id, {it.get("Name"): it.text for it in wanted}


def _upload_accessions(tables: str) -> set[str]:
    return {r["dataset_accession"] for r in rows(tables, "analysis_uploads")} - {None}


def geo_annotation(tables: str) -> dict[str, tuple]:
    """accession -> (title, description, landing_url) for every distinct upload accession."""
    search = _latest(rows(tables, "geo_search"), "dataset_accession")
    summary = _latest(rows(tables, "geo_summary"), "geo_id")
    out = {}
    for acc in _upload_accessions(tables):
        out[acc] = ("", "", "")
        if acc[:3] not in ("GSE", "GDS"):
            continue
        failed, _, values = _geo_lookup(acc, search, summary)
        if failed is None:
            out[acc] = (_clean(values.get("title")), _clean(values.get("summary")), GEO_URL + acc)
    return out


def geo_failures(tables: str) -> list[tuple]:
    """(accession, search id, failed step) for each GEO upload accession whose lookup fails."""
    search = _latest(rows(tables, "geo_search"), "dataset_accession")
    summary = _latest(rows(tables, "geo_summary"), "geo_id")
    out = []
    for acc in _upload_accessions(tables):
        if acc[:3] in ("GSE", "GDS"):
            failed, geo_id, _ = _geo_lookup(acc, search, summary)
            if failed is not None:
                out.append((acc, geo_id, failed))
    return out


def first_src_ord(tables: str) -> dict[str, int]:
    first: dict[str, int] = {}
    for r in rows(tables, "analysis_uploads"):
        a = r["dataset_accession"]
        if a is not None and (a not in first or r["src_ord"] < first[a]):
            first[a] = r["src_ord"]
    return first


def api_documents(tables: str) -> list[tuple]:
    """(response_id, position, accession, title, description, landing_url) per document.

    Non-string values stay decoded JSON here; compare them as JSON.
    """
    fields = ["datasetid", "datasetname", "description", "ldplink"]
    out = []
    for r in rows(tables, "api_pages"):
        try:
            body = json.loads(r["body"])
            docs = body["results"]["documents"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(docs, list):
            continue
        for pos, doc in enumerate(docs):
            out.append((r["response_id"], pos, *[doc[f] if f in doc else "-" for f in fields]))
    return out


def same_value(want, got) -> bool:
    """A string or null compares exactly; any other JSON value compares decoded."""
    if want is None or isinstance(want, str):
        return want == got
    return got is not None and json.loads(got) == want


def merged(tables: str) -> list[tuple]:
    """Kept rows in merge order: (accession, title, description, landing_url, repository_fk)."""
    first = first_src_ord(tables)
    geo = sorted(geo_annotation(tables).items(), key=lambda kv: first[kv[0]])
    ordered = [(acc, *vals, 20) for acc, vals in geo]
    ordered += [(d[2], d[3], d[4], d[5], 27) for d in sorted(api_documents(tables), key=lambda d: d[:2])]
    kept: dict = {}
    for row in ordered:
        row = tuple(None if v == "" else v for v in row[:4]) + (row[4],)
        if row[0] not in kept:
            kept[row[0]] = row
    return list(kept.values())


def upload_payloads(tables: str) -> dict[str, tuple[int, dict]]:
    columns = ["dataset_accession", "tool_name", "canned_analysis_url", "metadata",
               "canned_analysis_title", "canned_analysis_description", "canned_analysis_preview_url"]
    files: dict[str, list[dict]] = defaultdict(list)
    for r in rows(tables, "analysis_uploads"):
        files[r["source_file"]].append(r)
    return {
        f: (len(rs), {c: {str(r["file_row"] - 1): r[c] for r in rs} for c in columns})
        for f, rs in files.items()
    }
