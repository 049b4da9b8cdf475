"""Rows of the repository listing on saved HTML pages.

HTML is not XML, so Spark's XML functions cannot read it.  Each page is parsed on its
own by the standard library's ``html.parser`` inside ``mapInPandas``: pages are spread
over tasks by Spark and only a few rows of Python run per page.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "page_id long, row_pos int, name string, icon_src string, description string"


class _Cell:
    __slots__ = ("parts",)

    def __init__(self) -> None:
        self.parts: list[str] = []


class _Row:
    def __init__(self, pos: int):
        self.pos = pos
        self.link: _Cell | None = None  # first <a>
        self.link_open = 0
        self.img_attrs: dict[str, str | None] | None = None  # first <img>
        self.cells: list[_Cell] = []  # every <td>
        self.open_cells: list[_Cell] = []


class _FirstTableRows(HTMLParser):
    """Collects, for each ``tr`` of the first ``table``, its first link text, first image
    attributes and the texts of its ``td`` cells."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.table_depth = 0  # open tables, counting only the first one and those inside it
        self.first_done = False
        self.rows: list[_Row] = []
        self.open_rows: list[_Row] = []
        self.n_tr = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.first_done:
            return
        if tag == "table":
            self.table_depth += 1
            return
        if self.table_depth == 0:
            return
        if tag == "tr":
            row = _Row(self.n_tr)
            self.n_tr += 1
            self.rows.append(row)
            self.open_rows.append(row)
        elif not self.open_rows:
            return
        elif tag == "td":
            cell = _Cell()
            for row in self.open_rows:
                row.cells.append(cell)
                row.open_cells.append(cell)
        elif tag == "a":
            for row in self.open_rows:
                if row.link is None:
                    row.link = _Cell()
                    row.link_open = 1
                elif row.link_open:
                    row.link_open += 1
        elif tag == "img":
            for row in self.open_rows:
                if row.img_attrs is None:
                    row.img_attrs = dict(attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("img", "br", "hr", "input", "meta", "link"):
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.first_done or self.table_depth == 0:
            return
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                self.first_done = True
                self.open_rows.clear()
        elif tag == "tr" and self.open_rows:
            self.open_rows.pop()
        elif tag == "td":
            for row in self.open_rows:
                if row.open_cells:
                    row.open_cells.pop()
        elif tag == "a":
            for row in self.open_rows:
                if row.link_open:
                    row.link_open -= 1

    def handle_data(self, data: str) -> None:
        if self.first_done:
            return
        seen: set[int] = set()
        for row in self.open_rows:
            if row.link_open and row.link is not None:
                row.link.parts.append(data)
            for cell in row.open_cells:
                if id(cell) not in seen:
                    seen.add(id(cell))
                    cell.parts.append(data)


def listing_rows(html: str) -> list[tuple[int, str, str, str]]:
    """``(row_pos, name, icon_src, description)`` for every usable row of the first table.

    A row is usable when it has a link, a cell, and a first image with a ``src``.
    Text is kept exactly as decoded: no trimming or case folding.
    """
    parser = _FirstTableRows()
    parser.feed(html)
    parser.close()
    out = []
    for row in parser.rows:
        if row.link is None or not row.cells or row.img_attrs is None:
            continue
        src = row.img_attrs.get("src")
        if src is None:
            continue
        out.append((row.pos, "".join(row.link.parts), src, "".join(row.cells[-1].parts)))
    return out


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        records = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            for pos, name, src, desc in listing_rows(html):
                records.append((int(page_id), pos, name, src, desc))
        yield pd.DataFrame.from_records(
            records, columns=["page_id", "row_pos", "name", "icon_src", "description"]
        ).astype({"page_id": "int64", "row_pos": "int32"})


def extract_listing(pages: DataFrame) -> DataFrame:
    """One row per usable listing row of each page's first table."""
    return pages.select("page_id", "html").mapInPandas(_extract, LISTING_SCHEMA)
