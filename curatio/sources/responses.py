"""Stored responses of the GEO search and summary services, parsed with Spark's XML reader.

A search response holds ``IdList/Id``; a summary response holds ``DocSum`` elements whose
direct ``Item`` children carry a ``Name`` attribute and text.  ``from_xml`` decodes
entities, ignores a DOCTYPE without fetching anything, and reports a malformed document
in the corrupt-record column, which therefore doubles as the well-formedness flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_malformed",
    "mode": "PERMISSIVE",
}

# The corrupt-record column must come last in the schema.
SEARCH_SCHEMA = "IdList array<struct<Id: array<string>>>, _malformed string"
SUMMARY_SCHEMA = (
    "DocSum array<struct<Item: array<struct<_Name: string, _VALUE: string>>>>, _malformed string"
)

SUMMARY_FIELDS = {
    "accession": "Accession",
    "title": "title",
    "summary": "summary",
    "taxon": "taxon",
    "gds_type": "gdsType",
    "n_samples": "n_samples",
}
"""Output column -> ``Name`` attribute of the summary item it reads (case-sensitive)."""


ITEM_MARK = "\ue000"
"""Private-use character put before each item's text, so the reader keeps blank text."""

_COMMENTS = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->"
_ITEM_TAG = r"""(<Item\b(?:[^>"'/]|"[^"]*"|'[^']*')*+>)"""
_ROOT = r"<([A-Za-z_:][^\s/>]*)"
_BLANK_ITEM = r">\s+</Item|<!\[CDATA\["
_ASIDES = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"


def _ends_with_root(xml: Column) -> Column:
    """Whether nothing but blanks, comments and instructions follows the root element."""
    # Most texts end with the only closing tag of their first element, which is cheap to tell.
    trimmed = F.rtrim(xml, F.lit(" \t\r\n"))
    closing = F.concat(F.lit("</"), F.regexp_extract(xml, _ROOT, 1))
    plain = F.endswith(trimmed, F.concat(closing, F.lit(">"))) & (F.position(closing, trimmed) == F.length(trimmed) - F.length(closing))
    text = F.regexp_replace(xml, _ASIDES, "")
    end = F.regexp_instr(text, F.concat(F.lit(r"</\Q"), F.regexp_extract(text, _ROOT, 1), F.lit(r"\E\s*>")))
    rest = F.when(end > 0, F.regexp_replace(text.substr(end, F.length(text)), r"^</[^>]*>", "")).otherwise(
        F.regexp_replace(text, r"(?s)^.*?<[A-Za-z_:][^>]*/>", ""))
    return F.when(plain, F.lit(True)).otherwise(~rest.rlike(r"\S"))


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """The row with the greatest ``(fetched_at, response_id)`` for each non-null ``key``.

    The latest response is picked on the narrow columns, and only its row is fetched with the
    long ones.  A response logged more than once counts once.
    """
    latest = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("latest_key")).agg(
        F.max(F.struct("fetched_at", "response_id")).alias("latest"))
    rows = df.join(latest, (F.col(key) == F.col("latest_key"))
                   & F.struct("fetched_at", "response_id").eqNullSafe(F.col("latest")))
    once = F.row_number().over(Window.partitionBy(key).orderBy("response_id"))
    return rows.withColumn("nth", once).where("nth = 1").select(*df.columns)


def parse_search(xml: Column | str) -> Column:
    """``struct<parsed, first_id, n_ids>`` of a search response.

    first_id is the text of the first ``Id`` of the first ``IdList`` under the root; null
    when that list is absent or empty.  n_ids counts its ``Id`` elements (0 when absent).
    """
    text = F.col(xml) if isinstance(xml, str) else xml
    doc = F.from_xml(text, SEARCH_SCHEMA, XML_OPTIONS)
    parsed = doc["_malformed"].isNull() & _ends_with_root(text)
    ids = F.try_element_at(doc["IdList"], F.lit(1))["Id"]
    return F.struct(
        parsed.alias("parsed"),
        F.when(parsed, F.try_element_at(ids, F.lit(1))).alias("first_id"),
        F.when(parsed, F.coalesce(F.size(ids), F.lit(0)).cast("int")).alias("n_ids"),
    ).alias("search")


def _item_text(item: Column) -> Column:
    return F.translate(F.coalesce(item["_VALUE"], F.lit("")), ITEM_MARK, "")


def _last_item(items: Column, name: str) -> Column:
    """Text of the last item called ``name``: null when absent, '' when empty."""
    hits = F.filter(items, lambda it: it["_Name"] == F.lit(name))
    last = F.try_element_at(hits, F.lit(-1))
    return F.when(last.isNotNull(), _item_text(last))


def summary_doc(xml: Column | str) -> Column:
    """The parsed summary document; parse once and derive fields with :func:`summary_fields`."""
    text = F.col(xml) if isinstance(xml, str) else xml
    bare = F.when(F.contains(text, F.lit("<!--")), F.regexp_replace(text, _COMMENTS, "$1")).otherwise(text)
    # Only blank text needs the marks.
    marked = F.when(bare.rlike(_BLANK_ITEM), F.regexp_replace(bare, _ITEM_TAG, f"$1{ITEM_MARK}")).otherwise(bare)
    # Text after the root element is passed on as malformed; the reader would skip it.
    return F.from_xml(F.when(_ends_with_root(text), marked).otherwise(F.lit("<")), SUMMARY_SCHEMA, XML_OPTIONS)


def summary_fields(
    doc: Column, fields: dict[str, str] | None = None, empty_check: list[str] | None = None
) -> Column:
    """``struct<parsed, [any_empty], <field>...>`` of a parsed summary document.

    Only the first ``DocSum`` and only its direct ``Item`` children count.  parsed is
    false for malformed XML or a document without ``DocSum``; then every field is null.
    With ``empty_check``, any_empty says whether some item with one of those names,
    in any position, has no text.
    """
    fields = fields or SUMMARY_FIELDS
    first = F.try_element_at(doc["DocSum"], F.lit(1))
    parsed = doc["_malformed"].isNull() & first.isNotNull()
    items = F.coalesce(first["Item"], F.array().cast("array<struct<_Name: string, _VALUE: string>>"))
    out = [parsed.alias("parsed")]
    if empty_check:
        out.append(
            F.exists(items, lambda it: it["_Name"].isin(*empty_check) & (_item_text(it) == "")).alias(
                "any_empty"
            )
        )
    for alias, name in fields.items():
        out.append(F.when(parsed, _last_item(items, name)).alias(alias))
    return F.struct(*out)


def parsed_search(geo_search: DataFrame) -> DataFrame:
    """Every distinct stored search response, parsed."""
    return (
        geo_search.dropDuplicates(["response_id"])
        .select("response_id", "dataset_accession", "fetched_at", parse_search("xml"))
        .select("response_id", "dataset_accession", "fetched_at", "search.*")
    )


def parsed_summary(geo_summary: DataFrame) -> DataFrame:
    """Every stored summary response, parsed."""
    return (
        geo_summary.select("response_id", "geo_id", "fetched_at", summary_doc("xml").alias("doc"))
        .select("response_id", "geo_id", "fetched_at", summary_fields(F.col("doc")).alias("s"))
        .select("response_id", "geo_id", "fetched_at", "s.*")
    )
