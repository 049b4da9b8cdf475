"""Stored responses of the dataset API: ``{"results": {"documents": [...]}}`` bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.metadata import quote_numbers, unquote_numbers

STRING_MARK = "\ue001"
"""Private-use character put before the text of every string, keys included.

The reader gives strings and objects alike as text; the mark tells them apart.
"""

_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

BODY_SCHEMA = f"struct<`{STRING_MARK}results`: struct<`{STRING_MARK}documents`: array<string>>>"

ABSENT = "-"
"""Text written for a field the document does not have (explicit JSON null stays null)."""


def _as_written(value: Column) -> Column:
    return F.translate(unquote_numbers(value), STRING_MARK, "")


def flatten_documents(responses: DataFrame, fields: dict[str, str], keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per element of ``results.documents``, with its 0-based ``position`` and the response's columns ``keep``.

    ``fields`` maps output column -> document key.  An absent key gives '-', a JSON null
    gives null, a string its exact text and any other value its compact JSON text, numbers as
    written.  An element that is no object has no fields; it still gives its row.  A body
    without a documents array gives no rows.
    """
    marked = quote_numbers(F.regexp_replace("body", _STRING, f'"{STRING_MARK}$1"'))
    docs = responses.select(
        *keep,
        F.posexplode(F.from_json(marked, BODY_SCHEMA)[f"{STRING_MARK}results"][f"{STRING_MARK}documents"]).alias("position", "doc"),
    ).withColumn("doc", F.when(F.startswith("doc", F.lit("{")), F.from_json("doc", "map<string,string>")))
    cols = [
        F.when(F.map_contains_key("doc", STRING_MARK + key), _as_written(F.col("doc")[STRING_MARK + key])).otherwise(F.lit(ABSENT)).alias(out)
        for out, key in fields.items()
    ]
    return docs.select(*keep, F.col("position").cast("int").alias("position"), *cols)
