"""Declared schemas of the catalog tables.

``canned_analysis`` is the fact table; it points at ``tool`` and ``dataset``, ``dataset``
points at ``repository``, and ``canned_analysis_metadata`` links analyses to ``term``.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DateType()

TOOL = _schema(
    ("id", L),
    ("tool_name", S),
    ("tool_icon_url", S),
    ("tool_homepage_url", S),
    ("tool_description", S),
    ("tool_screenshot_url", S),
    ("date", D),
)
REPOSITORY = _schema(
    ("id", L),
    ("repository_name", S),
    ("repository_icon_url", S),
    ("repository_description", S),
    ("repository_homepage_url", S),
    ("date", D),
)
DATASET = _schema(
    ("id", L),
    ("dataset_accession", S),
    ("dataset_title", S),
    ("dataset_description", S),
    ("dataset_landing_url", S),
    ("repository_fk", L),
    ("date", D),
)
TERM = _schema(("id", L), ("term_name", S), ("term_description", S))
CANNED_ANALYSIS = _schema(
    ("id", L),
    ("dataset_fk", L),
    ("tool_fk", L),
    ("canned_analysis_url", S),
    ("canned_analysis_title", S),
    ("canned_analysis_description", S),
    ("canned_analysis_preview_url", S),
)
CANNED_ANALYSIS_METADATA = _schema(("canned_analysis_fk", L), ("term_fk", L), ("value", S))
FEATURED_ANALYSIS = _schema(("canned_analysis_fk", L), ("day", D))
FEATURED_DATASET = _schema(("dataset_fk", L), ("day", D))
FEATURED_TOOL = _schema(("tool_fk", L), ("start_day", D), ("end_day", D))

CATALOG = {
    "tool": TOOL,
    "repository": REPOSITORY,
    "dataset": DATASET,
    "term": TERM,
    "canned_analysis": CANNED_ANALYSIS,
    "canned_analysis_metadata": CANNED_ANALYSIS_METADATA,
    "featured_analysis": FEATURED_ANALYSIS,
    "featured_dataset": FEATURED_DATASET,
    "featured_tool": FEATURED_TOOL,
}
"""Tables with a declared schema; ``processed_dataset`` and ``script`` take their input's."""
