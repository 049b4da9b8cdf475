"""Catalog health and upload activity reports.

Each report's exact result is also stated as SQL over the input tables (views named as
the tables), which the tests run in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.operators.lookup import sized_broadcast
from curatio.functions.text import lower_name
from curatio.plans.schedules import date_spine


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- orphans


def orphan_analyses(analyses: DataFrame, datasets: DataFrame, tools: DataFrame) -> DataFrame:
    """Analyses whose dataset or tool key points at no row.

    The id sets are deduplicated first, so each analysis gives at most one row; the
    joins broadcast them if they are small, and otherwise let Spark split a hot key.
    """
    ds = datasets.select(F.col("id").alias("dataset_fk")).distinct().withColumn("has_dataset", F.lit(True))
    tl = tools.select(F.col("id").alias("tool_fk")).distinct().withColumn("has_tool", F.lit(True))
    joined = analyses.select("id", "dataset_fk", "tool_fk").join(
        sized_broadcast(ds), "dataset_fk", "left").join(sized_broadcast(tl), "tool_fk", "left")
    return joined.select(
        "id",
        "dataset_fk",
        "tool_fk",
        F.col("has_dataset").isNull().alias("missing_dataset"),
        F.col("has_tool").isNull().alias("missing_tool"),
    ).where("missing_dataset OR missing_tool")


ORPHAN_ANALYSES_SQL = """
SELECT a.id, a.dataset_fk, a.tool_fk,
       a.dataset_fk NOT IN (SELECT id FROM dataset_catalog WHERE id IS NOT NULL) AS missing_dataset,
       a.tool_fk NOT IN (SELECT id FROM tool_sheet WHERE id IS NOT NULL) AS missing_tool
FROM analysis_catalog a
WHERE a.dataset_fk NOT IN (SELECT id FROM dataset_catalog WHERE id IS NOT NULL)
   OR a.tool_fk NOT IN (SELECT id FROM tool_sheet WHERE id IS NOT NULL)
"""


# ---------------------------------------------------------------- duplicate names


def _duplicates(dimension: str, df: DataFrame, name: F.Column) -> DataFrame:
    return (
        df.select(name.alias("name"), F.col("id"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("id").alias("kept_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_rows") >= 2)
        .select(F.lit(dimension).alias("dimension"), "name", "n_rows", "kept_id", "ids")
    )


def duplicate_catalog_names(tools: DataFrame, datasets: DataFrame, terms: DataFrame) -> DataFrame:
    """Names that several dimension rows share under the lookups' matching rules, with
    the lowest id (the one every lookup keeps) and all ids.  Only shared names are
    collected, so each list holds the ids of one repeated name."""
    parts = [
        _duplicates("tool", tools, lower_name("name")),
        _duplicates("dataset", datasets, F.col("dataset_accession")),
        _duplicates("term", terms, lower_name("term_name")),
    ]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_CATALOG_NAMES_SQL = """
WITH names AS (
  SELECT 'tool' AS dimension, lower(name) AS name, id FROM tool_sheet
  UNION ALL SELECT 'dataset', dataset_accession, id FROM dataset_catalog
  UNION ALL SELECT 'term', lower(term_name), id FROM term_catalog
)
SELECT dimension, name, count(*) AS n_rows, min(id) AS kept_id, list_sort(list(id)) AS ids
FROM names WHERE name IS NOT NULL
GROUP BY dimension, name HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- upload activity


def daily_upload_counts(uploads: DataFrame) -> DataFrame:
    """Files and rows received per UTC day, on a gap-free calendar from the first to the
    last receiving day (days without uploads count 0)."""
    per_day = uploads.select(utc_day("received_at").alias("day"), "source_file").groupBy("day").agg(
        F.count_distinct("source_file").alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(date_spine(F.col("lo"), F.col("hi"))).alias("day"))
    return calendar.join(per_day, "day", "left").select(
        "day",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


DAILY_UPLOAD_COUNTS_SQL = """
WITH per_day AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
         count(DISTINCT source_file) AS n_files, count(*) AS n_rows
  FROM analysis_uploads GROUP BY 1
), cal AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM per_day) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
)
SELECT cal.day, coalesce(p.n_files, 0) AS n_files, coalesce(p.n_rows, 0) AS n_rows
FROM cal LEFT JOIN per_day p USING (day)
"""

APPROX_RSD = 0.01
"""Relative standard deviation asked of the distinct-count sketches (HyperLogLog++)."""


def upload_counts_approx(uploads: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Rows per receiving day (exact) and sketched distinct accessions and tools.

    The sketches merge map-side, so a day holding most rows is no hot spot.  At a 1%
    standard error, the 5% tolerance is five deviations; small counts are near exact.
    """
    return uploads.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("dataset_accession", rsd).alias("approx_accessions"),
        F.approx_count_distinct(lower_name("tool_name"), rsd).alias("approx_tools"),
    )
