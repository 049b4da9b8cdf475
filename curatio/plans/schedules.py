"""Featured schedules: seeded random picks of analyses, datasets and tools, one per day
or week.

The order is a repeatable permutation: candidates sort by the lower-case hex MD5 of
``'{seed}:{round}:{key}'``, ties by key.  Spark and SQL engines compute the same MD5, so
a schedule does not depend on partitioning or engine.  Picking the first n is a top-k
(each task keeps its best n, one task merges them), never a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.operators.numbering import assign_ids

SEED = 42
N_FEATURED = 1500
ROUNDS = 50
ANALYSIS_START = dt.date(2017, 5, 2)
DATASET_START = dt.date(2017, 5, 1)
DRAFT_DATASET_START = dt.date(2017, 5, 2)
TOOL_START = dt.date(2017, 5, 1)
WEEK_DAYS = 7


class ScheduleTooShort(ValueError):
    """Fewer candidates than requested slots, with ``strict`` scheduling."""


def shuffle_key(key: Column | str, seed: int = SEED, round_: Column | int = 0) -> Column:
    """Sort key of a seeded shuffle: md5 of 'seed:round:key' in decimal text."""
    k = F.col(key) if isinstance(key, str) else key
    r = round_ if isinstance(round_, Column) else F.lit(round_)
    return F.md5(F.concat_ws(":", F.lit(seed).cast("string"), r.cast("string"), k.cast("string")))


def sample_n(candidates: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """The first ``n`` distinct keys in seeded order, with 0-based ``pos``.

    Fewer candidates give a shorter result.  Only n rows ever reach one task.
    """
    distinct = candidates.select(key).where(F.col(key).isNotNull()).distinct()
    top = distinct.withColumn("h", shuffle_key(key, seed)).orderBy("h", key).limit(n)
    # At most n rows: one small window is enough here.
    return top.withColumn("pos", F.row_number().over(Window.orderBy("h", key)) - 1).drop("h")


def daily(picks: DataFrame, key: str, out_key: str, start: dt.date, n: int, strict: bool = False) -> DataFrame:
    """One pick per day from ``start``; ``strict`` demands exactly n picks."""
    if strict:
        got = picks.count()
        if got < n:
            raise ScheduleTooShort(f"{got} candidates for {n} days")
    return picks.select(
        F.col(key).cast("long").alias(out_key),
        F.date_add(F.lit(start).cast("date"), F.col("pos").cast("int")).alias("day"),
    )


def featured_analyses(
    analyses: DataFrame, n: int = N_FEATURED, start: dt.date = ANALYSIS_START, seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """n analyses in seeded order, one a day from ``start``."""
    return daily(sample_n(analyses, "id", n, seed), "id", "canned_analysis_fk", start, n, strict)


def featured_datasets(
    analyses: DataFrame, datasets: DataFrame, n: int = N_FEATURED, start: dt.date = DATASET_START,
    seed: int = SEED, strict: bool = False,
) -> DataFrame:
    """n analysed datasets that have a title ('' counts), one a day from ``start``.

    Keys pointing at no dataset are left out.  Keys are made distinct (map-side) before
    the semi join, so a dataset with a large share of all analyses adds no skew.
    """
    titled = datasets.where(F.col("dataset_title").isNotNull()).select(F.col("id").alias("dataset_fk"))
    used = analyses.select("dataset_fk").distinct().join(titled, "dataset_fk", "left_semi")
    return daily(sample_n(used, "dataset_fk", n, seed), "dataset_fk", "dataset_fk", start, n, strict)


def featured_datasets_draft(
    analyses: DataFrame, n: int = N_FEATURED, start: dt.date = DRAFT_DATASET_START, seed: int = SEED,
) -> DataFrame:
    """The draft dataset schedule: every analysed dataset key, no title filter."""
    return daily(sample_n(analyses, "dataset_fk", n, seed), "dataset_fk", "dataset_fk", start, n)


def featured_tools(
    analyses: DataFrame, rounds: int = ROUNDS, start: dt.date = TOOL_START, seed: int = SEED
) -> DataFrame:
    """Every used tool once per round, a fresh seeded order each round, a week per slot.

    slot = round * n_tools + position; start_day = start + 7 * slot; end_day is a week
    later, which is the next slot's start.  Tools are few, so a round is a small group.
    """
    tools = analyses.select("tool_fk").where(F.col("tool_fk").isNotNull()).distinct()
    per_round = tools.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
    per_round = per_round.withColumn("h", shuffle_key("tool_fk", seed, F.col("round")))
    w = Window.partitionBy("round").orderBy("h", "tool_fk")
    n_tools = F.count(F.lit(1)).over(Window.partitionBy("round"))
    slots = per_round.select(
        "tool_fk",
        (F.col("round").cast("long") * n_tools + F.row_number().over(w) - 1).alias("slot"),
    )
    begin = F.date_add(F.lit(start).cast("date"), (F.col("slot") * WEEK_DAYS).cast("int"))
    return slots.select(
        F.col("tool_fk").cast("long").alias("tool_fk"),
        begin.alias("start_day"),
        F.date_add(begin, WEEK_DAYS).alias("end_day"),
    )


def shuffle_positions(analyses: DataFrame, seed: int = SEED) -> DataFrame:
    """Every distinct analysis id with its 0-based place in the seeded permutation.

    Computed with distributed contiguous numbering, so it scales with the catalog.
    """
    ids = analyses.select(F.col("id").alias("canned_analysis_fk")).where(F.col("canned_analysis_fk").isNotNull())
    keyed = ids.distinct().withColumn("h", shuffle_key("canned_analysis_fk", seed))
    numbered = assign_ids(keyed, ["h", "canned_analysis_fk"], id_col="position", offset=-1)
    return numbered.select("canned_analysis_fk", F.col("position").cast("long"))


def date_spine(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end`` inclusive; empty when end precedes start."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


# ---------------------------------------------------------------- reference SQL
# The same schedules stated in SQL over the input tables (DuckDB dialect); tests compare.

FEATURED_ANALYSES_SQL = """
SELECT id AS canned_analysis_fk,
       DATE '2017-05-02' + CAST(row_number() OVER (ORDER BY md5('42:0:' || id), id) - 1 AS INTEGER) AS day
FROM (SELECT DISTINCT id FROM analysis_catalog WHERE id IS NOT NULL)
QUALIFY row_number() OVER (ORDER BY md5('42:0:' || id), id) <= 1500
"""

FEATURED_DATASETS_SQL = """
SELECT dataset_fk,
       DATE '2017-05-01' + CAST(row_number() OVER (ORDER BY md5('42:0:' || dataset_fk), dataset_fk) - 1 AS INTEGER) AS day
FROM (SELECT DISTINCT a.dataset_fk FROM analysis_catalog a
      WHERE a.dataset_fk IN (SELECT id FROM dataset_catalog WHERE dataset_title IS NOT NULL))
QUALIFY row_number() OVER (ORDER BY md5('42:0:' || dataset_fk), dataset_fk) <= 1500
"""

FEATURED_DATASETS_DRAFT_SQL = """
SELECT dataset_fk,
       DATE '2017-05-02' + CAST(row_number() OVER (ORDER BY md5('42:0:' || dataset_fk), dataset_fk) - 1 AS INTEGER) AS day
FROM (SELECT DISTINCT dataset_fk FROM analysis_catalog WHERE dataset_fk IS NOT NULL)
QUALIFY row_number() OVER (ORDER BY md5('42:0:' || dataset_fk), dataset_fk) <= 1500
"""

FEATURED_TOOLS_SQL = """
WITH tools AS (SELECT DISTINCT tool_fk FROM analysis_catalog WHERE tool_fk IS NOT NULL),
n AS (SELECT count(*) AS n FROM tools),
slots AS (
  SELECT t.tool_fk, r.round * n.n + row_number() OVER (PARTITION BY r.round ORDER BY md5('42:' || r.round || ':' || t.tool_fk), t.tool_fk) - 1 AS slot
  FROM tools t, range(50) r(round), n
)
SELECT tool_fk, DATE '2017-05-01' + CAST(7 * slot AS INTEGER) AS start_day,
       DATE '2017-05-01' + CAST(7 * slot + 7 AS INTEGER) AS end_day
FROM slots
"""

SHUFFLE_ANALYSES_SQL = """
SELECT id AS canned_analysis_fk, row_number() OVER (ORDER BY md5('42:0:' || id), id) - 1 AS position
FROM (SELECT DISTINCT id FROM analysis_catalog WHERE id IS NOT NULL)
"""
