"""Properties that hold for any input: contiguous ids, metadata unpivot rules, schedule
rounds that are permutations with no gaps, and results that do not depend on how the
data is partitioned.  Plus plan checks: row work stays in the JVM."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curatio.functions.metadata import metadata_pairs
from curatio.operators.numbering import assign_ids, assign_ids_in_place
from curatio.plans import queries, schedules

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.sets(st.integers(-10**12, 10**12), max_size=60), parts=st.integers(1, 7),
       offset=st.integers(0, 1000))
def test_ids_are_contiguous_in_order(spark, keys, parts, offset):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r["id"], r["k"]) for r in assign_ids(df, ["k"], offset=offset, num_partitions=parts).collect())
    assert got == [(offset + i + 1, k) for i, k in enumerate(sorted(keys))]


@SETTINGS
@given(keys=st.lists(st.one_of(st.integers(-200, 200), st.integers(-2**63, 2**63 - 1)), max_size=60, unique=True),
       again=st.booleans(), parts=st.integers(1, 7))
def test_ids_in_place_are_contiguous_in_order(spark, keys, again, parts):
    keys = keys + keys[:1] if again else keys
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r["id"], r["k"]) for r in assign_ids_in_place(df, "k", offset=5).collect())
    assert got == [(i + 6, k) for i, k in enumerate(sorted(keys))]


_KEY = st.text(alphabet="aAbBé_ü1 ", min_size=0, max_size=4)
_VALUE = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.text(alphabet="xyé\"%\t", max_size=4),
                   st.lists(st.integers(0, 3), max_size=2))


def _expected_pairs(members: list[tuple[str, object]]) -> list[tuple[str, str | None]]:
    """Last occurrence wins per lower-cased ASCII name; values as compact JSON text."""
    def ascii_only(s: str) -> str:
        return "".join(ch for ch in s if ord(ch) < 128)

    latest: dict[str, str | None] = {}
    for key, value in members:
        if value is None:
            text = None
        elif isinstance(value, str):
            text = ascii_only(value)
        else:
            text = ascii_only(json.dumps(value, separators=(",", ":")))
        latest[ascii_only(key).lower()] = text
    return sorted(latest.items())


@SETTINGS
@given(objects=st.lists(st.lists(st.tuples(_KEY, _VALUE), max_size=6), min_size=1, max_size=8))
def test_metadata_unpivot_keeps_last_key(spark, objects):
    # Objects are written by hand so that keys may repeat, as uploads do.
    texts = ["{" + ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in members) + "}" for members in objects]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, metadata string")
    got = {r["i"]: [(p["name"], p["value"]) for p in r["p"]]
           for r in df.select("i", metadata_pairs("metadata").alias("p")).collect()}
    assert got == {i: _expected_pairs(members) for i, members in enumerate(objects)}


@SETTINGS
@given(tools=st.sets(st.integers(1, 500), min_size=1, max_size=20), rounds=st.integers(1, 6))
def test_tool_rounds_are_gapless_permutations(spark, tools, rounds):
    analyses = spark.createDataFrame([(t,) for t in tools] * 2 + [(None,)], "tool_fk long")
    rows = sorted((r["start_day"], r["end_day"], r["tool_fk"])
                  for r in schedules.featured_tools(analyses, rounds=rounds).collect())
    n = len(tools)
    assert len(rows) == n * rounds
    start = dt.date(2017, 5, 1)
    for slot, (begin, end, _) in enumerate(rows):
        assert begin == start + dt.timedelta(days=7 * slot) and end == begin + dt.timedelta(days=7)
    for r in range(rounds):
        assert {t for _, _, t in rows[r * n:(r + 1) * n]} == tools


def test_results_do_not_depend_on_partition_count(spark, data_root):
    tables = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                sorted(tuple(r) for r in queries.shuffle_analyses(spark, tables).collect()),
                sorted(tuple(r) for r in queries.ingest_analyses(spark, tables).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


PLANNED_JOBS = [
    queries.resolve_upload_keys,
    queries.ingest_rejected_files,
    queries.parse_geo_search,
    queries.parse_geo_summary,
    queries.annotate_accessions_full,
    queries.annotation_failures,
    queries.upload_payload,
    queries.orphan_analyses,
    queries.duplicate_catalog_names,
    queries.daily_upload_counts,
    queries.upload_counts_approx,
    queries.featured_datasets_draft,
    queries.shuffle_analyses,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_work_stays_in_the_jvm(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for job in PLANNED_JOBS:
        plan = _plan(job(spark, tables))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (job.__name__, python_node)


def test_scans_read_only_needed_columns(spark, data_root):
    tables = f"{data_root}/sf0.001"
    plan = _plan(queries.daily_upload_counts(spark, tables))
    assert "ReadSchema: struct<source_file:string,received_at:timestamp>" in plan
    assert "metadata" not in plan
    plan = _plan(queries.orphan_analyses(spark, tables))
    assert "canned_analysis_description" not in plan
    plan = _plan(queries.featured_datasets_draft(spark, tables).select(F.col("dataset_fk")))
    assert "TakeOrderedAndProject" in plan


_FRAGMENTS = ['{', '}', '[', ']', '"a"', '"B"', ':', ',', '1', '-0.5', '01', 'true', 'null', ' ', "'x'",
              'NaN', '"\\q"', '"\\u00e9"', '{"k":1}', 'x']


def _python_is_object(text: str) -> bool:
    def reject(_):
        raise ValueError("not strict JSON")
    try:
        return isinstance(json.loads(text, parse_constant=reject), dict)
    except ValueError:
        return False


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.lists(st.sampled_from(_FRAGMENTS), min_size=1, max_size=9).map("".join),
                      min_size=1, max_size=40))
def test_json_object_check_matches_strict_parser(spark, texts):
    from curatio.functions.metadata import is_json_object

    df = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    got = {r["i"]: r["ok"] for r in df.select("i", is_json_object("t").alias("ok")).collect()}
    assert got == {i: _python_is_object(t) for i, t in enumerate(texts)}
