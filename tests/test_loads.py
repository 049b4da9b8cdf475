"""Development-catalog loads are safe to replay, and staged TSV keeps awkward text."""

from __future__ import annotations

from curatio.plans import loads
from curatio.sources.catalog import Catalog
from curatio.sources.tsv import scan_tsv, write_tsv
from curatio.workspace import fresh_dir
from tests.compare import as_bag


def test_processed_datasets_replay_replaces_its_batch(spark, data_root):
    processed = spark.read.parquet(f"{data_root}/odd/processed_uploads.parquet")
    catalog = Catalog(spark, fresh_dir(spark, "dev-catalog"))
    once = as_bag(loads.load_processed_datasets(catalog, processed, batch_id=3).collect())
    twice = as_bag(loads.load_processed_datasets(catalog, processed, batch_id=3).collect())
    assert once == twice == as_bag(processed.collect())
    both = loads.load_processed_datasets(catalog, processed, batch_id=4).count()
    assert both == 2 * processed.count(), "a different batch id is a different load"


def test_scripts_replace_and_renumber(spark, data_root):
    sheet = spark.read.parquet(f"{data_root}/odd/script_sheet.parquet")
    catalog = Catalog(spark, fresh_dir(spark, "dev-catalog"))
    loads.load_scripts(catalog, sheet)
    rows = loads.load_scripts(catalog, sheet).collect()
    assert sorted(r["id"] for r in rows) == list(range(1, sheet.count() + 1))


def test_tsv_keeps_awkward_text(spark):
    # Made-up cells: tabs, line breaks, quotes, NA spellings, '' and null, non-ASCII, '-'.
    rows = [
        (1, "a\tb", 'say "hi"', "line1\nline2\r\nline3"),
        (2, "", None, "NA"),
        (3, " padded ", "-", "héllo ✓ %s"),
        (4, '"', "\\", ""),
    ]
    df = spark.createDataFrame(rows, "k long, a string, b string, c string")
    path = fresh_dir(spark, "staged") + "/awkward"
    write_tsv(df, path)
    exact = scan_tsv(spark, path, schema=df.schema, na_values=None)
    assert as_bag(exact.collect()) == as_bag(rows)
    sheet_style = {r["k"]: tuple(r)[1:] for r in scan_tsv(spark, path, schema=df.schema).collect()}
    assert sheet_style[2] == (None, None, None)
    assert sheet_style[3] == (" padded ", "-", "héllo ✓ %s")
