"""The catalog over JDBC, using Spark's bundled embedded Derby in memory (no server)."""

from __future__ import annotations

import uuid

from curatio.plans import dimensions, ingest
from curatio.sources.catalog import Catalog, JdbcCatalog
from curatio.workspace import fresh_dir
from tests.compare import as_bag


def _derby(spark) -> JdbcCatalog:
    url = f"jdbc:derby:memory:catalog{uuid.uuid4().hex[:8]};create=true"
    return JdbcCatalog(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def test_reload_and_append_match_parquet_catalog(spark, data_root):
    tables = f"{data_root}/sf0.001"
    tools = dimensions.conform_tools(spark.read.parquet(f"{tables}/tool_sheet.parquet"))
    terms = spark.read.parquet(f"{tables}/term_catalog.parquet")
    db = _derby(spark)
    files = Catalog(spark, fresh_dir(spark, "catalog"))
    for catalog in (db, files):
        catalog.reload(tools, "tool")
        catalog.reload(tools, "tool")  # a reload replaces, never adds
        catalog.reload(terms.where("id < 10"), "term")
        catalog.append(terms.where("id >= 10"), "term", batch_id=1)
    for name in ("tool", "term"):
        assert as_bag(db.read(name).collect()) == as_bag(files.read(name).collect())
    assert db.read("term", without_batch=1).count() == terms.where("id < 10").count()


def test_publish_into_database(spark, data_root):
    tables = f"{data_root}/sf0.001"
    src = {t: spark.read.parquet(f"{tables}/{t}.parquet") for t in
           ["tool_sheet", "dataset_catalog", "analysis_catalog", "term_catalog", "repository_pages",
            "geo_search", "geo_summary", "analysis_uploads"]}
    db = _derby(spark)
    db.reload(src["dataset_catalog"], "dataset")
    db.reload(src["term_catalog"], "term")
    db.reload(src["analysis_catalog"], "canned_analysis")
    db.reload(spark.createDataFrame([], "canned_analysis_fk long, term_fk long, value string"),
              "canned_analysis_metadata")
    cat = ingest.Catalogued(
        tool_sheet=src["tool_sheet"], datasets=db.read("dataset"), analyses=db.read("canned_analysis"),
        terms=db.read("term"), repositories=dimensions.repositories_from_pages(src["repository_pages"]),
        geo_search=src["geo_search"], geo_summary=src["geo_summary"],
    )
    changes = ingest.build_change_set(src["analysis_uploads"], cat)
    staged = fresh_dir(spark, "ingest")
    ingest.stage_change_set(changes, staged, review=False)
    assert ingest.publish_change_set(spark, db, staged, batch_id=1)
    new = spark.read.parquet(f"{staged}/analyses").count()
    assert db.read("canned_analysis").count() == src["analysis_catalog"].count() + new
    assert db.read("canned_analysis_metadata").count() == spark.read.parquet(f"{staged}/metadata").count()
