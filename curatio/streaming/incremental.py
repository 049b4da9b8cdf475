"""Incremental ingest: upload files are processed as they land, each exactly once.

A Structured Streaming file source watches the landing folder; its checkpoint records
which files were taken, so a restart picks up only files not yet processed, and a file
re-sent under a new name is simply a new file.  Every micro-batch runs the full ingest
(validation, registration, numbering) against the catalog as left by the batches before
it, stages its change set, and publishes it under the micro-batch's own batch id: parents
first, metadata last.  If a batch is replayed after a failure, it is resolved against the
catalog without its own earlier rows and overwrites them, so nothing is published twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from curatio.plans import ingest
from curatio.sources.catalog import Catalog
from curatio.sources.tables import UPLOAD_COLUMNS

UPLOAD_FILE_SCHEMA = StructType(
    [
        StructField("src_ord", LongType()),
        StructField("source_file", StringType()),
        StructField("file_row", IntegerType()),
        StructField("received_at", TimestampType()),
    ]
    + [StructField(c, StringType()) for c in UPLOAD_COLUMNS]
)
"""Columns of a landed upload file."""

ARRIVAL_ORDER = ["received_at", "source_file", "src_ord"]
"""Analysis ids follow arrival: landing time, then file, then row order."""


def batch_publisher(
    catalog: Catalog, geo_search: DataFrame, geo_summary: DataFrame, staging_root: str, first_batch_id: int = 1
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: stage and publish one micro-batch of files."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch_id = first_batch_id + epoch_id
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            if rows.isEmpty():
                return
            state = ingest.catalog_state(catalog, geo_search, geo_summary, without_batch=batch_id)
            changes = ingest.build_change_set(rows, state, order=ARRIVAL_ORDER)
            staged = f"{staging_root}/batch-{batch_id}"
            ingest.stage_change_set(changes, staged, review=False)
            ingest.publish_change_set(spark, catalog, staged, batch_id)
        finally:
            rows.unpersist()

    return publish


def start_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    catalog: Catalog,
    geo_search: DataFrame,
    geo_summary: DataFrame,
    checkpoint_dir: str,
    staging_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``.

    With ``available_now`` the query processes every file present and then stops, the
    way a scheduled job runs; otherwise it keeps watching.  Files are taken oldest first.
    """
    reader = spark.readStream.schema(UPLOAD_FILE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.parquet(landing_dir)
    writer = (
        files.writeStream.foreachBatch(batch_publisher(catalog, geo_search, geo_summary, staging_root))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(catalog: Catalog) -> DataFrame:
    """Every analysis the stream has published, with the upload row it came from."""
    lineage = catalog.read(ingest.LINEAGE_TABLE)
    # Analyses from before the first upload needn't be shuffled.
    first, last = lineage.agg(F.min("id"), F.max("id")).first()
    analyses = catalog.read("canned_analysis").where(F.col("id").between(first, last))
    return lineage.join(analyses, "id").select(
        F.col("src_ord").cast("long"),
        F.col("id").cast("long"),
        "source_file",
        "dataset_accession",
        F.col("tool_fk").cast("long"),
        *ingest.ANALYSIS_TEXT,
    )
