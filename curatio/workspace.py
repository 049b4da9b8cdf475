"""Where jobs put intermediate files.

Staged change sets, review copies, streaming checkpoints and numbering checkpoints must live
on storage every executor can reach.  The cluster names that place in ``spark.checkpoint.dir``;
jobs read it from the session.  Only a local session with no setting gets a fresh folder of
its own, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure ``checkpoint()`` writes there too.

    On a cluster the folder must be configured; a local session without one gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster"
            )
        root = tempfile.mkdtemp(prefix="curatio-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and read it back.

    Used where several later steps read the same expensive rows: the work runs once,
    lineage is cut (a lost executor re-reads files instead of recomputing), and later
    reads still get column pruning and filter pushdown, which a checkpoint does not give.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
