"""An append-only log of small records kept beside the data they describe.

Each record is a file of its own that Spark's committer moves into place whole, so a record
is either there or not, and adding one can serve as the single step that makes work count.
One writer at a time.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Journal:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known: list[dict] | None = None

    def records(self) -> list[dict]:
        """All records, oldest first.  Read once; records added through this object are included."""
        if self._known is None:
            try:
                lines = self.spark.read.text(self.folder).collect()
            except AnalysisException:
                lines = []
            self._known = sorted((json.loads(r["value"]) for r in lines), key=lambda r: r["n"])
        return self._known

    def add(self, **record: object) -> None:
        known = self.records()
        record["n"] = known[-1]["n"] + 1 if known else 1
        line = self.spark.range(1).select(F.lit(json.dumps(record)).alias("value"))
        line.coalesce(1).write.mode("append").text(self.folder)
        known.append(record)
