"""The catalog: one Parquet table per name under a root folder, partitioned by batch.

Every row carries the ``batch_id`` of the load that wrote it.  Initial loads and reloads
write batch 0 and replace the whole table; ingests write their own batch's folder, so
replaying a batch replaces exactly its own rows, also when it has none any more.

Changes to several tables count as one: ``begin`` notes the batches about to be written,
which readers then skip, and ``finish`` shows them and retires the batches they replace, all
by one record in the catalog's journal.  After a stop in between readers see the old state.
Retired rows stay in their files, so the highest id ever given can still be told.  One writer
at a time; a ``Catalog`` made before another process published doesn't see its changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from curatio.schemas import CATALOG
from curatio.sources.journal import Journal

BATCH = "batch_id"
INITIAL_BATCH = 0


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to a declared schema, by column name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Catalog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.journal = Journal(spark, f"{self.root}/_journal/publishes")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def _batches(self, name: str) -> tuple[set[int], set[int]]:
        """``(unfinished, retired)`` batches of a table."""
        unfinished, retired = set(), set()
        for r in self.journal.records():
            if r["event"] == "begin" and name in r["tables"]:
                unfinished.add(r["batch"])
            elif r["event"] == "finish":
                unfinished -= set(r["batches"])
                retired |= {batch for table, batch in r["retired"] if table == name}
        return unfinished, retired

    def begin(self, batch_id: int, tables: list[str], **details: object) -> None:
        """Note that a batch is about to be written to ``tables``; readers skip it until it is finished."""
        rewritten = [t for t in tables if batch_id in self._batches(t)[1]]
        if rewritten:
            raise ValueError(f"batch {batch_id} has been rewritten in {', '.join(rewritten)} and can't be published again")
        self.journal.add(event="begin", batch=batch_id, tables=tables, **details)

    def finish(self, batches: list[int], retired: list[tuple[str, int]] = ()) -> None:
        """Show begun batches to readers, and drop the retired ones from their tables, in one step."""
        self.journal.add(event="finish", batches=batches, retired=[list(r) for r in retired])

    def rewrite_batch_id(self) -> int:
        """An unused id for a batch that rewrites others; these are negative, ingests' are not."""
        return min([0, *(r["batch"] for r in self.journal.records() if r["event"] == "begin")]) - 1

    def swap(self, tables: dict[str, DataFrame]) -> None:
        """Replace all rows of several tables at once.  The new rows may be computed from the old."""
        batch = self.rewrite_batch_id()
        old = [(name, r[BATCH]) for name in tables if self.exists(name)
               for r in self.read(name, keep_batch=True).select(BATCH).distinct().collect()]
        self.begin(batch, list(tables))
        for name, df in tables.items():
            self.append(df, name, batch)
        self.finish([batch], old)

    def read(self, name: str, keep_batch: bool = False, without_batch: int | None = None,
             with_retired: bool = False) -> DataFrame:
        """The table's rows; ``without_batch`` leaves out one batch (for replays).

        ``with_retired`` also gives rows that were removed or replaced since.
        """
        reader = self.spark.read
        schema = CATALOG.get(name)
        if schema is not None:
            # Declared tables read with their schema, so an empty table needs no inference.
            reader = reader.schema(StructType(schema.fields + [StructField(BATCH, LongType())]))
        df = reader.parquet(self.path(name))
        hidden = set() if with_retired else set.union(*self._batches(name))
        if hidden:
            df = df.where(~F.col(BATCH).isin(*hidden))
        if without_batch is not None:
            df = df.where(F.col(BATCH) != F.lit(without_batch))
        return df if keep_batch else df.drop(BATCH)

    def _write(self, df: DataFrame, name: str) -> None:
        rows = df.withColumn(BATCH, F.lit(INITIAL_BATCH).cast("long"))
        rows.write.mode("overwrite").partitionBy(BATCH).parquet(self.path(name))

    def reload(self, df: DataFrame, name: str) -> None:
        """Replace all rows, keeping the table's declared schema."""
        schema = CATALOG.get(name)
        rows = conform(df, schema) if schema is not None else df
        if any(self._batches(name)):
            self.swap({name: rows})
        else:
            self._write(rows, name)

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace all rows and the schema with ``df``'s own."""
        self._write(df, name)

    def append(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Add ``df`` as batch ``batch_id``; writing the same batch again replaces it."""
        schema = CATALOG.get(name)
        rows = conform(df, schema) if schema is not None else df
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH}={batch_id}")


class JdbcCatalog:
    """The same catalog interface over a SQL database reached through Spark's JDBC source.

    A reload truncates and refills a table, keeping its definition; an append inserts in
    batches of ``batch_rows`` from every task.  Appends are not replay-safe: a database
    table has no batch partitions to overwrite, so publish a batch once, after staging.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 batch_rows: int = 5000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_rows = batch_rows

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
        except Exception:
            return False
        return True

    def read(self, name: str, keep_batch: bool = False, without_batch: int | None = None,
             with_retired: bool = False) -> DataFrame:
        df = self.spark.read.jdbc(self.url, name, properties=self.properties)
        if without_batch is not None:
            df = df.where(F.col(BATCH) != F.lit(without_batch))
        return df if keep_batch else df.drop(BATCH)

    def _write(self, df: DataFrame, name: str, batch_id: int, mode: str, truncate: bool) -> None:
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode(mode)
            .option("truncate", "true" if truncate else "false")
            .option("batchsize", str(self.batch_rows))
            .jdbc(self.url, name, properties=self.properties)
        )

    def reload(self, df: DataFrame, name: str) -> None:
        """Replace all rows, keeping the table's declared schema and definition."""
        schema = CATALOG.get(name)
        self._write(conform(df, schema) if schema is not None else df, name, INITIAL_BATCH, "overwrite", True)

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace rows and the table definition with ``df``'s own."""
        self._write(df, name, INITIAL_BATCH, "overwrite", False)

    def append(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Insert ``df`` as batch ``batch_id``."""
        schema = CATALOG.get(name)
        self._write(conform(df, schema) if schema is not None else df, name, batch_id, "append", False)
