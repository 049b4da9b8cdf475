"""Resolving names to surrogate keys, and finding names a dimension lacks.

Dimensions may hold a name more than once; every lookup uses the lowest id per matching
key so that one input row always gives one output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from curatio.workspace import materialize

BROADCAST_ROWS = 2_000_000
"""Largest dimension, in rows, that is shipped whole to every task."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


BROADCAST_BYTES = 256 * 1024 * 1024
"""Largest dimension, in bytes of its values, that is shipped whole to every task."""


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast only after counting its rows and bytes.

    The count stops at ``max_rows + 1``, so a large dimension is not read in full just
    to learn that it is large.  A larger frame is written out and read back unmarked: a join
    then shuffles both sides anew, which is what lets Spark split a hot key.  An aggregate
    joined on its own keys would keep its partitioning, and the hot key in one task.
    """
    width = sum((F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, StringType) else F.lit(8)
                 for f in dim.schema.fields), F.lit(0))
    rows, size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(dim) if rows <= max_rows and size <= max_bytes else materialize(dim, "lookup")


def lowest_id_per_key(
    dim: DataFrame, key: Column | str, id_col: str = "id", key_name: str = "key", out_id: str = "fk"
) -> DataFrame:
    """``(key_name, out_id)``: for each non-null matching key the smallest id holding it."""
    return (
        dim.select(_col(key).alias(key_name), F.col(id_col))
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.min(id_col).alias(out_id))
    )
