"""Contiguous surrogate keys for rows of any size, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps.  Instead the rows are range-partitioned on
the order, sorted inside each partition, and tagged with their partition and position.
That tagged frame is written to the shared folder, because range bounds come from a sample
and must not change between the two reads that follow, of which the first needs one column
only.  A tiny aggregate then turns per-partition counts into offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from curatio.operators.lookup import BROADCAST_ROWS
from curatio.workspace import materialize

_PART = "__part"
_POS = "__pos"
_BASE = "__base"
_WORD = "__word"
_BITS = "__bits"


def _offset_col(offset: int | Column) -> Column:
    return offset if isinstance(offset, Column) else F.lit(offset)


def assign_ids(
    df: DataFrame,
    order: list[str | Column],
    id_col: str = "id",
    offset: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = offset + 1, offset + 2, ... in ``order``.

    The order should be unique; ties receive distinct ids in an unspecified order.
    ``offset`` may be a literal or a column that is constant over the frame.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = materialize(
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)),
        "numbered",
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition: a window without partitioning is harmless here.
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(_PART, F.coalesce(F.sum("n").over(running), F.lit(0)).alias(_BASE))
    return (
        tagged.join(F.broadcast(bases), _PART)
        .withColumn(id_col, _offset_col(offset) + F.col(_BASE) + F.col(_POS) + 1)
        .drop(_PART, _POS, _BASE)
    )


def _shifted(value: int, by: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), by.cast("int"))


def assign_ids_in_place(
    df: DataFrame,
    order: str,
    id_col: str = "id",
    offset: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """``assign_ids`` by one whole-number column, without moving the rows.

    A row's rank is the count of lower numbers.  The numbers in use are noted as bits, 64 to a
    word, and each word gets the count of all bits before it; joined to the rows, that gives
    every rank.  Numbers too sparse for a broadcast of their words, repeated or null are left
    to ``assign_ids``.  ``df`` is read again wherever the result is used.
    """
    if not isinstance(df.schema[order].dataType, IntegralType):
        return assign_ids(df, [order], id_col, offset, num_partitions)
    number = F.col(order).cast("long")
    word, bit = F.shiftright(number, 6), number.bitwiseAND(F.lit(63))
    words = materialize(
        df.groupBy(word.alias(_WORD)).agg(F.bit_or(_shifted(1, bit)).alias(_BITS), F.count(F.lit(1)).alias("n")), "number-words")
    n_words, n_rows, n_numbers = words.agg(F.count(F.lit(1)), F.sum("n"), F.sum(F.bit_count(_BITS))).first()
    if n_words > BROADCAST_ROWS or n_rows != n_numbers:
        return assign_ids(df, [order], id_col, offset, num_partitions)
    # Counts add up inside stretches of 1,024 words, and then over the few stretches.
    stretched = words.withColumn(_PART, F.shiftright(_WORD, 10))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = stretched.groupBy(_PART).agg(F.sum("n").alias("n")).select(
        _PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_BASE))
    inside = Window.partitionBy(_PART).orderBy(_WORD).rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(
        stretched.withColumn(_POS, F.coalesce(F.sum("n").over(inside), F.lit(0))).join(F.broadcast(starts), _PART)
        .select(_WORD, _BITS, (F.col(_BASE) + F.col(_POS)).alias(_BASE)), "number-bases")
    lower = F.bit_count(F.col(_BITS).bitwiseAND(F.bitwise_not(_shifted(-1, bit))))
    return (
        df.withColumn(_WORD, word).join(F.broadcast(bases), _WORD)
        .withColumn(id_col, _offset_col(offset) + F.col(_BASE) + lower + 1)
        .drop(_WORD, _BITS, _BASE)
    )


def assign_ids_small(
    df: DataFrame,
    order: list[str | Column],
    id_col: str = "id",
    offset: int | Column = 0,
) -> DataFrame:
    """``assign_ids`` for frames known to be small (after a limit, or a fixed sheet)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.orderBy(*order_cols)
    return df.withColumn(id_col, _offset_col(offset) + F.row_number().over(w))
