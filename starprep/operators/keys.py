"""Surrogate keys.

``dense_key`` numbers rows 1..N without gaps while staying parallel: instead of
pulling every row through one task (``coalesce(1)`` or an unpartitioned
``row_number``), rows are tagged with their partition and position, the tagged
rows are materialised, the per-partition row counts (one small row per
partition) are turned into running offsets, and those offsets are broadcast back.
Its size is bounded by the number of partitions, not by the data.

An ordered table proven small by a bounded count (a register) is numbered with
a plain ``row_number()`` over the order instead: one small sort, no checkpoint.

``sparse_key`` adds a unique positive key with no shuffle at all; values jump
between partitions.

Keys start at 1 so they never meet the sentinels 0, -1 and -2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starprep.session import cut_lineage

# Largest ordered table numbered by a single-partition row_number().
SMALL_TABLE_ROWS = 100_000

# monotonically_increasing_id puts the partition index in the upper 31 bits and
# the position within the partition in the lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def sparse_key(df: DataFrame, name: str) -> DataFrame:
    """Append a unique ``bigint`` key >= 1 without a shuffle; gaps between partitions."""
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(1))


def dense_key(
    df: DataFrame, name: str, order_by: Sequence[str] | str | None = None, small_rows: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Append a gap-free ``bigint`` key 1..N as the last column.

    With ``order_by`` the key is the row's position in that ascending order, so on
    a unique column it equals ``row_number() OVER (ORDER BY ...)`` for any input
    partitioning.  Without it, which row gets which key follows physical order.
    """
    if isinstance(order_by, str):
        order_by = [order_by]
    columns = df.columns
    if order_by and df.limit(small_rows + 1).count() <= small_rows:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return df.select(*[F.col(c) for c in columns], position.alias(name))
    staged = df.orderBy(*order_by) if order_by else df
    tagged = staged.withColumn("__rid", F.monotonically_increasing_id())
    # The tagged rows are read twice (for the counts and for the numbering);
    # materialising them makes both reads see the same stored tags, whatever
    # sampling or adaptive re-planning would do on a recomputation.
    tagged = cut_lineage(tagged).withColumn("__part", F.shiftright("__rid", _POSITION_BITS))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("__part", (F.sum("__n").over(running) - F.col("__n")).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), "__part")
    key = F.col("__offset") + F.col("__rid").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(1)
    return numbered.select(*[F.col(c) for c in columns], key.cast("bigint").alias(name))
