"""Dimension key lookups.

A fact row takes the surrogate key of the dimension member its natural key
names: -1 when the natural key is NULL (missing member) and -2 when no member
carries it (unmatched member).

Register-sized dimensions are broadcast, but only after their size has been
checked against a bound; a dimension that grows with the data (cards) falls
back to a shuffle join, which adaptive execution can split where one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor (key tables are
# a code and a bigint, so this stays in the tens of megabytes).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs ``limit(max_rows + 1).count()``, so it stops early on a large input.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def member_key(natural: Column, key: Column) -> Column:
    """The looked-up key with the missing (-1) and unmatched (-2) sentinels."""
    return (
        F.when(natural.isNull(), F.lit(-1).cast("bigint"))
        .when(key.isNull(), F.lit(-2).cast("bigint"))
        .otherwise(key.cast("bigint"))
    )


def spread_nulls(natural: Column, row_columns: list[str]) -> Column:
    """A join key equal to ``natural``, or for NULL a never-matching value spread by a row hash.

    In a shuffle join every NULL key would land in one partition; spreading them
    keeps that partition from becoming the straggler.  Only for text keys: the
    spread values start with a NUL character, which no code carries.
    """
    return F.coalesce(natural, F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in row_columns]).cast("string")))


def lookup(
    fact: DataFrame,
    natural: Column,
    dimension: DataFrame,
    dim_code: str,
    values: dict[str, str],
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join ``dimension`` on ``natural == dim_code`` and add its columns as ``{out: dim_column}``.

    ``dimension`` must be unique on ``dim_code``.  ``broadcast=None`` broadcasts it
    only when a bounded count proves it small; otherwise the shuffle join spreads
    NULL text keys so they do not pile up in one partition.  The added columns are
    NULL for NULL or unmatched keys.
    """
    code_col = "__lookup_code"
    dim = dimension.select(F.col(dim_code).alias(code_col), *[F.col(src).alias(out) for out, src in values.items()])
    if broadcast is None:
        broadcast = dim.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    staged = fact.withColumn("__lookup_natural", natural)
    if broadcast:
        joined = staged.join(F.broadcast(dim), F.col("__lookup_natural") == F.col(code_col), "left")
    else:
        key = F.col("__lookup_natural")
        if dict(staged.dtypes)["__lookup_natural"] == "string":
            key = spread_nulls(key, fact.columns)
        joined = staged.withColumn("__lookup_join", key).join(dim, F.col("__lookup_join") == F.col(code_col), "left")
        joined = joined.drop("__lookup_join")
    return joined.drop(code_col, "__lookup_natural")


def attach_key(
    fact: DataFrame,
    natural: Column,
    dimension: DataFrame,
    dim_code: str,
    dim_key: str,
    out: str,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join ``dimension`` on ``natural == dim_code`` and add ``out`` with sentinels.

    ``dimension`` must be unique on ``dim_code``.  ``broadcast=None`` checks the
    dimension's size; ``True``/``False`` force the choice.
    """
    staged = fact.withColumn("__natural_" + out, natural)
    looked = lookup(staged, F.col("__natural_" + out), dimension, dim_code, {"__key_" + out: dim_key}, broadcast)
    return looked.withColumn(out, member_key(F.col("__natural_" + out), F.col("__key_" + out))).drop(
        "__natural_" + out, "__key_" + out
    )
