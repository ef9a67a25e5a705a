"""Pick one row per key: first delivery, latest version.

Raw extracts carry repeats (exact copies, resends, register versions).  The
operators here keep one whole row per key, chosen by an ordering, with a
``min``/``max`` over a struct whose leading fields are the ordering columns.
Unlike a ``row_number`` window this aggregates map-side before the shuffle, so
a key repeated in a third of all rows is collapsed in every map task instead of
landing whole in one reduce task.  The remaining struct fields break ties
deterministically, so the result does not depend on file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None, largest: bool) -> DataFrame:
    keys = list(keys)
    order = list(order)
    wanted = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in wanted if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg: Column = (F.max if largest else F.min)(packed).alias("__row")
    picked = df.groupBy(*keys).agg(agg)
    out_cols = [F.col(k) for k in keys] + [F.col(f"__row.{c}").alias(c) for c in wanted if c not in keys]
    return picked.select(*out_cols)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (ascending, all columns).

    ``columns`` limits the carried columns (default: all), which keeps the
    shuffle narrow when a report needs only a few of them.
    """
    return _pick(df, keys, order, columns, largest=False)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row largest in ``order`` (latest version)."""
    return _pick(df, keys, order, columns, largest=True)


def first_delivery(taps: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Collapse repeated tap deliveries: per ``tap_id`` the earliest ``received_at``,
    then the smallest ``upload_batch``."""
    return keep_first(taps, ["tap_id"], ["received_at", "upload_batch"], columns)
