"""NULL replacement with sentinel values.

Only SQL NULL is replaced: NaN and empty text survive.  This is not ``fillna``,
which also replaces NaN and silently skips columns whose type differs from the
fill value.

The result type of each filled column is fixed by the column type and the
value, following Spark's non-ANSI type coercion of ``coalesce(column, value)``
(for example ``decimal(10,2)`` filled with ``0`` becomes ``decimal(12,2)``, and a
date filled with ``"N/A"`` becomes text).  Both sides are cast explicitly to that
type, so the job gives the same result whatever the session's ANSI setting and
never fails at run time.  Combinations Spark cannot coerce (a date or boolean
filled with a number) raise ``TypeError`` while the plan is built.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starprep.functions.columns import resolve_names

# Sentinel values of the warehouse: numeric "missing" and "unmatched" members
# and the two text markers for "not defined" and "not applicable".
ZERO = 0
MISSING = -1
UNMATCHED = -2
NOT_DEFINED = "N/D"
NOT_APPLICABLE = "N/A"

_INTEGRAL_AS_DECIMAL = {
    T.ByteType: T.DecimalType(3, 0),
    T.ShortType: T.DecimalType(5, 0),
    T.IntegerType: T.DecimalType(10, 0),
    T.LongType: T.DecimalType(20, 0),
}
_INTEGRAL_RANK = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _literal_type(value) -> T.DataType:
    if isinstance(value, bool):
        return T.BooleanType()
    if isinstance(value, int):
        return T.IntegerType() if -(2**31) <= value < 2**31 else T.LongType()
    if isinstance(value, float):
        return T.DoubleType()
    if isinstance(value, _decimal.Decimal):
        sign, digits, exponent = value.as_tuple()
        scale = max(0, -int(exponent))
        precision = max(len(digits), scale, 1)
        return T.DecimalType(min(38, precision), scale)
    if isinstance(value, str):
        return T.StringType()
    if isinstance(value, _dt.datetime):
        return T.TimestampType()
    if isinstance(value, _dt.date):
        return T.DateType()
    raise TypeError(f"unsupported fill value {value!r}")


def _is_integral(t: T.DataType) -> bool:
    return isinstance(t, tuple(_INTEGRAL_RANK))


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


def _wider_decimal(a: T.DecimalType, b: T.DecimalType) -> T.DecimalType:
    scale = max(a.scale, b.scale)
    integral = max(a.precision - a.scale, b.precision - b.scale)
    return T.DecimalType(min(38, integral + scale), scale)


def _as_decimal(t: T.DataType) -> T.DecimalType:
    if isinstance(t, T.DecimalType):
        return t
    return _INTEGRAL_AS_DECIMAL[type(t)]


def _wider_numeric(a: T.DataType, b: T.DataType) -> T.DataType:
    if _is_integral(a) and _is_integral(b):
        rank = max(_INTEGRAL_RANK.index(type(a)), _INTEGRAL_RANK.index(type(b)))
        return _INTEGRAL_RANK[rank]()
    if isinstance(a, T.DoubleType) or isinstance(b, T.DoubleType):
        return T.DoubleType()
    if isinstance(a, T.FloatType) or isinstance(b, T.FloatType):
        other = b if isinstance(a, T.FloatType) else a
        return T.DoubleType() if isinstance(other, T.DecimalType) else T.FloatType()
    return _wider_decimal(_as_decimal(a), _as_decimal(b))


def filled_type(column_type: T.DataType, value, value_type: T.DataType | None = None) -> T.DataType:
    """Result type of filling a column of ``column_type`` with ``value``; ``value_type`` is that of a ``Column``."""
    value_type = value_type or _literal_type(value)
    if column_type == value_type:
        return column_type
    if _is_numeric(column_type) and _is_numeric(value_type):
        return _wider_numeric(column_type, value_type)
    if isinstance(value_type, T.StringType):
        if isinstance(column_type, (T.BooleanType, T.BinaryType)) or not isinstance(
            column_type, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)
        ):
            raise TypeError(f"cannot fill a {column_type.simpleString()} column with text")
        return T.StringType()
    if isinstance(column_type, T.StringType) and (_is_numeric(value_type) or isinstance(value_type, (T.DateType, T.TimestampType))):
        return T.StringType()
    if isinstance(column_type, T.DateType) and isinstance(value_type, T.TimestampType):
        return T.TimestampType()
    if isinstance(column_type, (T.TimestampType, T.TimestampNTZType)) and isinstance(
        value_type, (T.DateType, T.TimestampType)
    ):
        return column_type
    raise TypeError(
        f"cannot fill a {column_type.simpleString()} column with {value!r} "
        f"({value_type.simpleString()})"
    )


def fill_column(column: Column, column_type: T.DataType, value, value_type: T.DataType | None = None) -> Column:
    """``column`` with NULL replaced by ``value``, typed by :func:`filled_type`.

    A ``Column`` as value needs its ``value_type``.
    """
    if value is None or isinstance(value_type, T.NullType):
        return column
    target = filled_type(column_type, value, value_type)
    return F.coalesce(column.cast(target), F.lit(value).cast(target))


def fill_nulls(df: DataFrame, cols: Iterable[str], value, prefix: str = "") -> DataFrame:
    """Replace NULL with ``value`` in each listed column.

    With an empty ``prefix`` the columns are replaced in place.  Otherwise the
    filled values go to ``prefix + name`` (appended, or overwritten in place when
    that name exists) and the originals are kept.  Each distinct column is filled
    once from its original value.  ``value`` may also be a ``Column`` of ``df``; its type then
    decides as a plain value's does.
    """
    names = resolve_names(df, cols)
    if not names:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    value_type = df.select(value).schema[0].dataType if isinstance(value, Column) else None
    return df.withColumns({prefix + name: fill_column(F.col(name), types[name], value, value_type) for name in names})


def fill_zero(df: DataFrame, *cols: str) -> DataFrame:
    """NULL becomes 0, for measures."""
    return fill_nulls(df, cols, ZERO)


def fill_minus_one(df: DataFrame, *cols: str) -> DataFrame:
    """NULL becomes -1, the "missing" member of an id column."""
    return fill_nulls(df, cols, MISSING)


def fill_minus_two(df: DataFrame, *cols: str) -> DataFrame:
    """NULL becomes -2, the "unmatched" member of an id column."""
    return fill_nulls(df, cols, UNMATCHED)


def fill_nd(df: DataFrame, *cols: str) -> DataFrame:
    """NULL becomes "N/D"; a non-text column becomes text."""
    return fill_nulls(df, cols, NOT_DEFINED)


def fill_na(df: DataFrame, *cols: str) -> DataFrame:
    """NULL becomes "N/A"; a non-text column becomes text."""
    return fill_nulls(df, cols, NOT_APPLICABLE)
