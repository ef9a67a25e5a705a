"""Schema contracts.

``schema_gate`` passes a table through when its schema matches a declared
contract and stops the load otherwise, before any row is read.  Top-level column
order is ignored; name case, type, nullability, metadata and the field order
inside structs all count, and a name listed twice counts twice.  Because Spark
reads file columns as nullable, nullability can be ignored on request.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(AssertionError):
    """The table's schema differs from its contract; ``columns`` names the differences."""

    def __init__(self, columns: list[str], detail: str = ""):
        self.columns = columns
        super().__init__(f"schema mismatch in column(s) {', '.join(columns)}" + (f": {detail}" if detail else ""))


def parse_schema(schema: T.StructType | str, spark: SparkSession | None = None) -> T.StructType:
    """A ``StructType`` from itself or from a DDL string such as ``"a INT, b STRING"``."""
    if isinstance(schema, T.StructType):
        return schema
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("parsing a DDL schema needs an active SparkSession")
    return spark.createDataFrame([], schema).schema


def _without_nullability(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _without_nullability(f.dataType), True, f.metadata) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_without_nullability(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(_without_nullability(t.keyType), _without_nullability(t.valueType), True)
    return t


def _field_key(f: T.StructField, ignore_nullability: bool, ignore_metadata: bool = False) -> str:
    t = _without_nullability(f.dataType) if ignore_nullability else f.dataType
    nullable = True if ignore_nullability else f.nullable
    meta = {} if ignore_metadata else f.metadata
    return T.StructField(f.name, t, nullable, meta).json()


def schema_differences(
    actual: T.StructType, expected: T.StructType, ignore_nullability: bool = False, ignore_metadata: bool = False
) -> list[str]:
    """Sorted names of the columns that differ between two schemas (order ignored)."""
    got = Counter(_field_key(f, ignore_nullability, ignore_metadata) for f in actual.fields)
    want = Counter(_field_key(f, ignore_nullability, ignore_metadata) for f in expected.fields)
    names = {f.name for f in actual.fields if got[_field_key(f, ignore_nullability, ignore_metadata)] > want[_field_key(f, ignore_nullability, ignore_metadata)]}
    names |= {f.name for f in expected.fields if want[_field_key(f, ignore_nullability, ignore_metadata)] > got[_field_key(f, ignore_nullability, ignore_metadata)]}
    return sorted(names)


def check_schema(
    actual: T.StructType, expected: T.StructType, ignore_nullability: bool = False, ignore_metadata: bool = False
) -> None:
    """Raise :class:`SchemaMismatch` naming each differing column."""
    diff = schema_differences(actual, expected, ignore_nullability, ignore_metadata)
    if diff:
        exp = {f.name: f for f in expected.fields}
        act = {f.name: f for f in actual.fields}
        parts = []
        for name in diff:
            a, e = act.get(name), exp.get(name)
            a_s = f"{a.dataType.simpleString()}{'' if a.nullable else ' NOT NULL'}" if a else "missing"
            e_s = f"{e.dataType.simpleString()}{'' if e.nullable else ' NOT NULL'}" if e else "not expected"
            parts.append(f"{name}: got {a_s}, expected {e_s}")
        raise SchemaMismatch(diff, "; ".join(parts))


def schema_gate(
    df: DataFrame, expected: T.StructType | str, ignore_nullability: bool = False, ignore_metadata: bool = False
) -> DataFrame:
    """Return ``df`` unchanged if its schema matches ``expected``; raise otherwise.

    Only ``df.schema`` is inspected, so a mismatch stops the job before any row
    is read.
    """
    check_schema(df.schema, parse_schema(expected, df.sparkSession), ignore_nullability, ignore_metadata)
    return df
