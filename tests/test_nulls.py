import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from starprep.functions.nulls import fill_na, fill_nd, fill_nulls

SCHEMA = "i INT, f FLOAT, d DOUBLE, m DECIMAL(5,2), s STRING, day DATE"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def table(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark.createDataFrame(
        [(1, 1.5, float("nan"), Decimal("1.50"), "", dt.date(2020, 1, 1)), (None, None, None, None, None, None)], SCHEMA
    )
    spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize(
    "col, value, type_, expected",
    [
        ("i", -1, "int", [1, -1]),
        ("f", 0, "float", [1.5, 0.0]),
        ("m", -2, "decimal(12,2)", [Decimal("1.50"), Decimal("-2.00")]),
        ("s", "N/D", "string", ["", "N/D"]),
        ("s", 0, "string", ["", "0"]),
        ("i", "N/A", "string", ["1", "N/A"]),
        ("day", "N/A", "string", ["2020-01-01", "N/A"]),
        ("s", dt.date(1900, 1, 1), "string", ["", "1900-01-01"]),
        ("s", dt.datetime(1900, 1, 1, 5), "string", ["", "1900-01-01 05:00:00"]),
        ("day", dt.datetime(1900, 1, 1, 5), "timestamp", [dt.datetime(2020, 1, 1), dt.datetime(1900, 1, 1, 5)]),
    ],
)
def test_fill_types_and_values(table, col, value, type_, expected):
    out = fill_nulls(table, [col], value)
    assert out.schema[col].dataType.simpleString() == type_
    assert [r[col] for r in out.collect()] == expected
    assert out.columns == table.columns


def test_nan_is_not_null(table):
    vals = [r.d for r in fill_nulls(table, ["d"], 0).collect()]
    assert math.isnan(vals[0]) and vals[1] == 0.0


def test_date_filled_with_number_is_rejected(table):
    with pytest.raises(TypeError):
        fill_nulls(table, ["day"], 0)


def test_prefixed_copy_is_appended(table):
    out = fill_nulls(table, ["i"], 0, prefix="f_")
    assert out.columns == table.columns + ["f_i"]
    assert [(r.i, r.f_i) for r in out.collect()] == [(1, 1), (None, 0)]


def test_prefixed_name_that_exists_is_overwritten_in_place(table):
    out = fill_nulls(table.withColumn("f_i", F.lit("old")), ["i"], 5, prefix="f_")
    assert out.columns == table.columns + ["f_i"]
    assert [r.f_i for r in out.collect()] == [1, 5]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_column_values_follow_the_types_of_plain_ones(spark, table, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        out = fill_nulls(table, ["S", "i"], F.lit(0))
        assert out.schema == fill_nulls(table, ["s", "i"], 0).schema
        assert [(r.s, r.i) for r in out.collect()] == [(r.s, r.i) for r in fill_nulls(table, ["s", "i"], 0).collect()]
        with pytest.raises(TypeError):
            fill_nulls(table, ["day"], F.lit(0))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_shortcuts(table):
    assert [r.i for r in fill_nd(table, "i").collect()] == ["1", "N/D"]
    assert [r.s for r in fill_na(table, "s").collect()] == ["", "N/A"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), max_size=12), st.integers(-5, 5))
def test_fill_leaves_no_null_and_is_idempotent(spark, values, fill):
    df = spark.createDataFrame([(v,) for v in values], "v INT")
    once = fill_nulls(df, ["v"], fill)
    twice = fill_nulls(once, ["v"], fill)
    got = [r.v for r in once.collect()]
    assert None not in got
    assert got == [fill if v is None else v for v in values]
    assert [r.v for r in twice.collect()] == got
