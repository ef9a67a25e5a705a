import pytest
from pyspark.errors import AnalysisException

from starprep.functions.columns import select_rename_map, select_rename_ordered


def test_columns_and_values_follow_the_listed_order(spark):
    lines = spark.createDataFrame([("M2", "metro", 7), ("F1", None, 3)], "line_code STRING, mode STRING, stops INT")
    out = select_rename_ordered(lines, ("stops", "n_stops"), ("line_code", "code"))
    assert out.columns == ["n_stops", "code"]
    assert [tuple(r) for r in out.orderBy("code").collect()] == [(3, "F1"), (7, "M2")]


@pytest.fixture()
def wide(spark):
    return spark.createDataFrame([(1, "p", (7,))], "a INT, b STRING, s STRUCT<x: INT>")


def test_unlisted_columns_are_dropped(wide):
    out = select_rename_map(wide, {"a": "k"})
    assert out.columns == ["k"] and out.collect()[0].k == 1


def test_names_resolve_at_once_so_they_swap(wide):
    r = select_rename_map(wide, {"a": "b", "b": "a"}).collect()[0]
    assert (r.b, r.a) == (1, "p")


def test_one_source_twice_and_struct_field(wide):
    r = select_rename_ordered(wide, ("a", "k1"), ("a", "k2"), ("s.x", "x")).collect()[0]
    assert (r.k1, r.k2, r.x) == (1, 1, 7)


def test_unknown_column_is_an_error(wide):
    with pytest.raises(AnalysisException):
        select_rename_map(wide, {"missing": "k"}).collect()


def test_empty_list_keeps_rows(wide):
    out = select_rename_ordered(wide)
    assert out.columns == [] and out.count() == 1
