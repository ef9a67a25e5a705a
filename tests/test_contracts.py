import pytest
from pyspark.sql import types as T

from starprep.operators.contracts import SchemaMismatch, schema_differences, schema_gate

CONTRACT = T.StructType(
    [T.StructField("a", T.IntegerType()), T.StructField("s", T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())]))]
)


def _schema(fields):
    return T.StructType(fields)


def test_top_level_order_is_ignored(spark):
    df = spark.createDataFrame([], _schema(list(reversed(CONTRACT.fields))))
    assert schema_gate(df, CONTRACT) is df


@pytest.mark.parametrize(
    "fields, bad",
    [
        ([CONTRACT.fields[0]], ["s"]),
        (CONTRACT.fields + [T.StructField("z", T.IntegerType())], ["z"]),
        ([T.StructField("A", T.IntegerType()), CONTRACT.fields[1]], ["A", "a"]),
        ([T.StructField("a", T.LongType()), CONTRACT.fields[1]], ["a"]),
        ([T.StructField("a", T.IntegerType(), False), CONTRACT.fields[1]], ["a"]),
        ([T.StructField("a", T.IntegerType(), True, {"comment": "x"}), CONTRACT.fields[1]], ["a"]),
        (
            [CONTRACT.fields[0], T.StructField("s", T.StructType([T.StructField("y", T.IntegerType()), T.StructField("x", T.IntegerType())]))],
            ["s"],
        ),
    ],
    ids=["missing", "extra", "renamed", "retyped", "not-null", "metadata", "nested-order"],
)
def test_mismatches_name_the_columns(spark, fields, bad):
    df = spark.createDataFrame([], _schema(fields))
    with pytest.raises(SchemaMismatch) as err:
        schema_gate(df, CONTRACT)
    assert err.value.columns == sorted(bad)


def test_ignore_nullability_option(spark):
    df = spark.createDataFrame([], _schema([T.StructField("a", T.IntegerType(), False), CONTRACT.fields[1]]))
    assert schema_gate(df, CONTRACT, ignore_nullability=True) is df


def test_a_name_listed_twice_counts_twice():
    once = _schema([T.StructField("a", T.IntegerType())])
    twice = _schema([T.StructField("a", T.IntegerType()), T.StructField("a", T.IntegerType())])
    assert schema_differences(twice, once) == ["a"]


def test_ddl_contract_and_no_rows_read(spark):
    df = spark.range(3).selectExpr("cast(id as int) as zone_id", "'x' as zone_code")
    gated = schema_gate(df, "zone_code STRING NOT NULL, zone_id INT", ignore_nullability=True)
    assert gated.columns == ["zone_id", "zone_code"]


def test_any_permutation_passes(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    fields = [T.StructField(f"c{i}", t) for i, t in enumerate([T.IntegerType(), T.StringType(), T.DateType(), T.DoubleType()])]

    @settings(max_examples=20, deadline=None)
    @given(st.permutations(fields))
    def check(order):
        df = spark.createDataFrame([], _schema(list(order)))
        assert schema_gate(df, _schema(fields)) is df

    check()
