from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starprep.operators.keys import dense_key, sparse_key


def test_dense_and_sparse_on_two_partitions(spark):
    df = spark.range(0, 4, 1, 2)
    assert sorted(r.k for r in dense_key(df, "k").collect()) == [1, 2, 3, 4]
    assert sorted(r.k for r in sparse_key(df, "k").collect()) == [1, 2, 8589934593, 8589934594]


def test_dense_key_follows_order_whatever_the_partitioning(spark):
    base = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("v"))
    for parts in (1, 3, 17):
        got = dense_key(base.repartition(parts), "k", "v").collect()
        assert sorted((r.v, r.k) for r in got) == [(v, i + 1) for i, v in enumerate(sorted(r.v for r in got))]


def test_parallel_path_follows_order(spark):
    base = spark.range(0, 3000, 1, 7).select((F.col("id") * 7919 % 3001).alias("v"))
    got = dense_key(base, "k", "v", small_rows=0).collect()
    assert sorted((r.v, r.k) for r in got) == [(v, i + 1) for i, v in enumerate(sorted(r.v for r in got))]


def test_empty_table_and_empty_partitions(spark):
    empty = spark.range(0, 0)
    assert dense_key(empty, "k").count() == 0
    sparse = spark.range(0, 3, 1, 8)
    assert sorted(r.k for r in dense_key(sparse, "k").collect()) == [1, 2, 3]


def test_duplicates_and_skew_get_distinct_keys(spark):
    # One value holds most rows and every row is repeated.
    rows = [(1,)] * 300 + [(2,)] * 5 + [(3,)] * 5
    df = spark.createDataFrame(rows + rows, "v INT").repartition(5, "v")
    keys = [r.k for r in dense_key(df, "k").collect()]
    assert sorted(keys) == list(range(1, len(rows) * 2 + 1))


@settings(max_examples=10, deadline=None)
@given(st.integers(0, 200), st.integers(1, 9))
def test_dense_keys_are_exactly_one_to_n(spark, n, parts):
    keys = [r.k for r in dense_key(spark.range(0, n, 1, parts), "k").collect()]
    assert sorted(keys) == list(range(1, n + 1))


def test_key_is_last_column_and_bigint(spark):
    out = dense_key(spark.createDataFrame([(1, "a")], "a INT, b STRING"), "k", "a")
    assert out.columns == ["a", "b", "k"] and out.schema["k"].dataType.simpleString() == "bigint"


def test_parallel_numbering_keeps_several_partitions(spark):
    import contextlib
    import io

    df = dense_key(spark.range(0, 1000, 1, 6), "k", "id", small_rows=0)
    assert df.rdd.getNumPartitions() > 1
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert "SinglePartition" not in buf.getvalue().split("BroadcastExchange")[0]
