import datetime as dt

import pytest
from pyspark.sql import functions as F

from starprep.functions.temporal import date_key, utc_to_oslo, utc_to_zone

# (UTC, Oslo wall clock, Oslo date key): winter and summer rollover, both sides of
# the spring gap, both passes of the autumn overlap, and a New York gap instant.
DST_CASES = [
    ("2020-01-01 23:00:00", "2020-01-02 00:00:00", 20200102),
    ("2020-06-30 22:00:00", "2020-07-01 00:00:00", 20200701),
    ("2020-03-29 00:59:59", "2020-03-29 01:59:59", 20200329),
    ("2020-03-29 01:00:00", "2020-03-29 03:00:00", 20200329),
    ("2020-10-25 00:30:00", "2020-10-25 02:30:00", 20201025),
    ("2020-10-25 01:30:00", "2020-10-25 02:30:00", 20201025),
    ("2020-03-08 01:30:00", "2020-03-08 02:30:00", 20200308),
]


def _p(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(params=["UTC", "America/New_York"])
def session_zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_oslo_shift_and_key_on_wall_clock_values(spark, session_zone):
    rows = [(i, _p(u)) for i, (u, _, _) in enumerate(DST_CASES)] + [(99, None)]
    df = spark.createDataFrame(rows, "id INT, ts TIMESTAMP_NTZ")
    shifted = utc_to_oslo(df, "ts")
    assert shifted.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    keyed = date_key(shifted, ["ts"])
    got = {r.id: r.ts for r in shifted.collect()}
    keys = {r.id: r.ts for r in keyed.collect()}
    for i, (_, local, key) in enumerate(DST_CASES):
        assert got[i] == _p(local)
        assert keys[i] == key
    assert got[99] is None and keys[99] == -1


def test_oslo_shift_on_instants(spark, session_zone):
    rows = [(i, _p(u).replace(tzinfo=dt.timezone.utc)) for i, (u, _, _) in enumerate(DST_CASES)]
    df = spark.createDataFrame(rows, "id INT, ts TIMESTAMP")
    shifted = utc_to_oslo(df, "ts")
    micros = {r.id: r.m for r in shifted.select("id", F.unix_micros("ts").alias("m")).collect()}
    for i, (_, local, _) in enumerate(DST_CASES):
        wall = _p(local).replace(tzinfo=dt.timezone.utc)
        assert micros[i] == int(wall.timestamp()) * 1_000_000


@pytest.mark.parametrize(
    "pattern, key",
    [("yyyyMM", 202001), ("yyyyMMddHH", 2020010203), ("HHmm", 304), ("yyyyMMddHHmm", None), ("yyyy-MM-dd", None)],
)
def test_patterns(spark, session_zone, pattern, key):
    df = spark.createDataFrame([(_p("2020-01-02 03:04:05"),), (None,)], "ts TIMESTAMP_NTZ")
    got = [r.ts for r in date_key(df, ["ts"], pattern).collect()]
    assert got == [key, -1]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_is_null_in_either_mode(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(_p("2020-01-02 03:04:05"),), (None,)], "ts TIMESTAMP_NTZ")
        assert [r.ts for r in date_key(df, ["ts"], "yyyyMMddHHmm").collect()] == [None, -1]
        assert [r.ts for r in date_key(df, ["ts"], "yyyy.MM").collect()] == [None, -1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_date_columns_key_directly(spark):
    df = spark.createDataFrame([(dt.date(2005, 3, 7),), (None,)], "d DATE")
    assert [r.d for r in date_key(df, ["d"]).collect()] == [20050307, -1]


def test_new_york_shift_keeps_ntz(spark, session_zone):
    df = spark.createDataFrame([(_p("2024-01-15 12:00:00"),), (_p("2024-07-15 12:00:00"),)], "ts TIMESTAMP_NTZ")
    out = utc_to_zone(df, "America/New_York", ["ts"])
    assert out.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    assert [r.ts for r in out.collect()] == [_p("2024-01-15 07:00:00"), _p("2024-07-15 08:00:00")]


def test_unknown_zone_is_an_error(spark):
    df = spark.createDataFrame([(_p("2024-01-15 12:00:00"),)], "ts TIMESTAMP")
    with pytest.raises(Exception):
        utc_to_zone(df, "Mars/Olympus", ["ts"]).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_month_names_are_no_keys_and_day_of_year_prints_its_digits(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        day = spark.createDataFrame([("2020-07-18 10:00:00",), ("2020-01-05 10:00:00",)], "t STRING").selectExpr("cast(t AS TIMESTAMP_NTZ) t")
        keys = lambda pattern: [r.t for r in date_key(day, ["T"], pattern).collect()]
        assert keys("yyyyMMM") == [None, None]
        assert keys("yyyyDD") == [2020200, 202005]
        assert keys("yyyyDDD") == [2020200, 2020005]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
