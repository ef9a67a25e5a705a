"""Physical plans: column transforms stay narrow and in the JVM; scans are pruned and filtered."""

import contextlib
import io
import os

import pytest

from starprep.functions.columns import select_rename_map
from starprep.functions.nulls import fill_minus_one, fill_na, fill_nulls
from starprep.functions.temporal import date_key, utc_to_oslo, utc_to_zone
from starprep.operators.keys import sparse_key
from starprep.plans.extracts import Extracts
from starprep.plans.facts import fact_tap


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def ex(spark, data_dir):
    return Extracts(spark, os.path.join(data_dir, "sf0.001"))


def test_column_transforms_need_no_shuffle_and_no_python(ex):
    taps, trips, lines = ex.taps, ex.trips, ex.lines
    for df in [
        select_rename_map(taps, {"tap_id": "a", "tapped_at": "b"}),
        fill_minus_one(taps, "trip_id", "device_id"),
        fill_nulls(trips, ["passengers_counted"], 0, prefix="f_"),
        fill_na(lines, "operator_code", "retired_on"),
        date_key(taps, ["tapped_at", "received_at"]),
        date_key(trips, ["planned_departure"], "yyyyMMddHH"),
        utc_to_oslo(taps, "tapped_at"),
        utc_to_zone(trips, "America/New_York", ["planned_departure"]),
        sparse_key(taps, "k"),
    ]:
        text = plan(df)
        assert "Exchange" not in text
        assert "EvalPython" not in text
        assert "WholeStageCodegen" in text or "ColumnarToRow" in text


def test_projection_reaches_the_scan(ex):
    text = plan(select_rename_map(ex.taps, {"tap_id": "tap_source_id", "stop_code": "stop_nk"}))
    assert "ReadSchema: struct<tap_id:bigint,stop_code:string>" in text


def test_filter_on_raw_time_is_pushed_down(ex, spark):
    import datetime as dt

    from pyspark.sql import functions as F

    lo = dt.datetime(2024, 3, 30, tzinfo=dt.timezone.utc)
    df = ex.taps.where(F.col("tapped_at") >= F.lit(lo)).select("tap_id")
    assert "PushedFilters: [IsNotNull(tapped_at), GreaterThanOrEqual(tapped_at" in plan(df)


def test_daily_report_aggregates_map_side(ex):
    from starprep.plans.reports import daily_taps_by_stop

    text = plan(daily_taps_by_stop(ex.taps))
    assert "partial_min" in text and "partial_count" in text


def test_tap_fact_leaves_device_columns_unread(ex):
    scans = [line for line in plan(fact_tap(ex.taps, ex.stops, ex.lines, ex.card_versions)).splitlines() if line.startswith("ReadSchema")]
    assert any("tapped_at" in line for line in scans)
    assert not any("device_message" in line or "device_id" in line for line in scans)
