"""Streams over made-up upload files: restart from a checkpoint without loss or repeats."""

import datetime as dt
import os

import pytest

from starprep.plans import facts
from starprep.plans.extracts import DECLARED_SCHEMAS
from starprep.streaming import taps as streams

T0 = dt.datetime(2024, 5, 1, 8, 0, tzinfo=dt.timezone.utc)


def _tap(tap_id, batch, minutes, received_minutes=None, card="C1", stop="ST00001"):
    tapped = T0 + dt.timedelta(minutes=minutes)
    received = T0 + dt.timedelta(minutes=received_minutes if received_minutes is not None else minutes + 1)
    return (tap_id, batch, card, stop, "12", None, "check_in", None, None, tapped, received, None, None)


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, DECLARED_SCHEMAS["taps"]).coalesce(1).write.parquet(os.path.join(landing, name))


def _dims(spark):
    stops = spark.createDataFrame([("ST00001", "Sentrum", 1, None, None, None, True, T0)], DECLARED_SCHEMAS["stops"])
    lines = spark.createDataFrame([("12", "A – B", "tram", None, dt.date(2000, 1, 1), None)], DECLARED_SCHEMAS["lines"])
    cards = spark.createDataFrame(
        [("C1", "mobile", "adult", None, None, None, None, "active", T0 - dt.timedelta(days=9))], DECLARED_SCHEMAS["card_versions"]
    )
    return facts.TapDimensions.from_registers(stops, lines, cards)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_fact_stream_restarts_without_loss_or_repeats(spark, tmp_dir, files_per_batch):
    landing, fact, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "fact", "ckpt"))
    dims = _dims(spark)
    _land(spark, landing, "u1", [_tap(1, 1, 0), _tap(2, 1, 5), _tap(2, 1, 5)])
    streams.start_fact_tap_stream(spark, landing + "/*", dims, fact, ckpt, files_per_batch).awaitTermination()
    # After the restart: a late resend of tap 1 and a new tap 3.
    _land(spark, landing, "u2", [_tap(1, 2, 0, received_minutes=600), _tap(3, 2, 30)])
    streams.start_fact_tap_stream(spark, landing + "/*", dims, fact, ckpt, files_per_batch).awaitTermination()
    streams.start_fact_tap_stream(spark, landing + "/*", dims, fact, ckpt, files_per_batch).awaitTermination()
    rows = facts.read_fact(spark, facts.FACT_TAP_SCHEMA, fact).collect()
    assert sorted(r.tap_id for r in rows) == [1, 2, 3]
    assert {r.tap_id: r.received_key for r in rows}[1] == 20240501
    assert {r.card_key for r in rows} == {1} and {r.stop_key for r in rows} == {1}


def test_daily_counts_count_late_rows_once(spark, tmp_dir):
    landing, out, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "out", "ckpt"))
    _land(spark, landing, "u1", [_tap(1, 1, 0), _tap(2, 1, 5)])
    streams.start_daily_tap_counts(spark, landing + "/*", out, ckpt).awaitTermination()
    _land(spark, landing, "u2", [_tap(1, 2, 0, received_minutes=9000), _tap(3, 2, -60 * 24 * 20, stop=None)])
    streams.start_daily_tap_counts(spark, landing + "/*", out, ckpt).awaitTermination()
    got = {(r.date_key, r.stop_code): r.n_taps for r in spark.read.parquet(out).collect()}
    assert got == {(20240501, "ST00001"): 2, (20240411, "N/D"): 1}


def test_watermark_drops_rows_later_than_the_allowance(spark, tmp_dir):
    landing, out, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "out", "ckpt"))
    _land(spark, landing, "u1", [_tap(1, 1, 0), _tap(2, 1, 10)])
    _land(spark, landing, "u2", [_tap(3, 2, 300)])
    streams.start_hourly_tap_counts(spark, landing + "/*", out, ckpt, lateness="1 hour").awaitTermination()
    _land(spark, landing, "u3", [_tap(4, 3, 15), _tap(5, 3, 600)])  # tap 4 is five hours late
    streams.start_hourly_tap_counts(spark, landing + "/*", out, ckpt, lateness="1 hour").awaitTermination()
    got = {r.hour_key: r.n_taps for r in spark.read.parquet(out).collect()}
    assert got[2024050110] == 2  # 08:00 UTC is 10:00 in Oslo; the late tap 4 was dropped
    assert all(n > 0 for n in got.values())


def test_files_of_one_upload_are_one_micro_batch(spark, tmp_dir):
    landing, out, ckpt = (os.path.join(tmp_dir, p) for p in ("landing", "out", "ckpt"))
    for name, minutes in (("a", 600), ("b", 0), ("c", 300)):  # not in order of time
        _land(spark, landing, name, [_tap(minutes, 1, minutes)])
    stream = streams.start_hourly_tap_counts(spark, landing + "/*", out, ckpt)
    stream.awaitTermination()
    assert [p.numInputRows for p in stream.recentProgress if p.numInputRows] == [3]
    assert sum(r.n_taps for r in spark.read.parquet(out).collect()) == 2  # the latest hour is still open


def test_daily_counts_on_a_table_equal_the_stream(spark, tmp_dir):
    rows = [_tap(1, 1, 0), _tap(1, 2, 0), _tap(2, 1, 5)]
    df = spark.createDataFrame(rows, DECLARED_SCHEMAS["taps"])
    got = streams.daily_tap_counts(df).collect()
    assert [(r.date_key, r.stop_code, r.n_taps) for r in got] == [(20240501, "ST00001", 2)]
