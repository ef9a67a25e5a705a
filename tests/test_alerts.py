"""Alerts on blocked cards from made-up taps and register changes that arrive out of order."""

import datetime as dt

import pytest

from starprep.plans.extracts import DECLARED_SCHEMAS
from starprep.streaming import alerts
from tests.test_plans import plan

T0 = dt.datetime(2024, 5, 1, 8, tzinfo=dt.timezone.utc)


def _at(hours):
    return None if hours is None else T0 + dt.timedelta(hours=hours)


def _taps(spark, folder, name, *rows):
    full = [(i, batch, card, " st1", None, None, "check_in", None, None, _at(at), _at(received), None, None) for i, batch, card, at, received in rows]
    spark.createDataFrame(full, DECLARED_SCHEMAS["taps"]).coalesce(1).write.parquet(f"{folder}/taps/{name}")


def _versions(spark, folder, name, *rows):
    full = [(card, "mobile", "adult", None, None, None, None, status, _at(at)) for card, status, at in rows]
    spark.createDataFrame(full, DECLARED_SCHEMAS["card_versions"]).coalesce(1).write.parquet(f"{folder}/cards/{name}")


@pytest.mark.parametrize("files", [None, 1])
def test_late_changes_raise_and_withdraw_alerts(spark, tmp_dir, files):
    def run():
        alerts.start_blocked_card_alerts(spark, f"{tmp_dir}/taps/*", f"{tmp_dir}/cards/*", f"{tmp_dir}/store", f"{tmp_dir}/ckpt", files).awaitTermination()
        return {r.tap_id: r.blocked_at.replace(tzinfo=dt.timezone.utc) for r in alerts.current_alerts(spark, f"{tmp_dir}/store").collect()}

    _taps(spark, tmp_dir, "1", (1, 1, "A", 5, 6), (2, 1, "A", 0, 6), (3, 1, "B", 5, 6), (4, 1, None, 5, 6), (5, 1, "A", None, 6), (6, 1, "A", 5, 9))
    _versions(spark, tmp_dir, "1", ("A", "active", -9), ("A", "blocked", 1), ("B", "active", 0))
    assert run() == {1: _at(1), 6: _at(1)}
    # B turns out to have been blocked; tap 6 is sent again as first received, with another card; tap 1 is sent again later.
    _taps(spark, tmp_dir, "2", (6, 2, "C", 5, 7), (1, 2, "C", 5, 8))
    _versions(spark, tmp_dir, "2", ("B", "blocked", 5))
    assert run() == {1: _at(1), 3: _at(5)}
    # A was unblocked before its tap.
    _versions(spark, tmp_dir, "3", ("A", "active", 4))
    assert run() == {3: _at(5)}
    # Nothing new, and a repeated batch, log nothing.
    logged = spark.read.parquet(f"{tmp_dir}/store/log").count()
    stored = spark.read.parquet(f"{tmp_dir}/store/taps").drop("day"), spark.read.parquet(f"{tmp_dir}/store/versions")
    alerts.update_alerts(*stored, f"{tmp_dir}/store", 99)
    assert run() == {3: _at(5)} and spark.read.parquet(f"{tmp_dir}/store/log").count() == logged


def test_a_decision_reads_the_taps_once_and_meets_one_version(spark, tmp_dir):
    _taps(spark, tmp_dir, "1", *[(hour, 1, "A", hour, 20) for hour in range(9)], (3, 2, "B", 3, 19))
    _versions(spark, tmp_dir, "1", ("A", "active", 0), ("A", "blocked", 2), ("A", "blocked", 5), ("A", "active", 7), ("A", "blocked", 8), ("A", "active", 8))
    taps, versions = (spark.read.parquet(f"{tmp_dir}/{name}/1") for name in ("taps", "cards"))
    decided = alerts.decide(taps, versions)
    assert plan(decided).count("ReadSchema:") == 2  # the taps and the times of blocked cards
    since = {r.tap_id: r.blocked_at and r.blocked_at.replace(tzinfo=dt.timezone.utc) for r in decided.collect()}
    assert since == {0: None, 1: None, 2: _at(2), 3: None, 4: _at(2), 5: _at(5), 6: _at(5), 7: None, 8: _at(8)}


def test_only_taps_whose_alert_may_change_are_decided_anew(spark):
    # Made-up taps: A was blocked long ago, B is blocked only now, C never was; tap 1 has an alert and comes again for C.
    taps = [(1, "A", 3, 0), (2, "A", 9, 0), (3, "B", 2, 0), (4, "B", 6, 0), (5, "C", 6, 0), (6, "B", None, 0), (7, None, 6, 0),
            (1, "C", 3, 1), (8, "A", 1, 1), (9, "B", 1, 1), (10, "C", 6, 1), (11, None, 6, 1), (12, "A", None, 1)]
    stored = spark.createDataFrame([(i, card, _at(at), at and _at(at).date(), batch) for i, card, at, batch in taps],
                                   "tap_id BIGINT, card_no STRING, tapped_at TIMESTAMP, day DATE, arrived_in BIGINT")
    changes = [("A", 2, "blocked", 0), ("A", 4, "active", 0), ("B", 0, "active", 0), ("C", 0, "active", 0),
               ("B", 5, "blocked", 1), ("C", 1, "active", 1), ("C", 2, None, 1), (None, 0, "blocked", 1)]
    versions = spark.createDataFrame([(card, _at(at), status, batch) for card, at, status, batch in changes], f"{alerts.VERSION_FIELDS}, arrived_in BIGINT")
    standing = spark.createDataFrame([(1, _at(2))], "tap_id BIGINT, blocked_at TIMESTAMP")
    assert {r.tap_id for r in alerts.touched_taps(stored, versions, standing, 1).collect()} == {1, 4, 8, 9, 12}
    none_new = versions.where("arrived_in = 0")
    assert {r.tap_id for r in alerts.touched_taps(stored, none_new, standing, 1).collect()} == {1, 8, 12}
