"""Marts and the trip refresh on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from starprep.plans import facts, marts
from starprep.plans.extracts import DECLARED_SCHEMAS


def _trips(spark, *rows):
    """(trip_id, line, planned departure, delay in seconds or None, passengers) rows; a trip without a delay was cancelled."""
    full = [(i, line, None, None, at, at, None if late is None else at + dt.timedelta(seconds=late), None, "completed" if late is not None else " Cancelled", n, None)
            for i, line, at, late, n in rows]
    return spark.createDataFrame(full, DECLARED_SCHEMAS["trips"])


def _taps(spark, *rows):
    """(tap_id, line, card, tapped_at, fare) check-ins, each delivered twice."""
    full = [(i, batch, card, None, line, None, "check_in", None, fare, at, dt.datetime(2024, 6, batch, tzinfo=dt.timezone.utc), None, None)
            for i, line, card, at, fare in rows for batch in (1, 2)]
    return spark.createDataFrame(full, DECLARED_SCHEMAS["taps"])


def _lines(spark):
    return spark.createDataFrame([("1", "A – B", "bus", None, None, None), ("2", "B – C", "bus", None, None, None)], DECLARED_SCHEMAS["lines"])


def _at(day, hour=10):
    return dt.datetime(2024, 5, day, hour)


def test_line_days_hold_both_sides_once(spark):
    trips = _trips(spark, (1, "1", _at(1), 60, 10), (2, "1 ", _at(1, 11), -30, None), (3, "1", _at(1, 12), None, None), (4, "2", _at(2), None, 5), (5, "9", _at(1), 5, 1))
    taps = _taps(spark, (1, " 1", "A", _at(1).replace(tzinfo=dt.timezone.utc), Decimal("40.00")), (2, "1", None, _at(1).replace(tzinfo=dt.timezone.utc), None), (3, "2", "A", None, Decimal("5.00")))
    found = {(r.date_key, r.line_key): tuple(r)[2:] for r in marts.mart_line_day(trips, taps, _lines(spark)).collect()}
    nothing = Decimal("0.00")
    assert found == {
        (20240501, 1): (3, 1, 15.0, 10, 2, Decimal("40.00")), (20240502, 2): (1, 1, None, 5, 0, nothing),
        (20240501, -2): (1, 0, 5.0, 1, 0, nothing), (-1, 2): (0, 0, None, 0, 1, Decimal("5.00")),
    }


def test_small_rider_groups_are_coarsened_and_then_withheld(spark):
    def card(i, category, born, postal):
        return (f"{category}{i}", "mobile", category, None, postal, born, None, "active", dt.datetime(2020, 1, 1))

    people = [("adult", 1981, "0150", 3), ("adult", 1989, "0250", 2), ("adult", 1990, "0250", 1), ("adult", 1999, "0301", 2), ("child", 2015, "0150", 2)]
    cards = [card(f"{k}-{i}", category, born, postal) for k, (category, born, postal, n) in enumerate(people) for i in range(n)]
    taps = _taps(spark, *[(i, "1", c[0], dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc), None) for i, c in enumerate(cards + cards[:1])])
    statistics = marts.rider_statistics(taps, spark.createDataFrame(cards, DECLARED_SCHEMAS["card_versions"]), smallest=3).collect()
    # The two adults of area 02 born in the 1980s end up alone without an area, and then without a decade: withheld.
    assert sorted(map(tuple, statistics)) == [(202405, "adult", 1980, "01", 3, 4), (202405, "adult", 1990, "N/D", 3, 3)]


def test_a_refresh_logs_and_stores_differences_once(spark, tmp_dir):
    path, lines = f"{tmp_dir}/fact_trip", _lines(spark)
    old = _trips(spark, (1, "1", _at(1), 0, 1), (2, "1", _at(2), 0, 2), (3, "1", _at(3), 0, 3), (4, "1", _at(1), 0, 4))
    facts.write_fact(facts.fact_trip(old, lines), facts.FACT_TRIP_SCHEMA, path)
    new = _trips(spark, (1, "1", _at(1), 0, 1), (2, "2", _at(5), 0, 2), (4, "1", _at(1), 7, 5), (9, "2", _at(1), 0, 9))
    log = {r.trip_id: tuple(r)[1:] for r in marts.refresh_fact_trip(spark, path, new, lines).collect()}
    assert log == {
        2: ("changed", 20240502, 20240505, "date_key,line_key,planned_local"), 3: ("removed", 20240503, -1, ""),
        4: ("changed", 20240501, 20240501, "departure_delay_s,passengers_counted"), 9: ("added", -1, 20240501, ""),
    }
    stored = lambda: sorted(map(tuple, facts.read_fact(spark, facts.FACT_TRIP_SCHEMA, path).collect()))
    expected = sorted(map(tuple, facts.fact_trip(new, lines).select(*facts.FACT_TRIP_COLUMNS).collect()))
    assert stored() == expected and marts.refresh_fact_trip(spark, path, new, lines).isEmpty() and stored() == expected
