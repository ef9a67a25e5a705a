"""Pass revenue on a few made-up purchases and taps, worked out by hand, and against SQL."""

import datetime as dt
from decimal import Decimal

from starprep.plans import passes
from starprep.plans.extracts import DECLARED_SCHEMAS
from starprep.plans.journeys import OPERATOR_REVENUE_SQL, run_operator_revenue
from tests.oracle import assert_same


def _at(day, hour=0):
    return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)


def _purchase(i, card, product, amount, at, status="settled"):
    return (i, card, product, 1, None if amount is None else Decimal(amount), "NOK", "app", at, None, status)


def _tap(i, card, at, line="1", trip=None, kind="check_in", batch=1):
    return (i, batch, card, None, line, trip, kind, None, None, at, _at(20, batch), None, None)


def test_shares_add_up_to_the_amounts_paid(spark):
    top_ups = [
        _purchase(1, "A", "ADULT-D24", "1.00", _at(1)), _purchase(2, "A", "ADULT-D7", "-0.05", _at(1), " Settled "),
        _purchase(3, None, "OLD-M30", "9.99", _at(2)), _purchase(4, "A", "ADULT-M30", "5.00", _at(1), "pending"), _purchase(5, "A", "SINGLE", "5.00", _at(1)),
        _purchase(6, "B", "M30", None, dt.datetime(2024, 4, 30, 23, tzinfo=dt.timezone.utc)),
    ]
    taps = [
        _tap(1, "A", _at(1)), _tap(2, "A", _at(1, 5), line=" 2"), _tap(2, "A", _at(1, 5), line=" 2", batch=2), _tap(3, "A", _at(1, 23), trip=7),
        _tap(4, "A", _at(2)), _tap(5, "A", _at(1, 6), kind="check_out"), _tap(6, None, _at(2, 1)), _tap(7, "A", None), _tap(8, "B", _at(30), line="9"),
    ]
    trip = (7, "1", None, "OP2", None, None, None, None, None, None, None)
    lines = spark.createDataFrame([("1", None, "bus", "OP1", None, None), ("2", None, "bus", "OP2", None, None)], DECLARED_SCHEMAS["lines"])
    found = passes.pass_revenue(spark.createDataFrame(top_ups, DECLARED_SCHEMAS["top_ups"]), spark.createDataFrame(taps, DECLARED_SCHEMAS["taps"]),
                                spark.createDataFrame([trip], DECLARED_SCHEMAS["trips"]), lines)
    # Pass 1: 34, 33 and 33 øre for taps 1 to 3.  Pass 2: -2, -1, -1 and -1 øre for taps 1 to 4.
    assert {(r.month_key, r.operator_code): tuple(r)[2:] for r in found.collect()} == {
        (202405, "OP1"): (2, 3, Decimal("0.31")), (202405, "OP2"): (2, 4, Decimal("0.64")),
        (202405, "N/A"): (1, 0, Decimal("9.99")), (202405, "N/D"): (1, 1, Decimal("0.00")),
    }


def test_pass_revenue_equals_its_sql(spark, small_dir):
    assert_same(passes.run_pass_revenue(spark, small_dir), passes.PASS_REVENUE_SQL, small_dir)


def test_operator_revenue_equals_its_sql(spark, small_dir):
    assert_same(run_operator_revenue(spark, small_dir), OPERATOR_REVENUE_SQL, small_dir)
