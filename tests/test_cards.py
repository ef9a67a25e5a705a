"""Card jobs on a few made-up cards, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from starprep.operators.groups import connected_groups
from starprep.plans import cards, dimensions, facts
from starprep.plans.extracts import DECLARED_SCHEMAS
from starprep.sources.storage import write_folder


def _at(month, day, hour=12, year=2024):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


def _versions(spark, *rows):
    """(card_no, changed_at, status, replaced card) rows of the card register."""
    full = [(card, "mobile", " Adult", None, None, None, old, status, at) for card, at, status, old in rows]
    return spark.createDataFrame(full, DECLARED_SCHEMAS["card_versions"])


def _taps(spark, *rows):
    """(tap_id, card_no, tapped_at, upload_batch) rows."""
    full = [(tap, batch, card, "ST00001", "1", None, "check_in", None, None, at, at + dt.timedelta(minutes=batch), None, None) for tap, card, at, batch in rows]
    return spark.createDataFrame(full, DECLARED_SCHEMAS["taps"])


def _top_ups(spark, *rows):
    """(purchase_id, card_no, amount, purchased_at, status) rows."""
    full = [(i, card, "P", 1, amount, "NOK", "app", at, None, status) for i, card, amount, at, status in rows]
    return spark.createDataFrame(full, DECLARED_SCHEMAS["top_ups"])


def test_a_late_version_splits_the_stored_interval_and_keys_stay(spark, tmp_dir):
    first = _versions(spark, ("A", _at(1, 1), "active", None), ("A", _at(9, 1), "expired", None), ("B", _at(1, 5), "active", None))
    path = f"{tmp_dir}/history"
    dimensions.write_dimension(dimensions.dim_card_history(first), dimensions.DIM_CARD_HISTORY_SCHEMA, path)
    late = _versions(spark, ("A", _at(9, 1), "expired", None), ("A", _at(4, 1), "blocked", None), ("C", _at(5, 1), "active", None), ("A", _at(12, 1), "active", None))
    for _ in range(2):
        cards.merge_card_history(spark, path, late)
        stored = {r.card_version_key: (r.card_no, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current, r.card_status) for r in spark.read.parquet(path).collect()}
        assert stored == {
            1: ("A", 1, 4, False, "active"), 2: ("A", 9, 12, False, "expired"), 3: ("B", 1, None, True, "active"),
            4: ("A", 4, 9, False, "blocked"), 5: ("A", 12, None, True, "active"), 6: ("C", 5, None, True, "active"),
        }


def test_placeholders_are_completed_under_their_key(spark, tmp_dir):
    path, nobody = f"{tmp_dir}/cards", _top_ups(spark)
    cards.load_inferred_cards(spark, path, _versions(spark, ("M", _at(1, 1), "active", None)), _taps(spark, (1, "Z", _at(1, 2), 1), (2, "B", _at(1, 2), 1), (3, None, _at(1, 2), 1)), nobody)
    register = _versions(spark, ("M", _at(1, 1), "active", None), ("Z", _at(2, 1), "blocked", None), ("A", _at(2, 1), "active", None))
    cards.load_inferred_cards(spark, path, register, _taps(spark, (4, "Q", _at(2, 2), 1)), _top_ups(spark, (1, "M", None, _at(2, 2), "settled")))
    # A later load that names a registered card only in passing leaves it alone.
    cards.load_inferred_cards(spark, path, _versions(spark), _taps(spark, (5, "M", _at(3, 2), 1)))
    stored = {r.card_no: (r.card_key, r.is_inferred, r.card_status, r.rider_category, r.home_zone_id) for r in spark.read.parquet(path).collect()}
    assert stored == {
        "M": (1, False, "active", "adult", -1), "B": (2, True, "N/D", "N/D", -1), "Z": (3, False, "blocked", "adult", -1),
        "A": (4, False, "active", "adult", -1), "Q": (5, True, "N/D", "N/D", -1),
    }


def test_idle_months_carry_the_state_forward(spark):
    versions = _versions(spark, ("A", _at(11, 30, 23, 2023), "active", None), ("A", _at(2, 3), "blocked", None), ("A", _at(2, 20), "active", None), ("B", _at(3, 1), "expired", None))
    taps = _taps(spark, (1, "A", _at(1, 5), 1), (1, "A", _at(1, 5), 2), (2, "A", _at(1, 31, 23), 1), (3, "B", _at(1, 1), 1), (4, None, _at(1, 1), 1))
    top_ups = _top_ups(spark, (1, "A", Decimal("10.50"), _at(3, 1), " Settled"), (2, "A", Decimal("-0.50"), _at(3, 9), "refunded"), (3, "A", Decimal("9"), _at(3, 9), "failed"))
    found = {(r.card_key, r.month_key): (r.card_status, r.n_taps, r.spent_nok) for r in cards.fact_card_month(versions, taps, top_ups).collect()}
    nothing = Decimal("0.00")
    assert found == {  # the last hour of a month in UTC belongs to the next month in Oslo
        (1, 202312): ("active", 0, nothing), (1, 202401): ("active", 1, nothing), (1, 202402): ("active", 1, nothing),
        (1, 202403): ("active", 0, Decimal("10.00")), (2, 202403): ("expired", 0, nothing),
    }


def test_erasure_covers_all_cards_of_a_holder_and_can_resume(spark, tmp_dir):
    versions = _versions(spark, ("A", _at(1, 1), "replaced", None), ("B", _at(2, 1), "replaced", " A "), ("C", _at(3, 1), "expired", "B"), ("D", _at(3, 1), "active", None))
    registers = [spark.createDataFrame([], DECLARED_SCHEMAS[name]) for name in ("stops", "lines")]
    taps = _taps(spark, *[(i, card, _at(1 + i % 3, 1), 1) for i, card in enumerate(["A", "B", "D", None, "A", "X"])])
    products = spark.createDataFrame([], DECLARED_SCHEMAS["fare_products"])
    dimensions.write_dimension(dimensions.dim_card_current(versions), dimensions.DIM_CARD_CURRENT_SCHEMA, f"{tmp_dir}/dim_card")
    dimensions.write_dimension(dimensions.dim_card_history(versions), dimensions.DIM_CARD_HISTORY_SCHEMA, f"{tmp_dir}/dim_card_history")
    facts.write_fact(facts.fact_tap(taps, *registers, versions), facts.FACT_TAP_SCHEMA, f"{tmp_dir}/fact_tap")
    facts.write_fact(facts.fact_top_up(_top_ups(spark, (1, "C", Decimal("5"), _at(1, 1), "settled")), versions, products), facts.FACT_TOP_UP_SCHEMA, f"{tmp_dir}/fact_top_up")
    asked = spark.createDataFrame([("C",)], "card_no STRING")

    # A run that stopped after the first fact leaves the rest to the next run.
    covered = spark.read.parquet(f"{tmp_dir}/dim_card").where("card_no != 'D'").select("card_no", "card_key")
    assert cards._detach_from_fact(spark, f"{tmp_dir}/fact_tap", facts.FACT_TAP_SCHEMA, covered) == 3
    report = lambda: {r.target: (r.n_rows, r.n_erased) for r in cards.erase_card_holders(spark, tmp_dir, asked, versions).collect()}
    assert report() == {"load_fact_tap": (6, 0), "load_fact_top_up": (1, 1), "load_dim_card_history": (1, 3), "load_dim_card_current": (1, 3)}
    assert report() == {"load_fact_tap": (6, 0), "load_fact_top_up": (1, 0), "load_dim_card_history": (1, 0), "load_dim_card_current": (1, 0)}
    keys = sorted(r.card_key for r in facts.read_fact(spark, facts.FACT_TAP_SCHEMA, f"{tmp_dir}/fact_tap").collect())
    assert keys == [-2, -1, -1, -1, -1, 4]


def test_groups_join_long_chains_stars_and_loops(spark):
    chain = [(f"c{(i * 37) % 101:03d}", f"c{((i + 1) * 37) % 101:03d}") for i in range(100)]
    links = chain + [("hub", f"s{i}") for i in range(50)] + [("x", "y"), ("y", "z"), ("z", "x"), ("x", "x"), ("q", "q"), ("n", None)]
    found = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a STRING, b STRING")).collect()}
    assert found == {**{f"c{i:03d}": "c000" for i in range(101)}, **{f"s{i}": "hub" for i in range(50)}, "hub": "hub", "x": "x", "y": "x", "z": "x"}
    assert connected_groups(spark.createDataFrame([], "a STRING, b STRING")).collect() == []
