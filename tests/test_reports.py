"""Report logic on small made-up taps against brute-force Python versions."""

import datetime as dt
import random

from starprep.plans.reports import card_journeys
from tests.test_plans import plan

T0 = dt.datetime(2024, 3, 30, 20, 0, tzinfo=dt.timezone.utc)
SCHEMA = (
    "tap_id BIGINT, upload_batch BIGINT, card_no STRING, stop_code STRING, tap_kind STRING, "
    "tapped_at TIMESTAMP, received_at TIMESTAMP"
)


def _brute_journeys(rows, limit=10_800):
    first = {}
    for r in sorted(rows, key=lambda r: (r[0], r[6], r[1])):
        first.setdefault(r[0], r)
    by_card = {}
    for r in first.values():
        if r[2] is not None and r[5] is not None:
            by_card.setdefault(r[2], []).append(r)
    out = {}
    for taps in by_card.values():
        taps.sort(key=lambda r: (r[5], r[0]))
        for a, b in zip(taps, taps[1:] + [None]):
            if a[4] != "check_in":
                continue
            ok = b is not None and b[4] == "check_out" and (b[5] - a[5]).total_seconds() <= limit
            out[a[0]] = (b[0] if ok else None, int((b[5] - a[5]).total_seconds()) if ok else None)
    return out


def test_journeys_across_bucket_edges_match_brute_force(spark):
    # Made-up taps: offsets land on and around the 3-hour limit and bucket edges.
    rng = random.Random(3)
    rows, tap_id = [], 0
    for card in ["c1", "c2", "c3", None]:
        t = T0
        for _ in range(40):
            t += dt.timedelta(seconds=rng.choice([60, 600, 10_799, 10_800, 10_801, 3 * 3600 + 1, 20_000]))
            kind = rng.choice(["check_in", "check_out", "check_out", "inspection"])
            tap_id += 1
            rows.append((tap_id, 1, card, rng.choice(["st00001 ", "ST00002", None]), kind, t, t))
    rows.append((1, 2, "c1", "ST00009", "check_out", T0, T0 + dt.timedelta(days=3)))  # a later resend
    rows.append((tap_id + 1, 1, "c2", "ST00003", "check_in", None, T0))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.tap_id: (r.exit_tap_id, r.duration_s) for r in card_journeys(df).collect()}
    assert got == _brute_journeys(rows)


def test_journeys_deal_taps_out_twice_and_join_nothing(spark):
    # Made-up taps of one card: the day's last tap ends on the next day exactly at the limit, the next one just beyond it.
    midnight = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)
    at = [midnight + dt.timedelta(seconds=s) for s in (-1, 10_799, 86_399, 86_400 + 10_800)]
    rows = [(i, 1, "c1", "ST1", "check_out" if i % 2 else "check_in", t, t) for i, t in enumerate(at)]
    journeys = card_journeys(spark.createDataFrame(rows + rows, SCHEMA))
    text = plan(journeys).partition("\n\n")[0]
    assert text.count("Exchange") == 2 and "Join" not in text  # by tap for repeated deliveries, by card and day
    assert sorted((r.tap_id, r.exit_tap_id, r.duration_s) for r in journeys.collect()) == [(0, 1, 10_800), (2, None, None)]
