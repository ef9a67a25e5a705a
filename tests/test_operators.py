"""Dedup, as-of lookup and chain resolution against brute-force Python versions."""

import datetime as dt

from pyspark.sql import functions as F
import itertools
import random

from starprep.operators.asof import asof_version
from starprep.operators.chains import resolve_chains
from starprep.operators.dedup import first_delivery, keep_last

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_first_delivery_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for tap_id in range(40):
        for _ in range(rng.randint(1, 4)):
            batch = rng.randint(1, 5)
            rows.append((tap_id, batch, T0 + dt.timedelta(seconds=batch * 10 + rng.randint(0, 1)), f"s{batch}"))
    rows += rows[:10]  # exact copies
    rows += [(7, b, T0, "hot") for b in range(200)]  # one tap delivered many times
    df = spark.createDataFrame(rows, "tap_id BIGINT, upload_batch BIGINT, received_at TIMESTAMP, stop STRING")
    got = {r.tap_id: (r.upload_batch, r.stop) for r in first_delivery(df).collect()}
    want = {}
    for tap_id, group in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        first = next(group)
        want[tap_id] = (first[1], first[3])
    assert got == want


def test_keep_last_takes_latest_version(spark):
    df = spark.createDataFrame([("a", 1, "old"), ("a", 3, "new"), ("b", 2, "only"), ("a", 3, "new")], "k STRING, t INT, v STRING")
    assert {r.k: r.v for r in keep_last(df, ["k"], ["t"]).collect()} == {"a": "new", "b": "only"}


def test_asof_matches_brute_force(spark):
    versions = [("c1", T0, None, 1), ("c2", T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=5), 2),
                ("c2", T0 + dt.timedelta(days=5), None, 3)]
    hist = spark.createDataFrame(versions, "card STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, key BIGINT")
    facts = [(i, c, None if d is None else T0 + dt.timedelta(days=d)) for i, (c, d) in enumerate(
        [("c1", 0), ("c1", 9), ("c2", 0), ("c2", 1), ("c2", 4.9), ("c2", 5), ("c3", 2), (None, 2), ("c2", None)])]
    fact = spark.createDataFrame(facts, "id INT, card STRING, t TIMESTAMP")
    got = {r.id: r.v_key for r in asof_version(fact, "card", "t", hist, "card").collect()}

    def brute(card, t):
        for c, lo, hi, k in versions:
            if card == c and t is not None and lo <= t and (hi is None or t < hi):
                return k
        return None

    assert got == {i: brute(c, t) for i, c, t in facts}


def test_chains_with_branches_and_cycles(spark):
    nodes = ["a", "b", "c", "d", "x", "y", "z", "solo", "p", "q"]
    edges = {"a": "b", "b": "c", "c": "d", "x": "y", "y": "x", "z": "x", "p": "q"}
    n = spark.createDataFrame([(v,) for v in nodes], "node STRING")
    e = spark.createDataFrame(list(edges.items()), "src STRING, dst STRING")
    got = {r.node: (r.final, r.hops) for r in resolve_chains(n, e).collect()}

    def brute(v):
        seen, hops = {v}, 0
        while v in edges:
            v = edges[v]
            hops += 1
            if v in seen:
                return (None, None)
            seen.add(v)
        return (v, hops)

    assert got == {v: brute(v) for v in nodes}


def test_long_chain_needs_several_rounds(spark):
    chain = [f"n{i:03d}" for i in range(70)]
    n = spark.createDataFrame([(v,) for v in chain], "node STRING")
    e = spark.createDataFrame(list(zip(chain, chain[1:])), "src STRING, dst STRING")
    got = {r.node: (r.final, r.hops) for r in resolve_chains(n, e).collect()}
    assert got == {v: ("n069", 69 - i) for i, v in enumerate(chain)}


def test_shuffle_join_lookup_spreads_null_keys_and_keeps_sentinels(spark):
    from starprep.operators.lookup import attach_key

    fact = spark.createDataFrame([(1, "a"), (2, None), (3, "zz"), (4, None)], "id INT, code STRING")
    dim = spark.createDataFrame([("a", 10), ("b", 20)], "code STRING, k BIGINT")
    for forced in (True, False):
        got = {r.id: r.key for r in attach_key(fact, fact["code"], dim, "code", "k", "key", broadcast=forced).collect()}
        assert got == {1: 10, 2: -1, 3: -2, 4: -1}


def test_asof_without_broadcast(spark):
    hist = spark.createDataFrame([("c1", T0, None, 1)], "card STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, key BIGINT")
    fact = spark.createDataFrame([(1, "c1", T0), (2, None, T0)], "id INT, card STRING, t TIMESTAMP")
    got = {r.id: r.v_key for r in asof_version(fact, "card", "t", hist, "card", broadcast=False).collect()}
    assert got == {1: 1, 2: None}


def test_next_in_group_parallel_path_matches_brute_force(spark):
    from starprep.operators.sequence import next_in_group

    rng = random.Random(11)
    # One group holds most rows, so the range partitions cut through it.
    rows = [("hot", i, rng.randint(0, 9)) for i in range(0, 3000, 3)]
    rows += [(f"g{g}", t, rng.randint(0, 9)) for g in range(40) for t in rng.sample(range(100), rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "g STRING, t INT, v INT").repartition(7)
    for small in (0, 10**6):
        got = {(r.g, r.t): (r.next_t, r.next_v) for r in next_in_group(df, ["g"], ["t"], ["t", "v"], small_rows=small).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            seq = sorted((t, v) for gg, t, v in rows if gg == g)
            for (t, _), nxt in zip(seq, seq[1:] + [None]):
                want[(g, t)] = (nxt[0], nxt[1]) if nxt else (None, None)
        assert got == want


def test_price_period_paths_agree(spark, monkeypatch):
    from starprep.plans import facts
    from starprep.plans.extracts import DECLARED_SCHEMAS

    from decimal import Decimal

    d = dt.date
    # Made-up price list with an open period and an overlap.
    fares = spark.createDataFrame(
        [("P1", "a", None, None, Decimal("10"), d(2024, 1, 1), d(2024, 3, 31)), ("P1", "a", None, None, Decimal("12"), d(2024, 4, 1), None),
         ("P2", "b", None, None, None, d(2024, 1, 1), None), ("P3", "c", None, None, Decimal("5"), d(2024, 1, 1), d(2024, 12, 31)),
         ("P3", "c", None, None, Decimal("6"), d(2024, 6, 1), d(2024, 6, 30))],
        DECLARED_SCHEMAS["fare_products"],
    )
    buys = spark.createDataFrame(
        [(1, "P1", d(2024, 3, 31)), (2, "P1", d(2024, 4, 1)), (3, "P2", d(2024, 2, 2)), (4, "P3", d(2024, 6, 15)),
         (5, "P9", d(2024, 6, 15)), (6, "P1", d(2023, 12, 31))],
        "purchase_id BIGINT, product_code STRING, day DATE",
    )

    def run():
        out = facts.with_price_period(buys, fares, F.col("day"), "purchase_id")
        return {r.purchase_id: (r["__period"]["key"], r["__period"]["price"]) if r["__period"] else None for r in out.collect()}

    small = run()
    monkeypatch.setattr(facts, "BROADCAST_MAX_ROWS", 0)
    assert run() == small
    assert small[1][1] == 10 and small[2][1] == 12 and small[3][1] is None and small[4][1] == 6
    assert small[5] is None and small[6] is None
