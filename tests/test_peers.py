"""Nearest peers and price gaps against a comparison of all customers.  All sales are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from costlens.operators import peers
from costlens.plans import diagnostics

LINES = ("bill_to_customer_id long, product_id long, is_return int, ship_qty decimal(18,2), net_revenue decimal(18,2), ledger_id long, "
         "order_date date, order_channel string")


@pytest.fixture(scope="module")
def sold():
    rng, rows = random.Random(8), []
    for customer in range(60):
        group = customer % 6
        for _ in range(rng.randint(1, 40)):
            product = rng.choice((0, 1, group * 20 + rng.randrange(12), 200 + customer // 2))
            quantity = Decimal(rng.randint(-1, 30))
            rows.append((customer, product, rng.choice((0, 0, 0, None, 1)), quantity, rng.choice((None, quantity * 3, quantity * rng.randint(1, 5))),
                         rng.randrange(400), dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(90)), rng.choice(("web", "phone", None))))
    return rows


def kept(rows):
    return [r for r in rows if r[2] != 1 and r[3] > 0 and r[4] is not None]


def plain_peers(rows, count):
    held = defaultdict(list)
    for r in kept(rows):
        held[r[0]].append(r)

    def shares(values):
        total = sum(values.values())
        return {k: float(v) / float(total) if total else 0.0 for k, v in values.items()}

    def profile(own):
        revenue, quantity, channel = defaultdict(Decimal), defaultdict(Decimal), Counter(r[7] for r in own if r[7])
        for r in own:
            revenue[r[1]] += r[4]
            quantity[r[1]] += r[3]
        return (shares(revenue), shares(quantity), shares(channel)), [
            float(sum(quantity.values())), float(sum(revenue.values())), len({r[5] for r in own}), len({r[6] for r in own})]

    known = {c: profile(own) for c, own in held.items()}
    out = {}
    for a, (mix, sizes) in known.items():
        scores = []
        for b, (other, others) in known.items():
            if a != b and mix[0].keys() & other[0].keys():
                overlaps = [sum(min(x[k], y[k]) for k in x.keys() & y.keys()) for x, y in zip(mix, other)]
                ratios = [min(x, y) / max(x, y) if max(x, y) else 1.0 for x, y in zip(sizes, others)]
                weights = [*peers.MIX_WEIGHTS.values(), peers.CHANNEL_WEIGHT, *peers.TOTAL_WEIGHTS.values()]
                scores.append((-round(sum(w * v for w, v in zip(weights, overlaps + ratios)), 9), b))
        out[a] = sorted(scores)[:count]
    return out


@pytest.mark.parametrize("count", [1, 4, 100])
def test_peers_match_all_pairs(spark, sold, count):
    found = defaultdict(list)
    for r in peers.nearest_peers(spark.createDataFrame(sold, LINES), count).orderBy("peer_rank").collect():
        found[r.bill_to_customer_id].append((-round(r.similarity, 9), r.peer_customer_id))
    want = {a: b for a, b in plain_peers(sold, count).items() if b}
    assert {a: [i for _, i in b] for a, b in found.items()} == {a: [i for _, i in b] for a, b in want.items()}
    assert all(abs(x[0] - y[0]) < 1e-8 for a in want for x, y in zip(found[a], want[a]))


def test_small_blocks_give_the_same_peers_without_joining_pairs(spark, sold):
    found = peers.nearest_peers(spark.createDataFrame(sold, LINES), 4, block_purchases=60)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = {(a, b, i + 1) for a, near in plain_peers(sold, 4).items() for i, (_, b) in enumerate(near)}
    assert {tuple(r)[:3] for r in found.collect()} == want


def test_price_gap(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, 7, 0, Decimal(10), Decimal(40), 1, day, "web"), (2, 7, None, Decimal(15), Decimal(70), 2, day, "web"),
            (3, 7, 0, Decimal(5), Decimal(20), 3, day, "web"), (3, 8, 0, Decimal(5), Decimal(20), 3, day, "web"),
            (3, 7, 1, Decimal(-5), Decimal(-99), 4, day, "web")]
    links = spark.createDataFrame([(1, 2), (1, 3), (3, 1)], "bill_to_customer_id long, peer_customer_id long")
    out = {tuple(r) for r in peers.price_gaps(spark.createDataFrame(rows, LINES), links).collect()}
    assert out == {(1, 7, Decimal(10), 4.0, 2, 4.5, 5.0), (3, 7, Decimal(5), 4.0, 1, 4.0, 0.0)}


def test_peer_jobs_store_only_the_columns_they_use(spark, sf0001, monkeypatch):
    stored = []
    monkeypatch.setattr(diagnostics, "materialize", lambda df: stored.append(df.columns) or df)
    diagnostics.peer_price_gap(spark, sf0001)
    assert stored[0] == peers.SALES_COLUMNS
