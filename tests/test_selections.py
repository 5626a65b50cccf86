"""Saved selections against a direct count of the lines they watch.  Owners and thresholds are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from costlens.operators.selections import selection_alerts


def test_alerts_match_a_direct_count(spark):
    rng = random.Random(2)
    names, types = ["Oak", "oak", "Elm", None], ["Milk", "Curd", None]
    lines = [(rng.choice(names), rng.choice(types), rng.choice((None, -1.5, 0.0, 0.1, rng.uniform(-9, 9))), rng.uniform(-1e-3, 1e6),
              dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(400))) for _ in range(2000)]
    saved = [(i, f"owner-{i % 5}", rng.choice([*names, "Ash"]), rng.choice(types), rng.choice(["x", "y", "x", "none", None]),
              rng.choice((None, 0.0, -1.5, 0.1, 1e9, -1e9, rng.uniform(-9, 9)))) for i in range(300)]
    out = selection_alerts(
        spark.createDataFrame(saved, "selection_id long, user_cred string, l3_customer string, product_type string, metric string, threshold double"),
        spark.createDataFrame(lines, "l3_customer string, product_type string, x double, y double, invoice_date date"), ["x", "y"])
    want = set()
    for i, owner, customer, product, metric, threshold in saved:
        seen = [(r[2 if metric == "x" else 3], r[4]) for r in lines if metric in ("x", "y")
                and customer in (None, r[0]) and product in (None, r[1])]
        seen = [s for s in seen if s[0] is not None]
        below = [s for s in seen if threshold is not None and s[0] < threshold]
        want.add((i, owner, metric, threshold, len(seen), len(below), min((v for v, _ in below), default=None),
                  max((d for _, d in below), default=None)))
    rows = out.collect()
    assert len(rows) == len(saved) and {tuple(r) for r in rows} == want
