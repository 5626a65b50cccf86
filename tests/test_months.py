"""Cost levels against every possible cut of a short series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from costlens.operators.months import cost_levels, level_starts


def every_cut(rates):
    n, price = len(rates), 3 * math.log(len(rates)) * np.mean(np.diff(rates) ** 2) / 2
    options = []
    for cuts in range(n // 3):
        for inner in itertools.combinations(range(3, n - 2), cuts):
            edges = [0, *inner, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                error = sum(((rates[a:b] - rates[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                options.append((round(error + price * cuts, 9), cuts, edges[:-1]))
    return min(options)[2]


def test_levels_are_the_cheapest_cut():
    rng = np.random.default_rng(1)
    for n in (6, 7, 10, 15):
        for _ in range(25):
            rates = np.repeat(rng.normal(0, 2, n), rng.integers(1, 5, n))[:n] + rng.normal(0, 0.1, n)
            assert level_starts(rates) == every_cut(rates)
    assert level_starts(np.full(30, -0.3)) == [0]
    assert level_starts(np.array([1.0, 1, 1, 9, 9])) == [0]


def test_planted_shift_is_dated(spark):
    rng, rows = random.Random(4), []
    for customer, levels in (("a", (-1.0, -2.0)), (None, (-3.0, -3.0))):
        for month in range(24):
            for _ in range(3):
                pounds = rng.randint(10, 90)
                rate = levels[month >= 14] + rng.uniform(-0.01, 0.01)
                rows.append((customer, dt.date(2023 + month // 12, month % 12 + 1, rng.randint(1, 28)), pounds * rate, float(pounds)))
    rows += [("a", dt.date(2025, 5, 1), None, 5.0), ("a", dt.date(2025, 6, 1), -5.0, 0.0), ("gone", dt.date(2025, 6, 1), None, None)]
    lines = spark.createDataFrame(rows, "l3_customer_name string, invoice_date date, cost_to_serve double, order_quantity_pounds double")
    found = {(r.l3_customer, r.from_month): r for r in cost_levels(lines).collect()}
    shift = found["a", dt.date(2024, 3, 1)]
    assert found.keys() == {("a", dt.date(2023, 1, 1)), ("a", dt.date(2024, 3, 1)), (None, dt.date(2023, 1, 1))}
    assert (shift.months, shift.to_month) == (10, dt.date(2024, 12, 1)) and abs(shift.change + 1) < 0.02
    assert found["a", dt.date(2023, 1, 1)].change is None
