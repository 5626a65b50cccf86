"""Cost drivers against a plain cube of small rows, and a planted rise."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from costlens import spec
from costlens.operators.cost_drivers import cost_rises

DIMS = ("l3_customer", "brand", "packaging")
LATEST = dt.date(2024, 12, 31)
SCHEMA = f"l3_customer string, brand string, packaging string, invoice_date date, cost_to_serve decimal(38,2), {spec.POUNDS} decimal(18,2)"


def plain_cube(rows):
    """Every slice as {(place, value), ...}, with its lines and its rise in ten-thousandths."""
    sums = defaultdict(lambda: [0, [0, 0], [0, 0]])
    for *values, day, cost, pounds in rows:
        if day <= dt.date(2022, 12, 31):
            continue
        later = day > dt.date(2023, 12, 31)
        for n in range(len(values) + 1):
            for fixed in itertools.combinations(enumerate(values), n):
                s = sums[frozenset(fixed)]
                s[0] += 1
                s[1][later] += cost or 0
                s[2][later] += pounds or 0

    def rise(s):
        if min(s[2]) <= 0:
            return 0
        old, new = (round(abs(float(c) / float(q)) * 10_000 + 1e-12) * (1 if c > 0 else -1) for c, q in zip(s[1], s[2]))
        return old - new

    rises = {k: rise(s) for k, s in sums.items() if s[0] * 100 >= sums[frozenset()][0]}
    return {k: (sums[k][0], r) for k, r in rises.items() if k and r > 0 and all(r > rises[k - {x}] for x in k)}


def found_in(spark, rows):
    found = cost_rises(spark.createDataFrame(rows, SCHEMA), F.lit(LATEST), DIMS).collect()
    return {frozenset((DIMS.index(d), r[d]) for d in r["dimensions"].split(", ")): (r["lines"], round(r["rise"] * 10_000))
            for r in found}


def test_drivers_match_a_plain_cube(spark):
    rng, rows = random.Random(3), []
    for _ in range(900):
        customer = rng.choice(["a", "a", "a", "b", None, f"rare {rng.randint(1, 200)}"])
        brand, packaging = rng.choice(["x", "y", None]), rng.choice(["Bulk", "Retail"])
        day = LATEST - dt.timedelta(days=rng.randint(0, 800))
        dearer = customer == "a" and brand == "x" and day.year == 2024
        rows.append((customer, brand, packaging, day, rng.choice([None, Decimal(-rng.randint(90, 110) * (3 if dearer else 1))]),
                     rng.choice([Decimal(100), Decimal(101), None, Decimal(0)])))
    found = found_in(spark, rows)
    assert found == plain_cube(rows)
    assert max(found, key=lambda k: found[k][1]) >= {(0, "a"), (1, "x")}


def test_no_drivers_without_lines_or_pounds(spark):
    assert found_in(spark, []) == {}
    assert found_in(spark, [("a", "x", "Bulk", LATEST, Decimal(-5), Decimal(5))]) == {}


def test_slices_that_hold_the_same_lines_tie(spark):
    """A brand of one customer alone adds nothing to the customer, so neither pair is a driver."""
    rows = [(c, b, "Bulk", dt.date(year, 6, 1), Decimal(cost), Decimal(100)) for year, c, b, cost in (
        (2023, "a", "x", -10), (2024, "a", "x", -30), (2023, "b", "y", -10), (2024, "b", "y", -10))]
    assert found_in(spark, rows) == {frozenset({(0, "a")}): (2, 2000), frozenset({(1, "x")}): (2, 2000)}
