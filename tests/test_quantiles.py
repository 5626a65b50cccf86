"""The exact quantile operator against a brute-force definition."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from costlens.operators.quantiles import (approx_lower_quantiles, brackets, lower_quantiles, settle, value_bucket,
                                          value_weights)


def brute(values, weights, p):
    pairs = sorted((v, w) for v, w in zip(values, weights) if v is not None and w > 0)
    total = sum(w for _, w in pairs)
    cum = 0
    for v, w in pairs:
        cum += w
        if cum >= p * total:
            return v
    return None


def test_weighted_example(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 1), ("a", 10.0, 2)], "g string, v double, w int")
    out = lower_quantiles(df, ["g"], "v", [Fraction(1, 2), Fraction(11, 20)], weight_col="w").collect()
    got = {r["q_index"]: r["v"] for r in out}
    assert got == {0: 2.0, 1: 10.0}


def test_median_of_four_is_lower(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    out = lower_quantiles(df, [], "v", [Fraction(1, 2)]).collect()
    assert [r["v"] for r in out] == [2]


def test_matches_brute_force_with_skew_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for g in [None, "hot", "b", "c"]:
        n = 3000 if g == "hot" else rng.randint(1, 40)
        for _ in range(n):
            v = None if rng.random() < 0.05 else float(rng.randint(-50, 50))
            rows.append((g, v, rng.randint(1, 8)))
    df = spark.createDataFrame(rows, "g string, v double, w int")
    probs = [Fraction(i, 20) for i in range(1, 20)] + [Fraction(1, 3), Fraction(99, 100), Fraction(1, 1)]
    out = lower_quantiles(df, ["g"], "v", probs, weight_col="w").collect()
    _check({(r["g"], r["q_index"]): r["v"] for r in out}, rows, probs)


def _check(got, rows, probs):
    for g in [None, "hot", "b", "c"]:
        vs = [r[1] for r in rows if r[0] == g]
        ws = [r[2] for r in rows if r[0] == g]
        for i, p in enumerate(probs):
            assert got[(g, i)] == brute(vs, ws, p), (g, p)
    assert len(got) == 4 * len(probs)


def test_independent_of_partitioning(spark):
    rows = [(i % 3, float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [Fraction(1, 4), Fraction(3, 4)]
    a = sorted(lower_quantiles(df, ["g"], "v", probs, buckets_per_octave=1).collect())
    b = sorted(lower_quantiles(df.repartition(13), ["g"], "v", probs, buckets_per_octave=4096).collect())
    assert a == b


def test_approx_small_groups_are_exact(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [5, 1, 4, 2, 3]], "g string, v double")
    out = approx_lower_quantiles(df, ["g"], "v", [0.5]).collect()
    assert out[0]["v"] == 3.0


def test_negative_zero_and_decimal_values(spark):
    rows = [("a", v) for v in ["-0.50", "0.00", "-0.00", "0.01", "-1000000.25", "3.10", "3.10", "2.99"]]
    df = spark.createDataFrame(rows, "g string, v string").selectExpr("g", "cast(v as decimal(18,2)) v")
    probs = [Fraction(i, 8) for i in range(1, 9)]
    out = {r["q_index"]: float(r["v"]) for r in lower_quantiles(df, ["g"], "v", probs).collect()}
    vals = sorted(float(v) for _, v in rows)
    for i, p in enumerate(probs):
        assert out[i] == brute(vals, [1] * len(vals), p)


def test_small_and_big_groups_together(spark):
    rows = [("hot", float(i % 97), 1 + i % 3) for i in range(2000)] + [("cold", float(i), 1) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    probs = [Fraction(1, 4), Fraction(1, 2), Fraction(99, 100)]
    out = lower_quantiles(df, ["g"], "v", probs, weight_col="w").collect()
    got = {(r["g"], r["q_index"]): r["v"] for r in out}
    for g in ("hot", "cold"):
        vs = [r[1] for r in rows if r[0] == g]
        ws = [r[2] for r in rows if r[0] == g]
        for i, p in enumerate(probs):
            assert got[(g, i)] == brute(vs, ws, p)


def test_dyadic_fractions_on_many_small_groups(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.randint(-30, 30))) for g in range(400) for _ in range(rng.randint(1, 200))]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)]
    got = {(r["g"], r["q_index"]): r["v"] for r in lower_quantiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        for i, p in enumerate(probs):
            assert got[(g, i)] == brute(vs, [1] * len(vs), p)


def test_large_group_with_many_zeros_and_tiny_values(spark):
    rng = random.Random(3)
    values = [0.0] * 30_000 + [rng.choice((-1, 1)) * 10 ** rng.uniform(-12, 6) for _ in range(30_000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [Fraction(i, 100) for i in (1, 10, 25, 30, 50, 70, 75, 90, 99)]
    got = {r["q_index"]: r["v"] for r in lower_quantiles(df, [], "v", probs).collect()}
    ordered = sorted(values)
    assert got == {i: ordered[math.ceil(p * len(values)) - 1] for i, p in enumerate(probs)}


def test_equal_values_are_combined_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 as g", "cast(id % 5 as double) as v")
    plan = value_weights(df, ["g"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan.partition("Exchange")[2]
    assert "broadcast" not in plan.lower()


def test_buckets_are_ordered_like_values(spark):
    values = [float("-inf"), -1e300, -2.5, -1e-9, -5e-324, 0.0, 5e-324, 1e-300, 1e-9, 0.5, 3.0, 1e300, float("inf"), float("nan")]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    found = [r[0] for r in df.orderBy("i").select(value_bucket(df["v"])).collect()]
    assert found == sorted(found)
    assert found[5] == 0 and found[4] < 0 < found[6]


def test_brackets_settle_to_exact_quantiles(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice((None, 0.0, rng.gauss(0, 1e3))), float(i % 7)) for g, n in ((None, 9000), ("b", 3000), ("c", 4), ("d", 30_000))
            for i in range(n)] + [("e", None, 1.0)]
    probs = [Fraction(1, 4), Fraction(1, 2), Fraction(7, 8)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(7)
    for accuracy in (10_000, 400):
        found = df.groupBy("g").agg(*[brackets(df[c], probs, accuracy).alias(c) for c in ("x", "y")])
        got = {r.g: (r.x, r.y) for r in settle(found, df, ["g"], ["x", "y"], probs, accuracy).collect()}
        for g in (None, "b", "c", "d", "e"):
            for at in (0, 1):
                values = [r[at + 1] for r in rows if r[0] == g]
                assert got[g][at] == [brute(values, [1] * len(values), p) for p in probs]
