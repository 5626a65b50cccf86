"""Benchmark gaps and the profit bridge on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costlens import spec
from costlens.operators import opportunity

PER_POUND = dict((suffix, label) for suffix, label in spec.FORMATS)["_per_lb"]


def test_gap_to_both_benchmarks(spark):
    bench = spark.createDataFrame([("c", "o", PER_POUND, "tier_2", -0.25, -0.10)],
                                  "cohort string, order_type string, cost_format string, cost_metric string, "
                                  "bad_benchmark double, good_benchmark double")
    rows = [("k", "t", "c", "o", -0.30, Decimal(100)), ("k", "t", "c", "o", -0.05, Decimal(100)),
            ("k", "t", "c", "o", -0.30, Decimal(0)), ("k", "t", "c", "o", None, Decimal(9)),
            ("k", "t", "x", "o", -0.30, Decimal(9)), (None, "t", "c", "o", -0.10, Decimal(9))]
    lines = spark.createDataFrame(rows, "l3_customer string, product_type string, cohort string, order_type string, "
                                        f"tier_2_per_lb double, {spec.POUNDS} decimal(18,2)")
    lines = lines.withColumns({f"{m}_per_lb": F.lit(1.0) for m in spec.BASE_MEASURES if m != "tier_2"})
    got = {r["l3_customer"]: tuple(r)[2:] for r in opportunity.benchmark_gaps(lines, bench).collect()}
    assert got["k"] == ("tier_2", 2, 1, pytest.approx(5.0), pytest.approx(20.0))
    assert got[None] == ("tier_2", 1, 0, 0.0, 0.0)


def test_profit_bridge_effects(spark):
    old, new = dt.date(2023, 6, 1), dt.date(2024, 6, 1)
    rows = [("k", "a", old, 10, 100, 20), ("k", "a", new, 20, 220, 50), ("k", "b", old, 10, 100, 10),
            ("k", "b", new, 10, 100, 10), ("k", "c", new, 5, 50, 7), ("n", "a", new, None, None, 3),
            ("gone", "a", dt.date(2022, 12, 31), 1, 1, 1)]
    lines = spark.createDataFrame(
        [(*r[:3], *[None if v is None else Decimal(v) for v in r[3:]]) for r in rows],
        f"l3_customer string, product_type string, invoice_date date, {spec.POUNDS} decimal(18,2), "
        "net_revenue decimal(38,2), enterprise_profit decimal(38,2)")
    got = {r["l3_customer"]: [float(v) for v in r[1:]] for r in
           opportunity.profit_bridge(lines, F.lit("2024-12-31").cast("date")).collect()}
    # a doubles at 2 a pound, b stays at 1 a pound: 30 -> 45 at the old mix, 50 at the old margins
    assert got["k"] == [30, 67, 15, 5, 20, -10, 7]
    assert got["n"] == [0, 3, 0, 0, 0, 0, 3]
    assert "gone" not in got
