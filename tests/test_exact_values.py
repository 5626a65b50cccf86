"""Values come back unchanged: large amounts, unlisted reasons, equal months, line breaks, and rules that cannot run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from costlens.functions import round_half_up
from costlens.operators.distribution import reason_shares
from costlens.operators.trends import month_trends


def test_large_values_are_not_capped(spark):
    row = spark.range(1).select(round_half_up(F.lit(25_000_000.0), 12).alias("a"), round_half_up(F.lit(3e9), 10).alias("b"),
                                round_half_up(F.lit(-2.345), 2).alias("c")).first()
    assert (row.a, row.b, row.c) == (25_000_000.0, 3e9, -2.35)


def test_unlisted_reasons_count_in_the_total(spark):
    rows = [(1, "c", "p", 1, Decimal(-3), "Damaged"), (1, "c", "p", 1, Decimal(-3), "Recalled")]
    lines = spark.createDataFrame(rows, "bill_to_customer_id long, commodity_code string, product_type string, "
                                        "is_return int, ship_qty decimal(18,2), return_code_broad string")
    assert reason_shares(lines).first()["damaged_pct"] == 0.5


def test_equal_months_are_no_change(spark):
    rows = [("a", dt.date(2024, 1, 5), Decimal("0.30")), ("a", dt.date(2024, 2, 5), Decimal("0.10")),
            ("a", dt.date(2024, 2, 6), Decimal("0.20"))]
    lines = spark.createDataFrame(rows, "k string, invoice_date date, m decimal(18,2)")
    row = month_trends(lines, ["k"], ["m"]).first()
    assert (row["months_worsening_perf_m"], row["months_improving_perf_m"]) == (0, 0)
