"""Months of the ledger: what changed after they were closed, and when a customer's cost level shifted for good."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
AMOUNTS = ("net_revenue", "cost_to_serve")
#: A month is closed at the start of this day of the next month, in UTC.
CLOSE_DAY = 5
#: Months that a cost level must last.
LEVEL_MONTHS = 3


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def close_corrections(ledger: DataFrame, amounts: tuple[str, ...] = AMOUNTS) -> DataFrame:
    """Per month, each amount as it stood at the close, by late lines, by restated ones, and as it stands now.

    `ledger` holds every extract of every line.  A version counts in the closed
    state of its month if no other version of its line came between it and the
    close.  Null amounts count as 0, copies of an extract once.
    """
    versions = ledger.select("invoice_id_line", "extract_timestamp", "invoice_date", *amounts).dropDuplicates(
        ["invoice_id_line", "extract_timestamp"])
    line = Window.partitionBy("invoice_id_line").orderBy("extract_timestamp")
    closed_at = F.unix_date(F.date_add(F.add_months(_month("invoice_date"), 1), CLOSE_DAY - 1)).cast("bigint") * 86_400_000_000
    at = F.unix_micros("extract_timestamp")
    known = versions.select(
        _month("invoice_date").alias("invoice_month"), *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in amounts],
        at.alias("at"), closed_at.alias("close"), F.lead(at).over(line).alias("next"), F.first(at).over(line).alias("first"))
    current = F.col("next").isNull()
    closed = (F.col("at") < F.col("close")) & (current | (F.col("next") >= F.col("close")))
    late = current & (F.col("first") >= F.col("close"))
    total = lambda when, c: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast(MONEY)
    sums = known.where(closed | current).groupBy("invoice_month").agg(
        *[total(when, c).alias(f"{name}_{c}") for c in amounts
          for name, when in (("closed", closed), ("late", late), ("current", current))],
        F.count_if(late).alias("late_lines"))
    restated = lambda c: (F.col(f"current_{c}") - F.col(f"closed_{c}") - F.col(f"late_{c}")).cast(MONEY)
    return sums.select("invoice_month", *[
        x for c in amounts for x in (f"closed_{c}", f"late_{c}", restated(c).alias(f"restated_{c}"), f"current_{c}")], "late_lines")


def level_starts(rates: np.ndarray) -> list[int]:
    """Where the levels of a series begin: the cheapest cut into levels of at least three months.

    A cut must save more squared error than 3 ln(n) times the noise between
    neighbouring months.  Of equally good cuts the fewest win, then the earliest.
    """
    n = len(rates)
    if n < 2 * LEVEL_MONTHS:
        return [0]
    x = rates - rates.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    price = 3 * math.log(n) * float(np.mean(np.diff(x) ** 2)) / 2
    same = 1e-11 * float(squares[-1])  # sums that differ by less are equal but for rounding

    def error(a: int, b: int) -> float:
        return max(0.0, float(squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)))

    best: dict[int, tuple[float, int, int]] = {n: (-price, -1, n)}  # from a month on: total, cuts, end of the first level
    for a in range(n - LEVEL_MONTHS, -1, -1):
        for b in range(a + LEVEL_MONTHS, n + 1):
            if b in best:
                total, cuts = error(a, b) + price + best[b][0], best[b][1] + 1
                held = best.get(a)
                if held is None or total < held[0] - same or (total <= held[0] + same and cuts < held[1]):
                    best[a] = (total, cuts, b)
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def cost_levels(lines: DataFrame, customer: str = "l3_customer_name") -> DataFrame:
    """The lasting levels of each customer's monthly cost to serve per pound, and the change at each shift.

    Months without a cost or without pounds are left out.  A customer's months
    are few, whatever the number of its lines, so each series is cut by itself.
    """
    months = lines.groupBy(F.col(customer).alias("l3_customer"), _month("invoice_date").alias("month")).agg(
        F.sum("cost_to_serve").cast("double").alias("cost"), F.sum("order_quantity_pounds").cast("double").alias("pounds"))
    rates = months.where("cost is not null and pounds > 0").select("l3_customer", "month", (F.col("cost") / F.col("pounds")).alias("rate"))

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        starts = level_starts(series["rate"].to_numpy())
        rows, before = [], None
        for a, b in zip(starts, [*starts[1:], len(series)]):
            part = series.iloc[a:b]
            rate = float(part["rate"].mean())
            rows.append((part["l3_customer"].iloc[0], part["month"].iloc[0], part["month"].iloc[-1], b - a, rate,
                         None if before is None else rate - before))
            before = rate
        return pd.DataFrame(rows, columns=["l3_customer", "from_month", "to_month", "months", "rate", "change"])

    return rates.groupBy("l3_customer").applyInPandas(
        levels, "l3_customer string, from_month date, to_month date, months bigint, rate double, change double")
