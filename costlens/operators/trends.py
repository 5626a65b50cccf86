"""Monthly trend of cost measures: worsening and improving months, worst and best month.

Per key and metric, lines are summed to calendar months; each month is
compared with the previous month present (gaps are not filled).  A month
worsens when its absolute total grows and improves when it shrinks.  The
worst month has the lowest signed total (costs are negative), the best the
highest; null totals are skipped and ties go to the earliest month.  Totals
are decimal sums, so equal months compare as equal.  The
window runs over one row per key and month that holds all metrics, never over lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_label(month: F.Column) -> F.Column:
    """A month as text like "Mar '24"."""
    return F.date_format(month, "MMM ''yy")


def month_trends(lines: DataFrame, keys: Sequence[str], metrics: Sequence[str],
                 date_col: str = "invoice_date") -> DataFrame:
    """Wide trend columns per key for each metric m:

    months_worsening_perf_<m>, worst_month_<m>, worst_month_<m>_value,
    months_improving_perf_<m>, best_month_<m>, best_month_<m>_value.
    """
    keys = list(keys)
    totals = [F.sum(F.col(m).cast("double").cast("decimal(28,10)")).alias(m) for m in metrics]
    monthly = lines.groupBy(*keys, F.trunc(date_col, "month").alias("_month")).agg(*totals)
    monthly = monthly.where(F.coalesce(*metrics).isNotNull())
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.select("*", *[F.last(m, ignorenulls=True).over(earlier).alias(f"{m}_before") for m in metrics])
    ordinal = F.year("_month") * 12 + F.month("_month")
    aggs = []
    for m in metrics:
        total, before = F.col(m), F.col(f"{m}_before")
        present = total.isNotNull()
        aggs += [
            F.count_if(F.abs(total) > F.abs(before)).alias(f"{m}_worsening"),
            F.count_if(F.abs(total) < F.abs(before)).alias(f"{m}_improving"),
            F.min(F.when(present, F.struct(total.alias("t"), F.col("_month").alias("m")))).alias(f"{m}_worst"),
            F.max(F.when(present, F.struct(total.alias("t"), (-ordinal).alias("o"), F.col("_month").alias("m"))))
            .alias(f"{m}_best"),
        ]
    wide = monthly.groupBy(*keys).agg(*aggs)
    out = [*keys]
    for m in metrics:
        out += [
            F.col(f"{m}_worsening").alias(f"months_worsening_perf_{m}"),
            month_label(F.col(f"{m}_worst.m")).alias(f"worst_month_{m}"),
            F.col(f"{m}_worst.t").cast("double").alias(f"worst_month_{m}_value"),
            F.col(f"{m}_improving").alias(f"months_improving_perf_{m}"),
            month_label(F.col(f"{m}_best.m")).alias(f"best_month_{m}"),
            F.col(f"{m}_best.t").cast("double").alias(f"best_month_{m}_value"),
        ]
    return wide.select(*out)
