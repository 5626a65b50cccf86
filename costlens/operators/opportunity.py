"""Money that sales lines would gain at benchmark cost, and what moved a customer's profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import round_half_up
from costlens.operators.rfm import attach_benchmarks, wide_benchmarks

MONEY = "decimal(38,2)"


def benchmark_gaps(lines: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Distance to the bad and good per-pound benchmark in money, per customer, product type and base measure.

    Only lines with positive pounds, a per-pound value and both benchmarks
    count.  All measures are summed in one aggregate over the lines.
    """
    per_lb = [f"{m}_per_lb" for m in spec.BASE_MEASURES]
    for level in ("bad", "good"):
        wide = wide_benchmarks(benchmarks, f"{level}_benchmark", per_lb)
        lines = attach_benchmarks(lines, wide).withColumnsRenamed({f"{m}_benchmark": f"{m}_{level}" for m in per_lb})
    pounds = F.col(spec.POUNDS).cast("double")
    aggs = []
    for m in per_lb:
        v, bad, good = F.col(m), F.col(f"{m}_bad"), F.col(f"{m}_good")
        counts = v.isNotNull() & bad.isNotNull() & good.isNotNull()
        aggs += [
            F.count_if(counts).alias(f"{m}_lines"),
            F.count_if(counts & (v < bad)).alias(f"{m}_below"),
            F.sum(F.when(counts, F.greatest(bad - v, F.lit(0.0)) * pounds)).alias(f"{m}_to_bad"),
            F.sum(F.when(counts, F.greatest(good - v, F.lit(0.0)) * pounds)).alias(f"{m}_to_good"),
        ]
    totals = lines.where(pounds > 0).groupBy("l3_customer", "product_type").agg(*aggs)
    measures = F.explode(F.array(*[
        F.struct(F.lit(base).alias("cost_metric"), F.col(f"{m}_lines").alias("lines"),
                 F.col(f"{m}_below").alias("lines_below_bad"), F.col(f"{m}_to_bad").alias("gap_to_bad"),
                 F.col(f"{m}_to_good").alias("gap_to_good"))
        for base, m in zip(spec.BASE_MEASURES, per_lb)
    ])).alias("_m")
    return totals.select("l3_customer", "product_type", measures).select("l3_customer", "product_type", "_m.*").where(
        F.col("lines") > 0)


def profit_bridge(lines: DataFrame, latest) -> DataFrame:
    """Change of each customer's profit from the year before to the last year, by cause.

    `latest` is the last day of the later year.  Product types sold in both
    years explain volume, mix, price and cost; all others are `other_effect`.
    """
    day = F.col("invoice_date")
    later = day > F.add_months(latest, -12)
    sums = []
    for name, column in (("q", spec.POUNDS), ("r", "net_revenue"), ("p", "enterprise_profit")):
        for period, inside in (("0", ~later), ("1", later)):
            total = F.sum(F.when(inside, F.col(column)))
            sums.append(F.coalesce(total, F.lit(0)).cast(MONEY).alias(name + period))
    types = lines.where(day > F.add_months(latest, -24)).groupBy("l3_customer", "product_type").agg(*sums)

    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    q0, q1, r0, r1, p0, p1 = (F.col(c).cast("double") for c in ("q0", "q1", "r0", "r1", "p0", "p1"))
    growth = F.when(both, q1 / q0)

    def kept(value):
        return F.coalesce(F.sum(F.when(both, value)), F.lit(0.0))

    customers = types.groupBy("l3_customer").agg(
        F.sum("p0").cast(MONEY).alias("profit_0"), F.sum("p1").cast(MONEY).alias("profit_1"),
        kept(q0).alias("_q0"), kept(q1).alias("_q1"), kept(p0).alias("_p0"),
        kept(p0 * growth).alias("_at_old_margin"),
        kept(r1 - r0 * growth).alias("price_effect"),
        kept((p1 - r1) - (p0 - r0) * growth).alias("cost_effect"),
        F.coalesce(F.sum(F.when(~both, F.col("p1") - F.col("p0"))), F.lit(0)).cast("double").alias("other_effect"),
    )
    at_old_mix = F.when(F.col("_q0") > 0, F.col("_p0") * F.col("_q1") / F.col("_q0")).otherwise(0.0)
    effects = customers.withColumns({
        "volume_effect": at_old_mix - F.col("_p0"), "mix_effect": F.col("_at_old_margin") - at_old_mix,
    })
    names = ["volume_effect", "mix_effect", "price_effect", "cost_effect", "other_effect"]
    return effects.select("l3_customer", "profit_0", "profit_1", *[round_half_up(F.col(n), 2).alias(n) for n in names])
