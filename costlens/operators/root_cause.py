"""Root-cause ranking of customer-commodity entities.

A mode picks a rate and a cost column of the entity summary.  Entities are
filtered, trimmed to the 1st-99th percentile, z-scored within their product
type, combined into a composite score, cut at a product-type quantile,
re-scored with their deviations from product-type peers, cut again at a
global quantile, and finally kept only when both values reach a share of
their product type's sales-weighted means.

Group statistics are small aggregates joined back (never a window over a
whole product type), quantile cuts are exact lower quantiles, and the
entity set is checkpointed between dependent passes so every pass sees the
same scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import join_keys
from costlens.operators.distribution import peer_deviation
from costlens.operators.quantiles import lower_quantiles, quantile_columns
from costlens.runtime import materialize

KEY = list(spec.ENTITY_KEY)
PEER = "product_type"


@dataclass(frozen=True)
class Mode:
    name: str
    rate: str
    cost: str
    deviations: tuple[str, ...]
    stage_cut: Fraction
    returns_only: bool = False


MODES = {
    "return": Mode("return", "return_rate_pct", "CostOfReturn",
                   ("avg_deviation_return_rate_pct", "avg_deviation_return_transaction_pct"), Fraction(85, 100), True),
    "tier2costs": Mode("tier2costs", "Tier_2_Costs_pct", "Tier_2_Costs", ("avg_deviation_tier_2_costs_pct",),
                       Fraction(90, 100)),
    "costtoserve": Mode("costtoserve", "Tiers_1_2_Costs_pct", "Cost_to_Serve_Tiers_1_2",
                        ("avg_deviation_tiers_1_2_costs_pct",), Fraction(90, 100)),
}


def get_mode(name: str) -> Mode:
    if name not in MODES:
        raise ValueError(f"unknown root-cause mode {name!r}; use one of {sorted(MODES)}")
    return MODES[name]


def group_zscores(df: DataFrame, cols: Sequence[str], group: Sequence[str] = (PEER,),
                  prefix: str = "z_") -> DataFrame:
    """`prefix + c` = (c - mean) / sample sd within the group, over rows with a non-null c.

    0 when c is null, the group has one value, or its spread is 0.  The
    statistics are one small aggregate per group, joined back.
    """
    group = list(group)
    stats = df.groupBy(*group).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols],
    )
    joined = join_keys(df, stats, group, "left")
    zs = {}
    for c in cols:
        sd = F.col(f"_sd_{c}")
        z = (F.col(c).cast("double") - F.col(f"_mean_{c}")) / sd
        zs[f"{prefix}{c}"] = F.when(F.col(c).isNull() | sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(z)
    return joined.withColumns(zs).drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def weighted_means(df: DataFrame, cols: Sequence[str], weight: str = "Sales", group: Sequence[str] = (PEER,),
                   prefix: str = "weighted_", more: Sequence[Column] = ()) -> DataFrame:
    """sum(x * w) / sum(w) per group over rows where both are non-null; null on a zero weight sum.

    The aggregates in `more` come from the same pass.
    """
    aggs = []
    for c in cols:
        x, w = F.col(c).cast("double"), F.col(weight).cast("double")
        both = x.isNotNull() & w.isNotNull()
        num, den = F.sum(F.when(both, x * w)), F.sum(F.when(both, w))
        aggs.append(F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)
                    .alias(f"{prefix}{c}"))
    return df.groupBy(*group).agg(*more, *aggs)


def keep_max_qty(summary: DataFrame) -> DataFrame:
    """One entity per (customer, commodity, product type): the largest `Totalqty`.

    Null and 'UNKNOWN' commodities are dropped; ties go to the smallest price
    class, customer type and customer name, nulls first.  A top-1 window,
    planned with a partial group limit before the shuffle.
    """
    kept = summary.where(F.col("commodity_code").isNotNull() & (F.col("commodity_code") != "UNKNOWN"))
    w = Window.partitionBy("bill_to_customer_id", "commodity_code", PEER).orderBy(
        F.col("Totalqty").desc_nulls_last(), F.col("price_class").asc_nulls_first(),
        F.col("customer_type").asc_nulls_first(), F.col("bill_to_customer_name").asc_nulls_first(),
    )
    return kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def scored_candidates(summary: DataFrame, mode: Mode, min_sales: float = 1000.0) -> DataFrame:
    """Step 1: `rate` = |rate column|, `cost` = -cost column; both present and enough sales."""
    rate = F.abs(F.col(mode.rate).cast("double"))
    cost = -F.col(mode.cost).cast("double")
    df = summary.withColumns({"rate": rate, "cost": cost})
    cond = F.col("rate").isNotNull() & F.col("cost").isNotNull() & (F.col("Sales") >= F.lit(min_sales))
    if mode.returns_only:
        cond = cond & (F.col("HasReturn") > 0) & (F.col("rate") > 0) & (F.col("rate") <= 100)
    return df.where(cond)


def global_bounds(df: DataFrame, cols: Sequence[str], low: Fraction, high: Fraction) -> DataFrame:
    """One row with `_lo_<c>` and `_hi_<c>`: exact lower quantiles over all rows."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_m"), F.col(c).cast("double").alias("_v")) for c in cols
    ])).alias("_s")).select("_s._m", "_s._v")
    q = quantile_columns(lower_quantiles(stacked, ["_m"], "_v", [low, high]), ["_m"], "_v", ["_lo", "_hi"])
    return q.groupBy().agg(
        *[F.max(F.when(F.col("_m") == c, F.col("_lo"))).alias(f"_lo_{c}") for c in cols],
        *[F.max(F.when(F.col("_m") == c, F.col("_hi"))).alias(f"_hi_{c}") for c in cols],
    )


def scalar_row(df: DataFrame) -> dict:
    """The single row of a global aggregate, as Python values (empty input gives {})."""
    row = df.first()
    return {} if row is None else row.asDict()


def global_cut(df: DataFrame, col: str, p: Fraction):
    """Exact global lower quantile Q(p) of a column, as a Python value (None when empty)."""
    return scalar_row(lower_quantiles(df, [], col, [p]).select(col)).get(col)


def extreme_cases(candidates: DataFrame, p: Fraction = Fraction(99, 100)) -> DataFrame:
    """Candidates whose cost is strictly above the global Q(p) of cost."""
    cut = global_cut(candidates, "cost", p)
    if cut is None:
        return candidates.limit(0)
    return candidates.where(F.col("cost") > F.lit(cut))


def priority_cases(summary: DataFrame, monthly: DataFrame, mode_name: str, min_sales: float = 1000.0,
                   floor_share: float = 0.6, final_cut: Fraction = Fraction(30, 100)) -> DataFrame:
    """High-priority entities of one mode, with rate, cost and both scores."""
    mode = get_mode(mode_name)
    step1 = materialize(scored_candidates(keep_max_qty(summary), mode, min_sales))

    b = scalar_row(global_bounds(step1, ["rate", "cost"], Fraction(1, 100), Fraction(99, 100)))
    if not b or b["_lo_rate"] is None:
        return step1.select(*KEY, "Sales", "rate", "cost", F.lit(None).cast("double").alias("composite_score"),
                            F.lit(None).cast("double").alias("final_multiplicative_score")).limit(0)
    trimmed = step1.where(
        F.col("rate").between(F.lit(b["_lo_rate"]), F.lit(b["_hi_rate"]))
        & F.col("cost").between(F.lit(b["_lo_cost"]), F.lit(b["_hi_cost"]))
    )
    trimmed = materialize(group_zscores(trimmed, ["rate", "cost"], prefix="Z"))

    sds = scalar_row(trimmed.agg(F.stddev_samp("Zrate").alias("r"), F.stddev_samp("Zcost").alias("c")))
    sd_r, sd_c = sds.get("r") or 0.0, sds.get("c") or 0.0
    w1 = 0.5 if sd_r + sd_c == 0 else sd_c / (sd_c + sd_r)
    composite = (F.lit(1.0) + F.lit(w1) * F.col("Zrate")) * (F.lit(1.0) + F.lit(1.0 - w1) * F.col("Zcost"))
    scored = materialize(trimmed.withColumn("composite_score", composite))

    stage = lower_quantiles(scored, [PEER], "composite_score", [mode.stage_cut]).select(
        PEER, F.col("composite_score").alias("_stage_cut")
    )
    survivors = join_keys(scored, stage, [PEER], "inner").where(F.col("composite_score") >= F.col("_stage_cut"))
    survivors = survivors.drop("_stage_cut")

    deviations = peer_deviation(monthly, step1.select(*KEY))
    survivors = join_keys(survivors, deviations.select(*KEY, *mode.deviations), KEY, "left")
    survivors = group_zscores(survivors, list(mode.deviations), prefix="Z")
    final = (F.lit(1.0) + F.col("Zrate")) * (F.lit(1.0) + F.col("Zcost"))
    for dev in mode.deviations:
        final = final * (F.lit(1.0) + F.col(f"Z{dev}"))
    survivors = materialize(survivors.withColumn("final_multiplicative_score", final))

    cut = global_cut(survivors, "final_multiplicative_score", final_cut)
    ranked = survivors.where(F.col("final_multiplicative_score") >= F.lit(cut))

    means = weighted_means(trimmed, ["rate", "cost"])
    floored = join_keys(ranked, means, [PEER], "left").where(
        (F.col("rate") >= F.lit(floor_share) * F.col("weighted_rate"))
        & (F.col("cost") >= F.lit(floor_share) * F.col("weighted_cost"))
    )
    return floored.select(*KEY, "Sales", "rate", "cost", "composite_score", "final_multiplicative_score")
