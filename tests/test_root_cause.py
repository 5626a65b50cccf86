"""Root-cause ranking against a brute-force pandas reading of the same steps, and the approximate jobs' error bands."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from costlens import spec
from costlens.operators import root_cause as RC
from costlens.plans import diagnostics, reporting
from tests.oracle import compare, sql_for

KEY = list(spec.ENTITY_KEY)


def lower_q(values, p):
    v = np.sort(np.asarray([x for x in values if x is not None and not (isinstance(x, float) and math.isnan(x))]))
    if len(v) == 0:
        return None
    k = math.ceil(round(p * len(v), 9))
    return float(v[max(k, 1) - 1])


def zscore(frame, col, group):
    out = pd.Series(0.0, index=frame.index)
    for _, idx in frame.groupby(group).groups.items():
        x = frame.loc[idx, col].astype(float)
        valid = x.dropna()
        sd = valid.std(ddof=1) if len(valid) > 1 else float("nan")
        if len(valid) > 1 and sd and not math.isnan(sd):
            out.loc[idx] = ((x - valid.mean()) / sd).fillna(0.0)
    return out


def brute_force(summary: pd.DataFrame, deviations: pd.DataFrame, mode: RC.Mode) -> set:
    df = summary.copy()
    df["_pt"] = df["product_type"].fillna("<null>")
    df["rate"] = df[mode.rate].astype(float).abs()
    df["cost"] = -df[mode.cost].astype(float)
    keep = df["rate"].notna() & df["cost"].notna() & (df["Sales"].astype(float) >= 1000)
    if mode.returns_only:
        keep &= (df["HasReturn"] > 0) & (df["rate"] > 0) & (df["rate"] <= 100)
    s1 = df[keep].copy()
    lo_r, hi_r = lower_q(s1["rate"], 0.01), lower_q(s1["rate"], 0.99)
    lo_c, hi_c = lower_q(s1["cost"], 0.01), lower_q(s1["cost"], 0.99)
    s2 = s1[s1["rate"].between(lo_r, hi_r) & s1["cost"].between(lo_c, hi_c)].copy()
    s2["Zrate"] = zscore(s2, "rate", "_pt")
    s2["Zcost"] = zscore(s2, "cost", "_pt")
    sr, sc = s2["Zrate"].std(ddof=1), s2["Zcost"].std(ddof=1)
    sr, sc = (0.0 if math.isnan(sr) else sr), (0.0 if math.isnan(sc) else sc)
    w1 = 0.5 if sr + sc == 0 else sc / (sc + sr)
    s2["comp"] = ((1 + w1 * s2["Zrate"]) * (1 + (1 - w1) * s2["Zcost"])).round(10)
    cut = {g: lower_q(x["comp"], float(mode.stage_cut)) for g, x in s2.groupby("_pt")}
    s5 = s2[[c >= cut[g] for c, g in zip(s2["comp"], s2["_pt"])]].copy()
    s5 = s5.merge(deviations, on=KEY, how="left")
    final = (1 + s5["Zrate"]) * (1 + s5["Zcost"])
    for dev in mode.deviations:
        final = final * (1 + zscore(s5, dev, "_pt"))
    s5["final"] = final.round(10)
    s7 = s5[s5["final"] >= lower_q(s5["final"], 0.30)]
    means = {}
    for g, x in s2.groupby("_pt"):
        w = x["Sales"].astype(float)
        means[g] = ((x["rate"] * w).sum() / w.sum(), (x["cost"] * w).sum() / w.sum())
    s8 = s7[[r >= 0.6 * means[g][0] and c >= 0.6 * means[g][1]
             for r, c, g in zip(s7["rate"], s7["cost"], s7["_pt"])]]
    return {tuple(None if pd.isna(v) else v for v in row) for row in s8[KEY].itertuples(index=False)}


@pytest.mark.parametrize("mode", sorted(RC.MODES))
def test_priority_cases_match_brute_force(spark, sf001, mode):
    distinct = diagnostics.lines(spark, sf001)
    summary_df = RC.join_keys(diagnostics.D.entity_summary(distinct),
                              RC.keep_max_qty(diagnostics.D.entity_summary(distinct)).select(*KEY), KEY, "left_semi")
    summary = summary_df.toPandas()
    step1 = RC.scored_candidates(summary_df, RC.get_mode(mode)).select(*KEY)
    deviations = diagnostics.D.peer_deviation(diagnostics.D.entity_monthly_summary(distinct), step1).toPandas()
    want = brute_force(summary, deviations, RC.get_mode(mode))
    got = {tuple(r[k] for k in KEY) for r in getattr(diagnostics, {
        "return": "root_cause_return", "tier2costs": "root_cause_tier2", "costtoserve": "root_cause_cost_to_serve"
    }[mode])(spark, sf001).collect()}
    assert got == want
    assert len(got) > 0


def test_extreme_cases_match_brute_force(spark, sf001):
    entities = diagnostics.entity_summary(spark, sf001).toPandas()
    entities = entities[entities["commodity_code"].notna() & (entities["commodity_code"] != "UNKNOWN")]
    entities["_qty"] = -entities["Totalqty"].astype(float)
    order = ["_qty", "price_class", "customer_type", "bill_to_customer_name"]
    top = entities.sort_values(order, na_position="first").groupby(
        ["bill_to_customer_id", "commodity_code", "product_type"], dropna=False).head(1)
    want = set()
    for name, rate, cost in (("return", "return_rate_pct", "CostOfReturn"), ("tier2costs", "Tier_2_Costs_pct", "Tier_2_Costs"),
                             ("costtoserve", "Tiers_1_2_Costs_pct", "Cost_to_Serve_Tiers_1_2")):
        rates, costs = top[rate].astype(float).abs(), -top[cost].astype(float)
        keep = rates.notna() & costs.notna() & (top["Sales"].astype(float) >= 1000)
        if name == "return":
            keep &= (top["HasReturn"] > 0) & (rates > 0) & (rates <= 100)
        beyond = top[keep & (costs > lower_q(costs[keep], 0.99))]
        want |= {(name, *[None if pd.isna(v) else v for v in row]) for row in beyond[KEY].itertuples(index=False)}
    found = diagnostics.root_cause_extreme_cases(spark, sf001).collect()
    assert {(r["mode"], *[r[k] for k in KEY]) for r in found} == want and len(found) == len(want) > 3


def test_unknown_mode_is_rejected():
    with pytest.raises(ValueError):
        RC.get_mode("margin")


def test_approx_medians_of_small_groups_are_exact(spark, sf001):
    keys = ", ".join([*reporting.SALES_KEYS, "fiscal_year", *[f"{m}_median" for m in spec.ANALYSED_METRICS]])
    compare(reporting.sales_metrics_approx_medians(spark, sf001), sf001, f"SELECT {keys} FROM ({sql_for('sales_metrics_table')})")
