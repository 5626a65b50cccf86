"""Hand-worked cases of the operators, with small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import safe_ratio
from costlens.functions.names import normalize_name
from costlens.operators import aggregate as A
from costlens.operators import benchmarks as B
from costlens.operators import cleanse as C
from costlens.operators import distribution as D
from costlens.operators import prepare as P


def test_normalize_names():
    assert normalize_name("Return?") == "is_return"
    assert normalize_name("GrossProift") == "gross_profit"
    assert normalize_name("Travel & Ent") == "travel_and_ent"
    assert normalize_name("BILL TO_CustomerID") == "bill_to_customer_id"
    assert normalize_name("Cost/Unit %") == "cost_per_unit_pct"
    assert normalize_name("1st Rank") == "first_rank_"


def test_trailing_window_clamps_month_end(spark):
    rows = [(dt.date(2024, 2, 29),), (dt.date(2022, 2, 28),), (dt.date(2022, 2, 27),)]
    df = spark.createDataFrame(rows, "d date")
    kept = sorted(r["d"] for r in P.trailing_window(df, "d", 24).collect())
    assert kept == [dt.date(2022, 2, 28), dt.date(2024, 2, 29)]


def test_ratio_with_zero_and_null_denominators(spark):
    df = spark.createDataFrame([(-20.0, 200.0), (-20.0, 0.0), (-20.0, None), (None, 5.0)], "c double, r double")
    got = [r[0] for r in df.select(safe_ratio("c", "r", 100.0)).collect()]
    assert got == [-10.0, 0.0, 0.0, None]


def test_spend_bands(spark):
    df = spark.createDataFrame([(Decimal("500000"),), (Decimal("999999.5"),), (Decimal("2500000"),), (None,),
                                (Decimal("-5"),)], "r decimal(18,2)")
    got = [r[0] for r in df.select(D.spend_band(F.col("r"))).collect()]
    assert got == ["$0-$500k", "$501k-$999k", "$1M-$2.5M", None, "$0-$500k"]


def test_harmonize_keeps_rows_and_breaks_ties_to_smallest(spark):
    rows = [("k", "p", c) for c in ["B", "B", "A", "A", "C"]] + [(None, "p", "Z"), (None, "p", None)]
    df = spark.createDataFrame(rows, "l3_customer string, product_type string, distribution_channel string")
    out = C.harmonize_dominant(df).collect()
    assert len(out) == 7
    assert {r["distribution_channel"] for r in out if r["l3_customer"] == "k"} == {"A"}
    # a null channel is the smallest value and wins the tie of the null-customer key
    assert {r["distribution_channel"] for r in out if r["l3_customer"] is None} == {None}
    assert C.harmonize_dominant(C.harmonize_dominant(df)).collect() == C.harmonize_dominant(df).collect()


def test_harmonize_leaves_many_rows_where_they_lie(spark):
    rows = spark.range(2_000_000).selectExpr("id % 3 as l3_customer", "'x' as product_type", "cast(id % 7 % 2 as string) as distribution_channel")
    found = C.harmonize_dominant(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found.groupBy("distribution_channel").count().collect() == [("0", 2_000_000)]


def test_iqr_bounds(spark):
    df = spark.createDataFrame([("m", float(v)) for v in [1, 2, 3, 4, 100]], "metric string, value double")
    kept = sorted(r["value"] for r in C.remove_outliers(df, ["metric"], "iqr").collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]


def test_period_totals_count_null_years_in_all_only(spark):
    df = spark.createDataFrame([("a", 2024, 1), ("a", 2025, 2), ("a", None, 4)], "k string, fiscal_year int, x int")
    out = {r["fiscal_year"]: r["s"] for r in A.period_totals(df, ["k"], [F.sum("x").alias("s")]).collect()}
    assert out == {"2024": 1, "2025": 2, "All": 7}


def test_period_medians_are_lower_medians(spark):
    df = spark.createDataFrame([("a", 2024, float(v)) for v in [1, 2, 3, 4]], "k string, fiscal_year int, m double")
    out = {r["fiscal_year"]: r["m_median"] for r in A.period_medians(df, ["k"], ["m"]).collect()}
    assert out == {"2024": 2.0, "All": 2.0}


def test_reason_shares(spark):
    rows = [(1, "c", "p", 1, Decimal(q), r) for q, r in [("-3", "Damaged"), ("-1", "Wrong Item"), ("5", "Overstock")]]
    df = spark.createDataFrame(rows, "bill_to_customer_id long, commodity_code string, product_type string, "
                                     "is_return int, ship_qty decimal(18,2), return_code_broad string")
    r = D.reason_shares(df).first()
    assert (r["damaged_pct"], r["wrong_item_pct"], r["overstock_pct"], r["unknown_pct"]) == (0.75, 0.25, 0.0, 0.0)


def test_recency_weights_for_nine_quarters(spark):
    rows = [("m", f"Q{(i % 4) + 1}'{23 + i // 4}", 4 * 2023 + i, 1.0) for i in range(9)] + [("m", None, None, 1.0)]
    df = spark.createDataFrame(rows, "metric string, quarter string, _quarter_ord int, value double")
    w = B.recency_weights(df).orderBy(F.col("_quarter_ord").asc_nulls_last()).collect()
    assert [r["weight"] for r in w] == [1, 1, 2, 3, 4, 5, 6, 7, 8, 1]


def test_nearest_benchmark_ties_to_lower_percentile(spark):
    overall = spark.createDataFrame([("m", "Dairy Foods", "p5", 0, -10.0), ("m", "Dairy Foods", "p10", 1, -6.0)],
                                    "metric string, order_type string, percentile string, q_index int, value double")
    cohort = spark.createDataFrame([("m", "c", "Dairy Foods", "p10", 1, -8.0)],
                                   "metric string, cohort string, order_type string, percentile string, "
                                   "q_index int, value double")
    out = B.nearest_benchmarks(overall, cohort, {"bad": ({}, "p10")}, with_label=True).first()
    assert (out["bad"], out["bad_percentile"]) == (-10.0, "p5")


def test_rolling_change_example(spark):
    rows = [(1, "2024-01", Decimal("100")), (1, "2024-02", Decimal("110")), (1, "2024-03", Decimal("0")),
            (1, "2024-04", Decimal("50"))]
    df = spark.createDataFrame(rows, "bill_to_customer_id long, invoice_month string, cost_to_serve decimal(18,2)")
    out = D.rolling_change(df).orderBy("year_month").collect()
    assert [r["mom_change"] for r in out] == [None, 10.0, -100.0, None]
    assert [r["cost_to_serve_6m_change"] for r in out] == [None, 10.0, -45.0, -45.0]


def test_exclusions_keep_three_valued_logic(spark):
    rows = [("Cheese", "Sour Cream"), (None, "Sour Cream"), (None, "Butter"), ("Dairy Foods", "Sour Cream")]
    df = spark.createDataFrame(rows, "order_type string, product_type string")
    kept = sorted((r[0] or "", r[1]) for r in P.exclude_pairs(df).collect())
    assert kept == [("", "Butter"), ("Dairy Foods", "Sour Cream")]


def test_merge_current_is_idempotent_and_order_free(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    schema = "invoice_id_line string, extract_timestamp timestamp, net_revenue double"
    a = spark.createDataFrame([("x", t1, 1.0), ("y", t1, 5.0)], schema)
    b = spark.createDataFrame([("x", t2, 2.0)], schema)
    one = P.merge_current(P.merge_current(None, a), b)
    two = P.merge_current(P.merge_current(None, b), a)
    again = P.merge_current(one, b)
    rows = lambda df: sorted((r["invoice_id_line"], r["net_revenue"], len(r["seen_extracts"])) for r in df.collect())
    assert rows(one) == rows(two) == rows(again) == [("x", 2.0, 2), ("y", 5.0, 1)]


def test_lower_quantile_fractions_are_exact(spark):
    from costlens.operators.quantiles import lower_quantiles

    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    out = {r["q_index"]: r["v"] for r in lower_quantiles(df, [], "v", [Fraction(55, 100)]).collect()}
    assert out == {0: 55.0}
    assert spec.GRID[10] == Fraction(11, 20)


def test_month_trends_example(spark):
    from costlens.operators.trends import month_trends

    rows = [("k", dt.date(2024, 1, 5), -10.0), ("k", dt.date(2024, 2, 5), -30.0), ("k", dt.date(2024, 4, 5), -20.0)]
    df = spark.createDataFrame(rows, "g string, invoice_date date, m double")
    r = month_trends(df, ["g"], ["m"]).first()
    assert (r["months_worsening_perf_m"], r["months_improving_perf_m"]) == (1, 1)
    assert (r["worst_month_m"], r["worst_month_m_value"]) == ("Feb '24", -30.0)
    assert (r["best_month_m"], r["best_month_m_value"]) == ("Jan '24", -10.0)


def test_split_glued_metric_keys(spark):
    rows = [("cost_to_serve_pct_sales_Club | Butter_Dairy Foods",), ("tier_2_3_per_lb_Retail | Whey_Cheese",), ("junk",)]
    out = B.split_metric_key(spark.createDataFrame(rows, "k string"), "k").collect()
    assert (out[0]["metric"], out[0]["cost_format"], out[0]["cost_metric"], out[0]["cohort"], out[0]["order_type"]) == (
        "cost_to_serve_pct_sales", "% Sales", "cost_to_serve", "Club | Butter", "Dairy Foods")
    assert (out[1]["cost_metric"], out[1]["cost_format"]) == ("tier_2_3", "$/lb")
    assert out[2]["metric"] is None


def test_group_statistics(spark):
    df = spark.createDataFrame([("a", float(v), float(v) / 10) for v in [1, 2, 3, 4]] + [("b", None, None)],
                               "k string, cost_to_serve double, cost_to_serve_pct_sales double")
    out = {r["k"]: r for r in A.group_statistics(df, ["k"], ["cost_to_serve", "cost_to_serve_pct_sales"],
                                                 ["median", "mean", "bogus"]).collect()}
    assert out["a"]["cost_to_serve_median"] == 2.0 and out["a"]["cost_to_serve_mean"] == 2.5
    assert out["a"]["cost_to_serve_sum"] == 10.0 and "cost_to_serve_pct_sales_sum" not in out["a"].asDict()
    assert out["b"]["cost_to_serve_median"] is None


def test_period_medians_of_small_and_big_groups(spark):
    rows = [("hot", 2024, float(v % 17)) for v in range(300)] + [("cold", 2024, float(v)) for v in (5, 1, 3)]
    df = spark.createDataFrame(rows, "k string, fiscal_year int, m double")
    got = {(r["k"], r["fiscal_year"]): r["m_median"] for r in A.period_medians(df, ["k"], ["m"]).collect()}
    hot = sorted(float(v % 17) for v in range(300))
    assert got == {("hot", y): hot[149] for y in ("2024", "All")} | {("cold", y): 3.0 for y in ("2024", "All")}


def test_period_medians_keep_keys_with_nulls_apart(spark):
    df = spark.createDataFrame([("a", None, 2024, 1.0), (None, "a", 2024, 9.0)], "k string, l string, fiscal_year int, m double")
    got = {(r["k"], r["l"], r["fiscal_year"]): r["m_median"] for r in A.period_medians(df, ["k", "l"], ["m"]).collect()}
    assert got == {("a", None, y): 1.0 for y in ("2024", "All")} | {(None, "a", y): 9.0 for y in ("2024", "All")}


def test_grids_weigh_lines_by_quarter_on_both_levels(spark):
    rows = [("a", "x", "Q1", 1, 1.0, None), ("a", "x", "Q2", 2, 2.0, 5.0), ("b", "x", "Q2", 2, 10.0, None), ("b", None, None, None, 7.0, None)]
    trimmed = spark.createDataFrame(rows, "cohort string, order_type string, quarter string, _quarter_ord int, tier_2 double, tier_3 double")
    counts = B.quarter_lines(trimmed, ["tier_2", "tier_3"])
    assert {(r.metric, r.quarter, r.lines) for r in counts.collect()} == {
        ("tier_2", "Q1", 1), ("tier_2", "Q2", 2), ("tier_2", None, 1), ("tier_3", "Q2", 1)}
    wide = trimmed.withColumns({m: F.lit(None).cast("double") for m in B.spec.ANALYSED_METRICS if m not in ("tier_2", "tier_3")})
    overall, cohort = B.percentile_grids(wide, B.recency_weights(counts))
    at = F.col("percentile").isin("p20", "p60", "p65")
    assert {(r.metric, r.order_type, r.percentile, r.value) for r in overall.where(at).collect()} == {
        *[("tier_2", "x", p, v) for p, v in (("p20", 1.0), ("p60", 2.0), ("p65", 10.0))],
        *[("tier_2", None, p, 7.0) for p in ("p20", "p60", "p65")], *[("tier_3", "x", p, 5.0) for p in ("p20", "p60", "p65")]}
    assert {(r.cohort, r.order_type, r.value) for r in cohort.where("metric = 'tier_2' and percentile = 'p65'").collect()} == {
        ("a", "x", 2.0), ("b", "x", 10.0), ("b", None, 7.0)}
