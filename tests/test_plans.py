"""Plan checks: no Python evaluation, pruned scans, and joins that do not grow with the number of metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from costlens import spec
from costlens.operators import quantiles
from costlens.operators import aggregate as A
from costlens.operators.trends import month_trends
from costlens.plans import diagnostics, reporting


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_reporting_plans(spark, sf0001):
    lines = reporting.metric_lines(spark, sf0001)
    for df in (reporting.sales_metrics(lines, "x"), reporting.dimensions(lines, "x"),
               diagnostics.entity_summary(spark, sf0001), diagnostics.rolling_change(spark, sf0001)):
        plan = physical(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical(diagnostics.customer_spend_band(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("line_note" not in s and "commodity_desc" not in s for s in scan)


def test_median_plan_does_not_grow_with_metrics(spark, sf0001):
    lines = reporting.metric_lines(spark, sf0001)
    keys = [*spec.GRAIN, "order_type"]
    few = physical(A.period_medians(lines, keys, spec.ANALYSED_METRICS[:2]))
    many = physical(A.period_medians(lines, keys, spec.ANALYSED_METRICS))
    for node in ("Exchange", "Join", "Scan"):
        assert few.count(node) == many.count(node)


def test_quantiles_store_no_values(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(quantiles, "materialize", lambda df: stored.append(df.count()) or df)
    df = spark.range(5000).selectExpr("cast(id as double) as v")
    found = quantiles.lower_quantiles(df, [], "v", [0.5]).collect()
    assert [r.v for r in found] == [2499.0] and max(stored) == 1


def test_small_groups_move_rows_and_not_their_sketches(spark):
    df = spark.range(50).selectExpr("id % 20 as k", "2024 as fiscal_year", "cast(id as double) as m")
    plan = physical(A.period_medians(df, ["k"], ["m"]))
    assert "partial_percentile_approx" in plan and "Exchange" not in plan.partition("partial_percentile_approx")[0]


def test_derived_metrics_are_computed_after_the_rows_moved(spark):
    def medians(df):
        return A.period_medians(df, ["k"], ["twice"], derive=lambda rows: rows.selectExpr("*", "m * 2 as twice"))

    df = spark.range(12_000).selectExpr("if(id < 6000, 0, id % 20) as k", "2024 as fiscal_year", "cast(id as double) as m")
    found = {(r.k, r.fiscal_year): r.twice_median for r in medians(df).collect()}
    assert len(found) == 40 and found[0, "All"] == found[0, "2024"] == 6298.0 and found[1, "All"] == found[1, "2024"] == 17962.0
    above, _, below = physical(medians(df.where("k > 0"))).partition("REPARTITION_BY_COL")
    assert "AS twice" in above and "AS twice" not in below


def test_month_trends_keep_the_metrics_of_a_month_in_one_row(spark):
    df = spark.createDataFrame([("a", "2024-01-05", 1.0, None), ("a", "2024-02-05", None, 2.0), ("a", "2024-03-05", 3.0, 1.0)],
                               "g string, day string, x double, y double").withColumn("day", F.to_date("day"))
    found = month_trends(df, ["g"], ["x", "y"], "day")
    assert "Expand" not in physical(found) and "Generate" not in physical(found)
    r = found.first()
    assert (r.months_worsening_perf_x, r.months_improving_perf_x, r.months_worsening_perf_y, r.months_improving_perf_y) == (1, 0, 0, 1)
