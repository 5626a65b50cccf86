"""Distribution-ledger facts: entity summaries, counts, shares, trends and bands.

Every function takes distribution-ledger lines (source names) and returns a
DataFrame; conditional sums keep all measures of one grouping in a single
aggregate.  Keys with nulls form their own groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import join_keys, safe_ratio

MONEY = "decimal(38,2)"


def distinct_lines(ledger: DataFrame, line_id: str = "invoice_id_line") -> DataFrame:
    """Each invoice line once (its delivered copies are identical)."""
    return ledger.dropDuplicates([line_id])


def _is_return() -> Column:
    return F.col("is_return") == 1


def _sum_if(cond: Column, c: str) -> Column:
    return F.sum(F.when(cond, F.col(c)).otherwise(F.lit(0))).cast(MONEY)


def _rates(df: DataFrame) -> dict[str, Column]:
    return {
        "return_rate_pct": safe_ratio("returnqty", "Totalqty", 100.0),
        "Tiers_1_2_Costs_pct": safe_ratio("Cost_to_Serve_Tiers_1_2", "Sales", 100.0),
        "Tier_2_Costs_pct": safe_ratio("Tier_2_Costs", "Sales", 100.0),
        "Tier_2_Costs1": (F.col("Cost_to_Serve_Tiers_1_2") - F.col("Tier_1_Costs")).cast(MONEY),
    }


def entity_summary(lines: DataFrame, key: Sequence[str] = tuple(spec.ENTITY_KEY)) -> DataFrame:
    """Quantities, returns, sales, tier costs and rates per entity.

    `Totalqty` counts shipped quantity of non-return lines only.
    """
    ret = _is_return()
    agg = lines.groupBy(*key).agg(
        _sum_if(ret, "ship_qty").alias("returnqty"),
        _sum_if(F.col("is_return") != 1, "ship_qty").alias("Totalqty"),
        _sum_if(ret, "return_amount").alias("CostOfReturn"),
        F.count_if(ret).alias("HasReturn"),
        F.sum("net_revenue").cast(MONEY).alias("Sales"),
        F.sum("variable_transaction_costs").cast(MONEY).alias("Tier_1_Costs"),
        F.sum("semi_variable_transaction_costs").cast(MONEY).alias("Tier_2_Costs"),
        F.sum("cost_to_serve").cast(MONEY).alias("Cost_to_Serve_Tiers_1_2"),
    )
    return agg.withColumns(_rates(agg))


def entity_monthly_summary(lines: DataFrame, key: Sequence[str] = tuple(spec.ENTITY_KEY),
                           month_col: str = "invoice_month") -> DataFrame:
    """The entity summary per month; `Totalqty` here includes returns."""
    ret = _is_return()
    agg = lines.groupBy(month_col, *key).agg(
        F.sum("ship_qty").cast(MONEY).alias("Totalqty"),
        _sum_if(ret, "ship_qty").alias("returnqty"),
        _sum_if(ret, "return_amount").alias("CostOfReturn"),
        F.sum("cost_to_serve").cast(MONEY).alias("Cost_to_Serve_Tiers_1_2"),
        F.sum("net_revenue").cast(MONEY).alias("Sales"),
        F.sum("variable_transaction_costs").cast(MONEY).alias("Tier_1_Costs"),
        F.sum("semi_variable_transaction_costs").cast(MONEY).alias("Tier_2_Costs"),
        F.count_if(ret).alias("countofreturntransactions"),
        F.count(F.lit(1)).alias("countoftransactions"),
    )
    rates = _rates(agg)
    rates["return_transaction_pct"] = safe_ratio("countofreturntransactions", "countoftransactions", 100.0)
    return agg.withColumns(rates)


def _pooled_ratio(num: str, den: str) -> Column:
    n, d = F.sum(num).cast("double"), F.sum(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n / d * F.lit(100.0))


DEVIATIONS = [
    ("return_rate_pct", "returnqty", "Totalqty", "avg_deviation_return_rate_pct"),
    ("return_transaction_pct", "countofreturntransactions", "countoftransactions",
     "avg_deviation_return_transaction_pct"),
    ("Tier_2_Costs_pct", "Tier_2_Costs", "Sales", "avg_deviation_tier_2_costs_pct"),
    ("Tiers_1_2_Costs_pct", "Cost_to_Serve_Tiers_1_2", "Sales", "avg_deviation_tiers_1_2_costs_pct"),
]


def peer_deviation(monthly: DataFrame, entities: DataFrame, key: Sequence[str] = tuple(spec.ENTITY_KEY),
                   month_col: str = "invoice_month", peer_col: str = "product_type") -> DataFrame:
    """Mean monthly gap between each entity's rates and its product type's pooled rates.

    Only the months of the entities in `entities` are pooled.  Pooled rates
    are ratios of sums per month and product type (a small aggregate joined
    back); the entity's deviations are averaged over its months, unweighted.
    """
    key = list(key)
    rows = join_keys(monthly, entities.select(*key).distinct(), key, "left_semi")
    pooled = rows.groupBy(month_col, peer_col).agg(
        *[_pooled_ratio(num, den).alias(f"_pool_{rate}") for rate, num, den, _ in DEVIATIONS]
    )
    joined = join_keys(rows, pooled, [month_col, peer_col], "left")
    return joined.groupBy(*key).agg(
        *[F.avg(F.col(rate) - F.col(f"_pool_{rate}")).alias(out) for rate, _, _, out in DEVIATIONS]
    )


def _count_distinct_if(cond: Column, c: str) -> Column:
    return F.count_distinct(F.when(cond, F.col(c)))


def key_counts(lines: DataFrame, key: Sequence[str], products: bool = True, commodities: bool = False,
               more: Sequence[Column] = ()) -> DataFrame:
    """Distinct orders, products, commodities and return orders per key, and the aggregates in `more`.

    `return_order_count` is null, not 0, for a key with no return line.
    """
    aggs = [F.count_distinct("ledger_id").alias("order_count")]
    if products:
        aggs.append(F.count_distinct("product_id").alias("sku_count"))
    if commodities:
        aggs.append(F.count_distinct("commodity_code").alias("commodity_count"))
    aggs.append(_count_distinct_if(_is_return(), "ledger_id").alias("_returns"))
    aggs.append(F.count_if(_is_return()).alias("_return_rows"))
    agg = lines.groupBy(*key).agg(*aggs, *more)
    out = agg.withColumn("return_order_count", F.when(F.col("_return_rows") > 0, F.col("_returns")))
    return out.drop("_returns", "_return_rows")


def attach(lines: DataFrame, facts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Attach per-key facts to every line of the key; the row count is unchanged."""
    return join_keys(lines, facts, key, "left")


def reason_shares(lines: DataFrame, key: Sequence[str] = ("bill_to_customer_id", "commodity_code", "product_type"),
                  reasons: Sequence[str] = tuple(spec.RETURN_REASONS)) -> DataFrame:
    """Share of returned quantity by reason, one `<reason>_pct` column per reason.

    A positive or absent reason sum counts as 0; the shares divide by the
    key's total over all reasons, listed or not, and are null when that total
    is 0.
    """
    qty = F.when(_is_return(), F.col("ship_qty")).otherwise(F.lit(0))
    reason = F.coalesce(F.col("return_code_broad"), F.lit("UNKNOWN"))
    per_reason = lines.groupBy(*key, reason.alias("_reason")).agg(F.sum(qty).alias("_qty"))
    part = F.when(F.col("_qty") < 0, F.col("_qty")).otherwise(F.lit(0))
    sums = per_reason.groupBy(*key).agg(
        F.sum(part).cast("double").alias("_total"),
        *[F.coalesce(F.sum(F.when(F.col("_reason") == r, part)), F.lit(0)).cast("double").alias(f"_s{i}")
          for i, r in enumerate(reasons)])
    out = [*key]
    for i, r in enumerate(reasons):
        name = r.lower().replace(" ", "_").replace("/", "_") + "_pct"
        out.append(F.when(F.col("_total") != 0, F.col(f"_s{i}") / F.col("_total")).alias(name))
    return sums.select(*out)


def rolling_change(lines: DataFrame, key: Sequence[str] = ("bill_to_customer_id",), month_col: str = "invoice_month",
                   source: str = "cost_to_serve", output: str = "cost_to_serve_6m_change",
                   window_months: int = 6) -> DataFrame:
    """Month-over-month percent change per key and its mean over the last `window_months` present months.

    Lines are summed to months first; the window then runs over one row per
    key and month (gaps are not filled), so a key's partition holds at most
    its months, not its lines.  Lines without a month are totalled in a row
    of their own that takes no part in the month sequence.
    """
    key = list(key)
    monthly = lines.groupBy(*key, month_col).agg(F.sum(source).cast(MONEY).alias("monthly"))
    order = Window.partitionBy(*key).orderBy(F.col(month_col).asc_nulls_last())
    dated = F.col(month_col).isNotNull()
    monthly = monthly.withColumn("prev_month_cost", F.when(dated, F.lag("monthly").over(order)))
    prev = F.col("prev_month_cost").cast("double")
    change = F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        (F.col("monthly").cast("double") - prev) / prev * F.lit(100.0)
    )
    monthly = monthly.withColumn("mom_change", change)
    recent = order.rowsBetween(-(window_months - 1), Window.currentRow)
    monthly = monthly.withColumn(output, F.when(dated, F.avg("mom_change").over(recent)))
    return monthly.select(*key, F.col(month_col).alias("year_month"), "monthly", "prev_month_cost", "mom_change", output)


def spend_band(revenue: Column) -> Column:
    """Spend band of a customer's total net revenue; null revenue gives null."""
    expr = F.lit(spec.SPEND_TOP_BAND)
    for label, edge, inclusive in reversed(spec.SPEND_BANDS):
        hit = revenue <= F.lit(edge) if inclusive else revenue < F.lit(edge)
        expr = F.when(hit, F.lit(label)).otherwise(expr)
    return F.when(revenue.isNull(), F.lit(None).cast("string")).otherwise(expr)


def customer_spend(lines: DataFrame, key: str = "bill_to_customer_id") -> DataFrame:
    agg = lines.groupBy(key).agg(F.sum("net_revenue").cast(MONEY).alias("net_revenue"))
    return agg.withColumn("net_customer_spend", spend_band(F.col("net_revenue")))


def account_type(outside_rep: Column, inside_label: str = spec.INSIDE_SALES,
                 outside_label: str = spec.OUTSIDE_SALES) -> Column:
    """'Inside Sales' when an outside sales rep is recorded, else 'Outside Sales' (labels are parameters)."""
    return F.when(outside_rep.isNotNull(), F.lit(inside_label)).otherwise(F.lit(outside_label))


PERIOD_SUMS = ["ship_qty", "net_revenue", "cogs", "cost_to_serve", "gross_profit", "enterprise_profit"]


def period_rollup(ledger: DataFrame, key: str = "bill_to_customer_id", date_col: str = "invoice_date") -> DataFrame:
    """Totals over the last 3, 6 and 12 calendar months and year to date, per customer.

    Copies of a line are identical, so older lines are left out before each
    line is kept once.  A line is tagged with every period it falls in (at most
    four), and one aggregate groups by customer and period.  The anchor is the
    latest date, a scalar subquery that reads the date column alone.
    """
    anchor = ledger.select(F.max(date_col)).scalar()
    month_start = F.trunc(anchor, "month")
    d = F.col(date_col)
    periods = F.array(
        F.when(d >= F.add_months(month_start, -2), F.lit("L3")),
        F.when(d >= F.add_months(month_start, -5), F.lit("L6")),
        F.when(d >= F.add_months(month_start, -11), F.lit("L12")),
        F.when(d >= F.trunc(anchor, "year"), F.lit("YTD")),
    )
    recent = distinct_lines(ledger.where(d >= F.least(F.add_months(month_start, -11), F.trunc(anchor, "year"))))
    tagged = recent.select(key, F.explode(periods).alias("time_period"), *PERIOD_SUMS).where(
        F.col("time_period").isNotNull()
    )
    agg = tagged.groupBy(key, "time_period").agg(*[F.sum(c).cast(MONEY).alias(c) for c in PERIOD_SUMS])
    return agg.withColumn("cost_to_serve_pct", safe_ratio("cost_to_serve", "net_revenue", 100.0))


# Canonical names of the distribution ledger used by the fact roll-ups.
CANONICAL_RENAMES = {
    "invoice_id_line": "order_line",
    "price_class": "customer_price_class",
    "product_type": "product_category",
    "ship_qty": "order_quantity",
    "return_amount": "returns_cost",
    "return_code_broad": "return_reason_code",
    "variable_transaction_costs": "tier_1_cost",
    "semi_variable_transaction_costs": "tier_2_cost",
    "semi_fixed_systemic_costs": "tier_3_cost",
    "fixed_systemic_costs": "tier_4_cost",
    "enterprise_profit": "net_enterprise_profit",
    "profit_post_tier_2": "enterprise_profit",
}
CANONICAL_COLUMNS = [
    "order_line", "ledger_id", "bill_to_customer_id", "bill_to_customer_name", "customer_type",
    "customer_price_class", "product_category", "commodity_code", "product_id", "invoice_date", "order_date",
    "is_return", "order_quantity", "returns_cost", "return_reason_code", "net_revenue", "cogs", "tier_1_cost",
    "tier_2_cost", "tier_3_cost", "tier_4_cost", "cost_to_serve", "net_enterprise_profit", "enterprise_profit",
    "gross_profit", "outside_sales_id",
]
# Extra renames used by the fact roll-up.
FACT_RENAMES = {
    "unit_price": "actual_pricing",
    "system_unit_price": "system_pricing",
    "tier_1_costs_less_cogs": "tier_1_cost_less_cogs",
    "return_handling_ops_labor": "return_handling_labor_cost",
    "return_freight": "return_freight_cost",
    "handling_ops_labor": "order_handling_cost",
}
FACT_SUMS = [
    "order_quantity", "returns_cost", "cogs", "price_override_cost", "tier_1_cost", "tier_2_cost", "tier_3_cost",
    "tier_4_cost", "cost_to_serve", "tier_1_cost_less_cogs", "return_handling_labor_cost", "return_freight_cost",
    "order_handling_cost", "net_enterprise_profit", "enterprise_profit", "gross_profit", "net_revenue",
]
FACT_MEANS = ["actual_pricing", "system_pricing"]


def canonical(lines: DataFrame) -> DataFrame:
    """The distribution ledger under canonical fact and dimension names (only those columns)."""
    renamed = lines.select(*[F.col(src).alias(CANONICAL_RENAMES.get(src, src)) for src in lines.columns])
    return renamed.select(*CANONICAL_COLUMNS)


def fact_rollup(lines: DataFrame, key: Sequence[str] = ("bill_to_customer_id", "product_category")) -> DataFrame:
    """Sums of 17 money and quantity facts and means of two prices per key."""
    mapping = {**CANONICAL_RENAMES, **FACT_RENAMES}
    renamed = lines.select(*[F.col(src).alias(mapping.get(src, src)) for src in lines.columns])
    return renamed.groupBy(*key).agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in FACT_SUMS],
        *[F.avg(F.col(c).cast("double")).alias(c) for c in FACT_MEANS],
    )
