"""Jobs over the distribution ledger: entity summaries, counts, roll-ups and root cause.

Each job reads `distribution_ledger` from a data folder.  Its lines are
delivered with exact copies, so every job first keeps each invoice line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions.names import normalize_name
from costlens.operators import distribution as D
from costlens.operators import peers as P
from costlens.operators import root_cause as RC
from costlens.operators.price_versions import version_overrides
from costlens.operators.quality import foreign_key_orphans
from costlens.operators.ranking import profit_curve
from costlens.runtime import materialize
from costlens.sources.tables import read_table

KEY = list(spec.ENTITY_KEY)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "distribution_ledger")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution ledger lines, each invoice line once."""
    return D.distinct_lines(ledger(spark, data_dir))


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, price class, product type and commodity entity: quantities, returns, costs and rates."""
    return D.entity_summary(lines(spark, data_dir))


def entity_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity summary per invoice month, with transaction counts."""
    out = D.entity_monthly_summary(lines(spark, data_dir))
    return out.select(
        "invoice_month", *KEY, "Totalqty", "returnqty", "CostOfReturn", "Cost_to_Serve_Tiers_1_2", "Sales",
        "Tier_1_Costs", "Tier_2_Costs", "countofreturntransactions", "countoftransactions", "return_rate_pct",
        "return_transaction_pct", "Tiers_1_2_Costs_pct", "Tier_2_Costs1", "Tier_2_Costs_pct",
    )


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's mean monthly deviation from its product type's pooled rates (all entities pooled)."""
    distinct = materialize(lines(spark, data_dir))
    return D.peer_deviation(D.entity_monthly_summary(distinct), D.entity_summary(distinct))


def keep_max_qty_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entity per customer, commodity and product type: the one with the largest shipped quantity."""
    return RC.keep_max_qty(D.entity_summary(lines(spark, data_dir))).select(*KEY, "Totalqty", "Sales")


def entity_rate_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and cost rates standardised within each product type."""
    rates = ["return_rate_pct", "Tier_2_Costs_pct", "Tiers_1_2_Costs_pct"]
    z = RC.group_zscores(D.entity_summary(lines(spark, data_dir)), rates)
    return z.select(*KEY, *[f"z_{r}" for r in rates])


def product_type_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-weighted mean return and cost rates per product type."""
    rates = ["return_rate_pct", "Tier_2_Costs_pct", "Tiers_1_2_Costs_pct"]
    sales = F.sum("Sales").cast(D.MONEY).alias("sales")
    return RC.weighted_means(D.entity_summary(lines(spark, data_dir)), rates, more=[sales])


def _root_cause(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    distinct = materialize(lines(spark, data_dir))
    summary = materialize(D.entity_summary(distinct))
    monthly = D.entity_monthly_summary(distinct)
    return RC.priority_cases(summary, monthly, mode)


def root_cause_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-priority entities for root-cause review by return rate and return cost."""
    return _root_cause(spark, data_dir, "return")


def root_cause_tier2(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-priority entities for root-cause review by tier-2 cost rate and cost."""
    return _root_cause(spark, data_dir, "tier2costs")


def root_cause_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-priority entities for root-cause review by cost-to-serve rate and cost."""
    return _root_cause(spark, data_dir, "costtoserve")


def root_cause_extreme_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities beyond the 99th cost percentile in each mode, reported apart from scoring."""
    entities = materialize(RC.keep_max_qty(D.entity_summary(lines(spark, data_dir))))
    out = None
    for name in RC.MODES:
        cases = RC.extreme_cases(RC.scored_candidates(entities, RC.get_mode(name)))
        cases = cases.select(*KEY, F.lit(name).alias("mode"), "Sales", "rate", "cost")
        out = cases if out is None else out.unionByName(cases)
    return out


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, distinct products and return orders per product type and commodity, attached to every line."""
    return _counts(spark, data_dir, ["product_type", "commodity_code"], products=True, commodities=False)


def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, products, commodities and return orders per customer, attached to every line."""
    return _counts(spark, data_dir, ["bill_to_customer_id"], products=True, commodities=True)


def customer_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and return orders per customer, commodity and product type, attached to every line."""
    return _counts(spark, data_dir, ["bill_to_customer_id", "commodity_code", "product_type"], products=False,
                   commodities=False)


def _counts(spark: SparkSession, data_dir: str, key: list[str], products: bool, commodities: bool) -> DataFrame:
    """Attach the key's counts to every line, then report one row per key from the attached lines."""
    distinct = lines(spark, data_dir)
    counts = D.key_counts(distinct, key, products=products, commodities=commodities)
    attached = D.attach(distinct, counts, key)
    cols = [c for c in counts.columns if c not in key]
    return attached.groupBy(*key).agg(*[F.first(c).alias(c) for c in cols])


def fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and profit facts rolled up to customer and product category."""
    return D.fact_rollup(lines(spark, data_dir))


def reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returned quantity by return reason per customer, commodity and product type."""
    return D.reason_shares(lines(spark, data_dir))


def rolling_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each customer's cost to serve and its six-month mean."""
    return D.rolling_change(lines(spark, data_dir))


def customer_spend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net revenue and spend band per customer."""
    return D.customer_spend(lines(spark, data_dir))


def sales_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inside or outside sales label per line, from whether an outside sales rep is recorded."""
    return lines(spark, data_dir).select(
        "invoice_id_line", "outside_sales_id", D.account_type(F.col("outside_sales_id")).alias("sales_account_type")
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: order, product, commodity and return counts, revenue, spend band, outside share."""
    key = ["bill_to_customer_id"]
    facts = D.key_counts(lines(spark, data_dir), key, products=True, commodities=True, more=[
        F.sum("net_revenue").cast(D.MONEY).alias("net_revenue"),
        (F.count_if(F.col("outside_sales_id").isNull()) / F.count(F.lit(1))).cast("double").alias("outside_share"),
    ])
    return facts.select(
        *key, "order_count", "sku_count", "commodity_count", "return_order_count", "net_revenue",
        D.spend_band(F.col("net_revenue")).alias("net_customer_spend"), "outside_share",
    )


def customer_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: revenue, cost and profit over the last 3, 6, 12 months and year to date."""
    return D.period_rollup(ledger(spark, data_dir))


def customer_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few customers earn the enterprise profit, and how many erode it."""
    return profit_curve(lines(spark, data_dir))


def price_version_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price overrides made against each version of the price matrix."""
    return version_overrides(lines(spark, data_dir), read_table(spark, data_dir, "price_class_matrix"))


def canonical_distribution_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution ledger under canonical fact and dimension names, every row kept."""
    return D.canonical(ledger(spark, data_dir))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source headers of the distribution ledger and their snake-case names, in schema order."""
    cols = ledger(spark, data_dir).columns
    rows = [(i + 1, c, normalize_name(c)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, source_name string, normalized_name string")


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution ledger price matrices missing from the price matrix table, with their row counts."""
    child = ledger(spark, data_dir)
    parent = read_table(spark, data_dir, "price_class_matrix")
    return foreign_key_orphans(child, "price_matrix_id", parent, "EclipseMatrixId")


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sold lines with what peers and prices need of them, stored once."""
    return materialize(P.sales(lines(spark, data_dir)).select(*P.SALES_COLUMNS))


def customer_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar peers of every distribution customer."""
    return P.nearest_peers(_sales(spark, data_dir))


def peer_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer pays for a product against what its most similar peers pay."""
    sold = _sales(spark, data_dir)
    return P.price_gaps(sold, materialize(P.nearest_peers(sold)))
