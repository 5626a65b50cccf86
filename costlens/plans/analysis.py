"""Analysis jobs over the sales ledger: ingestion, current versions and the
building blocks of the benchmark and breach tables, exposed on their own.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import join_keys
from costlens.operators import benchmarks as B
from costlens.operators.aggregate import period_totals
from costlens.operators.cleanse import conflict_report, long_metrics, remove_outliers, value_counts
from costlens.operators.customer_names import name_masters
from costlens.operators.joint_outliers import joint_outliers
from costlens.operators.months import close_corrections, cost_levels
from costlens.operators.prepare import current_lines, exclude_pairs, merge_current, SEEN
from costlens.operators.selections import selection_alerts as alerts
from costlens.operators.trends import month_trends
from costlens.plans.reporting import metric_lines, sales_ledger
from costlens.runtime import TableStore, fresh_root, materialize
from costlens.sources.tables import check_schema, declared_schema, read_table, table_path

CURATED = "curated_sales_ledger"
RAW = "raw_sales_ledger"
QUARANTINE = "sales_ledger_quarantine"
#: Size of the sketches behind the approximate grid; their rank error is about 0.2 %.
GRID_SKETCH = 2000


def ingest_outcome() -> F.Column:
    """First rejection reason of a raw ledger row, or 'accepted'. Names are compared as stored."""
    return (
        F.when(F.col("l3_customer_name").isNull(), F.lit("missing_customer"))
        .when(F.col("ibp_group_2_text").isNull() | (F.col("ibp_group_2_text") == "NULL"), F.lit("missing_product_type"))
        .when(F.col("net_revenue").isNull(), F.lit("missing_revenue"))
        .otherwise(F.lit("accepted"))
    )


def ledger_ingest_validate(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the raw extract with its declared schema; accept good lines, quarantine the rest.

    Fails on a missing or mistyped source column.  Accepted rows go to the
    raw ledger table, rejected rows with their reason to the quarantine
    table; the result counts rows per outcome.
    """
    raw = check_schema(spark.read.parquet(table_path(data_dir, "sales_ledger")), declared_schema("sales_ledger"),
                       "sales_ledger")
    classified = materialize(raw.withColumn("outcome", ingest_outcome()))
    store = TableStore(spark, store_root or fresh_root(spark, "ingest"))
    store.write(classified.where(F.col("outcome") == "accepted").drop("outcome"), RAW)
    store.write(classified.where(F.col("outcome") != "accepted").withColumnRenamed("outcome", "reason"), QUARANTINE)
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def ledger_current_versions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the ledger extract into the curated table of current line versions.

    With a `store_root` holding an earlier curated table, the extract is
    merged into it (a later extract replaces an earlier one, never the
    reverse; a rerun changes nothing).  Output: one row per line with the
    current version's time, revenue and cost to serve and the number of
    distinct extracts seen.
    """
    store = TableStore(spark, store_root or fresh_root(spark, "curated"))
    existing = store.read(CURATED) if store.exists(CURATED) else None
    merged = merge_current(existing, sales_ledger(spark, data_dir))
    store.write(merged, CURATED)
    curated = store.read(CURATED)
    return curated.select(
        "invoice_id_line", "extract_timestamp", "net_revenue", "cost_to_serve",
        F.size(SEEN).cast("long").alias("versions"),
    )


def ledger_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date coverage of the current ledger and of its 24-month reporting window."""
    cur = current_lines(sales_ledger(spark, data_dir))
    start = F.add_months(cur.select(F.max("invoice_date")).scalar(), -spec.TRAILING_MONTHS)
    inside = F.col("invoice_date") >= start
    return cur.agg(
        F.min("invoice_date").alias("min_date"),
        F.max("invoice_date").alias("max_date"),
        F.min(start).alias("window_start"),
        F.count_if(inside).alias("window_lines"),
        F.min(F.when(inside, F.col("invoice_date"))).alias("window_min_date"),
    )


def _excluded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_pairs(metric_lines(spark, data_dir))


def channel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per customer, product type and channel, before harmonising, ordered by those keys."""
    keys = ["l3_customer", "product_type", "distribution_channel"]
    counts = value_counts(_excluded_lines(spark, data_dir), keys)
    return counts.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def channel_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product-type pairs with more than one channel, before and after harmonising."""
    return conflict_report(_excluded_lines(spark, data_dir))


def _outliers(spark: SparkSession, data_dir: str, method: str, by_cohort: bool) -> DataFrame:
    lines = metric_lines(spark, data_dir)
    if by_cohort:
        lines = lines.withColumn("cohort", B.cohort_key()).where(F.col("cohort") != "")
        longed = long_metrics(lines, ["invoice_id_line", "cohort"])
        return remove_outliers(longed, ["metric", "cohort"], method)
    return remove_outliers(long_metrics(lines, ["invoice_id_line"]), ["metric"], method)


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-metric IQR outliers removed from the prepared ledger's cost measures."""
    return _outliers(spark, data_dir, "iqr", False)


def outliers_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the 5th to 95th percentile of each cost measure kept."""
    return _outliers(spark, data_dir, "percentile", False)


def outliers_iqr_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outliers removed per metric and cohort, as the benchmark job does."""
    return _outliers(spark, data_dir, "iqr", True)


def outliers_percentile_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the 5th to 95th percentile of each cost measure kept within each cohort."""
    return _outliers(spark, data_dir, "percentile", True)


def _trimmed(spark: SparkSession, data_dir: str, exclude: bool = True) -> DataFrame:
    return B.trimmed_lines(B.stored_lines(B.benchmark_lines(metric_lines(spark, data_dir), exclude)))


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency weight of each calendar quarter for each metric in the benchmark job."""
    return B.recency_weights(B.quarter_lines(_trimmed(spark, data_dir))).select("metric", "quarter", "weight", "lines")


def _grids(spark: SparkSession, data_dir: str):
    trimmed = _trimmed(spark, data_dir)
    return B.percentile_grids(trimmed, B.recency_weights(B.quarter_lines(trimmed)))


def benchmark_grid_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted p5..p95 of every cost measure per order type."""
    overall, _ = _grids(spark, data_dir)
    return overall.select("metric", "order_type", "percentile", "value")


def benchmark_grid_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted p5..p95 of every cost measure per cohort and order type."""
    _, cohort = _grids(spark, data_dir)
    return cohort.select("metric", "cohort", "order_type", "percentile", "value")


def benchmark_grid_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall weighted grid from mergeable sketches, one per group and recency weight.

    A sketch is merged as often as its weight says, so no row is repeated.
    """
    trimmed = _trimmed(spark, data_dir)
    weighted = B.weighted_values(trimmed, B.recency_weights(B.quarter_lines(trimmed)), ["order_type"])
    groups = ["metric_at", "order_type"]
    size = F.lit(GRID_SKETCH)
    sketches = weighted.groupBy(*groups, "weight").agg(F.kll_sketch_agg_double("value", size).alias("sketch"))
    copies = sketches.select(*groups, F.explode(F.array_repeat("sketch", F.col("weight"))).alias("sketch"))
    merged = copies.groupBy(*groups).agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    shares = F.array(*[F.lit(float(p)) for p in spec.GRID])
    values = merged.select(*groups, F.posexplode(F.kll_sketch_get_quantile_double("sketch", shares)).alias("at", "value"))
    labels = F.array(*[F.lit(x) for x in spec.GRID_LABELS])
    return values.select(B.metric_name("metric_at").alias("metric"), "order_type", F.get(labels, F.col("at")).alias("percentile"), "value")


def nearest_percentile_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older benchmark variant: each cohort's p90 snapped to the overall grid, order types pooled."""
    trimmed = _trimmed(spark, data_dir)
    weights = B.recency_weights(B.quarter_lines(trimmed))
    overall, cohort = B.percentile_grids(trimmed.withColumn("order_type", F.lit(None).cast("string")), weights)
    targets = cohort.where(F.col("percentile") == "p90").select("metric", "cohort", F.col("value").alias("target"))
    sides = {"_p90": ({}, "p90")}
    best = B.nearest_benchmarks(overall, cohort, sides, digits=None, keys=("metric", "cohort", "order_type"),
                                match=("metric", "order_type"), with_label=True)
    out = join_keys(targets, best.drop("order_type"), ["metric", "cohort"], "left")
    return out.select("metric", "cohort", "target", F.col("_p90_percentile").alias("final_percentile"),
                      F.col("_p90").alias("final_benchmark"))


def grain_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and revenue of every customer-product grain over the last 24 months."""
    lines = metric_lines(spark, data_dir)
    ref = lines.select(F.max("calendar_date")).scalar()
    return lines.groupBy(*spec.GRAIN).agg(
        F.datediff(ref, F.max("calendar_date")).cast("int").alias("recency"),
        F.count("calendar_date").alias("frequency"),
        F.sum("net_revenue").cast("decimal(38,2)").alias("monetary"),
    )


def customer_fiscal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost tiers, allocations and profit per customer group by fiscal year and in total."""
    sums = [F.sum(m).cast("decimal(38,2)").alias(f"{m}_sum") for m in spec.BASE_MEASURES]
    sums.append(F.sum(spec.POUNDS).cast("decimal(38,2)").alias("order_qty_lbs"))
    sums.append(F.count(F.lit(1)).alias("lines"))
    return period_totals(metric_lines(spark, data_dir), ["l3_customer"], sums)


def cost_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grain and cost measure: months worsening and improving, worst and best month over the window."""
    return month_trends(metric_lines(spark, data_dir), spec.GRAIN, spec.BASE_MEASURES)


def selection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of the last 24 months fall below the threshold of each analyst's saved selection."""
    return alerts(read_table(spark, data_dir, "user_selections"), metric_lines(spark, data_dir))


def month_close_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late and restated lines moved each month's revenue and cost to serve after its close."""
    return close_corrections(sales_ledger(spark, data_dir))


def cost_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting shifts in each customer group's cost to serve per pound."""
    return cost_levels(current_lines(sales_ledger(spark, data_dir)))


def customer_name_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a customer group's name with the master name of its group."""
    return name_masters(current_lines(sales_ledger(spark, data_dir)))


def joint_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose cost measures are odd in combination within their cohort."""
    return joint_outliers(metric_lines(spark, data_dir))
