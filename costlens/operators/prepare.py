"""Preparing ledger lines: current versions, the reporting window and measures.

These are the shared first steps of every reporting job over the sales
ledger: keep the current version of each invoice line, restrict to the
trailing 24 months, rename to canonical names and derive the cost measures
and their ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import safe_ratio, sum_parts

LINE_ID = "invoice_id_line"
EXTRACTED = "extract_timestamp"
SEEN = "seen_extracts"


def as_curated(batch: DataFrame, line_id: str = LINE_ID, ts: str = EXTRACTED) -> DataFrame:
    """Shape raw extract rows as curated-table rows (each row has seen its own extract)."""
    return batch.withColumn(SEEN, F.array(F.col(ts)))


def merge_current(curated: DataFrame | None, batch: DataFrame, line_id: str = LINE_ID,
                  ts: str = EXTRACTED) -> DataFrame:
    """Upsert a batch of extract rows into the curated current-version table.

    The result holds, per line, the row of the latest extract and the set of
    extract times seen.  Merging is commutative and idempotent: the same rows
    merged again, in any order or batch split, give the same table.  A later
    extract replaces an earlier one, never the reverse.
    """
    incoming = as_curated(batch, line_id, ts)
    rows = incoming if curated is None else curated.unionByName(incoming)
    data_cols = [c for c in rows.columns if c not in (line_id, SEEN)]
    merged = rows.groupBy(line_id).agg(
        F.max_by(F.struct(*[F.col(c) for c in data_cols]), F.col(ts)).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(SEEN)))).alias(SEEN),
    )
    return merged.select(line_id, *[F.col(f"_row.{c}").alias(c) for c in data_cols], SEEN)


def current_lines(ledger: DataFrame, line_id: str = LINE_ID, ts: str = EXTRACTED) -> DataFrame:
    """The latest extract of every invoice line, all columns.

    A top-1-per-key window: Spark plans it with a partial group limit before
    the shuffle, so at most one row per line and map task is exchanged.
    """
    w = Window.partitionBy(line_id).orderBy(F.col(ts).desc())
    return ledger.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def trailing_window(df: DataFrame, date_col: str, months: int = spec.TRAILING_MONTHS,
                    anchor: str | None = None) -> DataFrame:
    """Keep rows dated on or after the latest date minus `months` months.

    The month arithmetic clamps to month end (2024-02-29 keeps 2022-02-28).
    The latest date is a scalar subquery over the whole input, evaluated once
    per query; pass `anchor` (a date string) to make the bound a literal that
    reaches the Parquet scan.
    """
    if anchor is not None:
        return df.where(F.col(date_col) >= F.add_months(F.lit(anchor).cast("date"), -months))
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) >= F.add_months(latest, -months))


def rename_mapped(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to canonical names; names absent from `df` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def with_measures(df: DataFrame) -> DataFrame:
    """Add composite measures and the `_pct_sales` and `_per_lb` ratios of all 8 base measures."""
    money = "decimal(38,2)"
    df = df.withColumns(
        {
            "tier_2_3": sum_parts(["tier_2", "tier_3"]).cast(money),
            "interplant_logistics": sum_parts(spec.INTERPLANT_PARTS).cast(money),
            "plant_ops": sum_parts(spec.PLANT_OPS_PARTS).cast(money),
        }
    )
    return with_ratios(df.withColumns({m: F.col(m).cast(money) for m in spec.BASE_MEASURES}))


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the `_pct_sales` and `_per_lb` ratios of all 8 base measures."""
    ratios = {}
    for m in spec.BASE_MEASURES:
        ratios[f"{m}_pct_sales"] = safe_ratio(m, spec.REVENUE, 100.0)
        ratios[f"{m}_per_lb"] = safe_ratio(m, spec.POUNDS)
    return df.withColumns(ratios)


METRIC_LEDGER_COLUMNS = (
    [LINE_ID] + spec.GRAIN + ["distribution_channel", "order_type", "invoice_date", "calendar_date", "fiscal_year"]
    + spec.BASE_MEASURES
    + [f"{m}{s}" for m in spec.BASE_MEASURES for s in ("_pct_sales", "_per_lb")]
)


#: What the metric ledger and its measures are made of.
LINE_COLUMNS = (
    [LINE_ID] + spec.GRAIN + ["distribution_channel", "order_type", "invoice_date", "calendar_date", "fiscal_year"]
    + ["cost_to_serve", "tier_2", "tier_3", "enterprise_profit", spec.REVENUE, spec.POUNDS]
    + spec.INTERPLANT_PARTS + spec.PLANT_OPS_PARTS
)


def window_lines(current: DataFrame, months: int = spec.TRAILING_MONTHS) -> DataFrame:
    """Current lines of the trailing window under canonical names, without the excluded product type."""
    windowed = trailing_window(current, "invoice_date", months)
    kept = windowed.where(F.col("ibp_group_2_text") != spec.EXCLUDED_PRODUCT_TYPE)
    return rename_mapped(kept, spec.SALES_RENAMES).select(*LINE_COLUMNS)


def measured_lines(lines: DataFrame) -> DataFrame:
    """The lines of `window_lines` with their measures."""
    return with_measures(lines).select(*METRIC_LEDGER_COLUMNS, spec.POUNDS)


def prepare_metric_lines(current: DataFrame, months: int = spec.TRAILING_MONTHS) -> DataFrame:
    """Current lines -> reporting lines: trailing window, product filter, names, measures.

    Keeps `order_quantity_pounds` beside the metric-ledger columns, since
    the sales tables total it.
    """
    return measured_lines(window_lines(current, months))


def exclude_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]] = tuple(spec.EXCLUDED_PAIRS),
                  order_col: str = "order_type", product_col: str = "product_type") -> DataFrame:
    """Drop listed (order type, product type) pairs.

    Three-valued logic is kept on purpose: a row whose null order type leaves a
    listed pair undecided is dropped as well.
    """
    hit = None
    for order_type, product_type in pairs:
        cond = (F.col(order_col) == order_type) & (F.col(product_col) == product_type)
        hit = cond if hit is None else (hit | cond)
    if hit is None:
        return df
    return df.where(~hit)
