"""Ranks and running totals over a whole table.

Rows are range-partitioned by rank order, ranked within their partition, and
shifted by the totals of the partitions before it.  Only those totals, one
row per partition, pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.runtime import materialize

MONEY = "decimal(38,2)"


def running_totals(df: DataFrame, value: str, order: list[Column]) -> DataFrame:
    """Add `rank` (1, 2, ...), `running` (sum of `value` up to the row), `total` and `total_rows`.

    `order` must not leave ties, and `value` must be a decimal without nulls.
    """
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (
        parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).cast(MONEY).alias("_v"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
                F.coalesce(F.sum("_v").over(before), F.lit(0)).cast(MONEY).alias("_v_before"),
                F.sum("_v").over(everything).cast(MONEY).alias("total"),
                F.sum("_n").over(everything).alias("total_rows"))
    )
    within = Window.partitionBy("_part").orderBy(*order)
    up_to = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = parts.withColumns({"rank": F.row_number().over(within), "running": F.sum(value).over(up_to)})
    return ranked.join(offsets, "_part").withColumns({
        "rank": F.col("rank") + F.col("_n_before"),
        "running": (F.col("running") + F.col("_v_before")).cast(MONEY),
    }).drop("_part", "_n_before", "_v_before")


def profit_curve(lines: DataFrame, key: str = "bill_to_customer_id") -> DataFrame:
    """Customers from the most to the least profitable, with the profit accumulated so far."""
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).cast(MONEY).alias(c) for c in ("net_revenue", "enterprise_profit")]
    customers = lines.groupBy(key).agg(*sums)
    ranked = running_totals(customers, "enterprise_profit", [F.desc("enterprise_profit"), F.asc(key)])
    total = F.when(F.col("total") != 0, F.col("total").cast("double"))
    return ranked.select(
        key, "net_revenue", "enterprise_profit", F.col("rank").cast("long").alias("profit_rank"),
        F.col("running").alias("cumulative_profit"),
        (F.col("running").cast("double") / total * 100).alias("cumulative_profit_pct"),
        (F.col("rank") / F.col("total_rows") * 100).alias("cumulative_customer_pct"),
    )
