"""Count the lines below each saved threshold, for all saved selections at once.

No selection is joined with the lines it watches.  Values and thresholds of the
same customer, product and measure are put into ordered cells; running totals
over the cells count everything below a threshold's own cell, and only values
inside such a cell are sorted together with its thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import spec
from costlens.operators.quantiles import value_bucket
from costlens.runtime import materialize


def _watched_values(lines: DataFrame, known: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """(watch, value, invoice_date): each line's values under every customer and product choice that watches them."""
    customer, product, every = F.col("l3_customer"), F.col("product_type"), F.lit(None).cast("string")
    choices = F.array_distinct(F.array(*[
        F.struct(c.alias("customer"), p.alias("product")) for c in (customer, every) for p in (product, every)]))
    values = F.create_map(*[x for m in metrics for x in (F.lit(m), F.col(m).cast("double"))])
    wanted = known.groupBy("watch.customer", "watch.product").agg(F.collect_set("metric").alias("metrics")).select(
        F.struct("customer", "product").alias("choice"), "metrics")
    found = lines.select("invoice_date", values.alias("values"), F.explode(choices).alias("choice")).join(wanted, "choice")
    return found.select("choice", "invoice_date", "values", F.explode("metrics").alias("metric")).select(
        F.struct("choice.customer", "choice.product", "metric").alias("watch"),
        F.element_at("values", F.col("metric")).alias("value"), "invoice_date").where("value is not null")


def _below(values: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(watch, threshold, lines_below, last_date) of every distinct threshold."""
    sums = [F.sum("n").alias("n"), F.max("last").alias("last")]
    cells = values.groupBy("watch", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("invoice_date").alias("last"))
    marked = thresholds.select("watch", "cell").distinct()
    empty = marked.select("watch", "cell", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("date").alias("last"))
    lower = Window.partitionBy("watch").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.unionByName(empty).groupBy("watch", "cell").agg(*sums).select(
        "watch", "cell", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("n_before"), F.max("last").over(lower).alias("last_before"))
    inside = values.join(marked, ["watch", "cell"], "left_semi").groupBy("watch", "cell", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("invoice_date").alias("last"))
    both = inside.unionByName(thresholds.select("watch", "cell", F.col("threshold").alias("value"), "threshold"), True)
    # A threshold stands before the values that equal it.
    up_to = Window.partitionBy("watch", "cell").orderBy("value", F.col("threshold").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumns({"n": F.coalesce(F.sum("n").over(up_to), F.lit(0)), "last": F.max("last").over(up_to)})
    return placed.where("threshold is not null").join(offsets, ["watch", "cell"]).select(
        "watch", "threshold", (F.col("n") + F.col("n_before")).alias("lines_below"),
        F.greatest("last", "last_before").alias("last_date"))


def selection_alerts(selections: DataFrame, lines: DataFrame, metrics: Sequence[str] = tuple(spec.ALL_METRICS)) -> DataFrame:
    """Per saved selection: its lines, how many lie below its threshold, the worst value and the latest date of those.

    A null customer or product watches all of them.  A null threshold has no
    line below it; an unknown or null metric watches no line.
    """
    watch = F.struct(F.col("l3_customer").alias("customer"), F.col("product_type").alias("product"), "metric").alias("watch")
    saved = selections.select("selection_id", "user_cred", "metric", F.col("threshold").cast("double").alias("threshold"), watch)
    known = saved.where(F.col("metric").isin(list(metrics)))
    cell: Column = value_bucket(F.col("value"))
    values = materialize(_watched_values(lines, known, metrics).withColumn("cell", cell))
    thresholds = known.where("threshold is not null").select("watch", "threshold", F.col("threshold").alias("value")).distinct()
    totals = values.groupBy("watch").agg(F.count(F.lit(1)).alias("lines"), F.min("value").alias("least"))
    below = _below(values, thresholds.withColumn("cell", cell))
    found = saved.join(totals, "watch", "left").join(below, ["watch", "threshold"], "left")
    count = F.coalesce("lines_below", F.lit(0))
    return found.select(
        "selection_id", "user_cred", "metric", "threshold", F.coalesce("lines", F.lit(0)).alias("lines"),
        count.alias("lines_below"), F.when(count > 0, F.col("least")).alias("worst_value"), F.when(count > 0, F.col("last_date")).alias("last_date"))
