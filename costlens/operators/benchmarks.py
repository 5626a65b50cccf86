"""Recency-weighted cohort benchmarks.

Per analysed metric: trim IQR outliers per cohort, weight each remaining
line by the recency of its calendar quarter, take weighted percentile grids
per order type (overall) and per cohort and order type, and snap each
cohort's target percentile to the nearest value of the overall grid.
The trimmed values are never stored: each step reads the lines anew and keeps
only sums, so the data written grows with the lines, not with lines times metrics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import cohort_key, join_keys, quarter_label, quarter_ordinal, round_half_up
from costlens.operators.cleanse import harmonize_dominant
from costlens.operators.prepare import exclude_pairs, with_ratios
from costlens.operators.quantiles import brackets, lower_quantiles, settle
from costlens.runtime import materialize

#: Buckets between a value and its double when the grids are located; few values share one.
GRID_BUCKETS = 512
PERCENTILE_INDEX = {label: i for i, label in enumerate(spec.GRID_LABELS)}


def benchmark_lines(lines: DataFrame, exclude: bool = True) -> DataFrame:
    """Metric lines with pair exclusions, harmonised channel, cohort and quarter."""
    df = exclude_pairs(lines) if exclude else lines
    df = harmonize_dominant(df)
    return df.withColumns(
        {
            "cohort": cohort_key(),
            "quarter": quarter_label("calendar_date"),
            "_quarter_ord": quarter_ordinal("calendar_date"),
        }
    )


def stored_lines(lines: DataFrame) -> DataFrame:
    """The lines of `benchmark_lines`, stored with what the benchmarks need and ordered by cohort.

    Each part of the table then holds few cohorts, so every aggregate per
    cohort is nearly complete before its shuffle; large cohorts lie in several parts.
    """
    groups = ["cohort", "order_type", "quarter", "_quarter_ord"]
    kept = lines.select("invoice_id_line", *groups, *[F.col(c).cast("double").alias(c) for c in (*spec.BASE_MEASURES, spec.POUNDS)])
    return with_ratios(materialize(kept.repartitionByRange("cohort", "order_type", "invoice_id_line")))


def cohort_quartiles(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """(cohort, bounds): the exact lower quartiles (first, third) of each metric, as a struct of arrays."""
    quarters = [Fraction(1, 4), Fraction(3, 4)]
    found = lines.groupBy("cohort").agg(*[brackets(F.col(m), quarters).alias(m) for m in metrics])
    return materialize(settle(found, lines, ["cohort"], metrics, quarters).select("cohort", F.struct(*metrics).alias("bounds")))


def iqr_range(quartiles: Column, factor: float = spec.IQR_FACTOR) -> tuple[Column, Column]:
    """The lowest and highest value that is no outlier."""
    low, high = F.get(quartiles, F.lit(0)), F.get(quartiles, F.lit(1))
    reach = F.lit(factor) * (high - low)
    return low - reach, high + reach


def trimmed_lines(lines: DataFrame, metrics: Sequence[str] = tuple(spec.ANALYSED_METRICS),
                  factor: float = spec.IQR_FACTOR) -> DataFrame:
    """Lines that have a cohort, with a metric null where it lies outside its cohort's IQR bounds."""
    lines = lines.where(F.col("cohort") != "")

    def inside(metric: str) -> Column:
        value = F.col(metric).cast("double")
        return F.when(value.between(*iqr_range(F.col("bounds")[metric], factor)), value)

    return lines.join(cohort_quartiles(lines, metrics), "cohort").withColumns({m: inside(m) for m in metrics}).drop("bounds")


def quarter_lines(trimmed: DataFrame, metrics: Sequence[str] = tuple(spec.ANALYSED_METRICS)) -> DataFrame:
    """(metric, quarter, _quarter_ord, lines): how many lines of a quarter have a value left, if any."""
    quarter = ["quarter", "_quarter_ord"]
    counts = trimmed.groupBy(*quarter).agg(*[F.count(m).alias(m) for m in metrics])
    return counts.unpivot(quarter, list(metrics), "metric", "lines").where(F.col("lines") > 0)


def recency_weights(trimmed: DataFrame, quarters: int = spec.RECENCY_QUARTERS,
                    explicit_quarters: Sequence[str] | None = None) -> DataFrame:
    """Weight per metric and quarter present: the latest `quarters` get 1..n, older 1.

    With `explicit_quarters` (labels, oldest first), the listed quarters that
    are present get 1..n in list order and every other quarter gets 1.
    Output: metric, quarter, weight, lines (null quarter included, weight 1).
    A row stands for as many lines as its column `lines` says, if it has one.
    """
    lines = F.sum("lines") if "lines" in trimmed.columns else F.count(F.lit(1))
    per_quarter = trimmed.groupBy("metric", "quarter", "_quarter_ord").agg(lines.alias("lines"))
    dated = F.col("quarter").isNotNull()
    if explicit_quarters is None:
        by_recency = Window.partitionBy("metric").orderBy(F.col("_quarter_ord").desc())
        ranked = per_quarter.withColumns(
            {
                "_rank": F.when(dated, F.dense_rank().over(by_recency)),
                "_n": F.least(F.lit(quarters), F.count(F.when(dated, 1)).over(Window.partitionBy("metric"))),
            }
        )
        weight = F.when(dated & (F.col("_rank") <= F.col("_n")), F.col("_n") - F.col("_rank") + 1).otherwise(1)
    else:
        listed = F.array(*[F.lit(q) for q in explicit_quarters])
        pos = F.array_position(listed, F.col("quarter"))
        present = per_quarter.withColumn("_pos", F.when(dated, pos))
        in_list = F.col("_pos") > 0
        order = Window.partitionBy("metric").orderBy(F.col("_pos"))
        ranked = present.withColumn("_rank", F.when(in_list, F.dense_rank().over(order)))
        weight = F.when(in_list, F.col("_rank")).otherwise(1)
    return materialize(ranked.select("metric", "quarter", weight.cast("int").alias("weight"), "lines", "_quarter_ord"))


def weighted_values(trimmed: DataFrame, weights: DataFrame, keys: Sequence[str],
                    metrics: Sequence[str] = tuple(spec.ANALYSED_METRICS)) -> DataFrame:
    """(keys, metric_at, value, weight) of every value left, with the metric's place in `metrics` and its quarter's weight.

    A quarter without a weight counts once.  All weights of a line are found at once, before its values become rows.
    """
    wide = weights.groupBy("quarter").pivot("metric", list(metrics)).agg(F.first("weight"))
    wide = materialize(wide.withColumnsRenamed({m: f"{m}_weight" for m in metrics}))
    values = F.inline(F.array(*[
        F.struct(F.lit(i).alias("metric_at"), F.col(m).alias("value"), F.coalesce(F.col(f"{m}_weight"), F.lit(1)).alias("weight"))
        for i, m in enumerate(metrics)]))
    return join_keys(trimmed, wide, ["quarter"], "left").select(*keys, values).where(F.col("value").isNotNull())


def metric_name(at: Column | str, metrics: Sequence[str] = tuple(spec.ANALYSED_METRICS)) -> Column:
    """The metric at a place of `metrics`."""
    return F.get(F.array(*[F.lit(m) for m in metrics]), F.col(at) if isinstance(at, str) else at)


def percentile_grids(trimmed: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weighted grids p5..p95: (overall per metric and order type, per metric, cohort and order type).

    Both levels go through one quantile pass, in which every value counts for
    its cohort and for its order type.  There groups go by numbers, which are
    much cheaper to compare than names.
    """
    names = ["cohort", "order_type"]
    numbered = materialize(trimmed.select(*names).distinct().withColumn("_cohort_no", F.monotonically_increasing_id()))
    overall_no = -1 - F.min("_cohort_no").over(Window.partitionBy("order_type"))
    numbered = materialize(numbered.withColumn("_overall_no", overall_no))
    weighted = weighted_values(join_keys(trimmed, numbered, names), weights, ["_cohort_no", "_overall_no"])
    both = weighted.select(F.explode(F.array("_cohort_no", "_overall_no")).alias("_no"), "metric_at", "value", "weight")
    q = materialize(lower_quantiles(both, ["_no", "metric_at"], "value", spec.GRID, weight_col="weight", buckets_per_octave=GRID_BUCKETS))
    labels = F.array(*[F.lit(x) for x in spec.GRID_LABELS])
    q = q.withColumns({"metric": metric_name("metric_at"), "percentile": F.get(labels, F.col("q_index"))})
    overall = q.join(numbered.select(F.col("_overall_no").alias("_no"), "order_type").distinct(), "_no")
    cohort = q.join(numbered.withColumnRenamed("_cohort_no", "_no"), "_no")
    grid = ["order_type", "percentile", "q_index", "value"]
    return overall.select("metric", *grid), cohort.select("metric", "cohort", *grid)


def _target_index(targets: Mapping[str, str], default: str) -> F.Column:
    expr = F.lit(PERCENTILE_INDEX[default])
    for order_type, label in targets.items():
        expr = F.when(F.col("order_type") == order_type, F.lit(PERCENTILE_INDEX[label])).otherwise(expr)
    return expr


def nearest_benchmarks(overall_grid: DataFrame, cohort_grid: DataFrame,
                       sides: Mapping[str, tuple[Mapping[str, str], str]], digits: int | None = 4,
                       keys: Sequence[str] = ("metric", "cohort", "order_type"),
                       match: Sequence[str] = ("metric", "order_type"), with_label: bool = False) -> DataFrame:
    """For each side (e.g. bad, good): the overall grid value nearest the cohort's target.

    `sides` maps an output column to (targets by order type, default label).
    Ties go to the lower percentile.  The candidate join pairs each target
    with the 19 grid points of its metric and order type only.
    """
    keys, match = list(keys), list(match)
    targets = None
    for side, (by_type, default) in sides.items():
        t = cohort_grid.where(F.col("q_index") == _target_index(by_type, default)).select(
            *keys, F.lit(side).alias("_side"), F.col("value").alias("_target")
        )
        targets = t if targets is None else targets.unionByName(t)
    grid = overall_grid.select(*match, "percentile", "q_index", F.col("value").alias("_grid"))
    cand = join_keys(targets, grid, match, "inner")
    best = cand.groupBy(*keys, "_side").agg(
        F.min(F.struct(F.abs(F.col("_grid") - F.col("_target")).alias("d"), "q_index", "_grid", "percentile")).alias("b")
    )
    value = F.first(F.col("b._grid") if digits is None else round_half_up(F.col("b._grid"), digits))
    if not with_label:
        return best.groupBy(*keys).pivot("_side", list(sides)).agg(value)
    return best.groupBy(*keys).pivot("_side", list(sides)).agg(
        value.alias("v"), F.first(F.col("b.percentile")).alias("percentile")
    ).select(*keys, *[c for s in sides for c in (F.col(f"{s}_v").alias(s), F.col(f"{s}_percentile"))])


def metric_parts(metric: F.Column) -> tuple[F.Column, F.Column]:
    """(base metric, format label) of a metric name, by its suffix."""
    fmt = F.lit(spec.FORMATS[0][1])
    base = metric
    for suffix, label in spec.FORMATS[1:]:
        hit = metric.endswith(suffix)
        fmt = F.when(hit, F.lit(label)).otherwise(fmt)
        base = F.when(hit, F.regexp_replace(metric, f"{suffix}$", "")).otherwise(base)
    return base, fmt


def benchmark_table(lines: DataFrame, load_date: str) -> DataFrame:
    """The published benchmark table from metric lines."""
    trimmed = trimmed_lines(stored_lines(benchmark_lines(lines)))
    overall_grid, cohort_grid = percentile_grids(trimmed, recency_weights(quarter_lines(trimmed)))
    sides = {"bad_benchmark": (spec.BAD_TARGETS, spec.BAD_DEFAULT),
             "good_benchmark": (spec.GOOD_TARGETS, spec.GOOD_DEFAULT)}
    bench = nearest_benchmarks(overall_grid, cohort_grid, sides)
    base, fmt = metric_parts(F.col("metric"))
    return bench.select(
        "cohort", "order_type", fmt.alias("cost_format"), base.alias("cost_metric"),
        "bad_benchmark", "good_benchmark", F.lit(load_date).alias("load_date"),
    )


def split_metric_key(df: DataFrame, key_col: str, metrics: Sequence[str] = tuple(spec.ALL_METRICS)) -> DataFrame:
    """Split glued `<metric>_<cohort>_<order type>` keys into metric, cost format, cost metric and cohort.

    Metric names contain underscores, so the metric is matched against the
    known names, longest first; the order type is the text after the last
    underscore and the cohort what lies between.  Keys that match no metric
    give nulls.
    """
    names = sorted(metrics, key=len, reverse=True)
    pattern = "^(" + "|".join(names) + ")_(.*)_([^_]*)$"
    metric = F.regexp_extract(F.col(key_col), pattern, 1)
    matched = metric != ""
    out = df.withColumns(
        {
            "metric": F.when(matched, metric),
            "cohort": F.when(matched, F.regexp_extract(F.col(key_col), pattern, 2)),
            "order_type": F.when(matched, F.regexp_extract(F.col(key_col), pattern, 3)),
        }
    )
    base, fmt = metric_parts(F.col("metric"))
    return out.withColumns({"cost_metric": base, "cost_format": F.when(F.col("metric").isNotNull(), fmt)})
