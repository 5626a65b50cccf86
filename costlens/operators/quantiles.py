"""Exact and approximate lower quantiles per group, with optional weights.

`Q(p)` is the smallest value whose cumulative weight reaches `p` of the
group's total weight (nulls ignored); with unit weights this is the value of
rank `ceil(p * n)`.  It is always a value of the data, never interpolated.

The exact operator treats groups of every size alike and never gathers one
into a task:

1. each value falls in a bucket by its sign and the logarithm of its size.
   Buckets are ordered like their values and equally fine at every scale, also
   near zero; zero has its own.  They depend on the value alone, so a
   recomputed task lands every value in the same bucket;
2. the weights of each bucket are summed, first within each input partition, so
   the values themselves are neither shuffled nor stored;
3. bucket totals get running offsets per group, which locate the bucket that
   holds each target rank;
4. a second pass over the input takes only the values of those buckets.  Equal
   ones are combined and sorted, each bucket on its own, and the row where the
   cumulative weight crosses `p * total` is the answer.  The crossing test is
   done in integers (`prev * D < k * total <= cum * D` for `p = k / D`), so it
   is exact.

`brackets` and `settle` give the same quantiles for many columns at once.  One
aggregate sketches every column of a group; a sketch names two values between
which the quantile must lie.  Only values between the two are then counted.
The sketch of a group that is smaller than its resolution has lost nothing, so
its two values are one and nothing is left to count.

The approximate operator is one `percentile_approx` aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import join_keys
from costlens.runtime import materialize

#: Rank error of a quantile sketch, as one part in so many rows of the group.
SKETCH_ACCURACY = 10_000
#: Sketch errors between a quantile and either end of its bracket.
SKETCH_MARGIN = 5
#: Buckets between a value and its double.
BUCKETS_PER_OCTAVE = 64


def _fractions(probs: Sequence[Fraction | float | int | str]) -> list[Fraction]:
    out = []
    for p in probs:
        f = Fraction(str(p)) if isinstance(p, float) else Fraction(p)
        if not 0 < f <= 1:
            raise ValueError(f"quantile fraction {p} is not in (0, 1]")
        out.append(f)
    if len(set(out)) != len(out):
        raise ValueError("quantile fractions must be distinct")
    return out


def value_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """Monotone bucket of a numeric value: its sign times the scaled logarithm of its size; NaN comes last."""
    x = v.cast("double")
    # The smallest positive double is 2 ** -1074, so every size but zero has a positive bucket.
    size = F.floor((F.log2(F.abs(x)) + 1075) * per_octave)
    return F.when(F.isnan(x), F.lit((1 << 63) - 1)).when(x > 0, size).when(x < 0, -size).otherwise(F.lit(0))


def lower_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[Fraction | float],
    weight_col: str | None = None,
    buckets_per_octave: int = BUCKETS_PER_OCTAVE,
    index_col: str = "q_index",
) -> DataFrame:
    """Exact weighted lower quantiles of a numeric column.

    Returns one row per group and requested fraction, with columns
    `group_cols + [index_col, value_col]`, where `index_col` is the 0-based
    position of the fraction in `probs`.  Groups without a non-null value (or
    with zero total weight) give no rows.  Weights must be non-negative
    integers.  Null group keys form their own groups.
    """
    fracs = _fractions(probs)
    denom = math.lcm(*[f.denominator for f in fracs])
    group_cols = list(group_cols)
    d = F.lit(denom).cast("long")
    ks_all = F.array(*[F.lit(int(f * denom)).cast("long") for f in fracs])

    rows = _weighted_rows(df, group_cols, value_col, weight_col).withColumn("_b", value_bucket(F.col(value_col), buckets_per_octave))
    in_group = Window.partitionBy("_g")
    up_to = in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = rows.groupBy("_g", "_b").agg(F.sum("_w").alias("_bw")).select(
        "_g", "_b", (F.sum("_bw").over(up_to) - F.col("_bw")).alias("_off"), F.sum("_bw").over(up_to).alias("_end"),
        F.sum("_bw").over(in_group).alias("_tot"))
    # Stored, so that its small size is known and the values need no shuffle to meet it.
    targets = materialize(buckets.select("_g", "_b", "_off", "_tot", _crossed(F.col("_off"), F.col("_end"), F.col("_tot"), d, ks_all)
                                         .alias("_ks")).where(F.size("_ks") > 0))
    values = rows.join(targets.select("_g", "_b"), ["_g", "_b"], "left_semi").groupBy("_g", "_b", value_col).agg(F.sum("_w").alias("_w"))
    in_bucket = Window.partitionBy("_g", "_b").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = values.join(targets, ["_g", "_b"]).withColumn("_cum", F.col("_off") + F.sum("_w").over(in_bucket))
    found = _hits(ranked, value_col, F.col("_cum") - F.col("_w"), F.col("_cum"), d, F.col("_ks"))
    return found.select("_g", F.explode("_hit").alias("_k"), value_col).select(
        *[F.col("_g").getField(c).alias(c) for c in group_cols],
        (F.array_position(ks_all, F.col("_k")) - 1).cast("int").alias(index_col),
        value_col,
    )


def _weighted_rows(df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str | None) -> DataFrame:
    """(_g, value, _w) of every row with a value and a weight, the group as a struct."""
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("_all"))
    rows = df.where(F.col(value_col).isNotNull()).select(group.alias("_g"), F.col(value_col), weight.alias("_w"))
    return rows.where(F.col("_w") > 0)


def value_weights(df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str | None = None) -> DataFrame:
    """(_g, value, _w): the summed weight of every distinct value of a group, the group as a struct."""
    return _weighted_rows(df, group_cols, value_col, weight_col).groupBy("_g", value_col).agg(F.sum("_w").alias("_w"))


def _hits(ranked: DataFrame, value_col: str, prev: Column, cum: Column, d: Column, ks: Column) -> DataFrame:
    """Rows whose cumulative weight crosses a target, with the targets they cross.

    A cheap integer test on the row's rank span drops the rows that cross
    nothing before any array is built.
    """
    low = _div(prev * d, F.col("_tot")) + 1
    high = _div(cum * d, F.col("_tot"))
    spanning = ranked.select("_g", value_col, low.alias("_lo"), high.alias("_hi"), ks.alias("_ks")).where(
        F.col("_hi") >= F.col("_lo")
    )
    hit = F.array_intersect(F.sequence(F.col("_lo"), F.col("_hi")), F.col("_ks"))
    return spanning.select("_g", value_col, hit.alias("_hit")).where(F.size("_hit") > 0)


def _crossed(start: Column, stop: Column, total: Column, d: Column, ks: Column) -> Column:
    """The numerators k in `ks` with start * d < k * total <= stop * d.

    Integer arithmetic only: k runs from (start * d) div total + 1 to
    (stop * d) div total, intersected with the requested numerators.
    """
    low = _div(start * d, total) + 1
    high = _div(stop * d, total)
    span = F.when(high >= low, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))
    return F.array_intersect(span, ks)


def _div(a: Column, b: Column) -> Column:
    """Exact integral quotient of non-negative longs a and b > 0.

    A double quotient is corrected by one step either way, which makes it
    exact for any operands below 2**62.
    """
    q = F.floor(a.cast("double") / b.cast("double")).cast("long")
    return q - F.when(q * b > a, 1).otherwise(0) + F.when((q + 1) * b <= a, 1).otherwise(0)


def brackets(value: Column, probs: Sequence[Fraction], accuracy: int = SKETCH_ACCURACY) -> Column:
    """Aggregate: the number of values `n`, and for each fraction a bracket (low, middle, high) in `q`."""
    around = [min(1.0, max(0.0, float(p) + k * SKETCH_MARGIN / accuracy)) for p in probs for k in (-1, 0, 1)]
    x = value.cast("double")
    return F.struct(F.count(x).alias("n"), F.percentile_approx(x, around, accuracy).alias("q"))


def settle(found: DataFrame, rows: DataFrame, group_cols: Sequence[str], metrics: Sequence[str],
           probs: Sequence[Fraction], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Replace the `brackets` of every metric by an array of its exact lower quantiles.

    `found` has one row per group with a bracket column named after each
    metric; `rows` has the same group columns and the metrics' values.  The
    fractions must have a power of two as denominator, so that ranks are exact.
    """
    fracs, group_cols = _fractions(probs), list(group_cols)
    if any(f.denominator & (f.denominator - 1) for f in fracs):
        raise ValueError("brackets need fractions like 1/4 or 1/2")
    found = materialize(found)
    at = [(i * len(fracs) + j, F.col(m), f) for i, m in enumerate(metrics) for j, f in enumerate(fracs)]
    # A sketch of few values still holds all of them.
    unsettled = [(b["n"] * 2 >= accuracy) & (F.get(b["q"], F.lit(3 * (k % len(fracs)))) < F.get(b["q"], F.lit(
        3 * (k % len(fracs)) + 2))) for k, b, _ in at]
    pending = found.where(reduce(or_, unsettled))
    settled = F.create_map().cast("map<int,double>")
    if not pending.isEmpty():
        parts = [F.when(u, F.struct(
            F.lit(k).alias("_at"), F.get(b["q"], F.lit(3 * (k % len(fracs)))).alias("_low"),
            F.get(b["q"], F.lit(3 * (k % len(fracs)) + 2)).alias("_high"),
            F.call_function("div", b["n"] * f.numerator + f.denominator - 1, F.lit(f.denominator)).alias("_rank")))
            for u, (k, b, f) in zip(unsettled, at)]
        pending = pending.select(*group_cols, F.inline(F.array_compact(F.array(*parts))))
        values = F.array(*[F.col(m).cast("double") for m in metrics])
        value = F.get(F.col("_values"), F.floor(F.col("_at") / len(fracs)).cast("int"))
        near = join_keys(rows.select(*group_cols, values.alias("_values")), pending, group_cols).withColumn("_value", value)
        # Values below a bracket only count, so they are one row by the time they are shuffled.
        counts = near.where("_value <= _high").groupBy(*group_cols, "_at", "_rank", F.when(
            F.col("_value") >= F.col("_low"), F.col("_value")).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        up_to = Window.partitionBy(*group_cols, "_at").orderBy(F.col("_value").asc_nulls_first())
        ranked = counts.withColumn("_last", F.sum("_n").over(up_to)).where("_last >= _rank and _last - _n < _rank")
        checked = F.coalesce("_value", F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
        exact = ranked.groupBy(*group_cols).agg(F.map_from_entries(F.collect_list(F.struct("_at", checked))).alias("_exact"))
        found, settled = join_keys(found, exact, group_cols, "left"), F.col("_exact")
    return found.select(*[c for c in found.columns if c not in metrics and c != "_exact"], *[
        F.array(*[F.coalesce(F.try_element_at(settled, F.lit(i * len(fracs) + j)), F.get(F.col(m)["q"], F.lit(3 * j + 1)))
                  for j in range(len(fracs))]).alias(m) for i, m in enumerate(metrics)])


def approx_lower_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int = 10000,
    index_col: str = "q_index",
) -> DataFrame:
    """One-pass approximate quantiles (rank error about 1/accuracy of the group)."""
    probs = [float(p) for p in probs]
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, accuracy).alias("_qs")
    )
    return agg.select(*group_cols, F.posexplode("_qs").alias(index_col, value_col)).withColumn(
        index_col, F.col(index_col).cast("int")
    )


def quantile_columns(
    quantiles: DataFrame, group_cols: Sequence[str], value_col: str, names: Sequence[str],
    index_col: str = "q_index",
) -> DataFrame:
    """Pivot the long output of `lower_quantiles` to one column per fraction."""
    aggs: list[Column] = [
        F.max(F.when(F.col(index_col) == i, F.col(value_col))).alias(n) for i, n in enumerate(names)
    ]
    return quantiles.groupBy(*group_cols).agg(*aggs)
