"""Group statistics and totals by period."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import decode_indicator, join_keys, round_half_up
from costlens.operators.quantiles import SKETCH_ACCURACY, brackets, lower_quantiles, settle
from costlens.runtime import materialize

ALL_PERIODS = "All"
HALF = Fraction(1, 2)
Derivation = Callable[[DataFrame], DataFrame]


def as_they_are(df: DataFrame) -> DataFrame:
    return df


def decode_grain(df: DataFrame, indicators: Sequence[str] = tuple(spec.INDICATORS),
                 labels: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace indicator flags by their labels (1, 0, anything else -> 'Other')."""
    labels = labels or spec.INDICATOR_LABELS
    return df.withColumns({c: decode_indicator(c, labels[c]) for c in indicators if c in df.columns})


def fill_unknown(df: DataFrame, cols: Sequence[str], label: str = "UNKNOWN") -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(label)) for c in cols})


def period_totals(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], period_col: str = "fiscal_year",
                  all_label: str = ALL_PERIODS) -> DataFrame:
    """Aggregates per key and period, plus one `All` row per key over every period.

    One `groupingSets` aggregate computes both levels in a single pass (a
    partial aggregate before the shuffle).  Rows with a null period count in
    `All` only.  The period comes out as text after the keys.
    """
    keys = list(keys)
    p = F.col(period_col).cast("string").alias("_period")
    base = df.select(*keys, p, *[c for c in df.columns if c not in keys and c != period_col])
    grouped = base.groupingSets([[*keys, "_period"], keys], *keys, "_period").agg(
        *aggs, F.grouping("_period").alias("_all")
    )
    grouped = grouped.where((F.col("_all") == 1) | F.col("_period").isNotNull())
    period = F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col("_period")).alias(period_col)
    rest = [c for c in grouped.columns if c not in (*keys, "_period", "_all")]
    return grouped.select(*keys, period, *rest)


def gathered_totals(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], period_col: str = "fiscal_year",
                    all_label: str = ALL_PERIODS, derive: Derivation = as_they_are) -> DataFrame:
    """`period_totals` for keys of few rows each: the rows are dealt by key once and aggregated where they lie.

    With many small groups, half-finished sketches are much larger than the
    rows behind them, so only the rows move between tasks.  Columns that
    `derive` adds are computed after the move.
    """
    keys = list(keys)
    levels = F.posexplode(F.array(F.col(period_col).cast("string"), F.lit(all_label))).alias("_all", "_period")
    dealt = derive(df.repartition(*keys))
    rows = dealt.select(*keys, levels, *[c for c in dealt.columns if c not in keys and c != period_col])
    grouped = rows.where(F.col("_period").isNotNull()).groupBy(*keys, "_all", "_period").agg(*aggs)
    return grouped.select(*keys, F.col("_period").alias(period_col), *grouped.columns[len(keys) + 2:])


def by_group_size(df: DataFrame, keys: Sequence[str], small: Callable[[DataFrame], DataFrame],
                  large: Callable[[DataFrame], DataFrame], least: int = SKETCH_ACCURACY // 2) -> DataFrame:
    """`small` of the rows whose key has fewer than `least` rows, and `large` of the others, if there are any.

    Rows are counted by a hash of their key.  Small groups that share one may count as large, so `large` must be right for them too.
    """
    group = F.xxhash64(*keys).alias("_group")
    crowded = materialize(df.groupBy(group).count().where(F.col("count") >= least).drop("count"))
    if crowded.isEmpty():
        return small(df)
    hashed = df.select("*", group)
    return small(hashed.join(crowded, "_group", "left_anti").drop("_group")).unionByName(
        large(hashed.join(crowded, "_group", "left_semi").drop("_group")))


def period_medians(df: DataFrame, keys: Sequence[str], metrics: Sequence[str], period_col: str = "fiscal_year",
                   all_label: str = ALL_PERIODS, exact: bool = True, digits: int = 4,
                   derive: Derivation = as_they_are) -> DataFrame:
    """Lower median of each metric per key and period, plus `All`, as `<m>_median`.

    Each line is counted under its period and under `All`.  A group whose
    metrics are all null gives no exact medians and so no row.  `exact=False`
    takes what `percentile_approx` gives in one pass.  `derive` adds metrics that follow from other columns.
    """
    keys = list(keys)
    if not exact:
        approx = [F.percentile_approx(F.col(m).cast("double"), 0.5, 10000).alias(m) for m in metrics]
        wide = by_group_size(df, keys, lambda part: gathered_totals(part, keys, approx, period_col, all_label, derive),
                             lambda part: period_totals(derive(part), keys, approx, period_col, all_label))
        return wide.select(
            *keys, period_col, *[round_half_up(F.col(m), digits).alias(f"{m}_median") for m in metrics]
        )
    found = period_statistics(df, keys, metrics, ["median"], period_col, all_label, derive=derive)
    medians = [f"{m}_median" for m in metrics]
    some = F.coalesce(*medians).isNotNull()
    return found.where(some).select(*keys, period_col, *[round_half_up(m, digits).alias(m) for m in medians])


def period_statistics(df: DataFrame, keys: Sequence[str], metrics: Sequence[str], stats: Sequence[str],
                      period_col: str = "fiscal_year", all_label: str = ALL_PERIODS,
                      more: Sequence[Column] = (), derive: Derivation = as_they_are) -> DataFrame:
    """`<m>_<stat>` of each metric per key and period, plus `All`, and the aggregates in `more`.

    Statistics: median (exact lower median), mean, max, min and count.  All of
    them come from one aggregate; medians of groups too large for a lossless
    sketch are settled by counting the values around them.  `derive` adds
    metrics that follow from other columns, so that they need not be shuffled.
    """
    keys = list(keys)
    if "median" not in stats:
        return _statistics(df, keys, metrics, stats, period_col, all_label, more, False, derive)
    return by_group_size(df, keys, *[lambda part, large=large: _statistics(
        part, keys, metrics, stats, period_col, all_label, more, large, derive) for large in (False, True)])


def _statistics(df: DataFrame, keys: list[str], metrics: Sequence[str], stats: Sequence[str], period_col: str, all_label: str,
                more: Sequence[Column], large: bool, derive: Derivation) -> DataFrame:
    simple = {"mean": F.avg, "max": F.max, "min": F.min, "count": F.count}
    aggs = [simple[s](F.col(m).cast("double")).alias(f"{m}_{s}") for m in metrics for s in stats if s in simple]
    if "median" in stats and not large:  # a sketch of few values still holds all of them
        aggs += [F.percentile_approx(F.col(m).cast("double"), 0.5, SKETCH_ACCURACY).alias(f"{m}_median") for m in metrics]
        found = gathered_totals(df, keys, [*aggs, *more], period_col, all_label, derive)
    else:
        df = derive(df)
        aggs += [brackets(F.col(m), [HALF]).alias(m) for m in metrics if large]
        found = period_totals(df, keys, [*aggs, *more], period_col, all_label)
    if large:
        period = F.col(period_col).cast("string")
        levels = F.array_compact(F.array(period, F.lit(all_label)))
        rows = df.select(*keys, F.explode(levels).alias(period_col), *metrics)
        found = settle(found, rows, [*keys, period_col], metrics, [HALF])
        found = found.withColumns({f"{m}_median": F.get(F.col(m), F.lit(0)) for m in metrics})
    named = [f"{m}_{s}" for m in metrics for s in stats]
    return found.select(*keys, period_col, *named, *[c for c in found.columns if c not in {*keys, period_col, *named, *metrics}])


STATS = ("median", "mean", "max", "min", "count")


def group_statistics(df: DataFrame, keys: Sequence[str], metrics: Sequence[str],
                     stats: Sequence[str] = ("median",), ratio_suffixes: Sequence[str] = ("_pct_sales", "_per_lb"),
                     digits: int | None = None) -> DataFrame:
    """`<m>_<stat>` per key for the requested statistics, plus `<m>_sum` for non-ratio metrics.

    Statistics: median (exact lower median), mean, max, min, count; unknown
    names are ignored.  One aggregate computes everything but the medians,
    which come from the distributed quantile operator.
    """
    keys = list(keys)
    wanted = [s for s in stats if s in STATS]
    simple = {"mean": F.avg, "max": F.max, "min": F.min, "count": F.count}
    aggs = []
    for m in metrics:
        for s in wanted:
            if s in simple:
                aggs.append(simple[s](F.col(m)).alias(f"{m}_{s}"))
        if not any(m.endswith(x) for x in ratio_suffixes):
            aggs.append(F.sum(m).alias(f"{m}_sum"))
    out = df.groupBy(*keys).agg(*aggs) if aggs else df.select(*keys).distinct()
    if "median" in wanted:
        rows = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
            keys, list(metrics), "_metric", "_value")
        med = lower_quantiles(rows, [*keys, "_metric"], "_value", [Fraction(1, 2)])
        wide = med.groupBy(*keys).pivot("_metric", list(metrics)).agg(F.first("_value"))
        wide = wide.select(*keys, *[(round_half_up(F.col(m), digits) if digits is not None else F.col(m))
                                    .alias(f"{m}_median") for m in metrics])
        out = join_keys(out, wide, keys, "left")
    return out
