"""Cleansing: channel harmonising, its evidence, and outlier trimming."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import join_keys
from costlens.operators.quantiles import lower_quantiles, quantile_columns
from costlens.runtime import materialize


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`record_count` lines per distinct key combination (nulls are values)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count"))


def dominant_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """The most frequent `value_col` per key; ties go to the smallest, null smallest of all."""
    counts = value_counts(df, [*keys, value_col])
    w = Window.partitionBy(*keys).orderBy(F.col("record_count").desc(), F.col(value_col).asc_nulls_first())
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keys, F.col(value_col).alias("_dominant"))
    )


def harmonize_dominant(df: DataFrame, keys: Sequence[str] = ("l3_customer", "product_type"),
                       value_col: str = "distribution_channel") -> DataFrame:
    """Give every row its key's most frequent value; no row is added or removed.

    The counts are pre-aggregated, so the window runs over distinct
    (key, value) pairs, not lines.  The values found are stored, so that their
    small size is known and the rows need no shuffle to meet them, however
    many they are.  Null keys match null.
    """
    keys = list(keys)
    dom = materialize(dominant_values(df, keys, value_col))
    joined = join_keys(df, dom, keys, "left")
    return joined.withColumn(value_col, F.col("_dominant")).select(*df.columns)


def channel_conflicts(df: DataFrame, keys: Sequence[str] = ("l3_customer", "product_type"),
                      value_col: str = "distribution_channel") -> DataFrame:
    """Keys with more than one distinct non-null value: `num_channels`."""
    return (
        df.groupBy(*keys)
        .agg(F.count_distinct(value_col).alias("num_channels"))
        .where(F.col("num_channels") > 1)
    )


def conflict_report(df: DataFrame, keys: Sequence[str] = ("l3_customer", "product_type"),
                    value_col: str = "distribution_channel") -> DataFrame:
    """Conflicting keys before and after harmonising, tagged by `stage`."""
    before = channel_conflicts(df, keys, value_col).withColumn("stage", F.lit("before"))
    after = channel_conflicts(harmonize_dominant(df, keys, value_col), keys, value_col).withColumn(
        "stage", F.lit("after")
    )
    cols = ["stage", *keys, "num_channels"]
    return before.select(*cols).unionByName(after.select(*cols))


def long_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str] = tuple(spec.ANALYSED_METRICS),
                 metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """One row per line and metric with a non-null value, as double."""
    longed = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(ids), list(metrics), metric_col, value_col
    )
    return longed.where(F.col(value_col).isNotNull())


def _bounds(df: DataFrame, groups: list[str], method: str, factor: float, value_col: str) -> DataFrame:
    if method == "iqr":
        q = lower_quantiles(df, groups, value_col, [Fraction(1, 4), Fraction(3, 4)])
        q = quantile_columns(q, groups, value_col, ["_q1", "_q3"])
        spread = F.col("_q3") - F.col("_q1")
        return q.select(
            *groups,
            (F.col("_q1") - F.lit(factor) * spread).alias("_lo"),
            (F.col("_q3") + F.lit(factor) * spread).alias("_hi"),
        )
    if method == "percentile":
        q = lower_quantiles(df, groups, value_col, [Fraction(1, 20), Fraction(19, 20)])
        return quantile_columns(q, groups, value_col, ["_lo", "_hi"])
    raise ValueError(f"unknown outlier method {method!r}; use 'iqr' or 'percentile'")


def remove_outliers(long_df: DataFrame, groups: Sequence[str] = ("metric",), method: str = "iqr",
                    factor: float = spec.IQR_FACTOR, value_col: str = "value") -> DataFrame:
    """Keep values within their group's bounds, ends included.

    `iqr`: [q1 - f*(q3-q1), q3 + f*(q3-q1)]; `percentile`: [Q(0.05), Q(0.95)]
    (`factor` is ignored).  Quantiles are exact lower quantiles.  Groups are
    usually (metric) or (metric, cohort); a value dropped for one metric
    leaves the line's other metrics alone.
    """
    groups = list(groups)
    bounds = materialize(_bounds(long_df, groups, method, factor, value_col))
    joined = join_keys(long_df, bounds, groups, "inner")
    kept = joined.where(F.col(value_col).between(F.col("_lo"), F.col("_hi")))
    return kept.select(*long_df.columns)
