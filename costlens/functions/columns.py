"""Reusable column expressions.

All helpers return `pyspark.sql.Column` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import spec


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero, on its binary value.

    Spark's `round` rounds the decimal text of a double (1.005 -> 1.01), which
    other engines do not; this form gives the same answer everywhere.  A value
    too large to have such digits is returned as it is.
    """
    x = F.col(c) if isinstance(c, str) else c
    x = x.cast("double")
    scale = F.lit(10.0**digits)
    scaled = F.abs(x) * scale
    return F.when(scaled < F.lit(2.0**52), F.signum(x) * F.floor(scaled + F.lit(0.5)) / scale).otherwise(x)


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """num / den * scale as double; a zero or null denominator gives 0.

    A null numerator with a usable denominator stays null.
    """
    n = (F.col(num) if isinstance(num, str) else num).cast("double")
    d = (F.col(den) if isinstance(den, str) else den).cast("double")
    ratio = n / d
    if scale != 1.0:
        ratio = ratio * F.lit(scale)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(ratio)


def sum_parts(cols: Sequence[str]) -> Column:
    """Sum of columns; one null part makes the total null."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def decode_indicator(c: str, labels: tuple[str, str], other: str = spec.OTHER_LABEL) -> Column:
    """Map 1 and 0 to their labels and anything else, null included, to `other`."""
    x = F.col(c).cast("string")
    return F.when(x == "1", labels[0]).when(x == "0", labels[1]).otherwise(other)


def cohort_key(channel: str = "distribution_channel", product_type: str = "product_type") -> Column:
    """Channel and product type joined by ' | ', skipping null parts."""
    return F.concat_ws(spec.COHORT_SEPARATOR, F.col(channel), F.col(product_type))


def quarter_label(date_col: str) -> Column:
    """Calendar quarter as text, e.g. Q2'23; null for a null date."""
    d = F.col(date_col)
    return F.when(
        d.isNotNull(),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("'"), F.date_format(d, "yy")),
    )


def quarter_ordinal(date_col: str) -> Column:
    """Sortable quarter number, year * 4 + quarter - 1."""
    d = F.col(date_col)
    return F.year(d) * 4 + F.quarter(d) - 1


def utc_text(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching null keys to null keys."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys`, null matching null, keeping the left key columns once.

    The right side's keys are renamed first, so the join also works when
    both sides derive from the same frame.
    """
    keys = list(keys)
    renamed = right.withColumnsRenamed({k: f"__rk_{i}" for i, k in enumerate(keys)})
    if not keys:
        return left.join(renamed, how=how)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__rk_{i}")) for i, k in enumerate(keys)])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__rk_{i}" for i in range(len(keys))])
