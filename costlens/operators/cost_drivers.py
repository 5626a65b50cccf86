"""Slices of the business in which serving a pound became dearer: a search over combinations of dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import join_keys, round_half_up
from costlens.runtime import materialize

MONEY = "decimal(38,2)"
DIMENSIONS = ("l3_customer", "production_plant", "fulfillment_warehouse", "product_type", "distribution_channel", "brand",
              "packaging")
#: A slice needs one line in so many of all lines.
SHARE = 100
SUMS = ("lines", "cost_0", "cost_1", "pounds_0", "pounds_1")


def _sum(name: str) -> Column:
    return F.sum(name).cast("bigint" if name == "lines" else MONEY).alias(name)


def _common_values(cells: DataFrame, dims: Sequence[str], least: int) -> list[list]:
    """Per dimension, the values with enough lines; at most SHARE each, whatever the size of the ledger."""
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("dim"), F.col(c).cast("string").alias("value"))
                                 for i, c in enumerate(dims)])).alias("v")
    common = cells.select(values, "lines").groupBy("v.dim", "v.value").agg(_sum("lines")).where(F.col("lines") >= least)
    out: list[list] = [[] for _ in dims]
    for row in common.collect():
        out[row["dim"]].append(row["value"])
    return out


def _slices(cells: DataFrame, dims: Sequence[str], least: int) -> DataFrame:
    """Sums of every slice with enough lines; bit i of `fixed` says whether dimension i is fixed.

    No slice has more lines than any of its values, so rare values are never
    fixed.  Cells that differ in them alone are merged before they are dealt to slices.
    """
    bits = {c: 1 << i for i, c in enumerate(dims)}
    usable = {}
    for c, values in zip(dims, _common_values(cells, dims, least)):
        named = F.col(c).isin([v for v in values if v is not None])
        usable[c] = F.coalesce(named, F.lit(None in values))
    fixable = sum((F.when(usable[c], bits[c]).otherwise(0) for c in dims), F.lit(0))
    merged = cells.select(fixable.alias("fixable"), *[F.when(usable[c], F.col(c)).alias(c) for c in dims], *SUMS).groupBy(
        "fixable", *dims).agg(*[_sum(s) for s in SUMS])
    choices = F.filter(F.sequence(F.lit(0), F.lit((1 << len(dims)) - 1)),
                       lambda fixed: fixed.bitwiseAND(F.col("fixable")) == fixed)
    dealt = merged.withColumn("fixed", F.explode(choices)).select(
        "fixed", *[F.when(F.col("fixed").bitwiseAND(bits[c]) != 0, F.col(c)).alias(c) for c in dims], *SUMS)
    return dealt.groupBy("fixed", *dims).agg(*[_sum(s) for s in SUMS]).where(F.col("lines") >= least)


def cost_rises(lines: DataFrame, latest: Column, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Slices whose cost to serve per pound rose between the last two years, and more than in every wider slice.

    `latest` is the last day of the later year.  A slice fixes the values of
    some dimensions (null is a value) and holds at least 1 % of both years'
    lines.  A wider slice frees one of them; the widest has all lines.  Costs are
    negative, so a positive rise means dearer.  Rates have four places and are
    compared as whole ten-thousandths, so equal rises tie exactly.
    """
    day = F.col("invoice_date")
    later = day > F.add_months(latest, -12)
    sums = [F.count(F.lit(1)).alias("lines")]
    for name, column in (("cost", "cost_to_serve"), ("pounds", spec.POUNDS)):
        for period, inside in (("0", ~later), ("1", later)):
            total = F.sum(F.when(inside, F.col(column)))
            sums.append(F.coalesce(total, F.lit(0)).cast(MONEY).alias(f"{name}_{period}"))
    cells = materialize(lines.where(day > F.add_months(latest, -24)).groupBy(*dims).agg(*sums))
    total = cells.agg(F.sum("lines")).first()[0] or 0
    least = max(1, -(-total // SHARE))

    def rate(period: str) -> Column:
        ratio = F.try_divide(F.col(f"cost_{period}").cast("double"), F.col(f"pounds_{period}").cast("double"))
        return F.round(round_half_up(ratio, 4) * 10_000).cast("bigint")

    rated = _slices(cells, dims, least).withColumns({"rate_0": rate("0"), "rate_1": rate("1")})
    sold = (F.col("pounds_0") > 0) & (F.col("pounds_1") > 0)
    slices = materialize(rated.withColumn("rise", F.when(sold, F.col("rate_0") - F.col("rate_1")).otherwise(0)))

    freed = F.explode(F.filter(F.array(*[F.lit(1 << i) for i in range(len(dims))]),
                               lambda bit: F.col("fixed").bitwiseAND(bit) != 0)).alias("freed")
    rising = slices.where(F.col("rise") > 0).withColumn("slice", F.struct("fixed", *dims)).select("slice", "rise", freed)
    wider = rising.select(
        "slice", "rise", (F.col("slice.fixed") - F.col("freed")).alias("fixed"),
        *[F.when(F.col("freed") != 1 << i, F.col(f"slice.{c}")).alias(c) for i, c in enumerate(dims)])
    compared = join_keys(wider, slices.select("fixed", *dims, F.col("rise").alias("wider_rise")), ["fixed", *dims])
    drivers = compared.groupBy("slice").agg(F.max("rise").alias("rise"), F.max("wider_rise").alias("wider_rise")).where(
        F.col("rise") > F.col("wider_rise")).select("slice.*")
    names = F.concat_ws(", ", *[F.when(F.col("fixed").bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(dims)])
    places = {c: F.col(c) / 10_000 for c in ("rate_0", "rate_1", "rise")}
    return join_keys(slices, drivers, ["fixed", *dims], "left_semi").select(
        names.alias("dimensions"), *dims, "lines", *[v.alias(c) for c, v in places.items()],
        (places["rise"] * F.col("pounds_1").cast("double")).alias("extra_cost"))
