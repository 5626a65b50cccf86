"""Price matrix versions in force and the overrides made against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def version_overrides(lines: DataFrame, matrix: DataFrame) -> DataFrame:
    """Lines, price overrides and revenue per price matrix version.

    A version is in force from its effective date until the next one of the
    same matrix.  Lines are summed per matrix and day before the join, so a
    matrix that prices most lines brings only one row per day to it.  Lines
    without a version in force keep a row with a null effective date.
    """
    overridden = F.col("is_price_override") == 1
    daily = lines.groupBy("price_matrix_id", F.coalesce("order_date", "invoice_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(overridden).alias("override_lines"),
        F.sum(F.when(overridden, F.col("price_override_cost"))).cast(MONEY).alias("override_cost"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    )
    following = Window.partitionBy("EclipseMatrixId").orderBy("EffectiveDate")
    versions = (
        matrix.where(F.col("EffectiveDate").isNotNull()).dropDuplicates(["EclipseMatrixId", "EffectiveDate"])
        .select("EclipseMatrixId", F.col("EffectiveDate").alias("effective_date"),
                F.col("PriceFormulaCleaned").alias("price_formula"),
                F.lead("EffectiveDate").over(following).alias("_until"))
    )
    in_force = (
        (F.col("price_matrix_id") == F.col("EclipseMatrixId")) & (F.col("_day") >= F.col("effective_date"))
        & (F.col("_until").isNull() | (F.col("_day") < F.col("_until")))
    )
    return daily.join(versions, in_force, "left").groupBy("price_matrix_id", "effective_date", "price_formula").agg(
        F.sum("lines").alias("lines"), F.sum("override_lines").alias("override_lines"),
        F.sum("override_cost").cast(MONEY).alias("override_cost"), F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    )
