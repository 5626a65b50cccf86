"""Invoice lines whose cost measures are odd in combination, by their Mahalanobis distance within a cohort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import spec
from costlens.functions import cohort_key
from costlens.operators.benchmarks import cohort_quartiles, iqr_range
from costlens.runtime import materialize

#: Per-pound forms of all base measures but the one that is the sum of two others.
MEASURES = [f"{m}_per_lb" for m in spec.BASE_MEASURES if m != "tier_2_3"]
#: The 99.9 % point of chi-square with seven degrees of freedom.
LIMIT = 24.322
COHORT_LINES = 30


def _inverses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Invert each cohort's covariance matrix by way of its correlations, whose scale does not depend on units."""
    for cohorts in batches:
        inverses = []
        for values in cohorts["covariance"]:
            matrix = np.array(values, dtype=float).reshape(len(MEASURES), -1)
            spread = np.sqrt(np.diag(matrix))
            usable = np.isfinite(matrix).all() and (spread > 0).all()
            scaled = matrix / np.outer(spread, spread) if usable else None
            usable = usable and np.linalg.cond(scaled) < 1e12
            inverses.append((np.linalg.inv(scaled) / np.outer(spread, spread)).reshape(-1).tolist() if usable else None)
        yield cohorts[["cohort", "means"]].assign(inverse=inverses)


def joint_outliers(lines: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Lines beyond the limit, and whether one of their measures is an outlier of its cohort by itself.

    Only lines with positive pounds and all measures count.  Cohorts with few
    such lines, or whose measures depend on each other, are left out.
    """
    lines = lines.withColumn("cohort", cohort_key()).where(F.col("cohort") != "")
    whole = materialize(lines.where(F.col(spec.POUNDS) > 0).select("invoice_id_line", "cohort", *MEASURES).dropna(subset=MEASURES))
    cohorts = whole.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(m) for m in MEASURES]).alias("means"),
        F.array(*[F.covar_samp(*sorted((a, b))) for a in MEASURES for b in MEASURES]).alias("covariance"))
    inverse = cohorts.where(F.col("n") >= COHORT_LINES).select("cohort", "means", "covariance").mapInPandas(
        _inverses, "cohort string, means array<double>, inverse array<double>").where("inverse is not null")
    away = F.array(*[F.col(m) - F.get("means", F.lit(i)) for i, m in enumerate(MEASURES)])
    squares = F.aggregate(F.sequence(F.lit(0), F.lit(len(MEASURES) ** 2 - 1)), F.lit(0.0), lambda total, k: total + F.get("inverse", k) * F.get(
        "away", F.floor(k / len(MEASURES)).cast("int")) * F.get("away", k % len(MEASURES)))
    far = whole.join(inverse, "cohort").withColumn("away", away).withColumn("distance", squares).where(F.col("distance") > limit)
    alone = F.lit(False)
    for m in MEASURES:
        alone = alone | ~F.col(m).between(*iqr_range(F.col("bounds")[m]))
    return far.join(cohort_quartiles(lines, MEASURES), "cohort").select("invoice_id_line", "cohort", "distance", alone.alias("odd_alone"))
