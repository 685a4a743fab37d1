"""Closed-form statistical models computed in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ols_two_features(df: DataFrame, y: str, x1: str, x2: str, singular_tolerance: float = 1e-4) -> DataFrame:
    """Least squares of ``y`` on ``x1`` and ``x2`` with an intercept, in closed form.

    Uses rows where all three are non-null.  With S11, S22, S12 the centred sums
    of squares and cross-products of the features (n times the population
    (co)variances, which Spark accumulates with stable updates), the slopes
    solve the 2x2 normal equations.  When |S11 S22 - S12^2| <= tolerance both
    slopes are 0 and the intercept is the mean of y; with n <= 2 the three
    coefficients are null.  One row: n, the three means and the coefficients.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v11"), F.var_pop(x2).alias("v22"), F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("v1y"), F.covar_pop(x2, y).alias("v2y"))
    n = F.col("n").cast("double")
    s11, s22, s12 = F.col("v11") * n, F.col("v22") * n, F.col("v12") * n
    s1y, s2y = F.col("v1y") * n, F.col("v2y") * n
    det = s11 * s22 - s12 * s12
    singular = F.abs(det) <= singular_tolerance
    enough = F.col("n") > 2
    b1 = F.when(~enough, F.lit(None)).when(singular, F.lit(0.0)).otherwise((s22 * s1y - s12 * s2y) / det)
    b2 = F.when(~enough, F.lit(None)).when(singular, F.lit(0.0)).otherwise((s11 * s2y - s12 * s1y) / det)
    with_slopes = m.select("n", "my", "m1", "m2", b1.cast("double").alias("b1"), b2.cast("double").alias("b2"))
    b0 = F.when(F.col("n") > 2, F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2"))
    return with_slopes.select(
        F.col("n").cast("bigint").alias("n"), F.col("my").alias("mean_energy"), F.col("m1").alias("mean_frequency"),
        F.col("m2").alias("mean_duration"), b0.cast("double").alias("intercept"),
        F.col("b1").alias("coef_frequency"), F.col("b2").alias("coef_duration"))


def gaussian_class_profile(df: DataFrame, label: str, features: dict[str, str]) -> DataFrame:
    """Per class: size, prior (size over all rows) and, per feature, mean and population deviation.

    ``features`` maps an output suffix to a column, e.g. ``{"frequency": "FRECUENCIA_PRINCIPAL"}``.
    Rows with a null feature are left out.  The prior is a window over the
    per-class rows (one per class), not over the data.
    """
    complete = df
    for column in features.values():
        complete = complete.where(F.col(column).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for suffix, column in features.items():
        aggs += [F.avg(column).alias(f"mean_{suffix}"), F.stddev_pop(column).alias(f"std_{suffix}")]
    per_class = complete.groupBy(label).agg(*aggs)
    prior = F.col("n") / F.sum("n").over(Window.partitionBy())
    ordered = [label, "n", prior.alias("prior")] + [c for s in features for c in (f"mean_{s}", f"std_{s}")]
    return per_class.select(*ordered)

