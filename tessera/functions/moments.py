"""Moment-based statistics as aggregate expressions.

All of them are single-pass: Spark's central-moment aggregates merge partial
buffers exactly, so a group split over many tasks needs no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chi-square(2) critical values for the Jarque-Bera test at 95%, 99%, 99.9%.
JB_CRITICAL = {"95": 5.99, "99": 9.21, "999": 13.8}


def moment_aggs(x: str, prefix: str = "_") -> list[Column]:
    """n, mean, population variance, sample sd, population skewness and excess kurtosis."""
    c = F.col(x)
    return [F.count(c).alias(f"{prefix}n"), F.avg(c).alias(f"{prefix}mean"),
            F.var_pop(c).alias(f"{prefix}var"), F.stddev_samp(c).alias(f"{prefix}sd"),
            F.skewness(c).alias(f"{prefix}g1"), F.kurtosis(c).alias(f"{prefix}g2")]


def normality_columns(prefix: str = "_", digits: int = 4) -> list[Column]:
    """The normality report from ``moment_aggs`` output.

    skew = m3 / s^3 and kurt = m4 / s^4 (not excess), with s the sample sd and
    m3, m4 dividing by n.  With c = (n-1)/n they follow from the population
    shape statistics: skew = g1 * c^1.5, kurt = (g2 + 3) * c^2.
    jb = n/6 * (skew^2 + (kurt-3)^2/4) drives the verdicts; jb_legacy =
    n/24 * (skew^2 + (kurt-3)^2) is the variant with a misplaced division.
    Where n < 2 or the sd is 0 the sd-dependent values are NULL.
    """
    n = F.col(f"{prefix}n")
    c = (n - 1) / n
    skew = F.col(f"{prefix}g1") * F.pow(c, 1.5)
    kurt = (F.col(f"{prefix}g2") + 3) * F.pow(c, 2)
    jb = n / 6 * (F.pow(skew, 2) + F.pow(kurt - 3, 2) / 4)
    jb_legacy = n / 24 * (F.pow(skew, 2) + F.pow(kurt - 3, 2))
    return [n.alias("n"),
            F.round(F.col(f"{prefix}mean"), digits).alias("mean"),
            F.round(F.col(f"{prefix}sd"), digits).alias("sd"),
            F.round(skew, digits).alias("skew"),
            F.round(kurt, digits).alias("kurt"),
            F.round(jb, digits).alias("jb"),
            F.round(jb_legacy, digits).alias("jb_legacy"),
            (jb <= JB_CRITICAL["95"]).alias("normal_95"),
            (jb <= JB_CRITICAL["99"]).alias("normal_99")]


def central_sums_columns(prefix: str = "_") -> list[Column]:
    """n, mean and the sums of squared, cubed and fourth-power deviations.

    s2 = n * var, s3 = n * g1 * var^1.5, s4 = n * (g2 + 3) * var^2; a group
    with zero spread has s3 = s4 = 0.
    """
    n, var = F.col(f"{prefix}n"), F.col(f"{prefix}var")
    flat = var == 0
    s3 = F.when(flat, 0.0).otherwise(n * F.col(f"{prefix}g1") * F.pow(var, 1.5))
    s4 = F.when(flat, 0.0).otherwise(n * (F.col(f"{prefix}g2") + 3) * F.pow(var, 2))
    return [n.alias("n"), F.col(f"{prefix}mean").alias("mean"), (n * var).alias("s2"),
            s3.alias("s3"), s4.alias("s4")]
