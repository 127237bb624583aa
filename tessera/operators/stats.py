"""Distribution statistics of a numeric column, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.moments import (JB_CRITICAL, central_sums_columns, moment_aggs,
                                       normality_columns)


def central_moment_sums(df: DataFrame, x: str = "price", by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group: n, mean and sums of powers 2, 3 and 4 of deviations from the mean."""
    return df.groupBy(*by).agg(*moment_aggs(x)).select(*by, *central_sums_columns())


def standardized_moment(df: DataFrame, x: str = "price", order: int = 3,
                        by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group: mean((x - mean)^order) / sd_pop^order; NULL when sd is 0.

    Orders 3 and 4 come from the one-pass shape aggregates; other orders take a
    second pass over the data with the group means joined back.
    """
    if order in (3, 4):
        agg = df.groupBy(*by).agg(F.var_pop(x).alias("_var"), F.skewness(x).alias("_g1"),
                                  F.kurtosis(x).alias("_g2"))
        moment = F.col("_g1") if order == 3 else F.col("_g2") + 3
        return agg.select(*by, F.when(F.col("_var") > 0, moment).alias("moment"))
    means = df.groupBy(*by).agg(F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd"))
    joined = df.where(F.col(x).isNotNull()).join(means, list(by))
    agg = joined.groupBy(*by).agg(F.avg(F.pow(F.col(x) - F.col("_mean"), order)).alias("_m"),
                                  F.first("_sd").alias("_sd"))
    return agg.select(*by, F.when(F.col("_sd") > 0, F.col("_m") / F.pow(F.col("_sd"), order))
                      .alias("moment"))


def shape_stats(df: DataFrame, x: str = "price", by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group: n, population skewness and excess kurtosis (NULL when flat)."""
    return df.groupBy(*by).agg(F.count(x).alias("n"), F.skewness(x).alias("skewness"),
                               F.kurtosis(x).alias("kurtosis"))


def jarque_bera(df: DataFrame, x: str = "price", by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group: jb = n/6 * (S^2 + K^2/4) from population S and excess K.

    ``a95``, ``a99`` and ``a999`` are true when normality is not rejected.
    """
    shape = shape_stats(df, x, by)
    jb = F.col("n") / 6 * (F.pow("skewness", 2) + F.pow("kurtosis", 2) / 4)
    return shape.select(*by, "n", jb.alias("jb"),
                        *[(jb <= v).alias(f"a{k}") for k, v in JB_CRITICAL.items()])


def normality_report(df: DataFrame, x: str = "price", by: Sequence[str] = ("symbol",),
                     digits: int = 4) -> DataFrame:
    """Per group: n, mean, sample sd, skew, kurt, jb, jb_legacy and verdicts."""
    return (df.where(F.col(x).isNotNull()).groupBy(*by).agg(*moment_aggs(x))
            .select(*by, *normality_columns(digits=digits)))
