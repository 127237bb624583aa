"""Returns on the market's trading calendar, rebasing and index regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import MAX_BROADCAST_ROWS
from tessera.sources.prices import distinct_closes

PERIODS_PER_YEAR = 252


def trading_calendar(closes: DataFrame) -> DataFrame:
    """(date, day_idx): every distinct trade date numbered 0.. in order.

    One row per calendar day, so the ordering window is small whatever the
    number of symbols.
    """
    dates = closes.select(F.col("trade_date").alias("date")).distinct()
    return dates.withColumn("day_idx", F.row_number().over(Window.orderBy("date")) - 1)


def log_returns(closes: DataFrame, value: str = "adj_close") -> DataFrame:
    """(symbol, date, ret) for each symbol on every calendar date from its first row on.

    ret = ln(value / value on the previous calendar date); NULL on the first
    date, on a date without a row and on the date after such a gap.  Each
    symbol's window holds at most one row per calendar day.
    """
    cal = trading_calendar(closes)
    n_days = cal.agg(F.count(F.lit(1))).first()[0]
    # one row per trading day: bounded by the calendar, not by the data volume
    bcal = F.broadcast(cal) if n_days <= MAX_BROADCAST_ROWS else cal
    prices = distinct_closes(closes).select("symbol", F.col("trade_date").alias("date"), value)
    starts = prices.join(bcal, "date").groupBy("symbol").agg(F.min("day_idx").alias("_first"))
    grid = (starts.select("symbol", F.explode(F.sequence(F.col("_first"), F.lit(n_days - 1)))
                          .alias("day_idx"))
            .join(bcal, "day_idx"))
    filled = grid.join(prices, ["symbol", "date"], "left")
    prev = F.lag(value).over(Window.partitionBy("symbol").orderBy("day_idx"))
    return filled.select("symbol", "date", F.log(F.try_divide(F.col(value), prev)).alias("ret"))


def rebase_prices(closes: DataFrame, value: str = "adj_close") -> DataFrame:
    """(symbol, date, rebased): each value over the symbol's earliest value."""
    prices = distinct_closes(closes)
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return prices.select("symbol", F.col("trade_date").alias("date"),
                         (F.col(value) / F.first(value).over(w)).alias("rebased"))


def annualized_returns(returns: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """(symbol, n_returns, mu): mean non-NULL return times ``periods``."""
    return returns.groupBy("symbol").agg(F.count("ret").alias("n_returns"),
                                         (F.avg("ret") * periods).alias("mu"))


def benchmark_beta(returns: DataFrame, index_symbol: str) -> DataFrame:
    """(symbol, n, alpha, beta) of each symbol's returns on the index's returns."""
    idx = returns.where(F.col("symbol") == index_symbol).select("date", F.col("ret").alias("_x"))
    others = returns.where(F.col("symbol") != index_symbol)
    both = others.join(idx, "date", "left")
    paired = F.col("ret").isNotNull() & F.col("_x").isNotNull()
    return both.groupBy("symbol").agg(F.count_if(paired).alias("n"),
                                      F.regr_intercept("ret", "_x").alias("alpha"),
                                      F.regr_slope("ret", "_x").alias("beta"))
