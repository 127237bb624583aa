"""Daily price tables: long form ``trade_date, symbol, close, adj_close, volume``.

Rows equal in (symbol, trade_date) are copies of one delivery, so each
reader keeps one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tickers whose closes the post jobs model, in column order.
TRACKED_SYMBOLS = ["IBM", "MSFT", "NVDA", "SBUX", "YHOO"]


def read_prices_csv(spark: SparkSession, path: str, symbols: Sequence[str] = TRACKED_SYMBOLS,
                    value: str = "close") -> DataFrame:
    """Long ``(trade_date, symbol, value)`` rows from a headed CSV of daily prices.

    The file has a date column followed by one price column per symbol, in
    the order of ``symbols``; columns are bound by position with a declared
    schema (the header's names are ignored), then unpivoted.  Empty cells
    give no row.
    """
    schema = ", ".join(["trade_date date"] + [f"_{i} double" for i in range(len(symbols))])
    wide = (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
            .csv(path))
    long = wide.unpivot(["trade_date"], [f"_{i}" for i in range(len(symbols))], "_pos", value)
    names = F.create_map(*[x for i, s in enumerate(symbols) for x in (F.lit(f"_{i}"), F.lit(s))])
    return (long.where(F.col(value).isNotNull())
            .select("trade_date", names[F.col("_pos")].alias("symbol"), value))


def distinct_closes(closes: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date)."""
    return closes.dropDuplicates(["symbol", "trade_date"])


def read_prices_wide(closes: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS,
                     value: str = "close") -> DataFrame:
    """One row per date with a row of any of ``symbols``: ``close_<sym>`` columns.

    A pivot over a fixed symbol list: one aggregation keyed by date.
    """
    picked = closes.where(F.col("symbol").isin(list(symbols)))
    wide = picked.groupBy(F.col("trade_date").alias("date")).pivot("symbol", list(symbols)).agg(
        F.max(value))
    return wide.select("date", *[F.col(s).alias(f"{value}_{s.lower()}") for s in symbols])


def price_panel(closes: DataFrame, symbols: Sequence[str], start: str, end: str,
                value: str = "adj_close") -> DataFrame:
    """(date, symbol, value) for every trading date in [start, end] and every symbol.

    Trading dates are those with any row in the range; a symbol without a row
    that day gets NULL.  The symbol list is a parameter, so each date row is
    expanded in place rather than crossed with a table.
    """
    in_range = closes.where(F.col("trade_date").between(F.lit(start).cast("date"),
                                                        F.lit(end).cast("date")))
    dates = in_range.select(F.col("trade_date").alias("date")).distinct()
    grid = dates.withColumn("symbol", F.explode(F.array(*[F.lit(s) for s in symbols])))
    values = (distinct_closes(in_range.where(F.col("symbol").isin(list(symbols))))
              .select(F.col("trade_date").alias("date"), "symbol", value))
    return grid.join(values, ["date", "symbol"], "left")
