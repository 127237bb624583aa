"""Daily price bars, generator parameters and sampled returns of clean tick series.

All are plain aggregations whose partial results merge, so a symbol that holds
most of the ticks is combined in the tasks that read them and never sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.moments import moment_aggs, normality_columns

# The trading session, in minutes of the day.
SESSION_OPEN, SESSION_CLOSE = 9 * 60 + 30, 16 * 60


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Per symbol and day: open, high, low, close, ticks, volume and volume-weighted price.

    ``ticks`` are signal rows (symbol, ts, price, units and their position
    file_path, line_no, tick_id); rows without a ``ts`` are left out.  Open and
    close are the first and last price by time, wherever the line stood; equal
    times go by position.
    """
    at = F.struct("ts", "file_path", "line_no", "tick_id", "price")
    return (ticks.where(F.col("ts").isNotNull())
            .groupBy("symbol", F.col("ts").cast("date").alias("date"))
            .agg(F.min(at)["price"].alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(at)["price"].alias("close"), F.count(F.lit(1)).alias("n_ticks"), F.sum("units").alias("volume"),
                 F.try_divide(F.sum(F.col("price") * F.col("units")), F.sum("units")).alias("vwap")))


def fit_tick_model(ticks: DataFrame) -> DataFrame:
    """Per symbol, the parameters a synthetic feed like it would take.

    Prices are lognormal (``log_mean``, ``log_sd``), units uniform between
    ``min_units`` and ``max_units``, and gaps between ticks exponential with
    ``gap_rate`` per millisecond.  Gaps are those between neighbours in time on
    one day: a day of n ticks has n - 1 of them, and they add up to the time from
    its first tick to its last, so no tick needs to meet its neighbour.
    ``gap_rate`` is NULL without gaps or when all are zero.
    """
    log_price = F.log("price")
    prices = ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg(log_price).alias("log_mean"), F.stddev_pop(log_price).alias("log_sd"),
        F.min("units").alias("min_units"), F.max("units").alias("max_units"))
    # Intervals of local time, so that the session's time zone plays no part.
    seconds = F.expr("cast(cast(max(ts) - min(ts) as interval second) as decimal(18, 6))")
    days = (ticks.where(F.col("ts").isNotNull()).groupBy("symbol", F.col("ts").cast("date"))
            .agg((F.count(F.lit(1)) - 1).alias("gaps"), seconds.alias("seconds")))
    gaps = days.groupBy("symbol").agg(F.sum("gaps").alias("n_gaps"), (F.sum("seconds") * 1000).cast("double").alias("ms"))
    return prices.join(gaps, "symbol", "left").select(
        "symbol", "n", "log_mean", "log_sd", "min_units", "max_units", F.coalesce("n_gaps", F.lit(0)).alias("n_gaps"),
        F.when(F.col("ms") > 0, F.col("n_gaps") / F.col("ms")).alias("gap_rate"))


def sampled_returns(ticks: DataFrame, spans: Sequence[int]) -> DataFrame:
    """(symbol, date, minutes, ret): log returns between prices sampled every ``spans`` minutes of the session.

    The price at a mark is that of the day's last tick up to it, ticks before the
    session included; a span without ticks returns 0.  Ticks are first reduced to
    the last one between the marks that all spans share, where they are read, so
    a busy symbol leaves a few rows a day.
    """
    step = gcd(*spans, SESSION_CLOSE - SESSION_OPEN)
    micros = (F.hour("ts") * 3600 + F.minute("ts") * 60 + F.expr("extract(second from ts)")) * 1_000_000
    slot = F.greatest(F.lit(0), F.ceil((micros.cast("bigint") - SESSION_OPEN * 60_000_000) / (step * 60_000_000)))
    at = F.struct("ts", "file_path", "line_no", "tick_id", "price")
    last = (ticks.where("ts is not null").groupBy("symbol", F.col("ts").cast("date").alias("date"), slot.alias("slot"))
            .agg(F.max(at).alias("tick")).where(F.col("slot") <= (SESSION_CLOSE - SESSION_OPEN) // step))
    # Each span's marks with the last tick since the mark before; marks without one are added below.
    spanned = last.select("symbol", "date", "slot", "tick", F.explode(F.array(*map(F.lit, spans))).alias("minutes"))
    sampled = (spanned.groupBy("symbol", "date", "minutes", F.ceil(F.col("slot") * step / F.col("minutes")).alias("mark"))
               .agg(F.max("tick")["price"].alias("found")))
    marks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.lit(SESSION_CLOSE - SESSION_OPEN) / F.col("minutes"))))
    grid = sampled.select("symbol", "date", "minutes").distinct().select("symbol", "date", "minutes", marks.alias("mark"))
    by_mark = Window.partitionBy("symbol", "date", "minutes").orderBy("mark")
    priced = grid.join(sampled, ["symbol", "date", "minutes", "mark"], "left").withColumn("price", F.last("found", ignorenulls=True).over(by_mark))
    ret = F.log(F.try_divide("price", F.lag("price").over(by_mark)))
    return priced.select("symbol", "date", "minutes", ret.alias("ret")).where("ret is not null")


def return_normality(returns: DataFrame) -> DataFrame:
    """Per symbol and span: n, mean, sd, skew, kurt, jb and whether normality is kept at 95%.

    ``sd`` is NULL for a single return; the shape and the verdict are NULL as well
    when all returns are equal.
    """
    moments = returns.groupBy("symbol", "minutes").agg(*moment_aggs("ret"), (F.min("ret") < F.max("ret")).alias("_varies"))
    report = moments.select("symbol", "minutes", "_varies", F.round("_mean", 9).alias("mean9"), F.round("_sd", 9).alias("sd9"), *normality_columns())
    return report.select("symbol", "minutes", "n", F.col("mean9").alias("mean"), F.col("sd9").alias("sd"),
                         *(F.when(F.col("_varies"), F.col(c)).alias(c) for c in ("skew", "kurt", "jb", "normal_95")))
