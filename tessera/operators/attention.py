"""How prices go with the attention that posts give to companies.

Everything here works on one row per company and trading day or month, whatever
the number of posts behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.returns import benchmark_beta

# A day stands out when its count exceeds the mean of the days before it by this many standard deviations.
EVENT_SIGMAS = 2
EVENT_HISTORY = 20
EVENT_REACH = 5
# Least excess that counts, so that rounding in the standard deviation never makes an event.
EVENT_MARGIN = 1e-9


def attention_events(attention: DataFrame, history: int = EVENT_HISTORY) -> DataFrame:
    """(symbol, day_idx) of days with unusually many mentions.

    ``attention`` has one row per symbol and trading day (symbol, day_idx,
    mentions).  A day counts when its mentions exceed the mean of the ``history``
    trading days before it by two of their population standard deviations; the
    first ``history`` days never count.
    """
    before = Window.partitionBy("symbol").orderBy("day_idx").rowsBetween(-history, -1)
    usual = F.avg("mentions").over(before) + EVENT_SIGMAS * F.stddev_pop("mentions").over(before)
    judged = attention.select("symbol", "day_idx", (F.col("mentions") - usual).alias("excess"), F.count("mentions").over(before).alias("known"))
    return judged.where((F.col("known") == history) & (F.col("excess") > EVENT_MARGIN)).select("symbol", "day_idx")


def abnormal_returns(returns: DataFrame, index_symbol: str) -> DataFrame:
    """(symbol, date, abnormal): each return less what the symbol's regression on the index expects."""
    index = returns.where(F.col("symbol") == index_symbol).select("date", F.col("ret").alias("index_ret"))
    expected = F.col("alpha") + F.col("beta") * F.col("index_ret")
    return (returns.join(index, "date").join(benchmark_beta(returns, index_symbol), "symbol")
            .select("symbol", "date", (F.col("ret") - expected).alias("abnormal")).where("abnormal is not null"))


def event_study(events: DataFrame, abnormal: DataFrame, symbols: list[str], reach: int = EVENT_REACH) -> DataFrame:
    """(symbol, offset, n, mean_ar, t_stat, car) of abnormal returns around events.

    ``events`` and ``abnormal`` carry ``day_idx``, the number of the trading day.
    There is a row for every symbol and offset from -reach to reach.  Overlapping
    events all count; days without an abnormal return are left out.  ``t_stat``
    is NULL with fewer than two values or when all are equal; ``car`` adds up the
    means from the first offset on.
    """
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    wanted = events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, symbols))).alias("symbol")).select("symbol", offsets.alias("offset"))
    near = events.select("symbol", "day_idx", offsets.alias("offset")).withColumn("day_idx", F.col("day_idx") + F.col("offset"))
    spread = F.when(F.min("abnormal") < F.max("abnormal"), F.stddev_samp("abnormal"))
    found = near.join(abnormal, ["symbol", "day_idx"]).groupBy("symbol", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.avg("abnormal").alias("mean_ar"),
        F.try_divide(F.avg("abnormal"), spread / F.sqrt(F.count(F.lit(1)))).alias("t_stat"))
    so_far = Window.partitionBy("symbol").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return wanted.join(found, ["symbol", "offset"], "left").select(
        "symbol", "offset", F.coalesce("n", F.lit(0)).alias("n"), "mean_ar", "t_stat",
        F.sum(F.coalesce("mean_ar", F.lit(0.0))).over(so_far).alias("car"))


def monthly_returns(closes: DataFrame, symbols: list[str]) -> DataFrame:
    """(month, symbol, ret) for every calendar month from the first to the last close.

    A month ends at the symbol's latest adjusted close up to then, so a month
    without a close repeats the price before it.  ``ret`` is NULL until the symbol
    has two month ends.
    """
    month = F.trunc("trade_date", "month").alias("month")
    span = closes.agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    months = span.where("first is not null").select(
        F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month"))
    grid = months.select("month", F.explode(F.array(*map(F.lit, symbols))).alias("symbol"))
    ends = closes.where(F.col("symbol").isin(symbols)).groupBy("symbol", month).agg(
        F.max(F.struct("trade_date", "adj_close"))["adj_close"].alias("close"))
    by_month = Window.partitionBy("symbol").orderBy("month")
    priced = grid.join(ends, ["symbol", "month"], "left").withColumn("price", F.last("close", ignorenulls=True).over(by_month))
    return priced.select("month", "symbol", (F.try_divide("price", F.lag("price").over(by_month)) - 1).alias("ret"))


def _weighted(held: str, weight: str) -> Column:
    """Sum of weight times return over an array of holdings; NULL if a held symbol has no return."""
    return F.expr(f"aggregate({held}, 0D, (a, x) -> a + if({weight} = 0, 0D, {weight} * x.ret))")


def mention_weighted_returns(returns: DataFrame, mentions: DataFrame, symbols: list[str], index_symbol: str) -> DataFrame:
    """Monthly returns of ``symbols`` weighted by their share of the mentions in the month before.

    ``returns`` is (month, symbol, ret) without gaps in the months, ``mentions``
    (month, symbol, mentions).  Weights are equal after a month without mentions.
    Returns month, weights, mention_ret, equal_ret, market_ret and mention_value,
    the growth of 1 up to that month; months without a return leave it as it is.
    """
    before = mentions.select("symbol", F.add_months("month", 1).alias("month"), "mentions")
    holding = F.struct("symbol", F.coalesce("mentions", F.lit(0)).alias("mentions"), "ret")
    tracked = F.col("symbol").isin(symbols)
    # One row per month with a handful of symbols each.
    months = returns.join(before, ["month", "symbol"], "left").groupBy("month").agg(
        F.sort_array(F.collect_list(F.when(tracked, holding))).alias("held"),
        F.max(F.when(F.col("symbol") == index_symbol, F.col("ret"))).alias("market_ret"),
        F.sum(F.when(tracked, F.col("mentions"))).alias("total"))
    equal = 1 / len(symbols)
    shared = months.withColumn("held", F.transform("held", lambda h: F.struct(
        h["symbol"].alias("symbol"), F.when(F.col("total") > 0, h["mentions"] / F.col("total")).otherwise(equal).alias("weight"), h["ret"].alias("ret"))))
    scored = shared.select("month", F.transform("held", lambda h: F.struct(h["symbol"].alias("symbol"), h["weight"].alias("weight"))).alias("weights"),
                           _weighted("held", "x.weight").alias("mention_ret"), _weighted("held", f"{equal}D").alias("equal_ret"), "market_ret")
    up_to = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return scored.withColumn("mention_value", F.coalesce(F.product(1 + F.col("mention_ret")).over(up_to), F.lit(1.0)))
