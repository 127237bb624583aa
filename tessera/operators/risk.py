"""What fixed portfolio weights lost on bad days, from daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The tail holds one day in this many.
TAIL_DAYS = 20

# Follows the value of 1 through the days in order, keeping its highest so far and the deepest fall below it.
_FALL = """aggregate(days,
  named_struct('value', 1D, 'peak', 1D, 'fall', 0D, 'trough', cast(null as date)),
  (s, d) -> named_struct(
    'value', s.value * (1 + d.r),
    'peak', greatest(s.peak, s.value * (1 + d.r)),
    'fall', greatest(s.fall, 1 - s.value * (1 + d.r) / greatest(s.peak, s.value * (1 + d.r))),
    'trough', if(1 - s.value * (1 + d.r) / greatest(s.peak, s.value * (1 + d.r)) > s.fall, d.date, s.trough)))"""


def portfolio_days(chosen: DataFrame, returns: DataFrame) -> DataFrame:
    """(portfolio_id, kind, date, r): the simple return of fixed weights on each day.

    ``returns`` are daily log returns.  A day counts only when every symbol with
    a weight has a return.
    """
    held = chosen.select("portfolio_id", "kind", F.explode(F.filter("weights", lambda w: w["weight"] != 0)).alias("w"),
                         F.size(F.filter("weights", lambda w: w["weight"] != 0)).alias("n_held"))
    held = held.select("portfolio_id", "kind", "n_held", "w.symbol", "w.weight")
    days = held.join(returns.where("ret is not null"), "symbol").groupBy("portfolio_id", "kind", "date", "n_held").agg(
        F.count(F.lit(1)).alias("n_priced"), F.sum(F.col("weight") * F.expm1("ret")).alias("r"))
    return days.where("n_priced = n_held").select("portfolio_id", "kind", "date", "r")


def portfolio_risk(chosen: DataFrame, returns: DataFrame) -> DataFrame:
    """Per row of ``chosen``: value at risk, expected shortfall and deepest fall.

    ``chosen`` holds portfolio_id, kind and weights.  With the n days sorted by
    return, the tail is the worst twentieth, rounded up: ``var_95`` is the loss on
    its mildest day and ``es_95`` its mean loss.  ``max_drawdown`` is the greatest
    fall below an earlier high (the start included) and ``trough_date`` the first
    day it was reached, NULL if the value never fell.  Without days all are NULL.
    """
    # One entry per trading day, so an array is bounded by the calendar.
    series = portfolio_days(chosen, returns).groupBy("portfolio_id", "kind").agg(
        F.sort_array(F.collect_list(F.struct("date", "r"))).alias("days"))
    tail = F.slice(F.sort_array(F.transform("days", lambda d: d["r"])), F.lit(1), F.ceil(F.size("days") / TAIL_DAYS).cast("int"))
    measured = series.select("portfolio_id", "kind", F.size("days").cast("bigint").alias("n_days"), tail.alias("tail"), F.expr(_FALL).alias("worst"))
    var = -F.element_at("tail", -1)
    mean_loss = -F.aggregate("tail", F.lit(0.0), lambda a, x: a + x) / F.size("tail")
    # A mean of equal losses can round below them.
    figures = measured.select("portfolio_id", "kind", "n_days", var.alias("var_95"), F.greatest(var, mean_loss).alias("es_95"),
                              F.col("worst.fall").alias("max_drawdown"), F.col("worst.trough").alias("trough_date"))
    return chosen.select("portfolio_id", "kind").join(figures, ["portfolio_id", "kind"], "left").fillna(0, ["n_days"])
