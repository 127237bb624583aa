"""Synthetic tick series and field-level noise injection.

Randomness is drawn from hashes of (seed, row id, stream), so a row's draws
never depend on how the rows are partitioned or on retries of a lost task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.ticks import field, format_price, format_tick_ts, format_units
from tessera.operators.joins import MAX_BROADCAST_ROWS

# Parameters of the synthetic feed: arrival rate per millisecond of the
# exponential gaps, mean and sd of log price, and the range of units [low, high).
ARRIVALS_PER_MS = 0.9000992
LOG_PRICE_MEAN = 7.1528596
LOG_PRICE_SD = 0.1721931
UNITS_LOW = 1
UNITS_HIGH = 749998

# Field-level corruption: chance that a field is chosen, and what happens then.
NOISE_P = 0.002
NEGATE_P = 0.8            # a chosen price is negated ...
SCALE_P = 0.3             # ... and, independently, scaled by U(SCALE_LOW, SCALE_HIGH)
SCALE_LOW, SCALE_HIGH = 1e4, 1e5
ZERO_UNITS_P = 0.5        # chosen units become 0, else U(0, MAX_NOISY_UNITS)
MAX_NOISY_UNITS = 300.0

# Rows per block of the two-level running sum of arrival gaps: small enough that
# a feed of a few million ticks already spreads over many tasks.
BLOCK_ROWS = 1 << 16


def uniform(seed: int, row: Column, stream: int) -> Column:
    """A uniform double in (0, 1) from a 53-bit hash of (seed, row, stream)."""
    h = F.xxhash64(F.lit(seed), row, F.lit(stream)).bitwiseAND(F.lit((1 << 53) - 1))
    return (h.cast("double") + 0.5) / float(1 << 53)


def standard_normal(seed: int, row: Column, stream: int) -> Column:
    """Box-Muller transform of two hashed uniforms."""
    u1, u2 = uniform(seed, row, stream), uniform(seed, row, stream + 1)
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def generate_ticks(spark: SparkSession, n: int, start: str, seed: int = 0,
                   num_partitions: int | None = None) -> DataFrame:
    """``n`` clean ticks (tick_id, ts, price, units) starting at ``start``.

    Gaps are exponential with ``ARRIVALS_PER_MS`` arrivals per millisecond,
    prices lognormal, units uniform integers.  The timestamps are a running
    sum of the gaps, taken in two levels: block totals (one row per
    ``BLOCK_ROWS`` ticks) get a running sum on a small table, and each block
    sums its own rows, so no task holds more than one block.
    """
    parts = num_partitions or spark.sparkContext.defaultParallelism
    ids = spark.range(0, n, 1, parts).withColumnRenamed("id", "tick_id")
    gap_us = -F.log(uniform(seed, F.col("tick_id"), 1)) / ARRIVALS_PER_MS * 1000.0
    rows = (ids.withColumn("_gap", F.round(gap_us).cast("bigint"))
            .withColumn("_block", F.floor(F.col("tick_id") / BLOCK_ROWS)))
    blocks = rows.groupBy("_block").agg(F.sum("_gap").alias("_total"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # one row per block of BLOCK_ROWS ticks
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    within = Window.partitionBy("_block").orderBy("tick_id").rowsBetween(Window.unboundedPreceding, 0)
    elapsed = F.col("_offset") + F.sum("_gap").over(within)
    start_us = F.unix_micros(F.to_timestamp(F.lit(start)))
    price = F.exp(F.lit(LOG_PRICE_MEAN) + LOG_PRICE_SD * standard_normal(seed, F.col("tick_id"), 2))
    units = F.floor(F.lit(UNITS_LOW) + uniform(seed, F.col("tick_id"), 4) * (UNITS_HIGH - UNITS_LOW))
    offsets = blocks.select("_block", "_offset")
    if math.ceil(n / BLOCK_ROWS) <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    return (rows.join(offsets, "_block")
            .select("tick_id",
                    F.timestamp_micros(start_us + elapsed).cast("timestamp_ntz").alias("ts"),
                    F.round(price, 2).alias("price"), units.cast("double").alias("units")))


def inject_noise(ticks: DataFrame, seed: int = 0, p: float = NOISE_P,
                 key: str = "tick_id") -> DataFrame:
    """Corrupt ``ts_text``, ``price`` and ``units`` field by field; add truth flags.

    Each field is chosen with probability ``p``, independently.  A chosen
    timestamp gains a trailing 'A'; a chosen price is negated with
    probability ``NEGATE_P`` and, independently, scaled with probability
    ``SCALE_P``; chosen units become 0 or a uniform fraction.  Adds
    ``ts_injected``, ``price_injected``, ``units_injected``.
    """
    row = F.col(key)
    pick_ts, pick_price, pick_units = (uniform(seed, row, 11) < p, uniform(seed, row, 12) < p,
                                       uniform(seed, row, 13) < p)
    negate = uniform(seed, row, 14) < NEGATE_P
    scale = uniform(seed, row, 15) < SCALE_P
    factor = SCALE_LOW + uniform(seed, row, 16) * (SCALE_HIGH - SCALE_LOW)
    zero = uniform(seed, row, 17) < ZERO_UNITS_P
    noisy_units = uniform(seed, row, 18) * MAX_NOISY_UNITS
    price = F.col("price")
    new_price = (F.when(negate, -price).otherwise(price)
                 * F.when(scale, factor).otherwise(F.lit(1.0)))
    return (ticks
            .withColumn("ts_injected", pick_ts)
            .withColumn("price_injected", pick_price)
            .withColumn("units_injected", pick_units)
            .withColumn("ts_text", F.when(pick_ts, F.concat(F.col("ts_text"), F.lit("A")))
                        .otherwise(F.col("ts_text")))
            .withColumn("price", F.when(pick_price, new_price).otherwise(price))
            .withColumn("units", F.when(pick_units, F.when(zero, F.lit(0.0)).otherwise(noisy_units))
                        .otherwise(F.col("units"))))


def timestamp_text(ticks: DataFrame, raw_line: str | None = "line") -> DataFrame:
    """Add ``ts_text``: ``ts`` formatted with six fraction digits, else the raw first field."""
    text = format_tick_ts(F.col("ts"))
    if raw_line is not None and raw_line in ticks.columns:
        text = F.coalesce(text, field(F.col(raw_line), 1))
    return ticks.withColumn("ts_text", text)


def render_lines(ticks: DataFrame, ts_text: str = "ts_text") -> DataFrame:
    """Add ``line`` = ts_text,price with two decimals,units without trailing zeros."""
    return ticks.withColumn("line", F.concat_ws(",", F.col(ts_text), format_price(F.col("price")),
                                                format_units(F.col("units"))))
