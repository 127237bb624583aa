"""Tick-line scrubbing: malformed lines, repeats, price outliers, zero volume.

Input is a table of raw lines with ``tick_id, symbol, file_path, line_no,
line``.  The order of a file is (file_path, line_no); the first occurrence of
a repeated line is the one with the lowest (file_path, line_no, tick_id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.patterns import TICK_LINE
from tessera.operators.joins import broadcast_if_small
from tessera.session import cut_lineage
from tessera.functions.ticks import field, is_well_formed, parse_decimal, parse_tick_ts, strip_cr

NOISE_REASONS = ["malformed", "duplicate", "price_outlier", "zero_volume"]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return from ``line``."""
    return lines.withColumn("line", strip_cr(F.col("line")))


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Add ``ts``, ``price`` and ``units`` parsed from ``line`` (NULL if unreadable).

    Negative and zero numbers are kept; only the tick pattern decides noise.
    """
    line = F.col("line")
    return (lines.withColumn("ts", parse_tick_ts(field(line, 1)))
            .withColumn("price", parse_decimal(field(line, 2)))
            .withColumn("units", parse_decimal(field(line, 3))))


def flag_malformed(lines: DataFrame) -> DataFrame:
    """Add ``malformed``: NULL line, pattern failure, or unparseable price/units."""
    return lines.withColumn("malformed", ~is_well_formed(F.col("line")))


def flag_zero_volume(ticks: DataFrame) -> DataFrame:
    """Add ``zero_volume``: price > 0 and units = 0 (false when either is NULL)."""
    return ticks.withColumn(
        "zero_volume", F.coalesce((F.col("price") > 0) & (F.col("units") == 0), F.lit(False)))


def first_copies(lines: DataFrame, repeated: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """The position ``_first`` of the first copy of every (by..., line) in ``repeated``.

    Only rows of repeated lines are looked at.  ``repeated`` is a stored table
    with one row per repeated line, and so is the result; both are broadcast when
    small, so that joining them to all rows moves none of them.  Otherwise
    adaptive execution can split the join where one line has very many copies.
    """
    pos = F.struct("file_path", "line_no", "tick_id")
    copies = lines.select(*by, "line", "file_path", "line_no", "tick_id").join(broadcast_if_small(repeated), [*by, "line"])
    return broadcast_if_small(cut_lineage(copies.groupBy(*by, "line").agg(F.min(pos).alias("_first")), "first_copies"))


def is_later_copy() -> Column:
    """Whether a row joined to ``first_copies`` has an earlier identical line."""
    return F.coalesce(F.struct("file_path", "line_no", "tick_id") != F.col("_first"), F.lit(False))


def flag_duplicates(lines: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``duplicate``: an identical line with a lower position exists in the group.

    NULL lines get NULL.
    """
    counts = lines.where(F.col("line").isNotNull()).groupBy(*by, "line").agg(F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(counts.where("_n > 1").drop("_n"), "repeated_lines")
    return (lines.join(first_copies(lines, repeated, by), [*by, "line"], "left")
            .withColumn("duplicate", F.when(F.col("line").isNotNull(), is_later_copy()))
            .drop("_first"))


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Row-local work of the scrub: strip one CR, flag malformed lines, parse fields.

    ``price`` and ``units`` are NULL on malformed lines.
    """
    return parse_line_fields(clean_lines(lines))


def parse_line_fields(df: DataFrame) -> DataFrame:
    """Add ``ts``, ``malformed``, ``price`` and ``units`` from an already stripped ``line``.

    Every one of them depends on the line's text alone.
    """
    parts = F.split(F.col("line"), ",", -1)
    parsed = df.select(
        "*", parse_tick_ts(F.try_element_at(parts, F.lit(1))).alias("ts"),
        parse_decimal(F.try_element_at(parts, F.lit(2))).alias("_price"),
        parse_decimal(F.try_element_at(parts, F.lit(3))).alias("_units"))
    malformed = (F.col("line").isNull() | ~F.col("line").rlike(TICK_LINE)
                 | F.col("_price").isNull() | F.col("_units").isNull())
    return (parsed.withColumn("malformed", malformed)
            .withColumn("price", F.when(~F.col("malformed"), F.col("_price")))
            .withColumn("units", F.when(~F.col("malformed"), F.col("_units")))
            .drop("_price", "_units"))


def distinct_lines(parsed: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """One stored row per distinct non-NULL (by..., line): its price, and the line itself where it repeats.

    Counting is combined map-side, so a line repeated across a third of the
    input collapses before the shuffle.  ``price`` is NULL on malformed lines,
    ``repeated`` on lines that occur once, whose text no later step needs.
    """
    counts = parsed.where(F.col("line").isNotNull()).groupBy(*by, "line").agg(
        F.count(F.lit(1)).alias("copies"), F.max("price").alias("price"))
    return cut_lineage(counts.select(*by, "price", F.when(F.col("copies") > 1, F.col("line")).alias("repeated")), "distinct_lines")


def classify_ticks(lines: DataFrame, k: float = 3.0, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Parse every line and give it a ``noise_reason`` (NULL for signal).

    The first rule that hits names the reason: ``malformed``; ``duplicate``
    (a lower copy of the same text in the group); ``price_outlier``
    (|price - mean| > k * population sd, over the group's well-formed first
    occurrences, zero-volume lines included); ``zero_volume``.  ``price`` and
    ``units`` are NULL on malformed lines.  Adds ``z`` (NULL where undefined).

    Every row is parsed once and stored, as three steps read it and parsing
    costs most.
    """
    return classify_parsed(cut_lineage(prepare_lines(lines), "parsed_ticks"), k, by)


def classify_parsed(parsed: DataFrame, k: float = 3.0, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """``classify_ticks`` for a stored table of ``prepare_lines``.

    One hash aggregation finds the distinct lines and how often each occurs; it
    gives both the group statistics and the lines that repeat.  First positions
    are looked up for repeated lines only and joined back, by broadcast when
    small, so the other rows are not shuffled again.
    """
    distinct = distinct_lines(parsed, by)
    stats = distinct.where(F.col("price").isNotNull()).groupBy(*by).agg(
        F.avg("price").alias("_mean"), F.stddev_pop("price").alias("_sd"))
    firsts = first_copies(parsed, distinct.where("repeated is not null").select(*by, F.col("repeated").alias("line")), by)
    return _judge(parsed.join(firsts, [*by, "line"], "left"), stats, k, by)


def _judge(joined: DataFrame, stats: DataFrame, k: float, by: Sequence[str]) -> DataFrame:
    """Noise reasons of rows that carry malformed, price, units and _first."""
    # one row per group, written once and broadcast when its count allows: a
    # shuffle join on the group key would send a hot group's rows to one task
    stats = broadcast_if_small(cut_lineage(stats.select(*by, "_mean", "_sd"), "group_stats"))
    judged = (joined.withColumn("duplicate", ~F.col("malformed") & is_later_copy())
              .join(stats, list(by), "left"))
    dev = F.abs(F.col("price") - F.col("_mean"))
    z = F.when(F.col("_sd") > 0, (F.col("price") - F.col("_mean")) / F.col("_sd"))
    outlier = (F.col("_sd") > 0) & (dev > F.lit(k) * F.col("_sd"))
    zero = (F.col("price") > 0) & (F.col("units") == 0)
    reason = (F.when(F.col("malformed"), "malformed")
              .when(F.col("duplicate"), "duplicate")
              .when(outlier, "price_outlier")
              .when(zero, "zero_volume"))
    clean = ~F.col("malformed") & ~F.col("duplicate")
    return (judged.withColumn("z", F.when(clean, z))
            .withColumn("outlier", F.when(clean, F.coalesce(outlier, F.lit(False))))
            .withColumn("noise_reason", reason)
            .drop("_first", "_mean", "_sd"))


def flag_sigma_outliers(lines: DataFrame, k: float = 3.0, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Rows neither malformed nor duplicate, with ``z`` and ``outlier``.

    ``outlier`` is |price - mean| > k * sd (strict), false when sd = 0.
    """
    classified = classify_ticks(lines, k, by)
    return classified.where(~F.col("malformed") & ~F.col("duplicate"))


def scrub_summary(classified: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group: rows, noise rows, signal rows and the count of each reason."""
    reason = F.col("noise_reason")
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count(reason).alias("n_noise"),
            F.count_if(reason.isNull()).alias("n_signal")]
    aggs += [F.count_if(reason == r).alias(f"n_{r}") for r in NOISE_REASONS]
    return classified.groupBy(*by).agg(*aggs)


def exclude_rows(rows: DataFrame, index: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows whose ``key`` is absent from ``index`` (repeats in the index are harmless).

    A plain anti-join: the index grows with the input, so it is not forced
    into a broadcast.
    """
    return rows.join(index.select(key).distinct(), key, "left_anti")
