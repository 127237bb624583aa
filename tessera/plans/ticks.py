"""Tick jobs over a data folder holding ``tick_lines``.

Each public function takes (spark, data_dir) and returns a DataFrame; the
scrub job also writes its deliverables (classified table, noise and signal
indexes, summary) under a new job folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stats as st
from tessera.operators import synthesis as sy
from tessera.operators import tick_series as sr
from tessera.operators import ticks as tk
from tessera.operators import windows as wn
from tessera.operators.numbering import number_in_file_order
from tessera.session import cut_lineage, run_dir
from tessera.sources import lines as ln
from tessera.sources.index_files import read_row_index, write_row_index
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_tick_folder

CHUNK_SIZE = 10000
# Minutes between the sampled prices of intraday returns.
RETURN_SPANS = (5, 30, 130)
CLASSIFIED_COLUMNS = ["tick_id", "symbol", "file_path", "line_no", "ts", "price", "units",
                      "noise_reason"]


# Standard SQL statements of the tick queries over a ``tick_lines`` table.
# They state each result independently of the Spark plans and serve as
# their test oracles.

# Lines without one trailing CR, split into fields, parsed, and flagged malformed.
_PREPARED_SQL = r"""
raw AS (
  SELECT tick_id, symbol, file_path, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM tick_lines
), fields AS (
  SELECT *, string_split(line, ',')[1] AS f1, string_split(line, ',')[2] AS f2,
         string_split(line, ',')[3] AS f3
  FROM raw
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f2 AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f3 AS DOUBLE) END AS u,
    CASE WHEN regexp_full_match(f1, '[0-9]{8}:[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+') THEN
      try_strptime(substr(f1, 1, 4) || '-' || substr(f1, 5, 2) || '-' || substr(f1, 7, 2) || ' ' ||
                   substr(f1, 10, 8) || '.' || rpad(substr(f1, 19, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
    END AS ts
  FROM fields
), flagged AS (
  SELECT *,
    (line IS NULL OR NOT regexp_full_match(line, '[0-9]{8}(:[0-9]{2}){3}\.[0-9]+,[1-9][0-9.]+,[0-9.]+')
     OR p IS NULL OR u IS NULL) AS malformed
  FROM parsed
)"""

# Lines numbered 1.. in file order (files by path, lines by number).
_NUMBERED_SQL = r"""
numbered AS (
  SELECT row_number() OVER (ORDER BY file_path, line_no, tick_id) AS row_id, *
  FROM tick_lines
)"""


def _scrub_sql(group: str, source: str = "flagged") -> str:
    """CTEs ``ranked``, ``stats`` and ``scrubbed`` with repeats and outliers judged per ``group``."""
    return rf"""
ranked AS (
  SELECT *,
    CASE WHEN NOT malformed THEN row_number() OVER (
      PARTITION BY {group}, line, malformed ORDER BY file_path, line_no, tick_id) END AS copy_no
  FROM {source}
), stats AS (
  SELECT {group}, avg(p) AS mean, stddev_pop(p) AS sd
  FROM ranked WHERE NOT malformed AND copy_no = 1 GROUP BY {group}
), scrubbed AS (
  SELECT r.*, CASE WHEN NOT r.malformed THEN r.p END AS price,
         CASE WHEN NOT r.malformed THEN r.u END AS units,
         CASE WHEN NOT r.malformed AND r.copy_no = 1 THEN
           CASE WHEN s.sd > 0 THEN (r.p - s.mean) / s.sd END END AS z,
         CASE WHEN NOT r.malformed AND r.copy_no = 1 THEN coalesce(abs(r.p - s.mean) > 3 * s.sd, false)
         END AS outlier,
         CASE WHEN r.malformed THEN 'malformed'
              WHEN r.copy_no > 1 THEN 'duplicate'
              WHEN abs(r.p - s.mean) > 3 * s.sd THEN 'price_outlier'
              WHEN r.u = 0 THEN 'zero_volume' END AS noise_reason
  FROM ranked r LEFT JOIN stats s ON r.{group} = s.{group}
)"""


def _normality_sql(group: str, source: str, jb_legacy: bool = True) -> str:
    """Normality report per ``group`` over ``source`` (columns group, price)."""
    legacy = "round(jb_legacy, 4) AS jb_legacy, " if jb_legacy else ""
    verdicts = "jb <= 5.99 AS normal_95, jb <= 9.21 AS normal_99" if jb_legacy else "jb <= 5.99 AS normal_95"
    return rf"""
centre AS (SELECT {group}, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS sd
           FROM {source} GROUP BY {group}),
moments AS (
  SELECT c.{group}, c.n, c.mean, c.sd,
         avg(power(s.price - c.mean, 3)) AS m3, avg(power(s.price - c.mean, 4)) AS m4
  FROM {source} s JOIN centre c ON s.{group} = c.{group} GROUP BY c.{group}, c.n, c.mean, c.sd
), shaped AS (
  SELECT *, CASE WHEN n >= 2 AND sd > 0 THEN m3 / power(sd, 3) END AS skew,
         CASE WHEN n >= 2 AND sd > 0 THEN m4 / power(sd, 4) END AS kurt
  FROM moments
), tested AS (
  SELECT *, n / 6.0 * (skew * skew + (kurt - 3) * (kurt - 3) / 4) AS jb,
         n / 24.0 * (skew * skew + (kurt - 3) * (kurt - 3)) AS jb_legacy
  FROM shaped
)
SELECT {group}, CAST(n AS BIGINT) AS n, round(mean, 4) AS mean,
       round(CASE WHEN n >= 2 AND sd > 0 THEN sd END, 4) AS sd,
       round(skew, 4) AS skew, round(kurt, 4) AS kurt, round(jb, 4) AS jb, {legacy}{verdicts}
FROM tested"""


_SIGNAL_SQL = "signal AS (SELECT symbol, price FROM scrubbed WHERE noise_reason IS NULL AND price IS NOT NULL)"

# The scrub: one row per line with its parsed fields and noise reason.
SCRUBBED_TICKS_SQL = f"""WITH {_PREPARED_SQL}, {_scrub_sql("symbol")}
SELECT tick_id, symbol, file_path, line_no, ts, price, units, noise_reason FROM scrubbed"""

# Normality report of the scrubbed prices per symbol.
TICK_NORMALITY_SQL = f"WITH {_PREPARED_SQL}, {_scrub_sql('symbol')}, {_SIGNAL_SQL}, {_normality_sql('symbol', 'signal')}"

# Parsed fields of every line.
PARSED_TICKS_SQL = f"WITH {_PREPARED_SQL} SELECT tick_id, ts, p AS price, u AS units FROM flagged"

# Malformed flag of every line.
MALFORMED_TICKS_SQL = f"WITH {_PREPARED_SQL} SELECT tick_id, malformed FROM flagged"

# Repeat flag of every non-NULL line within its symbol.
DUPLICATE_LINES_SQL = f"""WITH {_PREPARED_SQL}
SELECT tick_id, row_number() OVER (PARTITION BY symbol, line ORDER BY file_path, line_no, tick_id) > 1
       AS duplicate
FROM flagged WHERE line IS NOT NULL"""

# z-score and 3-sigma verdict of each well-formed first occurrence.
SIGMA_OUTLIERS_SQL = f"""WITH {_PREPARED_SQL}, {_scrub_sql("symbol")}
SELECT tick_id, z, outlier FROM scrubbed WHERE NOT malformed AND copy_no = 1"""

# Zero-volume flag of every line.
ZERO_VOLUME_SQL = f"WITH {_PREPARED_SQL} SELECT tick_id, coalesce(p > 0 AND u = 0, false) AS zero_volume FROM flagged"

# Per-symbol counts of rows, noise and each reason.
SCRUB_SUMMARY_SQL = f"""WITH {_PREPARED_SQL}, {_scrub_sql("symbol")}
SELECT symbol, count(*) AS n_rows, count(noise_reason) AS n_noise,
       count(*) FILTER (WHERE noise_reason IS NULL) AS n_signal,
       count(*) FILTER (WHERE noise_reason = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE noise_reason = 'duplicate') AS n_duplicate,
       count(*) FILTER (WHERE noise_reason = 'price_outlier') AS n_price_outlier,
       count(*) FILTER (WHERE noise_reason = 'zero_volume') AS n_zero_volume
FROM scrubbed GROUP BY symbol"""

# Dense row numbers in file order.
NUMBERED_LINES_SQL = f"""WITH {_NUMBERED_SQL}
SELECT row_id, tick_id, file_path, line_no,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
FROM numbered"""

# Rows 1000 .. 1499 of the numbered lines.
SLICE_ROWS_SQL = f"""WITH {_NUMBERED_SQL}
SELECT row_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
FROM numbered WHERE row_id BETWEEN 1000 AND 1499"""

# Tumbling chunks of 10000 numbered lines.
ROW_CHUNKS_SQL = f"""WITH {_NUMBERED_SQL}
SELECT row_id, (row_id - 1) // 10000 AS chunk_id, (row_id - 1) % 10000 AS pos FROM numbered"""

# Memberships of full sliding windows of 1000 rows starting every 500 rows.
SLIDING_WINDOWS_SQL = f"""WITH {_NUMBERED_SQL},
total AS (SELECT count(*) AS n FROM tick_lines),
windows AS (SELECT w FROM total, range(0, (n - 1000) // 500 + 1) t(w) WHERE n >= 1000)
SELECT CAST(w AS BIGINT) AS window_id, row_id FROM numbered JOIN windows
  ON row_id BETWEEN w * 500 + 1 AND w * 500 + 1000"""

# Row numbers of the signal lines.
SIGNAL_INDEX_SQL = f"""WITH {_PREPARED_SQL}, {_scrub_sql("symbol")},
numbered AS (SELECT tick_id, row_number() OVER (ORDER BY file_path, line_no, tick_id) AS row_id FROM tick_lines)
SELECT n.row_id, n.tick_id FROM numbered n JOIN scrubbed s USING (tick_id) WHERE s.noise_reason IS NULL"""

# Lines whose row number is not in the noise index, with parsed price.
EXCLUDE_NOISE_SQL = f"""WITH {_PREPARED_SQL}, {_scrub_sql("symbol")},
numbered AS (SELECT tick_id, row_number() OVER (ORDER BY file_path, line_no, tick_id) AS row_id FROM tick_lines)
SELECT n.row_id, n.tick_id, s.p AS price FROM numbered n JOIN scrubbed s USING (tick_id)
WHERE s.noise_reason IS NULL"""

_MOMENTS_SQL = f"""WITH {_PREPARED_SQL}, {_scrub_sql("symbol")}, {_SIGNAL_SQL},
centre AS (SELECT symbol, count(*) AS n, avg(price) AS mean FROM signal GROUP BY symbol),
sums AS (
  SELECT c.symbol, c.n, c.mean, sum(power(s.price - c.mean, 2)) AS s2,
         sum(power(s.price - c.mean, 3)) AS s3, sum(power(s.price - c.mean, 4)) AS s4
  FROM signal s JOIN centre c USING (symbol) GROUP BY c.symbol, c.n, c.mean
), shape AS (
  SELECT *, CASE WHEN s2 > 0 THEN (s3 / n) / power(s2 / n, 1.5) END AS skewness,
         CASE WHEN s2 > 0 THEN (s4 / n) / power(s2 / n, 2) - 3 END AS kurtosis
  FROM sums
)"""

# Per symbol: n, mean and the deviation power sums of the signal prices.
CENTRAL_MOMENT_SUMS_SQL = f"{_MOMENTS_SQL} SELECT symbol, CAST(n AS BIGINT) AS n, mean, s2, s3, s4 FROM shape"

# Per symbol: population skewness and excess kurtosis of the signal prices.
SHAPE_STATS_SQL = f"{_MOMENTS_SQL} SELECT symbol, CAST(n AS BIGINT) AS n, skewness, kurtosis FROM shape"

# Per symbol: the third standardized moment of the signal prices.
STANDARDIZED_MOMENT_SQL = f"{_MOMENTS_SQL} SELECT symbol, skewness AS moment FROM shape"

# Per symbol: Jarque-Bera statistic from the population shape statistics.
JARQUE_BERA_SQL = f"""{_MOMENTS_SQL}, jb AS (
  SELECT symbol, n, n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4) AS jb FROM shape)
SELECT symbol, CAST(n AS BIGINT) AS n, jb, jb <= 5.99 AS a95, jb <= 9.21 AS a99, jb <= 13.8 AS a999 FROM jb"""

_CHUNKED_SQL = f"""WITH {_PREPARED_SQL},
chunked AS (
  SELECT (row_number() OVER (ORDER BY file_path, line_no, tick_id)) AS row_id, *
  FROM flagged
), grouped AS (SELECT *, (row_id - 1) // 10000 AS chunk_id FROM chunked), {_scrub_sql("chunk_id", "grouped")}"""

# Scrub with repeats and outliers judged within chunks of 10000 numbered lines.
CHUNKED_SCRUB_SQL = f"{_CHUNKED_SQL} SELECT row_id, chunk_id, noise_reason FROM scrubbed"

# Normality report per chunk of the chunk-scrubbed signal prices.
CHUNK_NORMALITY_SQL = f"""{_CHUNKED_SQL},
signal AS (SELECT chunk_id, price FROM scrubbed WHERE noise_reason IS NULL AND price IS NOT NULL),
{_normality_sql("chunk_id", "signal")}"""


# Rows, noise rows and noise rows per reason of every count chunk.
CHUNK_SUMMARY_SQL = f"""SELECT chunk_id, min(row_id) AS start_row, count(*) AS n_rows, count(noise_reason) AS n_noise,
       count(*) FILTER (WHERE noise_reason = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE noise_reason = 'duplicate') AS n_duplicate,
       count(*) FILTER (WHERE noise_reason = 'price_outlier') AS n_price_outlier,
       count(*) FILTER (WHERE noise_reason = 'zero_volume') AS n_zero_volume
FROM ({CHUNKED_SCRUB_SQL}) GROUP BY chunk_id"""

_SIGNAL_TICKS_SQL = f"signal_ticks AS (SELECT * FROM ({SCRUBBED_TICKS_SQL}) WHERE noise_reason IS NULL)"

# Open, high, low and close of the scrubbed ticks per symbol and day, with their volume.
DAILY_BARS_SQL = f"""WITH {_SIGNAL_TICKS_SQL}, placed AS (
  SELECT *, CAST(ts AS DATE) AS date, row_number() OVER day AS nth, count(*) OVER (PARTITION BY symbol, CAST(ts AS DATE)) AS n
  FROM signal_ticks WHERE ts IS NOT NULL WINDOW day AS (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, file_path, line_no, tick_id))
SELECT symbol, date, max(price) FILTER (WHERE nth = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (WHERE nth = n) AS close, count(*) AS n_ticks, sum(units) AS volume, sum(price * units) / sum(units) AS vwap
FROM placed GROUP BY symbol, date"""

# Shape of the returns between prices sampled every 5, 30 and 130 minutes from 09:30 to 16:00.
INTRADAY_NORMALITY_SQL = f"""WITH {_SIGNAL_TICKS_SQL},
placed AS (SELECT symbol, CAST(ts AS DATE) AS date, ts, row_number() OVER (ORDER BY ts, file_path, line_no, tick_id) AS nth, price
           FROM signal_ticks WHERE ts IS NOT NULL),
marks AS (
  SELECT symbol, date, minutes, i, date + INTERVAL 570 MINUTE + to_minutes(i * minutes) AS mark
  FROM (SELECT DISTINCT symbol, date FROM placed), (SELECT unnest([5, 30, 130]) AS minutes), (SELECT unnest(range(0, 79)) AS i)
  WHERE i * minutes <= 390),
sampled AS (
  SELECT m.symbol, m.date, minutes, i, arg_max(p.price, p.nth) AS price
  FROM marks m JOIN placed p ON p.symbol = m.symbol AND p.date = m.date AND p.ts <= m.mark GROUP BY ALL),
rets AS (SELECT symbol, minutes, ln(price / lag(price) OVER (PARTITION BY symbol, date, minutes ORDER BY i)) AS ret FROM sampled),
centre AS (
  SELECT symbol, minutes, count(ret) AS n, avg(ret) AS mean, stddev_samp(ret) AS sd, min(ret) < max(ret) AS varies
  FROM rets WHERE ret IS NOT NULL GROUP BY ALL),
shaped AS (
  SELECT symbol, minutes, n, mean, sd, CASE WHEN varies THEN avg(power(ret - mean, 3)) / power(sd, 3) END AS skew,
         CASE WHEN varies THEN avg(power(ret - mean, 4)) / power(sd, 4) END AS kurt
  FROM centre JOIN rets USING (symbol, minutes) WHERE ret IS NOT NULL GROUP BY symbol, minutes, n, mean, sd, varies),
tested AS (SELECT *, n / 6.0 * (skew * skew + (kurt - 3) * (kurt - 3) / 4) AS jb FROM shaped)
SELECT symbol, minutes, n, round(mean, 9) AS mean, round(sd, 9) AS sd, round(skew, 4) AS skew, round(kurt, 4) AS kurt,
       round(jb, 4) AS jb, jb <= 5.99 AS normal_95 FROM tested"""

# Parameters of the tick generator, from every gap between neighbours.
TICK_MODEL_SQL = f"""WITH {_SIGNAL_TICKS_SQL}, gaps AS (
  SELECT symbol, date_diff('microsecond', lag(ts) OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts), ts) / 1000.0 AS ms
  FROM signal_ticks WHERE ts IS NOT NULL),
rates AS (SELECT symbol, count(ms) AS n_gaps, count(ms) / nullif(sum(ms), 0) AS gap_rate FROM gaps GROUP BY symbol)
SELECT symbol, count(*) AS n, avg(ln(price)) AS log_mean, stddev_pop(ln(price)) AS log_sd, min(units) AS min_units,
       max(units) AS max_units, coalesce(any_value(n_gaps), 0) AS n_gaps, any_value(gap_rate) AS gap_rate
FROM signal_ticks LEFT JOIN rates USING (symbol) GROUP BY symbol"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_lines")


def _signal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = tk.classify_ticks(_lines(spark, data_dir))
    return classified.where(F.col("noise_reason").isNull()).select("symbol", "price")


def run_tick_scrub(spark: SparkSession, lines: DataFrame, out_dir: str, k: float = 3.0) -> DataFrame:
    """Classify ``lines`` and write the deliverables under ``out_dir``.

    Writes ``classified`` (Parquet), ``noise_index`` and ``signal_index``
    (text, one tick_id per line) and ``summary`` (Parquet); returns the
    classified table as written, so later steps do not recompute it.
    """
    classified = tk.classify_ticks(lines, k).select(*CLASSIFIED_COLUMNS)
    classified.write.parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    noise = stored.where(F.col("noise_reason").isNotNull())
    write_row_index(noise, f"{out_dir}/noise_index", "tick_id")
    write_row_index(stored.where(F.col("noise_reason").isNull()), f"{out_dir}/signal_index", "tick_id")
    tk.scrub_summary(stored).write.parquet(f"{out_dir}/summary")
    return stored


def tick_scrub(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every tick line with its parsed fields and noise reason (NULL = signal)."""
    out = out_dir or run_dir(spark, "tick_scrub")
    return run_tick_scrub(spark, _lines(spark, data_dir), out)


def tick_normality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per symbol, Jarque-Bera normality report of the scrubbed prices.

    Runs the scrub, reads back the noise index it wrote and drops those lines
    by tick_id from the stored, already parsed lines before taking the
    moments in one aggregation.
    """
    out = out_dir or run_dir(spark, "tick_scrub")
    stored = run_tick_scrub(spark, _lines(spark, data_dir), out)
    noise = read_row_index(spark, f"{out}/noise_index", "tick_id")
    signal = tk.exclude_rows(stored.select("tick_id", "symbol", "price"), noise, "tick_id")
    return st.normality_report(signal, "price", ["symbol"])


def read_numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based row numbers over all tick lines in file order."""
    return ln.read_numbered_lines(_lines(spark, data_dir)).select(
        "row_id", "tick_id", "file_path", "line_no", "line")


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp, price and units of every tick line (NULL where unreadable)."""
    return tk.parse_ticks(tk.clean_lines(_lines(spark, data_dir))).select("tick_id", "ts", "price", "units")


def flag_malformed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each tick line fails the line pattern or its numbers do not parse."""
    return tk.flag_malformed(tk.clean_lines(_lines(spark, data_dir))).select("tick_id", "malformed")


def flag_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each non-NULL tick line repeats an earlier identical line of its symbol."""
    lines = tk.clean_lines(_lines(spark, data_dir)).where(F.col("line").isNotNull())
    return tk.flag_duplicates(lines).select("tick_id", "duplicate")


def flag_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score and 3-sigma verdict of each well-formed first occurrence."""
    return tk.flag_sigma_outliers(_lines(spark, data_dir)).select("tick_id", "z", "outlier")


def flag_zero_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each parsed tick has a positive price and zero units."""
    parsed = tk.parse_ticks(tk.clean_lines(_lines(spark, data_dir)))
    return tk.flag_zero_volume(parsed).select("tick_id", "zero_volume")


def scrub_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: rows, noise, signal and the count of each noise reason."""
    summary = tk.scrub_summary(tk.classify_ticks(_lines(spark, data_dir)))
    return summary.select("symbol", "n_rows", "n_noise", "n_signal", "n_malformed", "n_duplicate",
                          "n_price_outlier", "n_zero_volume")


def _numbered_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, tick_id, price and noise reason of every line, stored once."""
    numbered = number_in_file_order(_lines(spark, data_dir), "file_path", "line_no", "tick_id")
    return cut_lineage(tk.classify_ticks(numbered).select("row_id", "tick_id", "price", "noise_reason"), "numbered_scrub")


def signal_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row numbers of all signal lines, written as a text index and returned."""
    out = out_dir or run_dir(spark, "signal_index")
    signal = _numbered_scrub(spark, data_dir).where(F.col("noise_reason").isNull())
    write_row_index(signal, out, "row_id")
    return signal.select("row_id", "tick_id")


def exclude_noise(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tick rows whose row number is absent from the stored noise index, with price."""
    out = out_dir or run_dir(spark, "noise_row_index")
    rows = _numbered_scrub(spark, data_dir)
    write_row_index(rows.where(F.col("noise_reason").isNotNull()), out, "row_id")
    return tk.exclude_rows(rows, read_row_index(spark, out, "row_id"), "row_id").select("row_id", "tick_id", "price")


def slice_rows(spark: SparkSession, data_dir: str, start: int = 1000, n: int = 500) -> DataFrame:
    """Numbered lines ``start`` .. ``start + n - 1``."""
    return ln.slice_rows(_lines(spark, data_dir), start, n)


def central_moment_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: n, mean and deviation power sums of the signal prices."""
    return st.central_moment_sums(_signal_prices(spark, data_dir))


def standardized_moment(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Per symbol: the standardized central moment of the given order."""
    return st.standardized_moment(_signal_prices(spark, data_dir), "price", order)


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: population skewness and excess kurtosis of the signal prices."""
    return st.shape_stats(_signal_prices(spark, data_dir))


def jarque_bera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: Jarque-Bera statistic from population moments, three verdicts."""
    return st.jarque_bera(_signal_prices(spark, data_dir))


def row_chunks(spark: SparkSession, data_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Tumbling count chunks of the numbered lines."""
    numbered = ln.read_numbered_lines(_lines(spark, data_dir)).select("row_id")
    return wn.row_chunks(numbered, size).select("row_id", "chunk_id", "pos")


def _row_count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])


def sliding_row_windows(spark: SparkSession, data_dir: str, size: int = 1000,
                        step: int = 500) -> DataFrame:
    """Membership of numbered lines in full sliding count windows."""
    lines = _lines(spark, data_dir)
    numbered = ln.read_numbered_lines(lines).select("row_id")
    return wn.sliding_row_windows(numbered, size, step, _row_count(lines)).select("window_id", "row_id")


def _chunked(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    numbered = number_in_file_order(_lines(spark, data_dir), "file_path", "line_no", "tick_id")
    chunked = wn.row_chunks(numbered, size)
    return tk.classify_ticks(chunked, by=["chunk_id"])


def chunked_scrub(spark: SparkSession, data_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Scrub with repeats and outliers judged within count chunks, not symbols."""
    return _chunked(spark, data_dir, size).select("row_id", "chunk_id", "noise_reason")


def chunk_normality(spark: SparkSession, data_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Normality report per count chunk of the chunk-scrubbed signal."""
    signal = _chunked(spark, data_dir, size).where(F.col("noise_reason").isNull())
    return st.normality_report(signal, "price", ["chunk_id"])


def rolling_normality(spark: SparkSession, data_dir: str, symbol: str = "QRX",
                      size: int = 5000, step: int = 2500) -> DataFrame:
    """Normality report of one symbol's signal prices in full sliding count windows.

    The classification is the symbol-wide scrub; the symbol's lines are
    numbered 1.. in file order and each signal price joins its windows.
    """
    lines = _lines(spark, data_dir).where(F.col("symbol") == symbol)
    numbered = ln.read_numbered_lines(lines).select("row_id", "tick_id")
    classified = tk.classify_ticks(lines).where(F.col("noise_reason").isNull()).select("tick_id", "price")
    signal = numbered.join(classified, "tick_id")
    windowed = wn.sliding_row_windows(signal, size, step, _row_count(lines))
    report = st.normality_report(windowed, "price", ["window_id"])
    return report.select("window_id", "n", "mean", "sd", "skew", "kurt", "jb", "normal_95")


def chunk_scrub_summary(spark: SparkSession, data_dir: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Per count chunk: its first row, rows, noise rows and the count of each noise reason."""
    chunked = _chunked(spark, data_dir, size).select("row_id", "chunk_id", "noise_reason")
    reason = F.col("noise_reason")
    return chunked.groupBy("chunk_id").agg(
        F.min("row_id").alias("start_row"), F.count(F.lit(1)).alias("n_rows"), F.count(reason).alias("n_noise"),
        *(F.count_if(reason == r).alias(f"n_{r}") for r in tk.NOISE_REASONS))


def scrub_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scrub tick text files, one subfolder per symbol; every file line with its noise reason.

    Writes ``noise_index`` and ``signal_index`` as CSV lines of file_path and line_no.
    """
    out = out_dir or run_dir(spark, "tick_folder_scrub")
    tk.classify_ticks(read_tick_folder(spark, folder)).select(
        "file_path", "line_no", "symbol", "ts", "price", "units", "noise_reason").write.parquet(f"{out}/classified")
    stored = spark.read.parquet(f"{out}/classified")
    for name, rows in (("noise_index", "noise_reason is not null"), ("signal_index", "noise_reason is null")):
        stored.where(rows).select("file_path", "line_no").write.csv(f"{out}/{name}")
    return stored


def daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low, close, volume and volume-weighted price of the scrubbed ticks."""
    return sr.daily_bars(signal_ticks(spark, data_dir))


def fit_tick_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, arrival rate, lognormal price and range of units of the scrubbed ticks."""
    ticks = signal_ticks(spark, data_dir).select("symbol", "ts", "price", "units")
    return sr.fit_tick_model(cut_lineage(ticks, "signal_ticks"))


def intraday_return_normality(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = RETURN_SPANS) -> DataFrame:
    """From which time span on do a symbol's returns within the day look normally distributed?"""
    return sr.return_normality(sr.sampled_returns(signal_ticks(spark, data_dir), spans))


def signal_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed signal rows of the scrub, with their raw line."""
    classified = tk.classify_ticks(_lines(spark, data_dir))
    return classified.where(F.col("noise_reason").isNull()).select(
        "tick_id", "symbol", "file_path", "line_no", "ts", "price", "units", "line")


def _rendered(ticks: DataFrame) -> DataFrame:
    return sy.render_lines(sy.timestamp_text(ticks, None))


def write_lines_and_read_back(spark: SparkSession, ticks: DataFrame, out: str) -> DataFrame:
    """Write ``ticks`` (tick_id, symbol, ts, price, units) as headerless text under ``out/symbol=SYM/`` and read it back.

    Files hold time-ordered lines of one symbol; a hot symbol is range-split
    over several files.  The lines read back are matched to their rows by
    (symbol, line, occurrence), so rows whose rendered lines are identical
    share them in any order and every row gets exactly one line.
    """
    n = spark.sparkContext.defaultParallelism
    ticks = ticks.select("symbol", "ts", "tick_id", "price", "units")
    in_order = ticks.repartitionByRange(n, "symbol", "ts", "tick_id").sortWithinPartitions("symbol", "ts", "tick_id")
    (_rendered(in_order).select("symbol", "line")
     .write.partitionBy("symbol").text(out))
    back = spark.read.text(out).select("symbol", F.col("value").alias("line"))
    occurrence = F.row_number().over(Window.partitionBy("symbol", "line").orderBy(F.lit(1)))
    back = back.withColumn("_k", occurrence)
    ours = _rendered(ticks).select("tick_id", "symbol", "line").withColumn("_n", F.row_number().over(
        Window.partitionBy("symbol", "line").orderBy("tick_id")))
    # Compared by their difference, the occurrences are no join key: both sides are already dealt by symbol and line.
    return (ours.alias("ours").join(back.alias("back"), (F.col("ours.symbol") == F.col("back.symbol"))
                                    & (F.col("ours.line") == F.col("back.line")) & (F.col("_n") - F.col("_k") == 0))
            .select("tick_id", "back.symbol", "back.line"))


def write_tick_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Signal ticks with a timestamp, written back as tick text lines and read back."""
    out = out_dir or run_dir(spark, "tick_lines_text")
    rows = signal_ticks(spark, data_dir).where(F.col("ts").isNotNull())
    return write_lines_and_read_back(spark, rows, out).select("tick_id", "line")


def inject_and_rescrub(ticks: DataFrame, seed: int = 0, p: float = sy.NOISE_P) -> DataFrame:
    """Corrupt parsed ticks field by field, render them as lines and scrub them again.

    ``ticks`` needs tick_id, symbol, file_path, line_no, ts_text, price and
    units.  Returns the rows with truth flags and the new noise_reason.
    """
    noisy = sy.render_lines(sy.inject_noise(ticks, seed, p))
    truth = ["ts_injected", "price_injected", "units_injected"]
    rescrubbed = tk.classify_ticks(noisy.select("tick_id", "symbol", "file_path", "line_no", "line", *truth))
    return rescrubbed.select("tick_id", "noise_reason", *truth)


def recovery_scores(judged: DataFrame) -> DataFrame:
    """Per corrupted field: rows, injected rows and injected rows the scrub flagged."""
    caught = F.col("noise_reason").isNotNull()
    per_field = judged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"{f}_injected")).alias(f"{f}_n") for f in ("ts", "price", "units")],
        *[F.count_if(F.col(f"{f}_injected") & caught).alias(f"{f}_c") for f in ("ts", "price", "units")])
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col("n_rows").alias("n_rows"),
                              F.col(f"{f}_n").alias("n_injected"), F.col(f"{f}_c").alias("n_caught"))
                     for f in ("ts", "price", "units")])
    return per_field.select(F.explode(rows).alias("r")).select("r.*")


def inject_tick_noise(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How well the scrub recovers noise injected into the signal ticks, per field."""
    clean = sy.timestamp_text(signal_ticks(spark, data_dir))
    return recovery_scores(inject_and_rescrub(clean.drop("line"), seed))


def tick_synthesis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   seed: int = 0) -> DataFrame:
    """A noisy synthetic feed as large as the tick table, written as tick lines.

    The row count and start time come from the tick table; the ticks are
    generated, corrupted field by field, rendered and written under
    ``out_dir``.  Returns the written lines with their truth flags.
    """
    out = out_dir or run_dir(spark, "tick_synthesis")
    lines = _lines(spark, data_dir)
    parsed = tk.parse_ticks(tk.clean_lines(lines))
    size = parsed.agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("start")).first()
    start = str(size["start"] or "2024-01-02 09:30:00")
    ticks = sy.generate_ticks(spark, int(size["n"]), start, seed)
    noisy = sy.render_lines(sy.inject_noise(sy.timestamp_text(ticks, None), seed))
    noisy.select("line").write.text(out)
    return noisy.select("tick_id", "ts", "line", "ts_injected", "price_injected", "units_injected")
