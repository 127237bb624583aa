"""Price and regression jobs over ``daily_closes`` (and ``post_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import posts as ps
from tessera.operators import regression as rg
from tessera.operators import returns as rt
from tessera.session import cut_lineage, run_dir
from tessera.sources import prices as pr
from tessera.sources.archive import parse_posts
from tessera.sources.tables import read_table
from tessera.sources.text_files import read_json_archive

INDEX_SYMBOL = "MKTX"
PANEL_SYMBOLS = ["IBM", "MSFT", "NVDA", "SBUX", "YHOO", "MKTX"]
FULL_MODEL = ["n_tweets", "tf_ibm", "n_mentions", "n_hashtags", "n_puncts", "n_exclamations",
              "n_questions", "n_alnum", "n_money"]
HOLDOUT_CUTOFF = "2024-09-01"
# Daily mention feature and close column of each tracked company.
COMPANY_PAIRS = [("IBM", "tf_ibm", "close_ibm"), ("MSFT", "tf_ms", "close_msft"),
                 ("NVDA", "tf_nv", "close_nvda"), ("SBUX", "tf_sbx", "close_sbux"),
                 ("YHOO", "tf_yh", "close_yhoo")]


# Standard SQL statements of the price queries over ``daily_closes``; they
# serve as test oracles of the Spark plans.
_RETURNS_SQL = """
closes AS (SELECT DISTINCT symbol, trade_date, adj_close FROM daily_closes),
calendar AS (SELECT DISTINCT trade_date AS date FROM daily_closes),
firsts AS (SELECT symbol, min(trade_date) AS first_date FROM closes GROUP BY symbol),
filled AS (
  SELECT f.symbol, c.date, x.adj_close
  FROM firsts f JOIN calendar c ON c.date >= f.first_date
  LEFT JOIN closes x ON x.symbol = f.symbol AND x.trade_date = c.date
), returns AS (
  SELECT symbol, date, ln(adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date)) AS ret
  FROM filled
)"""

# Daily log returns on the trading calendar.
LOG_RETURNS_SQL = f"WITH {_RETURNS_SQL} SELECT symbol, date, ret FROM returns"

# Count of returns and annualized mean return per symbol.
ANNUALIZED_RETURNS_SQL = f"""WITH {_RETURNS_SQL}
SELECT symbol, count(ret) AS n_returns, avg(ret) * 252 AS mu FROM returns GROUP BY symbol"""

# Adjusted closes over each symbol's first adjusted close.
REBASED_PRICES_SQL = """WITH closes AS (SELECT DISTINCT symbol, trade_date, adj_close FROM daily_closes)
SELECT symbol, trade_date AS date,
       adj_close / first_value(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS rebased
FROM closes"""

# Closes of the five tracked symbols, one row per date.
WIDE_CLOSES_SQL = """WITH closes AS (
  SELECT DISTINCT symbol, trade_date, close FROM daily_closes
  WHERE symbol IN ('IBM', 'MSFT', 'NVDA', 'SBUX', 'YHOO'))
SELECT trade_date AS date,
       max(close) FILTER (WHERE symbol = 'IBM') AS close_ibm,
       max(close) FILTER (WHERE symbol = 'MSFT') AS close_msft,
       max(close) FILTER (WHERE symbol = 'NVDA') AS close_nvda,
       max(close) FILTER (WHERE symbol = 'SBUX') AS close_sbux,
       max(close) FILTER (WHERE symbol = 'YHOO') AS close_yhoo
FROM closes GROUP BY trade_date"""

# Adjusted closes of six symbols on every trading date from 2024-02-01 to 2024-11-29.
PRICE_PANEL_SQL = """WITH dates AS (
  SELECT DISTINCT trade_date AS date FROM daily_closes
  WHERE trade_date BETWEEN DATE '2024-02-01' AND DATE '2024-11-29'),
symbols AS (SELECT unnest(['IBM', 'MSFT', 'NVDA', 'SBUX', 'YHOO', 'MKTX']) AS symbol),
closes AS (SELECT DISTINCT symbol, trade_date, adj_close FROM daily_closes)
SELECT d.date, s.symbol, c.adj_close
FROM dates d CROSS JOIN symbols s
LEFT JOIN closes c ON c.symbol = s.symbol AND c.trade_date = d.date"""

# Alpha and beta of each symbol's returns on the index's returns.
BENCHMARK_BETA_SQL = f"""WITH {_RETURNS_SQL},
idx AS (SELECT date, ret AS x FROM returns WHERE symbol = 'MKTX')
SELECT r.symbol, count(*) FILTER (WHERE r.ret IS NOT NULL AND i.x IS NOT NULL) AS n,
       regr_intercept(r.ret, i.x) AS alpha, regr_slope(r.ret, i.x) AS beta
FROM returns r LEFT JOIN idx i USING (date) WHERE r.symbol <> 'MKTX' GROUP BY r.symbol"""


# Daily post features joined to the five tracked closes, complete days only.
def _model_frame_sql() -> str:
    from tessera.plans.posts import DAILY_FEATURES_SQL
    return f"""daily AS ({DAILY_FEATURES_SQL}),
wide AS ({WIDE_CLOSES_SQL}),
frame AS (
  SELECT d.*, w.close_ibm, w.close_msft, w.close_nvda, w.close_sbux, w.close_yhoo
  FROM daily d JOIN wide w USING (date)
  WHERE COLUMNS(*) IS NOT NULL
)"""


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_closes")


def read_prices_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trading date with the five tracked closes."""
    return pr.read_prices_wide(_closes(spark, data_dir))


def price_panel(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                start: str = "2024-02-01", end: str = "2024-11-29") -> DataFrame:
    """Date-aligned adjusted closes of chosen symbols over a date range."""
    panel = pr.price_panel(_closes(spark, data_dir), symbols or PANEL_SYMBOLS, start, end)
    return panel.select("date", "symbol", "adj_close")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log returns of adjusted closes on the trading calendar."""
    return rt.log_returns(_closes(spark, data_dir))


def rebase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rebase_prices(_closes(spark, data_dir))


def annualized_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: count of returns and mean return times 252."""
    return rt.annualized_returns(rt.log_returns(_closes(spark, data_dir)))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: alpha and beta of its returns on the index's returns."""
    return rt.benchmark_beta(rt.log_returns(_closes(spark, data_dir)), INDEX_SYMBOL)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily post features joined to tracked closes; only complete days kept."""
    posts = ps.filter_posts(read_table(spark, data_dir, "post_lines"))
    daily = ps.daily_post_features(ps.post_features(posts))
    wide = pr.read_prices_wide(_closes(spark, data_dir))
    return daily.join(wide, "date").dropna()


def join_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_frame(spark, data_dir)


def time_split(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Each model-frame day marked train (before the cutoff) or test."""
    frame = model_frame(spark, data_dir)
    split = F.when(F.col("date") < F.lit(cutoff).cast("date"), "train").otherwise("test")
    return frame.select("date", split.alias("split"))


def _fit_rows(spark: SparkSession, model: str, fit: rg.OlsFit) -> list[tuple]:
    return [(model, t, float(c), fit.n) for t, c in zip(fit.terms, fit.coefficients)]


def fit_prices_on_posts(spark: SparkSession, lines: DataFrame, closes: DataFrame, out: str) -> DataFrame:
    """Least squares of IBM's close on daily post features ('full') and on tf_ibm alone.

    Writes the corrupt archive lines, the per-post feature table and the
    daily model frame, then fits both models from the stored frame.  The parsed
    lines are stored first, so that each line is read and parsed once.
    """
    records = cut_lineage(parse_posts(lines).drop("line"), "post_records")
    records.where(F.col("corrupt_record").isNotNull()).select(
        "line_id", "file_path", "line_no", "corrupt_record").write.parquet(
        f"{out}/corrupt_records")
    ps.post_features(ps.posts_of_records(records)).write.parquet(f"{out}/post_features")
    features = spark.read.parquet(f"{out}/post_features")
    daily = ps.daily_post_features(features)
    frame = daily.join(pr.read_prices_wide(closes), "date").dropna()
    frame.write.parquet(f"{out}/model_frame")
    stored = spark.read.parquet(f"{out}/model_frame")
    rows = (_fit_rows(spark, "full", rg.fit_ols(stored, "close_ibm", FULL_MODEL))
            + _fit_rows(spark, "tf_ibm", rg.fit_ols(stored, "close_ibm", ["tf_ibm"])))
    return spark.createDataFrame(rows, "model string, term string, coefficient double, n_days bigint")


def posts_price_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least squares of IBM's close on daily post features, from the stored tables."""
    return fit_prices_on_posts(spark, read_table(spark, data_dir, "post_lines"), _closes(spark, data_dir),
                               out_dir or run_dir(spark, "posts_price_regression"))


def price_regression_from_files(spark: SparkSession, archive: str, prices: str, out_dir: str | None = None) -> DataFrame:
    """The same regression from a folder of compressed JSON-lines files and a headed CSV of daily closes."""
    return fit_prices_on_posts(spark, read_json_archive(spark, archive), pr.read_prices_csv(spark, prices),
                               out_dir or run_dir(spark, "price_regression_from_files"))


def mentions_price_regression(spark: SparkSession, data_dir: str, term: str = "ibm",
                              symbol: str = "IBM") -> DataFrame:
    """Least squares of the daily close on the daily count of posts mentioning the company."""
    posts = ps.filter_posts(read_table(spark, data_dir, "post_lines"))
    counts = ps.daily_mentions(posts, [term]).where(F.col("term") == term)
    closes = (pr.distinct_closes(_closes(spark, data_dir))
              .where((F.col("symbol") == symbol) & F.col("close").isNotNull())
              .select(F.col("trade_date").alias("date"), "close"))
    joined = counts.join(closes, "date")
    return rg.simple_ols(joined, "close", "mentions").select(
        F.col("n").alias("n_days"), "slope", "intercept", "r2")


def close_on_mentions_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked company: least squares of its close on its daily hit count."""
    frame = model_frame(spark, data_dir)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(s).alias("symbol"), F.col(x).cast("double").alias("x"), F.col(y).alias("y"))
        for s, x, y in COMPANY_PAIRS]))
    long = frame.select(pairs.alias("p")).select("p.*")
    return rg.simple_ols(long, "y", "x", ["symbol"])


def evaluate_holdout(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Fit the full model before the cutoff and score it on the days after."""
    frame = model_frame(spark, data_dir).cache()
    is_train = F.col("date") < F.lit(cutoff).cast("date")
    train, test = frame.where(is_train), frame.where(~is_train)
    fit = rg.fit_ols(train, "close_ibm", FULL_MODEL)
    if fit.n == 0:
        scores = test.agg(F.count(F.lit(1)).alias("n_test")).select(
            "n_test", F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("r2"))
    else:
        scores = rg.holdout_scores(test, "close_ibm", fit.predict())
        scores = scores.select("n_test",
                               F.when(F.col("n_test") > 0, F.col("rmse")).alias("rmse"), "r2")
    result = scores.select(F.lit(fit.n).cast("bigint").alias("n_train"), "n_test", "rmse", "r2")
    return result




# Daily post features joined to the five tracked closes, complete days only.
MODEL_FRAME_SQL = f"WITH {_model_frame_sql()} SELECT * FROM frame"

# Each model-frame day marked train (before 2024-09-01) or test.
TIME_SPLIT_SQL = f"""WITH {_model_frame_sql()}
SELECT date, CASE WHEN date < DATE '2024-09-01' THEN 'train' ELSE 'test' END AS split FROM frame"""

# Per tracked company: least squares of its close on its daily hit count.
CLOSE_ON_MENTIONS_SQL = f"""WITH {_model_frame_sql()},
pairs AS (
  SELECT 'IBM' AS symbol, CAST(tf_ibm AS DOUBLE) AS x, close_ibm AS y FROM frame UNION ALL
  SELECT 'MSFT', CAST(tf_ms AS DOUBLE), close_msft FROM frame UNION ALL
  SELECT 'NVDA', CAST(tf_nv AS DOUBLE), close_nvda FROM frame UNION ALL
  SELECT 'SBUX', CAST(tf_sbx AS DOUBLE), close_sbux FROM frame UNION ALL
  SELECT 'YHOO', CAST(tf_yh AS DOUBLE), close_yhoo FROM frame)
SELECT symbol, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM pairs GROUP BY symbol"""
