"""What posts naming a company say about its price: jobs over ``post_lines`` and ``daily_closes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.patterns import COMPANY_TERMS
from tessera.operators import attention as at
from tessera.operators import naive_bayes as nb
from tessera.operators import posts as ps
from tessera.operators import returns as rt
from tessera.operators import sentiment as sn
from tessera.operators.joins import broadcast_if_small
from tessera.operators.words import remove_stopwords
from tessera.plans.prices import INDEX_SYMBOL
from tessera.session import cut_lineage, run_dir
from tessera.sources.tables import read_table

# Count feature of each tracked company.
COMPANY_COUNTS = {"IBM": "tf_ibm", "MSFT": "tf_ms", "NVDA": "tf_nv", "SBUX": "tf_sbx", "YHOO": "tf_yh"}
TRAIN_UNTIL = "2024-09-01"
LAGS = 5
UP, DOWN = "up", "down"

_POST_COUNTS_SQL = """
counted AS (
  SELECT line_id, day AS date, polarity, unnest([
    {'symbol': 'IBM', 'n': regexp_matches(lower(text), 'ibm')},
    {'symbol': 'MSFT', 'n': regexp_matches(lower(text), 'microsoft|msft')},
    {'symbol': 'NVDA', 'n': regexp_matches(lower(text), 'nvidia|nvda')},
    {'symbol': 'SBUX', 'n': regexp_matches(lower(text), 'starbucks|sbux')},
    {'symbol': 'YHOO', 'n': regexp_matches(lower(text), 'yahoo|yhoo')}]) AS named
  FROM dated WHERE datetime IS NOT NULL AND day IS NOT NULL
)"""


def _sentiment_lag_sql() -> str:
    from tessera.plans import posts, prices
    labelled = posts.SENTIMENT_SHARES_SQL.rsplit(", shares_input AS", 1)[0]
    dated = posts._DATED_SQL.replace("FROM english", "FROM labelled")
    return f"""{labelled}, {dated}, {_POST_COUNTS_SQL}, {prices._RETURNS_SQL},
daily_scores AS (SELECT named.symbol AS symbol, date, avg(polarity) AS score FROM counted WHERE named.n GROUP BY ALL),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM calendar),
pairs AS (
  SELECT s.symbol, l.lag, s.score, r.ret
  FROM daily_scores s JOIN days d USING (date) CROSS JOIN (SELECT unnest(range(0, {LAGS + 1})) AS lag) l
  JOIN days e ON e.i = d.i + l.lag JOIN returns r ON r.symbol = s.symbol AND r.date = e.date WHERE r.ret IS NOT NULL),
wanted AS (SELECT unnest(['IBM', 'MSFT', 'NVDA', 'SBUX', 'YHOO']) AS symbol, lag FROM (SELECT unnest(range(0, {LAGS + 1})) AS lag))
SELECT w.symbol, CAST(w.lag AS INTEGER) AS lag, count(p.ret) AS n,
       CASE WHEN count(p.ret) > 1 AND min(p.score) < max(p.score) AND min(p.ret) < max(p.ret) THEN corr(p.score, p.ret) END AS corr
FROM wanted w LEFT JOIN pairs p ON p.symbol = w.symbol AND p.lag = w.lag GROUP BY 1, 2"""


# Correlation of each company's daily sentiment with its return on the same and the next trading days.
SENTIMENT_RETURN_LAG_SQL = _sentiment_lag_sql()


def _attention_sql() -> str:
    from tessera.plans import posts, prices
    return f"""WITH daily AS ({posts.DAILY_FEATURES_SQL}), {prices._RETURNS_SQL},
beta AS ({prices.BENCHMARK_BETA_SQL}),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM calendar),
named AS (
  SELECT date, unnest([{{'symbol': 'IBM', 'n': tf_ibm}}, {{'symbol': 'MSFT', 'n': tf_ms}}, {{'symbol': 'NVDA', 'n': tf_nv}},
                       {{'symbol': 'SBUX', 'n': tf_sbx}}, {{'symbol': 'YHOO', 'n': tf_yh}}]) AS c FROM daily),
wanted AS (SELECT unnest(['IBM', 'MSFT', 'NVDA', 'SBUX', 'YHOO']) AS symbol),
attention AS (
  SELECT w.symbol, d.i, coalesce(n.c.n, 0) AS n
  FROM days d CROSS JOIN wanted w LEFT JOIN named n ON n.date = d.date AND n.c.symbol = w.symbol),
events AS (
  SELECT a.symbol, a.i FROM attention a JOIN attention b ON b.symbol = a.symbol AND b.i BETWEEN a.i - 20 AND a.i - 1
  GROUP BY a.symbol, a.i, a.n HAVING count(*) = 20 AND a.n - avg(b.n) - 2 * stddev_pop(b.n) > 1e-9),
abnormal AS (
  SELECT r.symbol, d.i, r.ret - b.alpha - b.beta * m.ret AS ar
  FROM returns r JOIN beta b USING (symbol) JOIN returns m ON m.symbol = 'MKTX' AND m.date = r.date JOIN days d ON d.date = r.date),
around AS (
  SELECT w.symbol, o.lag, count(a.ar) AS n, avg(a.ar) AS mean_ar,
         CASE WHEN min(a.ar) < max(a.ar) THEN avg(a.ar) / (stddev_samp(a.ar) / sqrt(count(a.ar))) END AS t_stat
  FROM wanted w CROSS JOIN (SELECT unnest(range(-5, 6)) AS lag) o LEFT JOIN events e ON e.symbol = w.symbol
  LEFT JOIN abnormal a ON a.symbol = w.symbol AND a.i = e.i + o.lag GROUP BY ALL)
SELECT symbol, CAST(lag AS INTEGER) AS "offset", n, mean_ar, t_stat,
       sum(coalesce(mean_ar, 0)) OVER (PARTITION BY symbol ORDER BY lag) AS car FROM around"""


# Mean returns beyond the market around days on which posts name a company unusually often.
ATTENTION_STUDY_SQL = _attention_sql()


def _mention_weights_sql() -> str:
    from tessera.plans import posts
    return f"""WITH daily AS ({posts.DAILY_MENTIONS_SQL}),
tracked AS (SELECT unnest(['IBM', 'MSFT', 'NVDA', 'SBUX', 'YHOO', 'MKTX']) AS symbol,
                   unnest(['ibm', 'microsoft', 'nvidia', 'starbucks', 'yahoo', NULL]) AS term),
months AS (SELECT DISTINCT date_trunc('month', trade_date) AS month FROM daily_closes),
priced AS (
  SELECT m.month, t.symbol, t.term,
         (SELECT arg_max(adj_close, trade_date) FROM daily_closes c
          WHERE c.symbol = t.symbol AND c.trade_date < m.month + INTERVAL 1 MONTH) AS price,
         (SELECT arg_max(adj_close, trade_date) FROM daily_closes c WHERE c.symbol = t.symbol AND c.trade_date < m.month) AS before,
         (SELECT coalesce(sum(mentions), 0) FROM daily d
          WHERE d.term = t.term AND d.date < m.month AND d.date >= m.month - INTERVAL 1 MONTH) AS n
  FROM months m CROSS JOIN tracked t WHERE m.month > (SELECT min(month) FROM months)),
shares AS (
  SELECT *, price / before - 1 AS ret, coalesce(n / nullif(sum(n) FILTER (WHERE term IS NOT NULL) OVER (PARTITION BY month), 0), 0.2) AS w
  FROM priced),
monthly AS (
  SELECT month, list({{'symbol': symbol, 'weight': w}} ORDER BY symbol) FILTER (WHERE term IS NOT NULL) AS weights,
         CASE WHEN count(*) FILTER (WHERE term IS NOT NULL AND w > 0 AND ret IS NULL) = 0
              THEN sum(w * ret) FILTER (WHERE term IS NOT NULL AND w > 0) END AS mention_ret,
         CASE WHEN count(*) FILTER (WHERE term IS NOT NULL AND ret IS NULL) = 0
              THEN sum(0.2 * ret) FILTER (WHERE term IS NOT NULL) END AS equal_ret,
         max(ret) FILTER (WHERE term IS NULL) AS market_ret
  FROM shares GROUP BY month)
SELECT CAST(month AS DATE) AS month, weights, mention_ret, equal_ret, market_ret,
       coalesce(product(1 + mention_ret) OVER (ORDER BY month), 1) AS mention_value FROM monthly"""


# Monthly return of the tracked companies weighted by last month's mentions, beside equal weights and the index.
MENTION_WEIGHTS_SQL = _mention_weights_sql()


def by_company(posts: DataFrame) -> DataFrame:
    """Each dated post once for every tracked company that it names, with ``symbol``."""
    counted = ps.entity_term_counts(ps.post_dates(posts)).where(F.col("date").isNotNull())
    named = F.array_compact(F.array(*(F.when(F.col(n) > 0, s) for s, n in COMPANY_COUNTS.items())))
    return counted.withColumn("symbol", F.explode(named)).drop(*COMPANY_COUNTS.values())


def _company_returns(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Trading calendar, and the daily returns of the tracked companies."""
    closes = read_table(spark, data_dir, "daily_closes")
    returns = rt.log_returns(closes).where(F.col("symbol").isin(list(COMPANY_COUNTS)))
    return rt.trading_calendar(closes), cut_lineage(returns, "company_returns")


def price_direction_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               until: str = TRAIN_UNTIL) -> DataFrame:
    """Does a company's price rise on the day of a post naming it?  Naive Bayes on the post's words.

    Posts before ``until`` train one model per company; later posts are scored.
    Writes ``model`` (per company, word and class its probability) and
    ``accuracy`` (per company, on the scored posts).
    """
    out = out_dir or run_dir(spark, "price_direction")
    _, returns = _company_returns(spark, data_dir)
    posts = ps.filter_posts(read_table(spark, data_dir, "post_lines")).select("line_id", "text", "created_at")
    named = by_company(posts).join(broadcast_if_small(returns.where("ret is not null")), ["symbol", "date"])
    words = remove_stopwords(ps.clean_keep_entities(named), read_table(spark, data_dir, "stop_words"))
    labelled = cut_lineage(words.select("symbol", "line_id", "date", F.when(F.col("ret") > 0, UP).otherwise(DOWN).alias("label"), "tokens"),
                           "labelled_posts")
    early = F.col("date") < F.lit(until).cast("date")
    nb.train_word_model(labelled.where(early), (UP, DOWN)).write.parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    nb.score_texts(labelled.where(~early), model, (UP, DOWN), "line_id").select(
        "symbol", "line_id", "label", "log_odds", "predicted").write.parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy")
                                 ).write.parquet(f"{out}/accuracy")
    return scored


def lagged_correlation(scores: DataFrame, returns: DataFrame, calendar: DataFrame, symbols: list[str], lags: int = LAGS) -> DataFrame:
    """(symbol, lag, n, corr) of daily scores with the return ``lag`` entries later in the trading calendar.

    Scores off the calendar and pairs without a return are left out.  ``corr``
    is NULL with fewer than two pairs or where either side is constant.
    """
    spark = scores.sparkSession
    wanted = spark.range(lags + 1).select(F.explode(F.array(*map(F.lit, symbols))).alias("symbol"), F.col("id").cast("int").alias("lag"))
    # One row per trading day, and one per company and day.
    days = broadcast_if_small(calendar)
    later = returns.where("ret is not null").join(days, "date").select("symbol", F.col("day_idx").alias("_at"), "ret")
    pairs = (scores.join(days, "date").withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags))))
             .withColumn("_at", F.col("day_idx") + F.col("lag")).join(later, ["symbol", "_at"]))
    varies = (F.min("score") < F.max("score")) & (F.min("ret") < F.max("ret"))
    corr = F.try_divide(F.covar_pop("score", "ret"), F.stddev_pop("score") * F.stddev_pop("ret"))
    found = pairs.groupBy("symbol", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))
    return wanted.join(found, ["symbol", "lag"], "left").select("symbol", "lag", F.coalesce("n", F.lit(0)).alias("n"), "corr")


def sentiment_return_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the sentiment of posts naming a company go with its return, that day or up to five trading days later?"""
    calendar, returns = _company_returns(spark, data_dir)
    posts = cut_lineage(ps.filter_posts(read_table(spark, data_dir, "post_lines")).select(
        "line_id", "file_path", "line_no", "text", "created_at", "retweet_count"), "english_posts")
    labelled = sn.label_sentiment(ps.dedupe_reposts(posts), read_table(spark, data_dir, "lexicon"))
    scores = by_company(labelled).groupBy("symbol", "date").agg(F.avg("polarity").alias("score"))
    return lagged_correlation(scores, returns, calendar, list(COMPANY_COUNTS))


def attention_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a company's price moves, beyond the market, around days on which posts name it unusually often."""
    closes = read_table(spark, data_dir, "daily_closes")
    calendar = cut_lineage(rt.trading_calendar(closes), "calendar")
    daily = ps.daily_post_features(ps.post_features(ps.filter_posts(read_table(spark, data_dir, "post_lines"))))
    counts = F.array(*(F.struct(F.lit(s).alias("symbol"), F.coalesce(n, F.lit(0)).alias("mentions")) for s, n in COMPANY_COUNTS.items()))
    attention = calendar.join(daily, "date", "left").select("day_idx", F.inline(counts))
    returns = cut_lineage(rt.log_returns(closes).where(F.col("symbol").isin([*COMPANY_COUNTS, INDEX_SYMBOL])), "company_returns")
    abnormal = at.abnormal_returns(returns, INDEX_SYMBOL).join(calendar, "date")
    return at.event_study(at.attention_events(attention), abnormal, list(COMPANY_COUNTS))


def mention_weighted_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does it pay to hold the companies that were named most last month?  Against equal weights and the index."""
    closes = read_table(spark, data_dir, "daily_closes")
    symbols = sorted(COMPANY_COUNTS)
    daily = ps.daily_mentions(ps.filter_posts(read_table(spark, data_dir, "post_lines")))
    symbol = F.create_map(*(F.lit(x) for pair in COMPANY_TERMS for x in pair))[F.col("term")]
    mentions = daily.groupBy(F.trunc("date", "month").alias("month"), symbol.alias("symbol")).agg(F.sum("mentions").alias("mentions"))
    traded = closes.select(F.trunc("trade_date", "month").alias("month")).distinct()
    later = traded.join(traded.agg(F.min("month").alias("first")), F.col("month") > F.col("first")).select("month")
    returns = at.monthly_returns(closes, [*symbols, INDEX_SYMBOL]).join(later, "month", "left_semi")
    return at.mention_weighted_returns(returns, mentions, symbols, INDEX_SYMBOL)
