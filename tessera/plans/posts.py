"""Post jobs over a data folder holding ``post_lines`` (and ``lexicon``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.patterns import COMPANY_TERMS
from tessera.operators import posts as ps
from tessera.operators import sentiment as sn
from tessera.sources import archive as ar
from tessera.session import cut_lineage, run_dir
from tessera.sources.tables import read_table
from tessera.sources.versions import publish_table

USER_TYPE = ("struct<id_str:string,favourites_count:bigint,followers_count:bigint,"
             "friends_count:bigint,verified:boolean,follow_request_sent:boolean>")


# Standard SQL statements of the post queries over ``post_lines``; they serve
# as test oracles of the Spark plans.
_RECORDS_SQL = r"""
visible AS (
  SELECT * FROM post_lines
  WHERE NOT (regexp_extract(file_path, '[^/]*$') LIKE '.%' OR regexp_extract(file_path, '[^/]*$') LIKE '\_%' ESCAPE '\')
), records AS (
  SELECT line_id, file_path, line_no, line,
         CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM visible
 ), objects AS (
  SELECT line_id, file_path, line_no, CASE WHEN is_object THEN line END AS obj FROM records
), english AS (
  SELECT line_id, file_path, line_no,
         json_extract_string(obj, '$.id_str') AS status_id,
         json_extract_string(obj, '$.created_at') AS created_at,
         json_extract_string(obj, '$.text') AS text,
         TRY_CAST(json_extract_string(obj, '$.retweet_count') AS BIGINT) AS retweet_count
  FROM objects
  WHERE obj IS NOT NULL AND NOT list_contains(json_keys(obj), 'delete')
    AND list_contains(json_keys(obj), 'lang') AND json_extract_string(obj, '$.lang') = 'en'
)"""

_COUNTS_SQL = r"""
counted AS (
  SELECT *,
    CAST(len(regexp_extract_all(lower(coalesce(text, '')), 'microsoft|msft')) AS INT) AS tf_ms,
    CAST(len(regexp_extract_all(lower(coalesce(text, '')), 'ibm')) AS INT) AS tf_ibm,
    CAST(len(regexp_extract_all(lower(coalesce(text, '')), 'starbucks|sbux')) AS INT) AS tf_sbx,
    CAST(len(regexp_extract_all(lower(coalesce(text, '')), 'nvidia|nvda')) AS INT) AS tf_nv,
    CAST(len(regexp_extract_all(lower(coalesce(text, '')), 'yahoo|yhoo')) AS INT) AS tf_yh,
    CAST(len(regexp_extract_all(coalesce(text, ''), '@[\p{L}\p{N}_]+')) AS INT) AS n_mentions,
    CAST(len(regexp_extract_all(coalesce(text, ''), '#[\p{L}\p{N}_]+')) AS INT) AS n_hashtags,
    CAST(len(regexp_extract_all(coalesce(text, ''), '[!-/:-@\[-`{-~]')) AS INT) AS n_puncts,
    CAST(len(regexp_extract_all(coalesce(text, ''), '!')) AS INT) AS n_exclamations,
    CAST(len(regexp_extract_all(coalesce(text, ''), '\?')) AS INT) AS n_questions,
    CAST(len(regexp_extract_all(replace(coalesce(text, ''), 'RT', ''), '[\p{L}\p{N}_]')) AS INT) AS n_alnum,
    CAST(len(regexp_extract_all(replace(coalesce(text, ''), 'RT', ''), '\$?\p{Nd}+\.?\p{Nd}{1,2}')) AS INT)
      AS n_money
  FROM dated
)"""

_DATED_SQL = r"""
dated AS (
  SELECT *,
    try_strptime(regexp_replace(created_at, '^[A-Za-z]+ +', ''), '%b %d %H:%M:%S %z %Y') AS datetime,
    CAST(try_strptime(regexp_replace(regexp_replace(created_at, '^[A-Za-z]+ +', ''), ' [+-][0-9]{4} ', ' '),
                      '%b %d %H:%M:%S %Y') AS DATE) AS day
  FROM english
)"""

_CLEAN_SQL = r"""
cleaned AS (
  SELECT *, trim(regexp_replace(
           regexp_replace(lower(text), '@[a-z0-9]+|[^0-9a-z \t]|[\p{L}\p{N}_]+://[^\s\p{Z}]+', ' ', 'g'),
           '[ \t]+', ' ', 'g')) AS clean_text
  FROM dated
)"""

# English posts: line and post id.
ENGLISH_POSTS_SQL = f"WITH {_RECORDS_SQL} SELECT line_id, status_id FROM english"

# Archive files read by the post jobs, with their line counts.
ARCHIVE_FILES_SQL = r"""SELECT file_path, count(*) AS n_lines FROM post_lines
WHERE regexp_extract(file_path, '[^/]*$') LIKE '%.json.bz2'
  AND NOT (regexp_extract(file_path, '[^/]*$') LIKE '.%' OR regexp_extract(file_path, '[^/]*$') LIKE '\_%' ESCAPE '\')
GROUP BY file_path"""

# Instant and own-offset day of every English post.
POST_DATES_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}
SELECT line_id, timezone('UTC', datetime) AS datetime, CASE WHEN datetime IS NOT NULL THEN day END AS date FROM dated"""

# Per English post, case-blind hits of the five tracked companies.
ENTITY_COUNTS_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}, {_COUNTS_SQL}
SELECT line_id, tf_ms, tf_ibm, tf_sbx, tf_nv, tf_yh FROM counted"""

# Per English post, mention and hashtag markers.
MARKER_COUNTS_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}, {_COUNTS_SQL}
SELECT line_id, n_mentions, n_hashtags FROM counted"""

# Per English post, ASCII punctuation, exclamation and question marks.
PUNCTUATION_COUNTS_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}, {_COUNTS_SQL}
SELECT line_id, n_puncts, n_exclamations, n_questions FROM counted"""

# Per English post, word characters and money amounts after removing 'RT'.
ALNUM_MONEY_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}, {_COUNTS_SQL}
SELECT line_id, n_alnum, n_money FROM counted"""

# Per day: distinct English posts and the sums of the twelve counts.
DAILY_FEATURES_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}, {_COUNTS_SQL}
SELECT day AS date, count(DISTINCT status_id) AS n_tweets,
       sum(tf_ms)::BIGINT AS tf_ms, sum(tf_ibm)::BIGINT AS tf_ibm, sum(tf_sbx)::BIGINT AS tf_sbx,
       sum(tf_nv)::BIGINT AS tf_nv, sum(tf_yh)::BIGINT AS tf_yh, sum(n_mentions)::BIGINT AS n_mentions,
       sum(n_hashtags)::BIGINT AS n_hashtags, sum(n_puncts)::BIGINT AS n_puncts,
       sum(n_exclamations)::BIGINT AS n_exclamations, sum(n_questions)::BIGINT AS n_questions,
       sum(n_alnum)::BIGINT AS n_alnum, sum(n_money)::BIGINT AS n_money
FROM counted WHERE datetime IS NOT NULL AND day IS NOT NULL GROUP BY day"""

# Cleaned text of every English post.
CLEAN_TEXT_SQL = f"WITH {_RECORDS_SQL}, {_DATED_SQL}, {_CLEAN_SQL} SELECT line_id, clean_text FROM cleaned"

# Whether each English post's cleaned text mentions 'ibm'.
MENTIONS_IBM_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}, {_CLEAN_SQL}
SELECT line_id, CAST(coalesce(contains(clean_text, 'ibm'), false) AS INT) AS mention FROM cleaned"""

# Per day and tracked company term, posts whose cleaned text mentions it.
DAILY_MENTIONS_SQL = f"""WITH {_RECORDS_SQL}, {_DATED_SQL}, {_CLEAN_SQL},
terms AS (SELECT unnest(['ibm', 'microsoft', 'starbucks', 'nvidia', 'yahoo']) AS term)
SELECT c.day AS date, t.term, count(*) FILTER (WHERE contains(c.clean_text, t.term)) AS mentions
FROM cleaned c CROSS JOIN terms t WHERE c.datetime IS NOT NULL AND c.day IS NOT NULL
GROUP BY c.day, t.term"""

# Each post once with its last delivery, without posts that have a delete notice.
CURRENT_POSTS_SQL = f"""WITH {_RECORDS_SQL},
found AS (SELECT * FROM objects WHERE obj IS NOT NULL),
notices AS (SELECT json_extract_string(obj, '$.delete.status.id_str') AS id FROM found WHERE list_contains(json_keys(obj), 'delete')),
deliveries AS (
  SELECT *, json_extract_string(obj, '$.id_str') AS status_id, json_extract_string(obj, '$.created_at') AS created_at
  FROM found WHERE NOT list_contains(json_keys(obj), 'delete')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY file_path DESC, line_no DESC, line_id DESC) AS nth,
         count(*) OVER (PARTITION BY status_id) AS n_deliveries
  FROM deliveries WHERE status_id IS NOT NULL),
{_DATED_SQL.replace("FROM english", "FROM ranked")}
SELECT status_id, line_id, CASE WHEN datetime IS NOT NULL THEN day END AS date, json_extract_string(obj, '$.text') AS text,
       json_extract_string(obj, '$.lang') AS lang, TRY_CAST(json_extract_string(obj, '$.favorite_count') AS BIGINT) AS favorite_count,
       TRY_CAST(json_extract_string(obj, '$.retweet_count') AS BIGINT) AS retweet_count, n_deliveries
FROM dated WHERE nth = 1 AND status_id NOT IN (SELECT id FROM notices WHERE id IS NOT NULL)"""

# English posts left after dropping retweeted posts whose text appeared earlier.
DEDUPED_POSTS_SQL = f"""WITH {_RECORDS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY file_path, line_no, line_id) AS copy_no FROM english)
SELECT line_id, status_id, text FROM ranked
WHERE coalesce(retweet_count, 0) <= 0 OR text IS NULL OR copy_no = 1"""


# Tokens of every English post joined to the lexicon: mean polarity and label.
_LABELLED_SQL = r"""
post_tokens AS (
  SELECT line_id, unnest(regexp_extract_all(lower(text),
           '[^\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}\x{21}-\x{5F}\x{7B}-\x{7D}]+')) AS term
  FROM english
), scores AS (
  SELECT t.line_id, avg(l.polarity) AS polarity FROM post_tokens t JOIN lexicon l USING (term)
  GROUP BY t.line_id
), labelled AS (
  SELECT e.*, round(coalesce(s.polarity, 0), 6) AS polarity,
         CASE WHEN round(coalesce(s.polarity, 0), 6) > 0 THEN 'Positive'
              WHEN round(coalesce(s.polarity, 0), 6) < 0 THEN 'Negative' ELSE 'Neutral' END AS label
  FROM english e LEFT JOIN scores s USING (line_id)
)"""

# Lexicon polarity and label of every English post.
POST_LABELS_SQL = f"WITH {_RECORDS_SQL}, {_LABELLED_SQL} SELECT line_id, polarity, label FROM labelled"

_KEPT_SQL = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY file_path, line_no, line_id) AS copy_no FROM english
), kept AS (
  SELECT * FROM ranked WHERE coalesce(retweet_count, 0) <= 0 OR text IS NULL OR copy_no = 1
)"""


def _shares_sql(group: str) -> str:
    sel = f"{group}, " if group else ""
    grp = f" GROUP BY {group}" if group else ""
    return rf"""SELECT {sel}count(*) AS n_posts,
       round(100.0 * count(*) FILTER (WHERE label = 'Positive') / nullif(count(*), 0), 4) AS pct_positive,
       round(100.0 * count(*) FILTER (WHERE label = 'Negative') / nullif(count(*), 0), 4) AS pct_negative,
       round(100.0 * count(*) FILTER (WHERE label = 'Neutral') / nullif(count(*), 0), 4) AS pct_neutral
FROM shares_input{grp}"""


# Shares of each sentiment label over the English posts left after repost removal.
SENTIMENT_SHARES_SQL = (f"WITH {_RECORDS_SQL.replace('english AS', 'all_english AS')}, "
                        f"{_KEPT_SQL.replace('FROM english', 'FROM all_english')}, "
                        f"english AS (SELECT * EXCLUDE (copy_no) FROM kept), {_LABELLED_SQL}, "
                        f"shares_input AS (SELECT * FROM labelled) " + _shares_sql(""))

# The same shares per day of the posts' own creation time.
DAILY_SENTIMENT_SQL = (f"WITH {_RECORDS_SQL.replace('english AS', 'all_english AS')}, "
                       f"{_KEPT_SQL.replace('FROM english', 'FROM all_english')}, "
                       f"english AS (SELECT * EXCLUDE (copy_no) FROM kept), {_LABELLED_SQL}, "
                       f"{_DATED_SQL.replace('FROM english', 'FROM labelled')}, "
                       f"shares_input AS (SELECT day AS date, label FROM dated "
                       f"WHERE datetime IS NOT NULL AND day IS NOT NULL) " + _shares_sql("date"))

# Lower-cased white-space tokens without handles, hashtags and links unless they name a company.
KEPT_ENTITIES_SQL = rf"""WITH {_RECORDS_SQL}
SELECT line_id, list_filter(
    list_filter(regexp_split_to_array(lower(text), '[\s\x{{0b}}\p{{Z}}\x{{85}}\x{{1c}}-\x{{1f}}]+'), lambda t: t <> ''),
    lambda t: NOT (starts_with(t, '@') OR starts_with(t, '#') OR contains(t, '://'))
         OR regexp_matches(t, 'microsoft|msft|ibm|starbucks|sbux|nvidia|nvda|yahoo|yhoo')) AS tokens
FROM english"""


# Hashtag texts of every English post; NULL when missing or when an item has no text.
HASHTAGS_SQL = r"""WITH
visible AS (
  SELECT * FROM post_lines
  WHERE NOT (regexp_extract(file_path, '[^/]*$') LIKE '.%' OR regexp_extract(file_path, '[^/]*$') LIKE '\_%' ESCAPE '\')
), records AS (
  SELECT line_id, CASE WHEN coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM visible
), english AS (
  SELECT line_id, json_extract(obj, '$.entities.hashtags') AS tags FROM records
  WHERE obj IS NOT NULL AND NOT list_contains(json_keys(obj), 'delete')
    AND list_contains(json_keys(obj), 'lang') AND json_extract_string(obj, '$.lang') = 'en'
), texts AS (
  SELECT line_id,
         CASE WHEN json_type(tags) = 'ARRAY' THEN
           list_transform(from_json(tags, '["JSON"]'), lambda x: json_extract_string(x, '$.text')) END AS t
  FROM english
)
SELECT line_id, CASE WHEN list_count(t) = len(t) THEN t END AS hashtags FROM texts"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines")


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.filter_posts(_lines(spark, data_dir))


def read_post_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every visible archive line as a post record or a corrupt record.

    Lines that are not JSON objects are also written to a quarantine folder
    with their position, so that they can be inspected or replayed.
    """
    out = out_dir or run_dir(spark, "post_quarantine")
    records = ar.read_post_archive(_lines(spark, data_dir))
    (records.where(F.col("corrupt_record").isNotNull())
     .select("line_id", "file_path", "corrupt_record").write.parquet(out))
    return records


def list_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files a post job reads, with their line counts."""
    return ar.list_archive_files(_lines(spark, data_dir))


def current_posts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The archive as a clean table, one folder per day: each post once, deleted posts gone.

    A rerun with the same ``table_dir`` puts a new version in place of the table;
    readers of the version before are not disturbed.
    """
    posts = ps.current_posts(_lines(spark, data_dir))
    return publish_table(posts, table_dir or run_dir(spark, "current_posts"), ["date"])


def filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English, non-deleted, well-formed posts."""
    return english_posts(spark, data_dir).select("line_id", "status_id")


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts narrowed to seven top-level and six user fields."""
    return english_posts(spark, data_dir).select(
        "line_id", "status_id", "created_at", "text", "favorite_count", "retweet_count",
        "hashtags", "lang", F.col("user").cast(USER_TYPE).alias("user"))


def post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant (UTC) and own-offset calendar day of every English post."""
    return ps.post_dates(english_posts(spark, data_dir)).select("line_id", "datetime", "date")


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return english_posts(spark, data_dir).select("line_id", "hashtags")


def entity_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.entity_term_counts(english_posts(spark, data_dir)).select(
        "line_id", "tf_ms", "tf_ibm", "tf_sbx", "tf_nv", "tf_yh")


def social_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.social_marker_counts(english_posts(spark, data_dir)).select(
        "line_id", "n_mentions", "n_hashtags")


def punctuation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.punctuation_counts(english_posts(spark, data_dir)).select(
        "line_id", "n_puncts", "n_exclamations", "n_questions")


def alnum_money_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.alnum_money_counts(english_posts(spark, data_dir)).select("line_id", "n_alnum", "n_money")


def post_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flat seventeen-column feature record of every English post, written as a table."""
    out = out_dir or run_dir(spark, "post_features")
    ps.post_features(english_posts(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def daily_post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct posts and the sums of the twelve count features."""
    return ps.daily_post_features(ps.post_features(english_posts(spark, data_dir)))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.clean_post_text(english_posts(spark, data_dir)).select("line_id", "clean_text")


def mentions_term(spark: SparkSession, data_dir: str, term: str = "ibm") -> DataFrame:
    cleaned = ps.clean_post_text(english_posts(spark, data_dir))
    return ps.mentions_term(cleaned, term).select("line_id", "mention")


def daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and tracked company, posts whose cleaned text mentions it."""
    return ps.daily_mentions(english_posts(spark, data_dir), [t for t, _ in COMPANY_TERMS])


def dedupe_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts without retweets that repeat an earlier text."""
    return ps.dedupe_reposts(english_posts(spark, data_dir)).select("line_id", "status_id", "text")


def clean_keep_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.clean_keep_entities(english_posts(spark, data_dir)).select("line_id", "tokens")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and label of every English post."""
    posts = english_posts(spark, data_dir).select("line_id", "text")
    return sn.label_sentiment(posts, _lexicon(spark, data_dir)).select("line_id", "polarity", "label")


def _kept_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored, as three steps read the posts and parsing the archive costs most.
    posts = cut_lineage(english_posts(spark, data_dir).select(
        "line_id", "file_path", "line_no", "text", "created_at", "retweet_count"), "english_posts")
    kept = ps.dedupe_reposts(posts)
    return sn.label_sentiment(kept, _lexicon(spark, data_dir))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive, negative and neutral posts after dropping repeated retweets."""
    return sn.sentiment_shares(_kept_labelled(spark, data_dir))


def daily_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the shares of each sentiment label after repost removal."""
    dated = ps.post_dates(_kept_labelled(spark, data_dir)).where(F.col("date").isNotNull())
    return sn.sentiment_shares(dated, ["date"])
