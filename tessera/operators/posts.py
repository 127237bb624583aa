"""English posts: filtering, projection, dates and per-post text features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.functions.patterns import COMPANY_PATTERNS, COMPANY_TERMS, TRACKED_NAMES
from tessera.operators.joins import broadcast_if_small
from tessera.session import cut_lineage
from tessera.sources.archive import parse_posts

COUNT_FEATURES = ["tf_ms", "tf_ibm", "tf_sbx", "tf_nv", "tf_yh", "n_mentions", "n_hashtags",
                  "n_puncts", "n_exclamations", "n_questions", "n_alnum", "n_money"]

USER_FIELDS = ["id_str", "favourites_count", "followers_count", "friends_count", "verified",
               "follow_request_sent"]


def hashtag_texts(hashtags: Column) -> Column:
    """Texts of hashtag items in order; NULL if the list is missing or an item lacks text."""
    return F.when(~F.exists(hashtags, lambda h: h.isNull() | h["text"].isNull()),
                  F.transform(hashtags, lambda h: h["text"]))


def filter_posts(lines: DataFrame, lang: str = "en") -> DataFrame:
    """English posts: parsed records, not delete notices, with ``lang`` equal to ``lang``.

    Returns line_id, file_path, line_no and the post's fields (status_id,
    created_at, text, favorite_count, retweet_count, hashtags, lang, user).
    A post delivered twice stays twice.
    """
    return posts_of_records(parse_posts(lines), lang)


def posts_of_records(records: DataFrame, lang: str = "en") -> DataFrame:
    """``filter_posts`` for lines that are already parsed."""
    kept = records.where(F.col("corrupt_record").isNull() & ~F.col("is_delete")
                        & F.col("has_lang") & (F.col("post.lang") == lang))
    return kept.select(
        "line_id", "file_path", "line_no",
        F.col("post.id_str").alias("status_id"),
        F.col("post.created_at").alias("created_at"),
        F.col("post.text").alias("text"),
        F.col("post.favorite_count").alias("favorite_count"),
        F.col("post.retweet_count").alias("retweet_count"),
        hashtag_texts(F.col("post.entities.hashtags")).alias("hashtags"),
        F.col("post.lang").alias("lang"),
        F.col("post.user").alias("user"))


def post_dates(posts: DataFrame, created_at: str = "created_at") -> DataFrame:
    """Add ``datetime`` (the instant) and ``date`` (the day in the post's own offset).

    ``created_at`` reads 'Thu Sep 01 23:30:00 -0500 2016'; the weekday is
    ignored.  The day is taken from the written fields, independent of the
    session time zone.  Both are NULL when the string does not parse.
    """
    s = F.regexp_replace(F.col(created_at), r"^[A-Za-z]+ +", "")
    instant = F.try_to_timestamp(s, F.lit("MMM dd HH:mm:ss Z yyyy"))
    wall = F.regexp_replace(s, r" [+-][0-9]{4} ", " ")
    as_utc = F.try_to_timestamp(F.concat(wall, F.lit(" +0000")), F.lit("MMM dd HH:mm:ss yyyy Z"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(as_utc) / 86400).cast("int"))
    return (posts.withColumn("datetime", instant)
            .withColumn("date", F.when(instant.isNotNull(), day)))


def entity_term_counts(posts: DataFrame, text: str = "text") -> DataFrame:
    """Add case-blind substring hit counts of the tracked companies."""
    t = F.col(text)
    return posts.withColumns({name: tx.term_count(t, pat) for name, pat in COMPANY_PATTERNS})


def social_marker_counts(posts: DataFrame, text: str = "text") -> DataFrame:
    t = F.col(text)
    return posts.withColumns({"n_mentions": tx.mention_count(t), "n_hashtags": tx.hashtag_count(t)})


def punctuation_counts(posts: DataFrame, text: str = "text") -> DataFrame:
    t = F.col(text)
    return posts.withColumns({"n_puncts": tx.punct_count(t),
                              "n_exclamations": tx.count_matches(t, "!"),
                              "n_questions": tx.count_matches(t, r"\?")})


def alnum_money_counts(posts: DataFrame, text: str = "text") -> DataFrame:
    t = F.col(text)
    return posts.withColumns({"n_alnum": tx.alnum_count(t), "n_money": tx.money_count(t)})


def post_features(posts: DataFrame) -> DataFrame:
    """The flat feature record of each post (one projection, no shuffle)."""
    dated = post_dates(posts)
    featured = alnum_money_counts(punctuation_counts(social_marker_counts(entity_term_counts(dated))))
    return featured.select("line_id", "status_id", "datetime", "date",
                           F.col("user.id_str").alias("user_id"), *COUNT_FEATURES, "text")


def daily_post_features(features: DataFrame) -> DataFrame:
    """Per date: distinct posts and the sums of the count features.

    A repeated delivery counts once in ``n_tweets`` and every time in the
    sums.  The distinct count is planned as a (date, status_id) aggregation
    first, so a busy day is spread over tasks.
    """
    dated = features.where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(
        F.count_distinct("status_id").alias("n_tweets"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_FEATURES])


def clean_post_text(posts: DataFrame, text: str = "text", out: str = "clean_text") -> DataFrame:
    return posts.withColumn(out, tx.clean_post_text(F.col(text)))


def mentions_term(posts: DataFrame, term: str, clean: str = "clean_text",
                  out: str = "mention") -> DataFrame:
    """1 when the cleaned text contains ``term`` (case-blind substring), else 0."""
    hit = F.lower(F.col(clean)).contains(term.lower())
    return posts.withColumn(out, F.coalesce(hit, F.lit(False)).cast("int"))


def daily_mentions(posts: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """(date, term, mentions): posts per day whose cleaned text mentions each term."""
    terms = terms or [t for t, _ in COMPANY_TERMS]
    cleaned = clean_post_text(post_dates(posts)).where(F.col("date").isNotNull())
    flags = {f"_m_{t}": F.coalesce(F.col("clean_text").contains(t), F.lit(False)).cast("int")
             for t in terms}
    daily = cleaned.withColumns(flags).groupBy("date").agg(
        *[F.sum(c).cast("bigint").alias(t) for c, t in zip(flags, terms)])
    return daily.unpivot(["date"], terms, "term", "mentions")


def first_of_repeated_texts(posts: DataFrame) -> DataFrame:
    """Earliest archive position of each text that several posts have.

    Combined where the posts are read, and stored: few texts repeat, so the
    table is broadcast when small.  A larger one is joined by shuffle, and as it
    is a stored table, adaptive execution can split the posts of a hot text.
    """
    pos = F.struct("file_path", "line_no", "line_id")
    firsts = posts.where(F.col("text").isNotNull()).groupBy("text").agg(F.min(pos).alias("_first"), F.count(F.lit(1)).alias("_n"))
    return broadcast_if_small(cut_lineage(firsts.where("_n > 1").drop("_n"), "repeated_texts"))


def dedupe_reposts(posts: DataFrame) -> DataFrame:
    """Drop retweeted posts whose exact text appeared earlier in the archive.

    A post with no retweets (0 or NULL) is always kept; a retweeted post is
    kept only when it is the first occurrence of its text.  Archive order is
    (file_path, line_no).
    """
    pos = F.struct("file_path", "line_no", "line_id")
    joined = posts.join(first_of_repeated_texts(posts), "text", "left")
    keep = ((F.coalesce(F.col("retweet_count"), F.lit(0)) <= 0)
            | F.col("_first").isNull() | (pos == F.col("_first")))
    return joined.where(keep).drop("_first")


def current_posts(lines: DataFrame) -> DataFrame:
    """One row per post of the archive, without posts that were deleted.

    A post delivered several times has the values of its last delivery in
    archive order, and their number in ``n_deliveries``.  A delete notice removes
    its post wherever it stands, even before the post.  Deliveries and notices
    meet in one aggregation that is combined where the lines are read, so a post
    delivered very often is no hot key.
    """
    records = parse_posts(lines).where(F.col("corrupt_record").isNull())
    deleted = F.get_json_object("line", "$.delete.status.id_str")
    delivery = F.struct("file_path", "line_no", "line_id", *(f"post.{c}" for c in ("created_at", "text", "lang", "favorite_count", "retweet_count")))
    keyed = records.select(F.when(F.col("is_delete"), deleted).otherwise(F.col("post.id_str")).alias("status_id"),
                           F.when(~F.col("is_delete"), delivery).alias("delivery"))
    posts = keyed.where("status_id is not null").groupBy("status_id").agg(
        F.max("delivery").alias("last"), F.count("delivery").alias("n_deliveries"), F.count(F.lit(1)).alias("n_records"))
    kept = posts.where("n_deliveries = n_records").select("status_id", "last.*", "n_deliveries")
    return post_dates(kept).select("status_id", "line_id", "date", "text", "lang", "favorite_count", "retweet_count", "n_deliveries")


def clean_keep_entities(posts: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-cased white-space tokens without handles, hashtags and links.

    A token starting with '@' or '#', or containing '://', is dropped unless
    it names a tracked company.
    """
    names = F.array(*[F.lit(n) for n in TRACKED_NAMES])

    def keep(tok: Column) -> Column:
        marked = tok.startswith("@") | tok.startswith("#") | tok.contains("://")
        named = F.exists(names, lambda n: tok.contains(n))
        return ~marked | named

    return posts.withColumn(out, F.filter(tx.split_white(F.lower(F.col(text))), keep))
