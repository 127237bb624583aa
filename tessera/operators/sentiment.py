"""Lexicon sentiment of posts and the share of each label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokenize_words
from tessera.operators.joins import broadcast_if_small

LABELS = ["Positive", "Negative", "Neutral"]


def label_sentiment(posts: DataFrame, lexicon: DataFrame, key: str = "line_id",
                    text: str = "text", digits: int = 6) -> DataFrame:
    """Add ``polarity`` (mean lexicon score of matching tokens, 0 if none) and ``label``.

    Tokens are exploded and joined to the lexicon, a reference table that is
    broadcast when its row count is within bounds; only matching tokens reach
    the per-post aggregation, which is then joined back.
    """
    lex = broadcast_if_small(lexicon.select(F.col("term").alias("_tok"), F.col("polarity").alias("_pol")))
    tokens = posts.select(key, F.explode(tokenize_words(F.col(text))).alias("_tok"))
    scored = (tokens.join(lex, "_tok")
              .groupBy(key).agg(F.avg("_pol").alias("_avg")))
    polarity = F.round(F.coalesce(F.col("_avg"), F.lit(0.0)), digits)
    label = (F.when(F.col("polarity") > 0, "Positive")
             .when(F.col("polarity") < 0, "Negative").otherwise("Neutral"))
    return (posts.join(scored, key, "left").withColumn("polarity", polarity)
            .withColumn("label", label).drop("_avg"))


def sentiment_shares(labelled: DataFrame, by: Sequence[str] = (), digits: int = 4) -> DataFrame:
    """Per group: n_posts and the percentage of each label (NULL when empty)."""
    n = F.count(F.lit(1))
    aggs = [n.alias("n_posts")] + [
        F.round(100 * F.try_divide(F.count_if(F.col("label") == lab), n), digits)
        .alias(f"pct_{lab.lower()}") for lab in LABELS]
    return labelled.groupBy(*by).agg(*aggs)
