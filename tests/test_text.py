"""Text expressions against small built examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators import words as wd


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("v")).first().v


def test_tokens(spark):
    assert one(spark, tx.tokenize_words, "Don't stop-me 2day, a~b DON'T") == \
        ["don", "t", "stop", "me", "day", "a~b", "don", "t"]
    assert one(spark, tx.tokenize_words, "") == []
    assert one(spark, tx.tokenize_words, "Café naïve\tx²y `q`") == ["café", "naïve", "x²y", "`q`"]


def test_clean_and_counts(spark):
    assert one(spark, tx.clean_post_text, "café @a_b http://x.example/ibm") == "caf b"
    assert one(spark, tx.clean_post_text, "RT @IBM: #MSFT up $12.50!") == "rt msft up 12 50"
    assert one(spark, tx.alnum_count, "START 2016 $5?") == 8
    assert one(spark, tx.money_count, "START 2016 $5?") == 1
    assert one(spark, tx.mention_count, "mail a@b.example, @ x @_y") == 2
    assert one(spark, tx.punct_count, "a“b”!?.") == 3


def test_stopwords_keep_order_and_repeats(spark):
    docs = spark.createDataFrame([(1, "the cat and the hat the"), (2, "the and"), (3, "")],
                                 "line_id long, text string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    got = {r.line_id: r.tokens for r in wd.remove_stopwords(wd.tokenize_words(docs), stop).collect()}
    assert got == {1: ["cat", "hat"], 2: [], 3: []}


def test_rank_counts_breaks_ties_by_term(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("é", 1), ("z", 1)], "term string, n long")
    got = [(r.term, r["rank"]) for r in wd.rank_counts(counts).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3), ("z", 4), ("é", 5)]
