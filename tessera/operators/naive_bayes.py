"""Naive Bayes on words, with the model kept as a table and applied by joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small


def train_word_model(texts: DataFrame, classes: tuple[str, str], by: Sequence[str] = ("symbol",)) -> DataFrame:
    """(by..., word, class, probability): P(word | class), and P(class) in the row whose word is NULL.

    ``texts`` has ``label`` and ``tokens``.  Each word counts once more in every
    class than it occurs.  Groups without texts of both classes have no rows.
    """
    shares = texts.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), *(F.count_if(F.col("label") == c).alias(f"_{c}") for c in classes))
    both = shares.where(" and ".join(f"_{c} > 0" for c in classes))
    words = texts.select(*by, "label", F.explode("tokens").alias("word")).groupBy(*by, "word").agg(
        *(F.count_if(F.col("label") == c).alias(f"_{c}") for c in classes))
    totals = words.groupBy(*by).agg(F.count(F.lit(1)).alias("_v"), *(F.sum(f"_{c}").alias(f"_all_{c}") for c in classes))

    def rows(table: DataFrame, word, probability) -> DataFrame:
        each = F.array(*(F.struct(F.lit(c).alias("class"), probability(c).alias("probability")) for c in classes))
        return table.select(*by, word.alias("word"), F.explode(each).alias("_p")).select(*by, "word", "_p.*")

    # One row per group: a reference table beside the words.
    known = words.join(broadcast_if_small(totals), [*by]).join(broadcast_if_small(both.select(*by)), [*by], "left_semi")
    return rows(both, F.lit(None).cast("string"), lambda c: F.col(f"_{c}") / F.col("_n")).unionByName(
        rows(known, F.col("word"), lambda c: (F.col(f"_{c}") + 1) / (F.col(f"_all_{c}") + F.col("_v"))))


def score_texts(texts: DataFrame, model: DataFrame, classes: tuple[str, str], key: str, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``log_odds`` of the first class against the second and the ``predicted`` class.

    ``key`` identifies a text within its group.  Every occurrence of a word
    counts; words that the model lacks are skipped, and so are texts of groups
    that it lacks.
    """
    odds = model.groupBy(*by, "word").agg(
        F.sum(F.when(F.col("class") == classes[0], F.log("probability")).otherwise(-F.log("probability"))).alias("_odds"))
    prior = broadcast_if_small(odds.where("word is null").select(*by, F.col("_odds").alias("_prior")))
    words = texts.select(*by, key, F.explode("tokens").alias("word")).groupBy(*by, key, "word").agg(F.count(F.lit(1)).alias("_times"))
    found = (words.join(broadcast_if_small(odds.where("word is not null")), [*by, "word"])
             .groupBy(*by, key).agg(F.sum(F.col("_times") * F.col("_odds")).alias("_found")))
    scored = texts.join(prior, [*by]).join(found, [*by, key], "left")
    return (scored.withColumn("log_odds", F.col("_prior") + F.coalesce("_found", F.lit(0.0)))
            .withColumn("predicted", F.when(F.col("log_odds") > 0, classes[0]).otherwise(classes[1])).drop("_prior", "_found"))
