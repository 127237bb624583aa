"""Word counts over text lines: tokens, term frequencies, ranking, merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokenize_words as token_expr
from tessera.operators.joins import broadcast_if_small
from tessera.operators.numbering import global_row_number
from tessera.session import cut_lineage

# Stop words held in the filter expression; a longer list is joined.
INLINE_STOP_WORDS = 20_000


def tokenize_words(docs: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the lower-cased word tokens of ``text``."""
    return docs.withColumn(out, token_expr(F.col(text)))


def term_counts(docs: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """(by..., term, n): occurrences of each token (map-side combined)."""
    exploded = docs.select(*by, F.explode(token_expr(F.col(text))).alias("term"))
    return exploded.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add ``rank``: 1.. by falling n, ties by term (code point order).

    A range-partitioned sort, so a vocabulary of any size is ranked without a
    single-task window.
    """
    return global_row_number(counts, [F.col("n").desc(), F.col("term").asc()], "rank")


def rank_terms(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent terms with rank 1..k (per-partition top-k, then merged)."""
    top = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    # at most k rows reach this window
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("term").asc())))
    return ranked.select(F.col("rank").cast("bigint"), "term", "n")


def document_keywords(counts: DataFrame, k: int = 10, group: str = "language", doc: str = "doc_name") -> DataFrame:
    """(doc, rank, term, n, n_docs, score): the ``k`` terms that best tell a document from the others in its group.

    ``counts`` has one row per document and term (group, doc, term, n) and is read
    several times, so it should be a stored table.  score = n * ln(documents of the
    group / those with the term); terms that all documents have are left out, ties
    go to the lower term.
    """
    # Stored as well: a frequent term is a hot key, and Spark splits only joins of plain scans.
    with_term = broadcast_if_small(cut_lineage(counts.groupBy(group, "term").agg(F.count(F.lit(1)).alias("n_docs")), "term_documents"))
    sizes = broadcast_if_small(counts.select(group, doc).distinct().groupBy(group).agg(F.count(F.lit(1)).alias("_all")))
    score = F.round(F.col("n") * F.log(F.col("_all") / F.col("n_docs")), 9)
    scored = counts.join(with_term, [group, "term"]).join(sizes, group).withColumn("score", score).where("score > 0")
    # Each task keeps only its best k of a document before the shuffle.
    best = Window.partitionBy(doc).orderBy(F.col("score").desc(), "term")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(doc, "rank", "term", "n", "n_docs", "score")


def merge_counts(tables: Sequence[DataFrame], keys: Sequence[str] = ("term",)) -> DataFrame:
    """Add up count tables made separately: n = total, n_tables = tables holding the key."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_tables"))


def remove_stopwords(docs: DataFrame, stop_words: DataFrame, tokens: str = "tokens",
                     word: str = "word") -> DataFrame:
    """Drop stop words from ``tokens``, keeping order and repeats.

    A usual list becomes a hash set inside the filter expression, so tokens
    never leave their rows.  A longer one is joined to the distinct words of the
    texts' tokens; each text then leaves out those of its own words that the
    join found.
    """
    listed = stop_words.select(F.col(word).alias("_word")).where(F.col(word).isNotNull()).distinct()
    words = [r[0] for r in listed.limit(INLINE_STOP_WORDS + 1).collect()]
    if len(words) <= INLINE_STOP_WORDS:
        return docs.withColumn(tokens, F.filter(F.col(tokens), lambda t: ~t.isin(words))) if words else docs
    # Equal token lists lose the same words, so the list itself can be the key.
    key = F.xxhash64(F.col(tokens)), F.md5(F.to_json(F.struct(tokens)))
    keyed = docs.withColumns({"_key1": key[0], "_key2": key[1]})
    found = (keyed.select("_key1", "_key2", F.explode(F.array_distinct(tokens)).alias("_word")).distinct()
             .join(listed, "_word").groupBy("_key1", "_key2").agg(F.collect_list("_word").alias("_found")))
    kept = F.filter(F.col(tokens), lambda t: ~F.array_contains(F.coalesce("_found", F.array().cast("array<string>")), t))
    return keyed.join(found, ["_key1", "_key2"], "left").withColumn(tokens, kept).drop("_key1", "_key2", "_found")
