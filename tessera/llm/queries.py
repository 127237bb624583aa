"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Each job takes ``(spark, data_dir)`` and returns one row per document, vector or
page.  Texts and tokens are returned as SHA-256 digests, so results of large
corpora stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import decode_documents, encode_documents
from tessera.llm.decontamination import match_benchmark
from tessera.llm.embedding_dedup import link_vectors
from tessera.llm.language_id import identify_language, train
from tessera.llm.page_text import extract_text
from tessera.llm.passage_dedup import remove_repeated_passages
from tessera.llm.personal_data import sanitise
from tessera.llm.quality import score_quality, train_scorer
from tessera.llm.simhash import group_near_duplicates
from tessera.llm.string_dedup import remove_repeated_strings
from tessera.llm.tables import stage
from tessera.llm.token_links import align_tokenizers
from tessera.llm.url_filters import judge_urls
from tessera.sources.tables import read_table

ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]
# Words in host names of sites that carry advertising, gambling, drugs or adult content.
UNWANTED_HOST_WORDS = ["adult", "ads", "bets", "casino", "pills", "spam"]


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    """The piece model with byte fallback in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def digest_of_list(items: Column) -> Column:
    return F.sha2(F.concat_ws(",", items), 256)


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of their decoded text."""
    # Written in between, so that a task never holds an encoder and a decoder at once.
    encoded = stage(encode_documents(documents(spark, data_dir), vocabulary_file()).drop("text"), "token-ids")
    return decode_documents(encoded, vocabulary_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def linked_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, scored by corpus-wide counts."""
    linked = align_tokenizers(documents(spark, data_dir), vocabulary_file(), piece_model_file(), digests=True)
    return linked.withColumnRenamed("groups", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third is held out of training by a hash of its id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, data_dir, "lang").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = train(docs.filter("not held_out"))
    return identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds identifiers, and terms that give them away."""
    found = sanitise(documents(spark, data_dir))

    def joined(where: str) -> Column:
        return F.expr("array_join(transform(filter(personal_spans, s -> " + where
                      + "), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = {f"n_{kind}": F.expr(f"cast(size(filter(personal_spans, s -> s.kind = '{kind}')) as bigint)")
              for kind in ("email", "ip", "card", "phone")}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(joined("s.kind != 'term'"), 256).alias("base_sha256"), joined("true").alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its host's listing."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    unwanted = F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, UNWANTED_HOST_WORDS)))
    return judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS, unwanted).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares word for word with benchmark items."""
    marked = match_benchmark(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        digest_of_list(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_match")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    groups = group_near_duplicates(documents(spark, data_dir), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words known from earlier documents."""
    cut = remove_repeated_passages(documents(spark, data_dir), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    cut = remove_repeated_strings(documents(spark, data_dir), window=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from weak rules and the reviewers' labels in ``labels``."""
    labels = read_table(spark, data_dir, "labels")
    annotation = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    docs = documents(spark, data_dir)
    reviews = labels.select("doc_id", annotation.alias("annotation"))
    return score_quality(docs, train_scorer(docs, reviews)).select("doc_id", "quality", "kind", "kept")
