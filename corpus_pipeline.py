"""From raw documents to training tokens in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
the last returns their tokens.  ``run`` writes each stage's result before the next
one starts, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import decode_documents, encode_documents
from tessera.llm.decontamination import remove_contaminated
from tessera.llm.language_id import UNDETERMINED, identify_language, train
from tessera.llm.personal_data import sanitise
from tessera.llm.queries import vocabulary_file
from tessera.llm.simhash import keep_one_of_each
from tessera.llm.tables import quoted, stage
from tessera.sources.tables import read_table


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others in one struct, where no operator's column can replace them."""
    others = [F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("none"), *others).alias("set_aside"))


def put_back(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, in their order, after ``set_aside``."""
    return changed.select(*(F.col(f"set_aside.c{i}").alias(c) if f"c{i}" in changed.schema["set_aside"].dataType.names else F.col(quoted(c))
                            for i, c in enumerate(docs.columns)))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language; fill in a missing ``lang`` where one could be learned."""
    # Without any known language every text is undetermined, also one with letters.
    found = identify_language(set_aside(docs, "text", "lang"), train(docs)).filter(
        (F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}"))
    return put_back(found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=4, distance=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts and recount their characters."""
    cleaned = sanitise(set_aside(docs, "doc_id", "text", "n_chars")).withColumn("text", F.col("clean_text"))
    return put_back(cleaned.withColumn("n_chars", F.length("text").cast("bigint")), docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    # Written in between, so that a task never holds an encoder and a decoder at once.
    encoded = stage(encode_documents(docs, vocabulary_file()), "token-ids")
    decoded = decode_documents(encoded, vocabulary_file())
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids",
                          (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("decodes_exactly"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
