"""Word-count jobs over a data folder holding ``corpus_lines`` and ``stop_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import words as wd
from tessera.session import cut_lineage, run_dir
from tessera.sources.tables import read_table


# Standard SQL statements of the word-count queries over ``corpus_lines`` and
# ``stop_words``; they serve as test oracles of the Spark plans.

# Tokens: lower-cased runs outside white space, ASCII '!'..'_' and '{', '|', '}'.
_TOKENS_SQL = r"""
tokens AS (
  SELECT line_id, doc_name,
         regexp_extract_all(lower(text), '[^\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}\x{21}-\x{5F}\x{7B}-\x{7D}]+')
           AS tokens
  FROM corpus_lines
), terms AS (
  SELECT doc_name, unnest(tokens) AS term FROM tokens
)"""

# Word tokens of every corpus line.
TOKENIZED_LINES_SQL = f"WITH {_TOKENS_SQL} SELECT line_id, tokens FROM tokens"

# Every term with its count and rank (falling count, then term).
TERM_COUNTS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT term, count(*) AS n FROM terms GROUP BY term)
SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM counts"""

# The 100 most frequent terms.
TOP_TERMS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT term, count(*) AS n FROM terms GROUP BY term),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, term) AS rank, term, n FROM counts)
SELECT rank, term, n FROM ranked WHERE rank <= 100"""

# The ten terms of each document that are most telling within its language.
DOCUMENT_KEYWORDS_SQL = f"""WITH {_TOKENS_SQL},
counts AS (SELECT split_part(doc_name, '/', 2) AS language, doc_name, term, count(*) AS n FROM terms GROUP BY ALL),
sizes AS (SELECT language, count(DISTINCT doc_name) AS docs FROM counts GROUP BY language),
scored AS (
  SELECT *, count(*) OVER (PARTITION BY language, term) AS n_docs,
         round(n * ln(docs / count(*) OVER (PARTITION BY language, term)), 9) AS score
  FROM counts JOIN sizes USING (language)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_name ORDER BY score DESC, term) AS rank FROM scored WHERE score > 0)
SELECT doc_name, rank, term, n, n_docs, score FROM ranked WHERE rank <= 10"""

# Per-language count tables added up.
MERGED_COUNTS_SQL = f"""WITH {_TOKENS_SQL},
per_folder AS (
  SELECT regexp_extract(doc_name, '^texts/([^/]+)/', 1) AS folder, term, count(*) AS n
  FROM terms GROUP BY 1, 2)
SELECT term, sum(n) AS n, count(*) AS n_tables FROM per_folder GROUP BY term"""

# Tokens of every line without stop words, order and repeats kept.
STOPWORD_FREE_SQL = f"""WITH {_TOKENS_SQL},
numbered AS (
  SELECT line_id, unnest(tokens) AS term, unnest(range(1, len(tokens) + 1)) AS pos FROM tokens
), kept AS (
  SELECT line_id, list(term ORDER BY pos) AS kept FROM numbered
  WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY line_id
)
SELECT t.line_id, coalesce(k.kept, []) AS tokens FROM tokens t LEFT JOIN kept k USING (line_id)"""


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every corpus line."""
    return wd.tokenize_words(_corpus(spark, data_dir)).select("line_id", "tokens")


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus frequency of every term, ranked by falling count; written to a folder."""
    out = out_dir or run_dir(spark, "word_count")
    ranked = wd.rank_counts(wd.term_counts(_corpus(spark, data_dir)))
    ranked.select("term", "n", "rank").write.parquet(out)
    return spark.read.parquet(out)


def rank_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent terms."""
    return wd.rank_terms(wd.term_counts(_corpus(spark, data_dir)), k)


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k terms that best tell each document from the others in its language."""
    language = F.split_part("doc_name", F.lit("/"), F.lit(2))
    counts = wd.term_counts(_corpus(spark, data_dir), by=["doc_name"]).withColumn("language", language)
    return wd.document_keywords(cut_lineage(counts, "document_terms"), k)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts made per language folder, then added up.

    The per-folder tables are one aggregation keyed by (folder, term); merging
    them is a second aggregation by term.
    """
    corpus = _corpus(spark, data_dir).withColumn(
        "folder", F.regexp_extract("doc_name", r"^texts/([^/]+)/", 1))
    per_folder = wd.term_counts(corpus, by=["folder"])
    return wd.merge_counts([per_folder.drop("folder")])


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each corpus line without stop words, order and repeats kept."""
    tokens = wd.tokenize_words(_corpus(spark, data_dir))
    stop = read_table(spark, data_dir, "stop_words")
    return wd.remove_stopwords(tokens, stop).select("line_id", "tokens")
