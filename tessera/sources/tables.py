"""Loading the input tables of a data folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables; they are never inferred.
SCHEMAS = {
    "tick_lines": "tick_id bigint, symbol string, file_path string, line_no bigint, line string",
    "post_lines": "line_id bigint, file_path string, line_no bigint, line string",
    "corpus_lines": "line_id bigint, doc_name string, line_no bigint, text string",
    "daily_closes": "trade_date date, symbol string, close double, adj_close double, volume bigint",
    "portfolio_members": "member_id bigint, portfolio_id bigint, symbol string, added_on date",
    "lexicon": "term string, polarity double",
    "stop_words": "word string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry the per-row work of their jobs (parsing, regexes, JSON).
ROW_HEAVY = {"tick_lines", "post_lines", "corpus_lines"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits than cores.

    A table stored as one unsplittable block (for example one Parquet row
    group) would otherwise run all of its row-level work in one task.  Large
    inputs have many splits and pass through untouched, so no shuffle is
    added where the scan is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return spread(df) if name in ROW_HEAVY else df
