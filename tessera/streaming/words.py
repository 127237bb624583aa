"""Running term counts over a stream of corpus files.

The counts live in the streaming aggregation's state; each batch emits the
terms whose totals changed, and those rows are appended to a totals log
under the batch's id.  The current totals are the latest row per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.words import term_counts
from tessera.sources.tables import SCHEMAS
from tessera.streaming.common import file_stream, latest_by_key, read_log, run_until_caught_up, write_batch


def stored_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """(term, n): the latest total of every term seen so far."""
    log = read_log(spark, f"{state_dir}/totals", "term string, n bigint")
    return latest_by_key(log, ["term"], ["n"])


def word_count_stream(spark: SparkSession, source_dir: str, state_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Fold every new corpus file under ``source_dir`` into the term totals; return them."""
    lines = file_stream(spark, source_dir, SCHEMAS["corpus_lines"], files_per_batch)
    counts = term_counts(lines)
    totals = f"{state_dir}/totals"

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("term", "n"), totals, batch_id)

    run_until_caught_up(counts, state_dir, merge, output_mode="update")
    return stored_totals(spark, state_dir)
