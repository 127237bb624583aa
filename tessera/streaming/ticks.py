"""Tick scrubbing over files as they arrive, with repeat and outlier rules kept global.

A line's malformed flag and parsed fields depend only on the line, so each
batch stores its prepared lines once.  Repeats and outliers depend on all lines
seen; they are judged on the stored lines when the available input has arrived.
The final classification therefore equals a scrub of the whole table, whatever
the arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ticks as tk
from tessera.sources.index_files import write_row_index
from tessera.sources.tables import SCHEMAS
from tessera.sources.versions import new_version, publish
from tessera.streaming.common import file_stream, read_log, run_until_caught_up, write_batch

PREPARED_SCHEMA = ("tick_id bigint, symbol string, file_path string, line_no bigint, line string, "
                   "malformed boolean, ts timestamp_ntz, price double, units double")


def absorb_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store a batch's prepared lines."""
    prepared = tk.prepare_lines(batch).select(*[c.split()[0] for c in PREPARED_SCHEMA.split(", ")])
    write_batch(prepared, f"{state_dir}/lines", batch_id)


def classify_seen(spark: SparkSession, state_dir: str, k: float = 3.0) -> DataFrame:
    """Classification of every line stored so far."""
    return tk.classify_parsed(read_log(spark, f"{state_dir}/lines", PREPARED_SCHEMA).drop("batch_id"), k)


def tick_scrub_stream(spark: SparkSession, source_dir: str, state_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Scrub all tick files that have arrived under ``source_dir``; write the deliverables.

    Once the available input is processed, ``classified``, ``noise_index``,
    ``signal_index`` and ``summary`` become the current version of the results
    under ``state_dir/results``.  Returns the classified table.
    """
    stream = file_stream(spark, source_dir, SCHEMAS["tick_lines"], files_per_batch)
    run_until_caught_up(stream, state_dir, lambda b, i: absorb_batch(b, i, state_dir))
    classified = classify_seen(spark, state_dir).select(
        "tick_id", "symbol", "file_path", "line_no", "ts", "price", "units", "noise_reason")
    out = new_version(f"{state_dir}/results")
    classified.write.parquet(f"{out}/classified")
    stored = spark.read.parquet(f"{out}/classified")
    write_row_index(stored.where(F.col("noise_reason").isNotNull()), f"{out}/noise_index", "tick_id")
    write_row_index(stored.where(F.col("noise_reason").isNull()), f"{out}/signal_index", "tick_id")
    tk.scrub_summary(stored).write.parquet(f"{out}/summary")
    publish(spark, f"{state_dir}/results", out)
    return stored
