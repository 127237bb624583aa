"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files under ``source_dir`` (any depth), ``files_per_batch`` per batch.

    Files whose names start with '.' or '_' are skipped by the file source.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", str(files_per_batch))
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def run_until_caught_up(stream: DataFrame, state_dir: str, sink: Callable[[DataFrame, int], None],
                        output_mode: str = "append") -> None:
    """Process everything available now through ``sink`` and stop.

    Progress is kept under ``state_dir/checkpoint``; running again picks up
    only files not yet processed.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(sink)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows under ``path/batch_id=N``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written by ``write_batch`` (empty when none yet), with ``batch_id``."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id int")
        raise


def latest_by_key(log: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For each key, the values written by the latest batch."""
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
