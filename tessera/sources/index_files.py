"""Row-index files: one integer per text line, order not promised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_row_index(df: DataFrame, path: str, col: str = "row_id") -> None:
    """Write the values of ``col`` to the new folder ``path``, one per line; an existing folder is refused."""
    df.select(F.col(col).cast("string").alias("value")).write.text(path)


def read_row_index(spark: SparkSession, path: str, col: str = "row_id") -> DataFrame:
    """Read an index file back as a column of longs (repeats kept)."""
    return spark.read.schema(f"{col} bigint").csv(path)
