"""Numbered line files: dense 1-based row numbers in file order, and slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ticks import strip_cr
from tessera.operators.numbering import DEFAULT_BUCKET, bucket_offsets, number_in_file_order


def read_numbered_lines(lines: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """``row_id`` 1.. over files in path order, lines by ``line_no``.

    ``line`` loses one trailing carriage return.  Returns row_id, tick_id,
    file_path, line_no, line and whatever else the input carries.
    """
    numbered = number_in_file_order(lines, "file_path", "line_no", "tick_id",
                                    bucket_size=bucket_size)
    return numbered.withColumn("line", strip_cr(F.col("line")))


def slice_rows(lines: DataFrame, start: int, n: int, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """The numbered rows ``start`` .. ``start + n - 1`` (fewer at the end).

    Only buckets overlapping the range are ranked: the bucket offsets say
    which, so the rest of the data is never sorted.
    """
    end = start + n - 1
    offsets = bucket_offsets(lines, "file_path", "line_no", bucket_size)
    wanted = offsets.where((F.col("_offset") < end) & (F.col("_offset") + F.col("_n") >= start))
    numbered = number_in_file_order(lines, "file_path", "line_no", "tick_id",
                                    bucket_size=bucket_size, offsets=wanted)
    return (numbered.where(F.col("row_id").between(start, end))
            .select("row_id", strip_cr(F.col("line")).alias("line")))
