"""Dense row numbers in a global order, without funnelling rows into one task.

Two strategies:

* ``number_in_file_order`` numbers lines by (file, position).  Lines are cut
  into buckets of at most ``bucket_size`` consecutive positions per file; a
  small table of bucket counts gets a running sum (the bucket offsets), and
  rows are ranked only inside their bucket.  A file holding a third of all
  rows is spread over many buckets, hence many tasks.
* ``global_row_number`` numbers any DataFrame by arbitrary sort keys.  A range
  shuffle sorts the rows, the sorted partitions are checkpointed so that their
  contents are fixed, and each partition's offset comes from a running sum of
  the per-partition counts (one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

DEFAULT_BUCKET = 1 << 20


def bucket_offsets(df: DataFrame, file_col: str = "file_path", pos_col: str = "line_no",
                   bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per (file, bucket): row count and the number of rows before the bucket.

    One row per bucket, so the table is about ``rows / bucket_size`` plus one
    row per file; its running sum runs in a single small window.
    """
    counts = (df.groupBy(file_col, F.floor(F.col(pos_col) / bucket_size).alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.orderBy(file_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))


def number_in_file_order(df: DataFrame, file_col: str = "file_path", pos_col: str = "line_no",
                         tie_col: str | None = None, out_col: str = "row_id",
                         bucket_size: int = DEFAULT_BUCKET,
                         offsets: DataFrame | None = None) -> DataFrame:
    """Add a dense 1-based ``out_col``: files in code-point order, then positions.

    ``tie_col`` breaks ties between equal positions.  The number of a row does
    not depend on how the input is split into partitions.
    """
    if offsets is None:
        offsets = bucket_offsets(df, file_col, pos_col, bucket_size)
    order = [F.col(pos_col)] + ([F.col(tie_col)] if tie_col else [])
    keyed = df.withColumn("_bucket", F.floor(F.col(pos_col) / bucket_size))
    # joined before ranking, so that buckets missing from ``offsets`` are never sorted
    return (keyed.join(offsets.select(file_col, "_bucket", "_offset"), [file_col, "_bucket"])
            .withColumn("_rank", F.row_number().over(Window.partitionBy(file_col, "_bucket").orderBy(*order)))
            .withColumn(out_col, F.col("_offset") + F.col("_rank"))
            .drop("_bucket", "_rank", "_offset"))


def global_row_number(df: DataFrame, order: Sequence[Column], out_col: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based ``out_col`` following ``order`` (a total order).

    The sort is a range shuffle, so no task holds more than its share of rows.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = cut_lineage(ordered)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # one row per partition: a bound fixed by the partition count
    return (fixed.join(F.broadcast(sizes.select("_pid", "_first", "_offset")), "_pid")
            .withColumn(out_col, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_offset"))
