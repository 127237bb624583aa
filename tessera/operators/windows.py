"""Count windows over numbered rows: tumbling chunks and sliding windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_chunks(rows: DataFrame, size: int, row_col: str = "row_id") -> DataFrame:
    """Add ``chunk_id`` = (row - 1) div size and ``pos`` = (row - 1) mod size (0-based)."""
    r = F.col(row_col) - 1
    return rows.withColumn("chunk_id", F.floor(r / size).cast("bigint")).withColumn("pos", r % size)


def sliding_window_ids(row: Column, size: int, step: int, n_rows: int) -> Column:
    """Ids of the full windows (size rows, one starting every step rows) holding ``row``.

    Window w covers rows w*step + 1 .. w*step + size; it exists only when
    w*step + size <= n_rows.  Each row belongs to at most ceil(size/step)
    windows, so the array stays small.
    """
    if size <= 0 or step <= 0:
        raise ValueError("size and step must be positive")
    last = (n_rows - size) // step if n_rows >= size else -1
    lo = F.greatest(F.lit(0), F.ceil((row - size) / step))
    hi = F.least(F.lit(last), F.floor((row - 1) / step))
    return F.when(hi >= lo, F.sequence(lo.cast("bigint"), hi.cast("bigint"))).otherwise(
        F.array().cast("array<bigint>"))


def sliding_row_windows(rows: DataFrame, size: int, step: int, n_rows: int,
                        row_col: str = "row_id") -> DataFrame:
    """One row per (window_id, row) membership of full sliding count windows.

    With step > size the rows between windows belong to none.
    """
    return rows.withColumn("window_id", F.explode(sliding_window_ids(F.col(row_col), size, step, n_rows)))
