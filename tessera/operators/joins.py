"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows and bytes are measured to be few.

    Strings and arrays count with their length, other columns with eight bytes.
    A larger table is returned unmarked, so the join shuffles both sides
    (adaptive execution may still broadcast it once its real size is known).
    """
    wide = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c, kind in df.dtypes
            if kind in ("string", "binary") or kind.startswith(("array", "struct", "map"))]
    width = sum(wide, F.lit(8 * len(df.columns)))
    rows, size = df.select(width.alias("width")).agg(F.count("width"), F.sum("width")).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df
