"""Helpers shared by the corpus operators: staged tables and Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tessera.session import cut_lineage

# Python works on slices of about this size, however large Spark's batches are.
SLICE_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The shuffle files behind it are deleted as soon as it is written, so the
    disk in use is that of the largest step and not the sum of all steps.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return cut_lineage(df, name)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few MB; at least one row each."""
    for batch in batches:
        rows = max(1, int(len(batch) * SLICE_BYTES / max(batch.nbytes, 1)))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def add_columns(df: DataFrame, added: str,
                start: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """``df`` with the columns of the schema string ``added``, computed batch by batch.

    ``start`` runs once per task and returns the function that maps a batch to
    the new columns' values.  A column of ``df`` whose name (in any case) is
    among the new ones is replaced; the function still sees it.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    schema = StructType([df.schema[i] for i in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in slices(batches):
            values = [v if isinstance(v, pa.Array) else pa.array(v) for v in compute(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + values,
                                             names=[f.name for f in schema])

    return df.mapInArrow(run, schema)


def text_bytes(texts: pa.Array, gap: str = "") -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8 bytes, and the offsets at which they begin.

    ``gap`` follows every text.  A null text counts as empty.  The offsets have
    one more entry than there are texts: the end of the last.
    """
    joined = texts.cast(pa.large_string()).fill_null("")
    if gap:
        joined = pc.binary_join_element_wise(
            joined, pa.scalar("", pa.large_string()), pa.scalar(gap, pa.large_string()))
    joined = pa.concat_arrays([joined])
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    if data is None or not len(joined):
        return np.empty(0, np.uint8), np.zeros(len(joined) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
