"""Removing passages that repeat across documents, by doubling the window length.

First windows of half the length are looked up, then only those repeated in
another document are extended to the full length and looked up again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.repeats import removed_mask, repeated_spans, with_spans, word_symbols
from tessera.llm.rolling import BASES, SpanHasher
from tessera.llm.tables import add_columns, slices, stage


def _extend(window: int):
    """One row per window of the given runs, with its hashes over the full length."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc, text, spans in zip(batch.column("doc_id"), batch.column("text"), batch.column("spans").to_pylist()):
                symbols, _ = word_symbols(pa.array([text.as_py()], pa.string()))
                first = np.concatenate([np.arange(s["first"], s["first"] + s["windows"]) for s in spans])
                first = first[first + window <= len(symbols)]
                hashes = [SpanHasher(symbols, base).spans(first, first + window).view(np.int64) for base in BASES]
                yield pa.RecordBatch.from_arrays([*map(pa.array, hashes), pa.array(np.full(len(first), doc.as_py())), pa.array(first)],
                                                 names=["low", "high", "doc_id", "first"])

    return extend


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Runs of ``windows`` word windows from ``first`` on that occur in a document of smaller id."""
    half = repeated_spans(docs, words=True, gram=(window + 1) // 2, window=window, within=False)
    full = stage(with_spans(docs, half.filter("not covered"), "inner").mapInArrow(
        _extend(window), "low bigint, high bigint, doc_id bigint, first bigint"), "full-windows")
    earliest = stage(full.groupBy("low", "high").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                     .filter("least < most").select("low", "high", "least"), "earliest-windows")
    found = full.join(earliest, ["low", "high"]).filter("doc_id > least")
    return half.filter("covered").select("doc_id", "first", "windows").union(
        found.select("doc_id", "first", F.lit(1).cast("bigint")))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word is removed when it lies in ``window`` consecutive words that also
    start in a document with a smaller id.  Windows are judged on the input, so
    the first document to hold a passage keeps it.  Words are split at ASCII white
    space and joined by one space.  Null, empty and short texts lose nothing, nor
    do rows without an id, which take nothing from others either.  Rows that
    repeat an id with the same text are treated alike.
    """
    marked = with_spans(docs, stage(repeated_passages(docs, window), "passages"), "left")

    def start():
        def cut(batch: pa.RecordBatch) -> list:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = (text.as_py() or "").encode().split()
                mask = removed_mask(len(words), spans, window)
                sizes.append(len(words))
                removed.append(int(mask.sum()))
                kept.append(b" ".join(compress(words, (~mask).tolist()) if spans else words).decode())
            return [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

        return cut

    return add_columns(marked, "n_words bigint, n_removed bigint, kept_text string", start).drop("text", "spans")
