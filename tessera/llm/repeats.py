"""Finding windows of text that occur in several places, for the substring operators.

Comparing every window of a corpus would shuffle one row per byte or word.  Here
each window is represented by its anchor, the gram inside it with the least hash.
Neighbouring windows share anchors, and equal windows have equal anchors, so one
row per anchor is enough to find every place where a repeat can be.  Most repeats
are settled at once, because the whole run of windows around the anchor is the
same elsewhere.  Only runs that differ somewhere are left for closer comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import BYTE_VALUES, SpanHasher, anchored_runs, mix64, word_hashes, word_spans
from tessera.llm.tables import slices, stage, text_bytes

WINDOWS_AT_ONCE = 1 << 19
SPANS = "anchor bigint, span bigint, doc_id bigint, first bigint, windows bigint"


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, split at ASCII white space, and where each text's words begin."""
    data, offsets = text_bytes(texts, gap=" ")
    begin, end = word_spans(data)
    return word_hashes(data, begin, end), np.searchsorted(begin, offsets)


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(texts)


def _anchor_spans(words: bool, gram: int, window: int):
    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy()
            symbols, starts = (word_symbols if words else byte_symbols)(batch.column("text"))
            for at in range(0, len(symbols), WINDOWS_AT_ONCE):
                part = symbols[at:at + WINDOWS_AT_ONCE + window - 1]
                inside = np.clip(starts, at, at + len(part))
                owner = np.repeat(np.arange(len(ids)), np.diff(inside))
                hasher = SpanHasher(part if words else BYTE_VALUES[part])
                grams = hasher.windows(gram)
                first, last, place = anchored_runs(grams, owner, gram, window)
                spans = mix64(hasher.spans(first, last + window) + (place - first).astype(np.uint64))
                owner = owner[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[place].view(np.int64)), pa.array(spans.view(np.int64)), pa.array(ids[owner]),
                     pa.array(at + first - starts[owner]), pa.array(last - first + 1)],
                    names=["anchor", "span", "doc_id", "first", "windows"])

    return anchor


def repeated_spans(docs: DataFrame, words: bool, gram: int, window: int, within: bool) -> DataFrame:
    """Runs of windows that occur earlier, or may in part: one row per run.

    ``first`` is the run's first window and ``windows`` their number.  Earlier
    means in a document with a smaller id or, with ``within``, also further left
    in the same document.  ``covered`` runs occur earlier as a whole.  The
    others share their ``anchor`` with ``rivals`` different runs and have to be
    compared with them window by window.
    """
    spans = docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(_anchor_spans(words, gram, window), SPANS)
    seen = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    repeated = stage(seen.filter("n > 1" if within else "least < most").select("anchor"), "repeated-anchors")
    again = stage(spans.join(repeated, "anchor"), "repeated-spans")
    place = F.struct("doc_id", "first") if within else F.col("doc_id")
    earliest = stage(again.groupBy("anchor", "span").agg(F.min(place).alias("earliest")), "earliest-spans")
    rivals = earliest.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals"))
    known = stage(earliest.join(rivals, "anchor"), "known-spans")
    return stage(again.join(known, ["anchor", "span"]).withColumn("covered", F.col("earliest") < place)
                 .filter("covered or rivals > 1").select("anchor", "doc_id", "first", "windows", "covered", "rivals"), "judged-spans")


def with_spans(docs: DataFrame, spans: DataFrame, how: str, *extra: str) -> DataFrame:
    """Documents' ``doc_id`` and ``text`` beside the list ``spans`` of their rows in ``spans``."""
    listed = spans.groupBy(F.col("doc_id").alias("spans_of")).agg(F.collect_list(F.struct("first", "windows", *extra)).alias("spans"))
    docs = docs.select("doc_id", "text")
    return docs.join(listed, docs["doc_id"] == listed["spans_of"], how).drop("spans_of")


def removed_mask(size: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of the given runs."""
    if not spans:
        return np.zeros(size, bool)
    first = np.array([s["first"] for s in spans])
    last = first + np.array([s["windows"] for s in spans]) + window - 1
    changes = (np.bincount(np.minimum(first, size), minlength=size + 1) - np.bincount(np.minimum(last, size), minlength=size + 1))
    return np.cumsum(changes[:size]) > 0
