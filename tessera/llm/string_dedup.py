"""Removing byte strings that occur earlier in the corpus, with suffix arrays.

Runs of text that may repeat are gathered by anchor, and every group's suffixes
are sorted in two stages: suffixes smaller than their successor are sorted
directly, all others are put in place by scanning the buckets.  Neighbours in
that order with a long common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.repeats import removed_mask, repeated_spans, with_spans
from tessera.llm.rolling import BASES, BYTE_VALUES, SpanHasher
from tessera.llm.tables import add_columns, slices, stage

GRAM = 40
# Runs of one anchor that are sorted together; more are sorted in parts.
GROUP_RUNS = 4096
SORTED_BYTES = 1 << 19
RUNS = "anchor bigint, part bigint, parted boolean, doc_id bigint, first bigint, run binary"
FOUND = "doc_id bigint, first bigint, windows bigint, low bigint, high bigint"


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """The suffixes of ``text`` sorted by at least their first ``depth`` bytes."""
    data = np.frombuffer(text, np.uint8)
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    rise = np.diff(data.astype(np.int16), append=-1)
    # Where a byte equals its successor, what follows the run of equals decides.
    turn = np.where(rise != 0, np.arange(size), size)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = rise[turn] > 0
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i:i + depth]), np.int64)
    buckets = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([size - 1]))
    order = []

    def induce(suffixes: np.ndarray, byte: int) -> np.ndarray:
        """Queue the larger suffixes one byte to the left; return those of the same bucket."""
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        by = data[before]
        before = before[np.argsort(by, kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before], prepend=-1))
        same = before[:0]
        for group in np.split(before, cuts[1:]):
            if len(group) and data[group[0]] == byte:
                same = group
            elif len(group):
                waiting[data[group[0]]].append(group)
        return same

    for byte in range(256):
        layer = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(layer):
            order.append(layer)
            layer = induce(layer, byte)
        layer = direct[buckets[byte]:buckets[byte + 1]]
        order.append(layer)
        induce(layer, byte)
    return np.concatenate(order)


def share_prefix(text: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``length`` bytes with the one before it."""
    padded = np.frombuffer(text + bytes(length + 8), np.uint8)
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()
    step = min(8, length)
    alive = np.arange(1, len(order))
    for offset in [*range(0, length - step, step), length - step]:
        if step == 8:
            alive = alive[eight[order[alive] + offset] == eight[order[alive - 1] + offset]]
        else:
            same = np.all([padded[order[alive] + i] == padded[order[alive - 1] + i] for i in range(length)], axis=0)
            alive = alive[same]
    shared = np.zeros(len(order), bool)
    shared[alive] = True
    return shared


def _sort_runs(runs: list[tuple[bool, int, int, bytes]], window: int) -> pa.RecordBatch:
    """Compare all windows of the runs (parted, document, first window, bytes)."""
    text = b"\0".join(run for *_, run in runs) + b"\0"
    sizes = np.array([len(run) + 1 for *_, run in runs])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(runs)), sizes)
    docs, firsts = (np.array([r[i] for r in runs]) for i in (1, 2))
    where = firsts[owner] + np.arange(len(text)) - begins[owner]
    fits = np.arange(len(text)) + window < (begins + sizes)[owner]
    order = suffix_order(text, window)
    group = np.cumsum(~share_prefix(text, order, window))
    order, group = order[fits[order]], group[fits[order]]
    by = np.lexsort((where[order], docs[owner[order]], group))
    order, group = order[by], group[by]
    leader = np.flatnonzero(np.diff(group, prepend=-1))
    leader = order[np.repeat(leader, np.diff(leader, append=len(order)))]
    later = (docs[owner[order]] > docs[owner[leader]]) | (where[order] > where[leader]) & (docs[owner[order]] == docs[owner[leader]])
    covered = np.zeros(len(text), bool)
    covered[order[later]] = True
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    # In a group sorted in parts, windows without an earlier one here may have one in another part.
    parted = np.array([r[0] for r in runs])
    unsettled = np.flatnonzero(fits & ~covered & parted[owner])
    hashes = [SpanHasher(BYTE_VALUES[np.frombuffer(text, np.uint8)], base).spans(unsettled, unsettled + window).view(np.int64)
              for base in BASES] if len(unsettled) else [unsettled] * 2
    places = np.concatenate([begin, unsettled])
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[owner[places]], pa.int64()), pa.array(where[places], pa.int64()),
         pa.array(np.concatenate([end - begin, np.ones(len(unsettled), np.int64)])),
         *(pa.array(np.concatenate([np.zeros(len(begin), np.int64), h]), mask=np.arange(len(places)) < len(begin)) for h in hashes)],
        names=["doc_id", "first", "windows", "low", "high"])


def _sort_groups(window: int):
    """Sort whole groups together, as many as make up ``SORTED_BYTES``."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, size, current = [], 0, None
        for batch in slices(batches):
            for anchor, part, parted, doc, first, run in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, part) != current and size > SORTED_BYTES:
                    yield _sort_runs(runs, window)
                    runs, size = [], 0
                current = (anchor, part)
                runs.append((parted, doc, first, run))
                size += len(run)
        if runs:
            yield _sort_runs(runs, window)

    return sort


def _take_runs(window: int):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = text.encode()
                rows += [{"anchor": s["anchor"], "part": s["part"], "parted": s["parted"], "doc_id": doc, "first": s["first"],
                          "run": data[s["first"]:s["first"] + s["windows"] + window - 1]} for s in spans]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("anchor", pa.int64()), ("part", pa.int64()), ("parted", pa.bool_()), ("doc_id", pa.int64()), ("first", pa.int64()), ("run", pa.binary())]))

    return take


def repeated_strings(docs: DataFrame, window: int, group_runs: int = GROUP_RUNS) -> DataFrame:
    """Runs of ``windows`` byte windows from ``first`` on that occur earlier in the corpus."""
    spans = repeated_spans(docs, words=False, gram=min(GRAM, (window + 1) // 2), window=window, within=True)
    parts = F.ceil(F.col("rivals") / group_runs)
    unsure = (spans.filter("not covered").withColumn("parted", parts > 1)
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "first"), parts)))
    runs = with_spans(docs, unsure, "inner", "anchor", "part", "parted").mapInArrow(_take_runs(window), RUNS)
    found = stage(runs.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
                  .mapInArrow(_sort_groups(window), FOUND), "sorted-runs")
    unsettled = found.filter("low is not null")
    earliest = stage(unsettled.groupBy("low", "high").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count(F.lit(1)).alias("n"))
                     .filter("n > 1").drop("n"), "earliest-strings")
    across = unsettled.join(earliest, ["low", "high"]).filter(F.struct("doc_id", "first") > F.col("earliest"))
    return (spans.filter("covered").select("doc_id", "first", "windows")
            .union(found.filter("low is null").select("doc_id", "first", "windows"))
            .union(across.select("doc_id", "first", "windows")))


def remove_repeated_strings(docs: DataFrame, window: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` of every document.

    A byte of the UTF-8 text is removed when it lies in ``window`` bytes that
    also start earlier: in a document with a smaller id, or further left in the
    same one.  Strings are judged on the input and never cross documents.
    ``n_spans`` counts the removed stretches.  What is left may start or end
    inside a character, so it is returned as bytes.  Null texts count as empty;
    rows without an id lose nothing and take nothing from others; rows that
    repeat an id with the same text are treated alike.
    """
    marked = with_spans(docs, stage(repeated_strings(docs, window), "strings"), "left")

    def start():
        def cut(batch: pa.RecordBatch) -> list:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = (text.as_py() or "").encode()
                if not spans:
                    rows.append((len(data), 0, 0, data))
                    continue
                mask = removed_mask(len(data), spans, window)
                rows.append((len(data), int(mask.sum()), int((np.diff(mask.view(np.int8), prepend=0) == 1).sum()),
                             np.frombuffer(data, np.uint8)[~mask].tobytes()))
            return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.binary()])]

        return cut

    return add_columns(marked, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary", start).drop("text", "spans")
