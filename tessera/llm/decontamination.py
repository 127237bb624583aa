"""Finding benchmark passages in training documents with suffix arrays.

Each task cuts its documents into shards of about a million words and sorts the
suffixes of every shard.  Every suffix of every benchmark item is then binary
searched in the shard: its neighbours give the longest verbatim match, and the
run of suffixes that share a window gives all its places.  Only the benchmark
travels; documents are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import BYTE_VALUES, byte_table, word_hashes, word_spans
from tessera.llm.tables import add_columns, quoted, text_bytes

WORD_BYTES = byte_table("[0-9A-Za-z]")
LOWERED = BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
SHARD_WORDS = 1 << 20
QUERIES_AT_ONCE = 1 << 14
# Benchmark text searched in one pass over the documents; more text takes more passes.
PASS_CHARACTERS = 16_000_000


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as hashes, end to end, and where each text's words begin."""
    data, offsets = text_bytes(texts, gap=" ")
    begin, end = word_spans(data, WORD_BYTES)
    return word_hashes(data, begin, end, LOWERED), np.searchsorted(begin, offsets)


class Queries:
    """All suffixes of the benchmark items, each cut at ``depth`` words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        hashes, starts = hashed_words(pa.array([text for _, text in items], pa.string()))
        self.names = [name for name, _ in items]
        self.words = np.append(hashes, np.uint64(0))
        sizes = np.diff(starts)
        self.depth = int(max(sizes, default=0))
        self.item = np.repeat(np.arange(len(items)), sizes)
        self.start = np.arange(len(hashes))
        self.left = np.repeat(starts[1:], sizes) - self.start
        self.window = np.minimum(window, np.repeat(sizes, sizes))


class SuffixArray:
    """The suffixes of a shard's words, sorted by their first ``depth`` words."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, depth: int):
        self.vocabulary, ranks = np.unique(hashes, return_inverse=True)
        # A word of rank 0 ends each document, so no match runs past it.
        self.words = np.insert(ranks + 1, starts[1:], 0)
        size = len(self.words)
        bits = int(len(self.vocabulary) + 1).bit_length()
        at_once = 62 // bits
        padded = np.append(self.words, np.zeros(at_once, np.int64))
        keys = np.zeros(size, np.int64)
        for i in range(at_once):
            keys = keys << bits | padded[i:i + size]
        self.order = np.argsort(keys)
        ordered = keys[self.order]
        rank = np.empty(size + 1, np.int64)
        rank[size] = -1
        rank[self.order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
        known = at_once
        while known < depth:
            # Sort anew only suffixes that are still equal, by the ranks of what follows.
            sorted_ranks = rank[self.order]
            same = np.diff(sorted_ranks, prepend=-2, append=-2) == 0
            tied = np.flatnonzero(same[:-1] | same[1:])
            if not len(tied):
                break
            suffixes = self.order[tied]
            keys = sorted_ranks[tied] << 32 | rank[np.minimum(suffixes + known, size)] + 1
            by = np.argsort(keys)
            suffixes, keys = suffixes[by], keys[by]
            self.order[tied] = suffixes
            groups = keys >> 32
            first = np.flatnonzero(np.diff(groups, prepend=-1))
            steps = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
            # New ranks stay apart from those of other groups: a group's ranks
            # count up from its own place in the order.
            place = np.repeat(tied[first], np.diff(first, append=len(groups)))
            fresh = place + steps - np.repeat(steps[first], np.diff(first, append=len(groups)))
            all_places = np.flatnonzero(np.diff(sorted_ranks, prepend=-1))
            rank[self.order] = np.repeat(all_places, np.diff(all_places, append=size))
            rank[suffixes] = fresh
            known *= 2
        self.padded = np.append(self.words, np.zeros(depth + 1, np.int64))

    def shared(self, queries: np.ndarray, lengths: np.ndarray, at: np.ndarray):
        """How many words each query shares with the suffix at a place, and whether it sorts after it."""
        inside = (at >= 0) & (at < len(self.order))
        begin = self.order[np.clip(at, 0, len(self.order) - 1)]
        columns = np.arange(queries.shape[1])
        there = self.padded[begin[:, None] + columns]
        differ = (there != queries) | (columns >= lengths[:, None])
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), queries.shape[1])
        same = np.minimum(same, lengths)
        column = np.minimum(same, queries.shape[1] - 1)
        rows = np.arange(len(queries))
        after = (same < lengths) & (queries[rows, column] > there[rows, column])
        return np.where(inside, same, 0), after

    def place(self, queries: np.ndarray, lengths: np.ndarray, past_equal: bool) -> np.ndarray:
        """Binary search: the first suffix not before each query (or the first beyond its matches)."""
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            same, after = self.shared(queries, lengths, middle)
            right = open_ & (after | (past_equal & (same == lengths)))
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    def matches(self, queries: Queries):
        """Yield (document word, words covered, item, longest match) of every window found."""
        at = np.minimum(np.searchsorted(self.vocabulary, queries.words), len(self.vocabulary) - 1)
        ranks = np.where(self.vocabulary[at] == queries.words, at + 1, -1)
        ranks = np.append(ranks, np.full(queries.depth, -1))
        usable = np.flatnonzero((queries.left >= queries.window) & (ranks[queries.start] > 0))
        for i in range(0, len(usable), QUERIES_AT_ONCE):
            some = usable[i:i + QUERIES_AT_ONCE]
            suffixes = ranks[queries.start[some][:, None] + np.arange(queries.depth)]
            left, window = queries.left[some], queries.window[some]
            place = self.place(suffixes, left, False)
            longest = np.maximum(self.shared(suffixes, left, place)[0], self.shared(suffixes, left, place - 1)[0])
            found = np.flatnonzero(longest >= window)
            suffixes, window = suffixes[found], window[found]
            first, last = self.place(suffixes, window, False), self.place(suffixes, window, True)
            counts = last - first
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield (self.order[np.repeat(first, counts) + inner], np.repeat(window, counts),
                   np.repeat(queries.item[some[found]], counts), np.repeat(longest[found], counts))


def _search_shard(hashes, starts, queries: Queries):
    """Per document: merged word spans that match, items found, the longest match."""
    count = len(starts) - 1
    result = [([], [], 0)] * count
    if not len(hashes) or not queries.depth:
        return result
    array = SuffixArray(hashes, starts, queries.depth)
    begins = starts[:-1] + np.arange(count)
    changes = np.zeros(len(array.words) + 1, np.int64)
    items, longest = [], np.zeros(count, np.int64)
    for word, covered, item, length in array.matches(queries):
        changes += np.bincount(word, minlength=len(changes)) - np.bincount(word + covered, minlength=len(changes))
        owner = np.searchsorted(begins, word, side="right") - 1
        items.append(np.unique(owner * len(queries.names) + item))
        np.maximum.at(longest, owner, length)
    edges = np.flatnonzero(np.diff(np.cumsum(changes[:-1]) > 0, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    owner = np.searchsorted(begins, first, side="right") - 1
    for o, f, t in zip(owner.tolist(), (first - begins[owner]).tolist(), (last - begins[owner]).tolist()):
        if not result[o][0]:
            result[o] = ([], [], int(longest[o]))
        result[o][0].append({"start": f, "end": t})
    for o, i in zip(*(x.tolist() for x in divmod(np.unique(np.concatenate(items or [np.empty(0, np.int64)])), len(queries.names)))):
        result[o][1].append(queries.names[i])
    return result


def _merge_spans(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _item_groups(benchmark: DataFrame):
    """The benchmark's items in groups that one pass can search."""
    rows = (benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
            .filter("name is not null and text is not null"))
    group, size = [], 0
    for name, text in rows.toLocalIterator():
        group.append((name, text))
        size += len(text)
        if size > PASS_CHARACTERS:
            yield group
            group, size = [], 0
    yield group


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add what each document shares with benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    in lower case.  ``window`` consecutive words of an item found in a document
    are a match; an item with fewer words matches as a whole.  New columns:
    ``n_words``, ``matched_spans`` (word positions, end exclusive), ``n_hit``
    (words in them), ``items`` (ids of matched items, sorted as strings) and
    ``longest_match`` (words).

    Null and empty texts have no words and match nothing; items without an id,
    text or words are passed over; an empty benchmark leaves all documents clean.
    """
    spark = docs.sparkSession
    found = ("n_words bigint, matched_spans array<struct<start: bigint, end: bigint>>, "
             "items array<string>, longest_match bigint")
    for number, group in enumerate(_item_groups(benchmark)):
        sent = spark.sparkContext.broadcast(Queries(group, window))

        def start(sent=sent, earlier=number > 0):
            def search(batch: pa.RecordBatch) -> list:
                hashes, starts = hashed_words(batch.column("text"))
                results, first = [], 0
                while first < len(starts) - 1:
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + SHARD_WORDS, side="right")) - 1)
                    results += _search_shard(hashes[starts[first]:starts[last]],
                                             starts[first:last + 1] - starts[first], sent.value)
                    first = last
                spans, items, longest = ([r[i] for r in results] for i in range(3))
                if earlier:
                    spans = [_merge_spans(a + b) for a, b in zip(spans, batch.column("matched_spans").to_pylist())]
                    items = [a + b for a, b in zip(items, batch.column("items").to_pylist())]
                    longest = np.maximum(longest, batch.column("longest_match").to_numpy())
                types = [pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
                return [pa.array(np.diff(starts)), pa.array(spans, types[0]), pa.array(items, types[1]),
                        pa.array(longest, pa.int64())]

            return search

        docs = add_columns(docs, found, start)
    return (docs.withColumn("items", F.array_sort(F.array_distinct("items")))
            .withColumn("n_hit", F.expr("aggregate(matched_spans, 0L, (n, s) -> n + s.end - s.start)")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, columns unchanged, that share no window with any benchmark item."""
    marked = match_benchmark(docs.select("text", F.struct(*map(quoted, docs.columns)).alias("matched_row")), benchmark, window)
    return marked.filter("n_hit = 0").select("matched_row.*")
