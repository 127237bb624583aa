"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers read the same bytes.  Where both end a token they cut the text
into groups, and the two tokens that end there are linked.  How often a pair is
linked over the whole corpus tells how well it corresponds.

Counts are kept as an inverted index: every pair of ids has compressed bitmaps
of the documents that link it, one set for each block of documents.  A presence
bitmap marks the documents; further planes hold the binary digits of the other
links in each.  Counting bits gives documents and links per pair, and reading
the same bitmaps backwards returns each pair's count to its documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.llm.byte_pairs import WHITE, byte_characters
from tessera.llm.tables import slices, stage

SPACE_MARK = "▁"
# A cut before a space that follows a word: no token of either kind reaches over it.
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:[{WHITE.replace(' ', '')}][{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")
KNOWN_CHUNKS = 300_000
# Documents of a block take 16 bits; a block ends earlier when it holds many postings.
SLOT_BITS = 16
BLOCK_POSTINGS = 3_000_000
PRESENCE = -1
ADDED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
POSTING = "pair bigint, plane int, dense boolean, docs binary"


class Aligner:
    """A byte-level vocabulary (a) and a piece model (b) on the same words."""

    def __init__(self, vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        to_byte = byte_characters()
        self.bytes_a = {i: bytes(map(to_byte.get, t)) for t, i in self.a.get_vocab(False).items() if set(t) <= to_byte.keys()}
        self.bytes_b = {i: self._piece_bytes(i) for i in range(self.b.vocab_size())}
        self.space = self.b.piece_to_id(SPACE_MARK)
        self.count_a, self.count_b = max(self.bytes_a) + 1, len(self.bytes_b)
        if any(SPACE_MARK in self.b.id_to_piece(i).lstrip(SPACE_MARK) for i in range(self.count_b)):
            raise ValueError("the piece model has pieces that reach from one word into the next")
        self.sizes_a, self.sizes_b = (np.array([len(known.get(i, b"")) for i in range(n)])
                                      for known, n in ((self.bytes_a, self.count_a), (self.bytes_b, self.count_b)))
        # How a token is written: (not last, last) of its group, for all ids of a and then of b.
        self.written = np.array([f"{i}{mark}" for n, marks in ((self.count_a, ",|"), (self.count_b, ",;"))
                                 for i in range(n) for mark in marks], dtype=object)
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def _learn(self, chunks: set[str]) -> None:
        """Align chunks not met before; the memory of met ones is bounded."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        if not new:
            return
        # The piece model writes the first space itself.
        b = [ids if c != " " else [self.space] for c, ids in zip(new, self.b.encode([c[1:] for c in new], num_threads=1))]
        a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
        exact = []
        for c, x, y in zip(new, a, b):
            if b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == c.encode():
                exact.append((c, x, y))
            else:
                self.known[c] = None
        if exact:
            self._align(*zip(*exact))

    def _align(self, chunks: tuple[str], a: tuple[list[int]], b: tuple[list[int]]) -> None:
        many_a, many_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = (np.fromiter((i for ids in x for i in ids), np.int64) for x in (a, b))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        pairs = a[last_a] * self.count_b + b[last_b]
        code_a, code_b = 2 * a, 2 * (self.count_a + b)
        code_a[last_a] += 1
        code_b[last_b] += 1
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = self.written[np.concatenate([code_a, code_b])[order]].tolist()
        until = np.cumsum(many_a + many_b).tolist()
        links = np.searchsorted(last_a, np.cumsum(many_a)).tolist()
        begin = first = 0
        for chunk, end, link, n_a, n_b in zip(chunks, until, links, many_a.tolist(), many_b.tolist()):
            self.known[chunk] = "".join(written[begin:end]), pairs[first:link].tobytes(), n_a, n_b
            begin, first = end, link

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, int, int]]:
        """Groups, linked pairs and numbers of tokens of each text."""
        split = [CHUNKS.findall(" " + text) if text else [] for text in texts]
        self._learn(set().union(*split))
        for chunks in split:
            found = list(map(self.known.__getitem__, chunks))
            if not found or None in found:
                yield "", np.empty(0, np.int64), 0, 0
                continue
            groups, pairs, n_a, n_b = zip(*found)
            yield "".join(groups)[:-1], np.frombuffer(b"".join(pairs), np.int64), sum(n_a), sum(n_b)


@lru_cache(maxsize=1)
def _loaded(digest: str, files: tuple[str, bytes]) -> Aligner:
    return Aligner(*files)


def bitmaps(pairs: np.ndarray, slots: np.ndarray, size: int, plane: int) -> Iterator[list[pa.Array]]:
    """Columns of ``POSTING`` from postings sorted by pair, then slot.

    A bitmap is stored as the list of its slots or, where that is shorter, as
    ``size`` bits.
    """
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(first, append=len(pairs))
    dense = 16 * counts > size
    short = slots[np.repeat(~dense, counts)].astype("<u2")
    offsets = np.concatenate([[0], np.cumsum(2 * counts[~dense])]).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(short)])
    full = []
    for at, n in zip(first[dense], counts[dense]):
        bits = np.zeros(size, bool)
        bits[slots[at:at + n]] = True
        full.append(np.packbits(bits, bitorder="little").tobytes())
    for docs, which in ((lists, ~dense), (pa.array(full, pa.binary()), dense)):
        n = len(docs)
        yield [pa.array(pairs[first[which]]), pa.array(np.full(n, plane, np.int32)), pa.array(dense[which]), docs]


class Block:
    """The postings of some documents of a task: each slice of them adds its own, a full block is written."""

    def __init__(self) -> None:
        self.size, self.postings, self.parts = 0, 0, []

    def add(self, pairs: list[np.ndarray]) -> None:
        """Merge in the linked pairs of the next documents."""
        slots = np.repeat(np.arange(self.size, self.size + len(pairs)), list(map(len, pairs)))
        found, links = np.unique(np.concatenate(pairs) << SLOT_BITS | slots, return_counts=True)
        self.parts.append((found, links))
        self.size += len(pairs)
        self.postings += len(found)

    def rows(self) -> Iterator[list[pa.Array]]:
        if not self.postings:
            return
        found, links = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(found, kind="stable")
        found, more = found[order], links[order] - 1
        low = (1 << SLOT_BITS) - 1
        yield from bitmaps(found >> SLOT_BITS, found & low, self.size, PRESENCE)
        plane = 0
        while (left := more > 0).any():
            found, more = found[left], more[left]
            odd = more % 2 == 1
            yield from bitmaps(found[odd] >> SLOT_BITS, found[odd] & low, self.size, plane)
            more //= 2
            plane += 1


def read_bitmaps(dense: np.ndarray, docs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all bitmaps, and for each the position of its bitmap."""
    lists = docs.filter(pa.array(~dense))
    sizes = np.diff(np.frombuffer(lists.buffers()[1], np.int32)[lists.offset:lists.offset + len(lists) + 1]) // 2
    data = b"".join(lists.to_pylist()) if len(lists) else b""
    slots, owner = [np.frombuffer(data, "<u2")], [np.repeat(np.flatnonzero(~dense), sizes)]
    for i in np.flatnonzero(dense).tolist():
        slots.append(np.flatnonzero(np.unpackbits(np.frombuffer(docs[i].as_buffer(), np.uint8), bitorder="little")))
        owner.append(np.full(len(slots[-1]), i))
    return np.concatenate(slots).astype(np.int64), np.concatenate(owner)


def _index(docs: DataFrame, vocabulary_file: str, piece_model: str, digests: bool) -> DataFrame:
    """A row for each document, with its place (``block``, ``slot``), and the bitmaps of every block."""
    with open(vocabulary_file, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = a.read(), b.read()
    sent = docs.sparkSession.sparkContext.broadcast(files)
    digest = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
    kept = [i for i, name in enumerate(docs.columns) if name.lower() not in {"text", *ADDED}]
    at_text = docs.columns.index("text")
    document = StructType([StructField(f"c{i}", docs.schema[i].dataType) for i in kept] + list(StructType.fromDDL(DOCUMENT)))
    posting = StructType.fromDDL(POSTING)
    schema = StructType.fromDDL("block bigint, slot int").add("document", document).add("posting", posting)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(digest, sent.value)
        task = TaskContext.get().partitionId() << 32
        block = Block()
        kinds = None

        def table(size: int, slots: pa.Array, **parts: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, task)), slots, *(parts.get(k, pa.nulls(size, t)) for k, t in kinds.items())],
                names=["block", "slot", *kinds])

        def postings() -> Iterator[pa.RecordBatch]:
            for columns in block.rows():
                rows = pa.StructArray.from_arrays(columns, fields=list(kinds["posting"]))
                for first in range(0, len(rows), 10_000):
                    part = rows.slice(first, 10_000)
                    yield table(len(part), pa.nulls(len(part), pa.int32()), posting=part)

        for batch in slices(batches):
            if kinds is None:
                own = [pa.field(f"c{i}", batch.schema.field(i).type) for i in kept]
                counts = [pa.field(n, pa.int64()) for n in ADDED[:4]]
                kinds = {"document": pa.struct([*own, *counts, pa.field("groups", pa.string())]),
                         "posting": pa.struct([("pair", pa.int64()), ("plane", pa.int32()), ("dense", pa.bool_()), ("docs", pa.binary())])}
            if block.postings > BLOCK_POSTINGS or block.size + len(batch) > 1 << SLOT_BITS:
                yield from postings()
                block, task = Block(), task + 1
            groups, pairs, n_a, n_b = zip(*aligner.align(batch.column(at_text).to_pylist()))
            if digests:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            # Every group ends in exactly one link.
            links = list(map(len, pairs))
            columns = [batch.column(i) for i in kept] + [pa.array(x, pa.int64()) for x in (n_a, n_b, links, links)] + [pa.array(groups, pa.string())]
            slots = pa.array(np.arange(block.size, block.size + len(batch), dtype=np.int32))
            yield table(len(batch), slots, document=pa.StructArray.from_arrays(columns, fields=list(kinds["document"])))
            block.add(list(pairs))
        if kinds:
            yield from postings()

    return docs.mapInArrow(run, schema)


def count_pairs(postings: DataFrame) -> DataFrame:
    """``pair`` with the documents and links that hold it (``n_docs``, ``n_pair``), from bits counted over all blocks."""
    bits = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise(F.expr("octet_length(docs) div 2"))
    return postings.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == PRESENCE, bits)).alias("n_docs"),
        F.sum(bits * F.expr("shiftleft(1L, greatest(plane, 0))")).alias("n_pair"))


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the links of each document, from bitmaps that come block by block."""
    at, best, total = None, None, None

    def rows() -> pa.RecordBatch:
        linked = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), at)), pa.array(linked.astype(np.int32)),
                                           pa.array(best[linked]), pa.array(total[linked])], names=["block", "slot", "n_best", "count_sum"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for first, end in zip(starts := np.flatnonzero(np.diff(blocks, prepend=-1)), [*starts[1:], len(blocks)]):
            if blocks[first] != at:
                if at is not None:
                    yield rows()
                at, best, total = blocks[first], *np.zeros((2, 1 << SLOT_BITS), np.int64)
            part = batch.slice(first, end - first)
            dense, is_best = (part.column(c).to_numpy(zero_copy_only=False) for c in ("dense", "is_best"))
            weight = 1 << np.maximum(part.column("plane").to_numpy(), 0).astype(np.int64)
            slots, owner = read_bitmaps(dense, part.column("docs"))
            np.add.at(best, slots, (weight * is_best)[owner])
            np.add.at(total, slots, (weight * part.column("n_pair").to_numpy())[owner])
    if at is not None:
        yield rows()


def align_tokenizers(docs: DataFrame, vocabulary_file: str, piece_model: str, digests: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers in every text and score the links.

    ``vocabulary_file`` is a tokenizer's JSON file with a byte-level BPE model
    (a), ``piece_model`` a sentencepiece model with byte fallback (b); a reads
    each text after one space, which b adds itself.  Returns all columns of
    ``docs`` but ``text``, and:

    - ``n_a``, ``n_b``: tokens of each kind;
    - ``groups``: the ids between two common ends, as ``a1,a2|b1;a3|b2,b3``, or
      the SHA-256 of that with ``digests``;
    - ``n_groups``, and ``n_links``: pairs of tokens that end together;
    - ``n_best``: links whose pair is linked most often in the corpus among those
      of its b, ties included;
    - ``count_sum``: the corpus counts of all links' pairs, summed.

    A text that is null, empty or that a tokenizer does not keep byte for byte
    has no tokens: zeros and an empty string.  Repeated rows count each time.
    Columns of ``docs`` with one of these names are replaced.
    """
    index = stage(_index(docs, vocabulary_file, piece_model, digests), "token-links")
    postings = index.filter("posting is not null").select("block", "posting.*")
    with open(piece_model, "rb") as file:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=file.read()).vocab_size()
    pairs = stage(count_pairs(postings), "pair-counts").withColumn("b", F.col("pair") % pieces)
    # One row for each id of b: no more than its vocabulary.
    highest = pairs.groupBy("b").agg(F.max("n_pair").alias("highest"))
    scored = pairs.join(F.broadcast(highest), "b").select("pair", "n_pair", (F.col("n_pair") == F.col("highest")).alias("is_best"))
    returned = (postings.join(scored, "pair").select("block", "plane", "dense", "docs", "n_pair", "is_best")
                .repartition("block").sortWithinPartitions("block")
                .mapInArrow(_return_scores, "block bigint, slot int, n_best bigint, count_sum bigint"))
    kept = [i for i, name in enumerate(docs.columns) if name.lower() not in {"text", *ADDED}]
    zero = F.lit(0).cast("bigint")
    return index.filter("document is not null").join(returned, ["block", "slot"], "left").select(
        *(F.col(f"document.c{i}").alias(docs.columns[i]) for i in kept),
        *(F.col(f"document.{c}") for c in ("n_a", "n_b", "n_groups", "n_links")),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "document.groups")
