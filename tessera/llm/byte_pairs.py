"""Byte-pair encoding of whole documents as a streaming transducer, and decoding.

A merge list rewrites text from the inside out, so a token can depend on text
to its right, but only on a bounded stretch of it.  ``MergeList.lookahead`` is
that bound, worked out from the merge list.  The encoder reads a window of
text, emits the tokens that end at least ``lookahead`` bytes before the
window's end, and moves on from there: memory stays constant however long the
piece is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import add_columns

UNRANKED = 1 << 60
KNOWN_CHUNKS = 300_000
BLOCK_CHARACTERS = 1 << 20
DECODED_TOKENS = 4096
# The characters of Unicode's White_Space property.
WHITE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=None)
def category_class(first_letter: str) -> str:
    """A regular expression class body of all characters in a Unicode category group."""
    spans, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == first_letter
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            spans.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(spans)


@lru_cache(maxsize=None)
def piece_pattern() -> re.Pattern:
    """Contractions, words, numbers, other runs and white space: the units merges stay within."""
    letters, numbers = category_class("L"), category_class("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+"
                      f"| ?[^{WHITE}{letters}{numbers}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


class MergeList:
    """A byte-level vocabulary: merges by rank, token bytes and special tokens."""

    def __init__(self, source: str):
        """``source`` is the text of a tokenizer's JSON file with a byte-level BPE model."""
        content = json.loads(source)
        to_byte = byte_characters()
        vocabulary = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in vocabulary.items()
                            if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.token_sizes = np.zeros(max(self.token_bytes) + 1, np.int64)
        for token, data in self.token_bytes.items():
            self.token_sizes[token] = len(data)
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self.joined = np.array(self.rules, np.int64).T
        self.pair_ranks = np.argsort(left << 32 | right)
        self.pair_keys = (left << 32 | right)[self.pair_ranks]
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """How many bytes before the end of a window its tokens can still change.

        Text beyond the window first matters when a rule (u, v) joins the
        window's last token u to it.  A rule of later rank can then reach one
        token further left only if its right side starts with u.  The longest
        such chain of left sides, in bytes, is the bound.
        """
        left_part = {joined: a for a, _, joined in self.rules}
        longest: dict[int, int] = {}
        bound = 0
        for a, b, _ in reversed(self.rules):
            chain = len(self.token_bytes[a]) + longest.get(a, 0)
            bound = max(bound, chain)
            part = b
            while part is not None:
                longest[part] = max(longest.get(part, 0), chain)
                part = left_part.get(part)
        return bound

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, ``UNRANKED`` where no rule joins them."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], UNRANKED)

    def merge(self, windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of every window, end to end, and how many each window has.

        All windows advance together: in each round every window applies its
        rule of least rank wherever it fits, from the left.
        """
        sizes = np.fromiter(map(len, windows), np.int64, len(windows))
        owner = np.repeat(np.arange(len(windows)), sizes)
        tokens = self.byte_ids[np.frombuffer(b"".join(windows), np.uint8)]
        ranks = np.full(len(tokens), UNRANKED)
        ranks[:-1] = np.where(owner[1:] == owner[:-1], self._ranks(tokens[:-1], tokens[1:]), UNRANKED)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(first, append=len(owner))
            least = np.repeat(np.minimum.reduceat(ranks, first), counts)
            live = least < UNRANKED
            if not live.all():
                done.append((owner[~live], tokens[~live]))
                owner, tokens, ranks, least = owner[live], tokens[live], ranks[live], least[live]
                if not len(tokens):
                    break
            fits = np.flatnonzero(ranks == least)
            # In a run such as "aaaa" the places overlap: take every second one.
            run = np.flatnonzero(np.diff(fits, prepend=-2) != 1)
            place = np.arange(len(fits)) - np.repeat(run, np.diff(run, append=len(fits)))
            fits = fits[place % 2 == 0]
            tokens[fits] = self.joined[ranks[fits]]
            keep = np.ones(len(tokens), dtype=bool)
            keep[fits + 1] = False
            moved = np.cumsum(keep)[fits] - 1
            owner, tokens, ranks = owner[keep], tokens[keep], ranks[keep]
            near = np.concatenate([moved, moved[moved > 0] - 1])
            after = np.minimum(near + 1, len(tokens) - 1)
            ranks[near] = np.where((after > near) & (owner[near] == owner[after]),
                                   self._ranks(tokens[near], tokens[after]), UNRANKED)
        owner, tokens = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return tokens[order], np.bincount(owner, minlength=len(windows))

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Packed tokens of every piece, each read through a window of constant size."""
        window = 2 * self.lookahead + 256
        out: list[list[bytes]] = [[] for _ in pieces]
        waiting = [(i, 0) for i in range(len(pieces))]
        while waiting:
            tokens, counts = self.merge([pieces[i][at:at + window] for i, at in waiting])
            packed, ends = tokens.astype("<u4").tobytes(), np.cumsum(counts).tolist()
            begin, later = 0, []
            for (i, at), end in zip(waiting, ends):
                if len(pieces[i]) - at > window:
                    reached = np.cumsum(self.token_sizes[tokens[begin:end]])
                    stable = int(np.searchsorted(reached, window - self.lookahead, side="right"))
                    out[i].append(packed[4 * begin:4 * (begin + stable)])
                    later.append((i, at + int(reached[stable - 1])))
                else:
                    out[i].append(packed[4 * begin:4 * end])
                begin = end
            waiting = later
        return [p[0] if len(p) == 1 else b"".join(p) for p in out]


def chunks_of(text: str, block: int = BLOCK_CHARACTERS) -> Iterator[list[str]]:
    """Words with the white space before them, a block of text at a time."""
    begin = 0
    while begin < len(text):
        chunks = CHUNKS.findall(text, begin, begin + block)
        if begin + block < len(text):
            cut = chunks.pop()
            if not chunks:
                block *= 2
                continue
            begin += block - len(cut)
        else:
            begin = len(text)
        yield chunks


class Encoder:
    """Text to packed token ids (little-endian unsigned 32-bit)."""

    def __init__(self, merge_list: MergeList):
        self.list = merge_list
        self.pieces = piece_pattern()
        self.known: dict[str, bytes] = {}
        self.special = re.compile("|".join(map(re.escape, merge_list.special)) or "(?!)")

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks not met before; the memory of met ones is bounded."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        split = [self.pieces.findall(c) for c in new]
        packed = iter(self.list.encode([p.encode() for pieces in split for p in pieces]))
        for chunk, pieces in zip(new, split):
            self.known[chunk] = next(packed) if len(pieces) == 1 else b"".join([next(packed) for _ in pieces])

    def _plain(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        group: list[list[str]] = []
        size = 0
        for at, text in enumerate(texts):
            if len(text) > BLOCK_CHARACTERS:
                parts = []
                for chunks in chunks_of(text):
                    self._learn(set(chunks))
                    parts.append(b"".join(map(self.known.__getitem__, chunks)))
                out += self._group(group) + [b"".join(parts)]
                group, size = [], 0
                continue
            group.append(CHUNKS.findall(text))
            size += len(text)
            if size > BLOCK_CHARACTERS:
                out += self._group(group)
                group, size = [], 0
        return out + self._group(group)

    def _group(self, group: list[list[str]]) -> list[bytes]:
        self._learn(set().union(*group))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in group]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of every text; special tokens written in a text become their ids."""
        parts: list[str] = []
        layout = []
        for text in texts:
            marks = self.special.findall(text or "")
            layout.append(marks)
            parts += self.special.split(text) if marks else [text or ""]
        packed = iter(self._plain(parts))
        return [b"".join([next(packed), *(x for m in marks for x in (
            self.list.special[m].to_bytes(4, "little"), next(packed)))]) for marks in layout]


def decode_ids(packed: bytes, token_bytes: dict[int, bytes]) -> str:
    """Text of packed ids: a UTF-8 state machine fed with a few tokens' bytes at a time.

    Characters whose bytes are split over tokens are completed by later ones;
    bytes that belong to no character become U+FFFD.
    """
    ids = memoryview(packed).cast("I")
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [machine.decode(b"".join(map(token_bytes.__getitem__, ids[i:i + DECODED_TOKENS])))
             for i in range(0, len(ids), DECODED_TOKENS)]
    return "".join([*parts, machine.decode(b"", True)])


@lru_cache(maxsize=2)
def _loaded(digest: str, source: str) -> MergeList:
    return MergeList(source)


def _shared(spark: SparkSession, vocabulary_file: str):
    """Ship the vocabulary file (a few MB, whatever the corpus) to the executors."""
    with open(vocabulary_file, encoding="utf-8") as file:
        source = file.read()
    sent = spark.sparkContext.broadcast(source)
    digest = hashlib.sha256(source.encode()).hexdigest()
    return lambda: _loaded(digest, sent.value)


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit ids) and ``n_tokens``.

    ``vocabulary_file`` is a tokenizer's JSON file with a byte-level BPE model,
    read where this function is called.  Special tokens written out in a text
    become their ids; none are added.  Null and empty texts give no tokens.
    Rows are independent, so repeated rows give repeated results.
    """
    merge_list = _shared(docs.sparkSession, vocabulary_file)

    def start():
        encoder = Encoder(merge_list())
        return lambda batch: [pa.array(encoder.encode(batch.column("text").to_pylist()), pa.binary())]

    packed = add_columns(docs, "token_ids binary", start)
    return packed.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``decoded_text``, the text of ``token_ids``; null or empty ids give empty text."""
    merge_list = _shared(encoded.sparkSession, vocabulary_file)

    def start():
        token_bytes = merge_list().token_bytes
        return lambda batch: [pa.array([decode_ids(p.as_py() or b"", token_bytes)
                                        for p in batch.column("token_ids")], pa.string())]

    return add_columns(encoded, "decoded_text string", start)
