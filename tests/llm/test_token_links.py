"""Tokens of two vocabularies aligned in made-up texts, against whole-text encoding and counting."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import token_links
from tessera.llm.byte_pairs import byte_characters
from tessera.llm.token_links import align_tokenizers


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def direct(texts: list[str | None], files) -> list[tuple]:
    """Each text encoded whole; links counted in one dictionary."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    to_byte = byte_characters()

    def piece(i: int) -> bytes:
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        data = [bytes(map(to_byte.get, a.id_to_token(i))) for i in ids[0]], [piece(i) for i in ids[1]]
        if text and not (b"".join(data[0]) == b"".join(data[1]) == (" " + text).encode()):
            ids, data = ([], []), ([], [])
        ends = [[sum(map(len, x[:i + 1])) for i in range(len(x))] for x in data]
        groups, own, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, ids[k][at[k]:to[k]])) for k in (0, 1)))
            own.append((ids[0][to[0] - 1], ids[1][to[1] - 1]))
            at = to
        rows.append((len(ids[0]), len(ids[1]), len(groups), ";".join(groups)))
        links.append(own)
    counts = Counter(x for own in links for x in own)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [(*r[:3], len(own), sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own), r[3])
            for r, own in zip(rows, links)]


TEXTS = [None, "", " ", "  ", "a", "the cat the cat the cat sat", "the cat", "the cat", "tab\tand\r\n  new  line ", " lead", "end ",
         "naïve 你好　 \U0001f600\U0001f600 é", "one ▁ mark", "<|endoftext|> <s> <0x0A> </s>", "f();\r\nx = {\r\n", "\x00\x01 \x85 \xa0 z",
         "don't we'll 12345 1,000.5 !!! ...", "aaaaaaaaaa" * 30, "\n\n\n", "the " * 700, "word;\r the"]


@pytest.mark.parametrize("postings", [token_links.BLOCK_POSTINGS, 0])
def test_links_against_whole_texts(spark, files, monkeypatch, postings):
    texts = TEXTS * 3
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, N_A int").coalesce(1 if postings else 7)
    monkeypatch.setattr(token_links, "BLOCK_POSTINGS", postings)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == direct(texts, files)


def test_rare_and_dense_bitmaps_read_back():
    block = token_links.Block()
    rng = np.random.default_rng(0)
    pairs = [rng.integers(0, 40, rng.integers(0, 90)) ** 2 for _ in range(500)]
    for part in (pairs[:200], pairs[200:]):
        block.add(part)
    total = Counter()
    for pair, plane, dense, docs in block.rows():
        slots, owner = token_links.read_bitmaps(dense.to_numpy(zero_copy_only=False), docs)
        for slot, at in zip(slots.tolist(), owner.tolist()):
            total[slot, pair[at].as_py()] += 1 << max(plane[at].as_py(), 0)
    assert total == Counter((slot, int(p)) for slot, own in enumerate(pairs) for p in own)


def test_no_documents(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id int, text string"), *files).count() == 0
