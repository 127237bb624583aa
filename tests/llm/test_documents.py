"""Corpus operators on small made-up documents, against direct reference computations."""

from __future__ import annotations

import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tessera.llm import quality
from tessera.llm.byte_pairs import Encoder, MergeList, decode_documents, decode_ids, encode_documents
from tessera.llm.decontamination import match_benchmark, remove_contaminated
from tessera.llm.language_id import identify_language, train
from tessera.llm.passage_dedup import remove_repeated_passages
from tessera.llm.personal_data import _term_hashes, find_identifiers, revealing_terms, sanitise
from tessera.llm.queries import vocabulary_file
from tessera.llm.simhash import covering_masks, group_near_duplicates, keep_one_of_each, link_fingerprints
from tessera.llm.string_dedup import remove_repeated_strings, repeated_strings, share_prefix, suffix_order

DOCS = "doc_id bigint, text string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioust") for _ in range(rng.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: shared passages, copies, inner repeats, odd characters, nulls and empties."""
    rng = random.Random(5)
    passages = [sentence(rng, 30) for _ in range(3)]
    texts = [None, "", " \n\t", "one", "a" * 700, "é" * 90 + "\0" + "é" * 90, "\x1c x\x85y " * 20]
    for i in range(40):
        parts = [sentence(rng, rng.randint(0, 40)) for _ in range(3)]
        parts.insert(rng.randint(0, 2), rng.choice(passages))
        texts.append("\n".join(parts))
    texts += [texts[9], texts[9], texts[12] + " end", texts[12] + "\n" + texts[12], sentence(rng, 3000)]
    return list(enumerate(texts))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_against_all_windows(spark, corpus):
    window, first, expected = 12, {}, {}
    for doc, text in corpus:
        words = words_of(text)
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc)
    for doc, text in corpus:
        words = words_of(text)
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc for j in range(i, i + window)}
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    docs = spark.createDataFrame([*corpus, (None, corpus[9][1])], DOCS)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, window).collect()}
    assert found.pop(None)[1] == 0
    assert found == expected and sum(e[1] for e in expected.values()) > 1000


@pytest.mark.parametrize("group_runs", [4096, 2])
def test_strings_against_all_windows(spark, corpus, group_runs):
    window, seen, expected = 30, set(), set()
    for doc, text in corpus:
        data = (text or "").encode()
        for i in range(len(data) - window + 1):
            if data[i:i + window] in seen:
                expected.add((doc, i))
            seen.add(data[i:i + window])
    docs = spark.createDataFrame(corpus, DOCS)
    rows = repeated_strings(docs, window, group_runs).collect()
    assert {(r.doc_id, r.first + i) for r in rows for i in range(r.windows)} == expected


def test_strings_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "x" + "ab" * 10), (2, "ab" * 10 + "y"), (3, None)], DOCS)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_repeated_strings(docs, 8).collect()}
    assert rows == {1: (21, 18, 1, b"xab"), 2: (21, 20, 1, b"y"), 3: (0, 0, 0, b"")}


def test_suffix_order_and_prefixes():
    rng = random.Random(1)
    for letters, size in (("ab", 300), ("a", 40), ("\0ab\xff", 200), ("abcdefgh", 500)):
        text = "".join(rng.choice(letters) for _ in range(size)).encode("latin-1")
        order = suffix_order(text, size)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        # Past the end the text counts as zero bytes.
        full = text + bytes(20)
        for length in (3, 8, 13):
            expected = [False] + [full[a:a + length] == full[b:b + length] for a, b in zip(order[1:], order)]
            assert share_prefix(text, order, length).tolist() == expected
    assert not len(suffix_order(b"", 5))


def test_tokens_round_trip_and_match_the_library(spark, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(vocabulary_file())
    texts = [t for _, t in corpus] + ["<|endoftext|>a<|endoftext|>", "don't  stop\n\n now", "日本語 ½ 一二 \U0001F600", "=" * 3000, "ab" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for row in decode_documents(encode_documents(docs, vocabulary_file()), vocabulary_file()).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.token_ids), "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded_text == (row.text or "") == library.decode(ids, skip_special_tokens=False)


def test_windows_do_not_change_tokens():
    with open(vocabulary_file(), encoding="utf-8") as file:
        source = file.read()
    merges = MergeList(source)
    assert json.loads(source)["model"]["type"] == "BPE" and 0 < merges.lookahead < 1000
    text = sentence(random.Random(2), 900).replace(" ", "")
    whole, counts = merges.merge([text.encode()])
    assert merges.encode([text.encode()])[0] == whole.astype("<u4").tobytes() and counts.tolist() == [len(whole)]
    assert decode_ids(Encoder(merges).encode([text])[0], merges.token_bytes) == text
    assert decode_ids(np.array([merges.byte_ids[0xC3], merges.byte_ids[65]], "<u4").tobytes(), merges.token_bytes) == "�A"


def test_benchmark_against_all_windows(spark, corpus):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lowered = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [(1, corpus[8][1].upper()), (10, "one"), (2, None), (3, "..."), (None, "one"), (4, "never seen here at all")]
    windows = {}
    for item, text in items:
        words = lowered(text)
        size = min(5, len(words))
        for i in range(len(words) - size + 1 if size and item else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    docs = spark.createDataFrame(corpus, DOCS)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    clean = set()
    for row in match_benchmark(docs, benchmark, 5).collect():
        words, hit, names = lowered(row.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    names |= windows[tuple(words[i:i + size])]
                    hit.update(range(i, i + size))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        clean |= set() if hit else {row.doc_id}
    assert {r.doc_id for r in remove_contaminated(docs, benchmark, 5).collect()} == clean
    assert match_benchmark(docs, benchmark.limit(0), 5).filter("n_hit > 0").count() == 0


def test_fingerprints_and_groups(spark, corpus):
    docs = spark.createDataFrame([*corpus, (None, "one")], DOCS)
    rows = group_near_duplicates(docs, shingle=4, distance=4).collect()
    prints = {}
    for doc, text in corpus:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = words_of(words)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {doc: doc for doc in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows if r.doc_id is not None} == {d: (prints[d], group[d]) for d in prints}
    extra = docs.selectExpr("*", "'x' as fingerprint", "1 as first")
    kept = keep_one_of_each(extra)
    assert kept.columns == extra.columns
    assert {r.doc_id for r in kept.collect()} == {d for d in prints if group[d] == d} | {None}


@pytest.mark.parametrize("distance", [3, 4])
def test_crowded_buckets_lose_no_link(spark, distance):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = list({centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(120)} | {rng.getrandbits(64) for _ in range(60)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), distance, crowd=4).collect()
    mask = (1 << 64) - 1

    def groups(pairs):
        root = {p: p for p in prints}
        for _ in range(len(prints)):
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if before == root:
                return root

    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
    assert groups([(r.a & mask, r.b & mask) for r in links]) == groups(near)


def test_masks_cover_every_small_difference():
    masks = covering_masks(3)
    rng = random.Random(4)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(flipped & m == 0 for m in masks)


def test_languages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter("doc_id % 3 != 1"))
    held_out = identify_language(docs.filter("doc_id % 3 = 1 and lang is not null"), model)
    assert held_out.filter("lang = lang_pred").count() >= 0.95 * held_out.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? ²"), (4, "漢字"), (5, "the " * 100_000)], DOCS)
    found = {r.doc_id: r for r in identify_language(odd, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0
    assert found[4].lang_pred in model.languages and found[5].lang_pred == "en" and 0 <= found[5].score <= 1
    empty = train(docs.limit(0))
    assert {r.lang_pred for r in identify_language(odd, empty).collect()} == {"und"}


# Made-up personal data; the card number is a well-known test number.
PERSONAL = [
    ("write to a.b+c@mail.example.com.", [("email", "a.b+c@mail.example.com")]),
    ("x@y @z.com a@b@c.de", [("email", "b@c.de")]),
    ("10.0.0.255 10.0.0.256 1.2.3.4.5", [("ip", "10.0.0.255"), ("ip", "1.2.3.4")]),
    ("4111 1111-1111 1111 and 4111111111111112", [("card", "4111 1111-1111 1111")]),
    ("+1 (499) 555-6503, +12 34", [("phone", "+1 (499) 555-6503")]),
    ("1.2.3.99999999999999999999999", []),
]


def test_a_rare_language_is_learned_beside_frequent_ones(spark):
    # Made-up languages of invented words; the third has one document in a thousand.
    rng = random.Random(11)
    words = {lang: ["".join(rng.choices(letters, k=rng.randrange(3, 8))) for _ in range(300)] for lang, letters in (("aa", "abcdefg"), ("bb", "defghijk"), ("cc", "fghklmno"))}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(6000) for lang in [("aa", "bb")[i % 2] if i % 1000 else "cc"]]
    model = train(spark.createDataFrame(rows, DOCS + ", lang string"), sample_documents=500, most_features=2000)
    assert max(model.prior) - min(model.prior) > 5
    tried = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(300) for lang in [("aa", "bb", "cc")[i % 3]]]
    found = {r.doc_id: r.lang_pred for r in identify_language(spark.createDataFrame(tried, DOCS + ", lang string").drop("lang"), model).collect()}
    assert sum(found[i] == lang for i, _, lang in tried) >= 298


@pytest.mark.parametrize("text, expected", PERSONAL)
def test_identifiers(text, expected):
    kinds = ("email", "ip", "card", "phone")
    assert [(kinds[k], text[s:e]) for s, k, e in find_identifiers(text)] == expected


def test_revealing_terms_are_hidden(spark):
    # Made-up: "zorblax" stands only beside one address, "hello" everywhere.
    rng = random.Random(6)
    rows = [(i, f"{sentence(rng, 6)} hello Zorblax joe@example.com {sentence(rng, 6)}") for i in range(6)]
    rows += [(10 + i, f"hello {sentence(rng, 8)}") for i in range(200)] + [(300, None), (301, ""), (None, "hello a@b.co")]
    found = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, DOCS)).collect()}
    assert "orblax" not in found[0].clean_text and "hello" in found[0].clean_text and "[EMAIL]" in found[0].clean_text
    assert found[10].clean_text == rows[6][1] and found[300].clean_text is None and found[301].personal_spans == []
    assert found[None].clean_text == "hello [EMAIL]"


def test_revealing_terms_are_hidden_wherever_they_stand(spark):
    # Made-up: a name far from an address, which also stands without it, and one that stands beside an address a single time.
    rng = random.Random(8)
    rows = [(100 + i, f"Quuxly7 {sentence(rng, 20)} joe@example.com") for i in range(12)]
    rows += [(3, "today QUUXLY7 was here"), (None, "quuxly7 again"), (4, f"ann@example.com {sentence(rng, 9)} Vimbor"), (5, "Vimbor was here")]
    rows += [(1000 + i, f"today was here again {sentence(rng, 8)}") for i in range(1000)]
    found = {r.doc_id: r.clean_text for r in sanitise(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any("quuxly7" in text.lower() for text in found.values())
    assert found[3] == "today [TERM] was here" and found[None] == "[TERM] again"
    # One meeting is no evidence: the second name stays, and so do all other documents.
    assert found[4] == rows[14][1].replace("ann@example.com", "[EMAIL]") and all(found[i] == text for i, text in rows[15:])


def test_disclosures_match_a_direct_count(spark):
    # Made-up: six people, each with an address and favourite words, some of which others use, too.
    rng = random.Random(9)
    texts = []
    for i in range(900):
        who = rng.randrange(6) if i % 3 == 0 else None
        own = [f"w{rng.randrange(400)}" for _ in range(5)] + ([f"of{who}", f"some{who % 3}", f"p{who}@example.com"] if who is not None else [])
        texts.append(" ".join(rng.sample([*own, f"some{i % 9}"], len(own) + 1)))
    held = [(set(re.findall(r"p\d@example.com", t)), set(re.sub(r"\S+@\S+", "", t).split())) for t in texts]
    uses, terms, together = (Counter(x) for x in ((i for f, _ in held for i in f), (t for _, ts in held for t in ts), ((i, t) for f, ts in held for i in f for t in ts)))
    expected = {}
    for (person, term), k in together.items():
        n = terms[term]
        low = (k / n + 1 / (2 * n) - math.sqrt(k / n * (1 - k / n) / n + 1 / (4 * n * n))) / (1 + 1 / n)
        disclosure = 1 + math.log(low) / math.log(len(texts) / uses[person])
        if k >= 3 and disclosure >= 0.6:
            expected[term] = max(expected.get(term, 0), disclosure)
    names = sorted(terms)
    by_hash = dict(zip(_term_hashes([" ".join(names)])[0].tolist(), names))
    found = {by_hash[r.term]: r.disclosure for r in revealing_terms(spark.createDataFrame(list(enumerate(texts)), DOCS), 0.6).collect()}
    assert found == {t: pytest.approx(d) for t, d in expected.items()} and {f"of{i}" for i in range(6)} <= set(found)


def test_votes_and_scores(spark):
    rng = np.random.default_rng(0)
    truth = rng.choice(3, 4000, p=[0.7, 0.2, 0.1])
    votes = np.stack([np.where(rng.random(4000) < right, truth, rng.integers(0, 4, 4000)) for right in (0.9, 0.7, 0.5, 0.8)], axis=1)
    posterior, tables = quality.combine_votes(votes)
    assert (posterior.argmax(axis=1) == truth).mean() > 0.93 and tables[0, 0, 0] > tables[2, 0, 0]
    # Made-up texts: prose, shouting with symbols, and insults.
    words = random.Random(7)
    rows = [(i, sentence(words, 60).capitalize() + ".") for i in range(200)]
    rows += [(i, sentence(words, 60).upper().replace(" ", "!!! ")) for i in range(200, 260)]
    rows += [(i, sentence(words, 30) + " stupid idiot " + sentence(words, 30)) for i in range(260, 300)] + [(300, None), (301, " ")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in quality.score_quality(docs, quality.train_scorer(docs)).collect()}
    assert sum(found[i].kept for i in range(200)) >= 196
    assert sum(found[i].kept for i in range(200, 300)) <= 4
    assert not found[300].kept and not found[301].kept and found[300].quality == 0
    assert quality.measure(pa.array([], pa.string()))[0].shape == (0, len(quality.EVIDENCE))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    results = [remove_repeated_passages(docs), remove_repeated_strings(docs), group_near_duplicates(docs), sanitise(docs),
               match_benchmark(docs, benchmark), encode_documents(docs, vocabulary_file()), identify_language(docs, train(docs.selectExpr("*", "'en' as lang"))),
               quality.score_quality(docs, quality.train_scorer(docs))]
    assert [r.count() for r in results] == [0] * len(results)


def test_vocabulary_is_outside_the_repository():
    assert os.path.exists(vocabulary_file())


def test_copies_do_not_enlarge_the_training_sample(spark):
    # Made-up reviews: one text fills most of the table, and few texts are reviewed.
    rows = [(i, "the same text", "clean" if i % 2 else "junk") for i in range(3000)] + [(3000 + i, f"text {i}", "toxic" if i < 40 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows + [(6000, None, "clean"), (6001, "  ", None), (3000, "text 0", "toxic")], f"{DOCS}, annotation string")
    sample = quality.training_sample(docs.drop("annotation"), docs.select("doc_id", "annotation"), 300).collect()
    assert len({r.text for r in sample}) == len(sample) and 200 < len(sample) < 400
    reviewed = {r.text: r.annotation for r in sample if r.annotation}
    assert len(reviewed) == 41 and reviewed["the same text"] == "junk"
    assert quality.training_sample(docs, None, 10_000).count() == 2001
