"""Scoring documents with a linear model trained on combined weak labels.

Simple rules vote on a sample of documents: clean, junk or toxic, or no vote.
Expectation-maximisation finds how far each rule can be trusted from where the
rules overlap, and what each document most likely is.  These posterior labels
train a linear scorer over hashed words, which also judges what no rule covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import BYTE_VALUES, WORDS_AT_ONCE, SpanHasher, byte_table, word_spans
from tessera.llm.tables import add_columns, slices, stage, text_bytes

CLASSES = ("clean", "junk", "toxic")
CLEAN, JUNK, TOXIC = range(3)
NO_VOTE = 3
# The first rules judge only the form of a text; insults can be well formed.
FORM_RULES = 4
# How much a sampled document without a reviewer's annotation counts beside one that has it.
UNREVIEWED_WEIGHT = 0.01
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
BUCKETS = 1 << 18
# The last buckets hold measures and rule votes, which weigh the same however long the text is.
DENSE = 128
STEM = 6
LETTERS = byte_table("[0-9A-Za-z]")
LOWERED = BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
SYMBOLS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
BYTES_AT_ONCE = 1 << 21
EVIDENCE = ("bytes", "symbols", "symbol_runs", "letters", "capitals", "words", "distinct", "insults")


def _text_groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts in groups of a few MB; a longer text is a group of its own."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, side="right")))
        yield texts.slice(first, last - first)
        first = last


def _hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their first letters."""
    words, stems = np.empty(len(begin), np.uint64), np.empty(len(begin), np.uint64)
    for i in range(0, len(begin), WORDS_AT_ONCE):
        some = slice(i, i + WORDS_AT_ONCE)
        first, last = begin[some] - begin[i], end[some] - begin[i]
        hasher = SpanHasher(LOWERED[data[begin[i]:end[some][-1]]])
        words[some] = hasher.spans(first, last)
        stems[some] = hasher.spans(first, np.minimum(last, first + STEM))
    return words, stems


INSULT_HASHES = np.concatenate([_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([len(w)]))[0] for w in INSULTS])


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the numbers named in ``EVIDENCE``; and (text, bucket) of every distinct hashed feature."""
    data, offsets = text_bytes(texts, gap=" ")
    count = len(texts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marks, dtype=np.int64))
        return np.diff(sums[offsets])

    symbols, capitals, letters = SYMBOLS[data], CAPITALS[data], LETTERS[data]
    begin, end = word_spans(data, LETTERS)
    owner = np.searchsorted(offsets, begin, side="right") - 1
    words, stems = _hashes(data, begin, end)
    runs = symbols.copy()
    runs[1:] &= symbols[:-1]
    runs[:1] = False
    distinct = np.unique((words >> np.uint64(20)) ^ (owner.astype(np.uint64) << np.uint64(44)))
    evidence = np.stack([np.diff(offsets) - 1, per_text(symbols), per_text(runs), per_text(letters), per_text(capitals),
                         np.bincount(owner, minlength=count), np.bincount((distinct >> np.uint64(44)).astype(np.int64), minlength=count),
                         np.bincount(owner[np.isin(words, INSULT_HASHES)], minlength=count)], axis=1)
    # Words and stems take one half of the other buckets each.
    half = np.uint64((BUCKETS - DENSE) // 2)
    shares = (10 * _shares(evidence)).astype(np.int64).clip(0, 10)
    keys = [owner * BUCKETS + (words % half).astype(np.int64), owner * BUCKETS + (stems % half + half).astype(np.int64),
            *(np.arange(count) * BUCKETS + BUCKETS - 1 - 11 * i - share for i, share in enumerate(shares.T)),
            *(np.arange(count) * BUCKETS + BUCKETS - DENSE + (NO_VOTE + 1) * i + vote for i, vote in enumerate(rule_votes(evidence).T))]
    text, bucket = np.divmod(np.unique(np.concatenate(keys)), BUCKETS)
    return evidence, text, bucket


def _shares(evidence: np.ndarray) -> np.ndarray:
    """Shares of symbols, symbol runs and capitals, and how varied the words are for the text's length."""
    size, symbols, runs, letters, capitals, words, distinct, _ = evidence.T.astype(float)
    return np.stack([symbols / np.maximum(size, 1), runs / np.maximum(words, 1), capitals / np.maximum(letters, 1),
                     distinct / np.maximum(words, 1) ** 0.9 / 2], axis=1)


def rule_votes(evidence: np.ndarray) -> np.ndarray:
    """One column of votes per rule."""
    symbols, runs, capitals, variety = _shares(evidence).T
    words, insults = evidence[:, 5], evidence[:, 7]

    def between(value, clean_below, junk_above):
        return np.where(value > junk_above, JUNK, np.where(value < clean_below, CLEAN, NO_VOTE))

    return np.stack([
        between(symbols, 0.05, 0.08), between(runs, 0.02, 0.2), between(capitals, 0.1, 0.3),
        np.where(words < 20, NO_VOTE, between(-variety, -0.5, -0.4)),
        np.where(insults > 0, TOXIC, NO_VOTE), np.where(insults > 1, TOXIC, NO_VOTE)], axis=1)


def combine_votes(votes: np.ndarray, form_rules: int = 0, known: np.ndarray | None = None, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior class of every row, and every voter's table of votes given the class.

    Starts from voters who are right more often than not; their tables and the
    posteriors then improve each other.  The first ``form_rules`` voters are taken
    to vote on toxic texts as they do on clean ones until the votes show otherwise.
    ``known`` holds each row's class where a reviewer gave it, else ``NO_VOTE``;
    the first tables then come from these rows.
    """
    kinds = len(CLASSES)
    tables = np.full((votes.shape[1], kinds, kinds + 1), 0.1)
    tables[:, range(kinds), range(kinds)] = 0.7
    tables[:form_rules, TOXIC] = tables[:form_rules, CLEAN]
    prior = np.array([0.8, 0.1, 0.1])

    def estimate(votes: np.ndarray, posterior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = np.stack([[np.bincount(column, p, kinds + 1) for p in posterior.T] for column in votes.T]) + 0.1
        seen[:, range(kinds), range(kinds)] += 0.5
        return (posterior.sum(axis=0) + 1) / (len(votes) + kinds), seen / seen.sum(axis=2, keepdims=True)

    given = np.zeros(len(votes), bool) if known is None else known < NO_VOTE
    if given.any():
        prior, tables = estimate(votes[given], np.eye(kinds)[known[given]])
    for _ in range(rounds):
        scores = np.log(prior) + sum(np.log(tables[v][:, votes[:, v]]).T for v in range(votes.shape[1]))
        posterior = np.exp(scores - scores.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        if given.any():
            posterior[given] = np.eye(kinds)[known[given]]
        prior, tables = estimate(votes, posterior)
    return posterior, tables


def fit_scorer(rows: list[np.ndarray], targets: np.ndarray, trust: np.ndarray, steps: int = 600, rate: float = 0.2) -> np.ndarray:
    """Weights (class, bucket) of a logistic model of the posterior labels, by adaptive gradient steps.

    ``trust`` is how much each row counts.
    """
    weights, squares = np.zeros((len(CLASSES), BUCKETS)), np.full((len(CLASSES), BUCKETS), 1e-6)
    rng = np.random.default_rng(0)
    parts = max(1, len(rows) // 128)
    for _ in range(-(-steps // parts) if rows else 0):
        for some in np.array_split(rng.permutation(len(rows)), parts):
            bucket = np.concatenate([rows[i] for i in some])
            owner = np.repeat(np.arange(len(some)), [len(rows[i]) for i in some])
            wrong = (predict(weights, owner, bucket, len(some)) - targets[some]) * trust[some, None]
            used, place = np.unique(bucket, return_inverse=True)
            value = _values(owner, bucket)
            for k in range(len(CLASSES)):
                step = np.bincount(place, wrong[owner, k] * value) / len(some)
                squares[k, used] += step ** 2
                weights[k, used] -= rate * step / np.sqrt(squares[k, used])
    return weights


def _values(owner: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """What each feature counts: less for the words of texts with many."""
    return np.where(bucket >= BUCKETS - DENSE, 1, 1 / np.sqrt(np.bincount(owner))[owner]) if len(owner) else np.empty(0)


def predict(weights: np.ndarray, owner: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
    value = _values(owner, bucket)
    scores = np.stack([np.bincount(owner, w[bucket] * value, count) for w in weights], axis=1)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def training_sample(docs: DataFrame, reviews: DataFrame | None, size: int) -> DataFrame:
    """About ``size`` distinct texts (key, text, annotation), up to nine tenths of them reviewed.

    Texts are chosen by their hash and each enters once, so that copies neither
    enlarge the sample nor weigh more.  Where copies were given different
    classes, toxic goes before junk and junk before clean.  Only ids and hashes
    are shuffled for the choice; documents without an id are not chosen.
    """
    key = F.xxhash64("text").alias("key")
    keys = docs.filter("length(trim(text)) > 0").select("doc_id", key)
    if reviews is None:
        keys = keys.withColumn("annotation", F.lit(None).cast("string"))
    else:
        keys = keys.join(reviews.filter(F.col("annotation").isin(*CLASSES)).select("doc_id", "annotation"), "doc_id", "left")
    texts = stage(keys.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("annotation").alias("annotation")), "distinct-texts")
    known, count = texts.agg(F.count("annotation"), F.count("key")).first()
    from_known = min(known, size * 9 // 10)
    shares = [min(1.0, wanted / max(some, 1)) for wanted, some in ((from_known, known), (size - from_known, count - known))]
    limit = F.when(F.col("annotation").isNotNull(), int(shares[0] * (1 << 30))).otherwise(int(shares[1] * (1 << 30)))
    # About ``size`` rows, whatever the number of documents.
    chosen = F.broadcast(texts.filter(F.pmod("key", F.lit(1 << 30)) < limit))
    return docs.select("doc_id", "text", key).join(chosen, ["doc_id", "key"]).select("key", "text", "annotation").dropDuplicates(["key"])


def train_scorer(docs: DataFrame, reviews: DataFrame | None = None, sample_documents: int = 10_000) -> np.ndarray:
    """Learn from a sample of about ``sample_documents`` distinct texts.

    ``docs`` has ``doc_id`` and ``text``; ``reviews`` may give ``annotation``, a
    reviewer's class name, for some ``doc_id``.  The rules' accuracies are estimated with these classes given.  Only
    votes and hashed features of the sample, not its texts, come to the caller.
    """
    rows = training_sample(docs, reviews, sample_documents)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = 0
            for texts in _text_groups(batch.column("text")):
                evidence, text, bucket = measure(texts)
                named = batch.column("annotation").slice(done, len(texts)).to_pylist()
                annotated = [CLASSES.index(a) if a in CLASSES else NO_VOTE for a in named]
                votes = np.column_stack([rule_votes(evidence), annotated])
                buckets = np.split(bucket.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(done, len(texts)), pa.array(votes.tolist(), pa.list_(pa.int64())),
                                                  pa.array(buckets, pa.list_(pa.int32()))], names=["key", "votes", "buckets"])
                done += len(texts)

    # In a fixed order, so that training gives the same weights each time.
    sample = rows.mapInArrow(vote, "key bigint, votes array<bigint>, buckets array<int>").toArrow().sort_by("key")
    if not sample.num_rows:
        return np.zeros((len(CLASSES), BUCKETS), np.float32)
    votes = np.array(sample["votes"].to_pylist())
    posterior, _ = combine_votes(votes[:, :-1], FORM_RULES, votes[:, -1])
    reviewed = votes[:, -1] != NO_VOTE
    trust = np.where(reviewed | ~reviewed.any(), 1, UNREVIEWED_WEIGHT)
    return fit_scorer([b.values.to_numpy() for b in sample["buckets"]], posterior, trust).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, keep_from: float = 0.5) -> DataFrame:
    """Add ``quality`` (probability of clean text), ``kind`` (the likeliest class) and ``kept``.

    A document is kept from a quality of ``keep_from`` on.  Null texts and texts
    without a word have quality 0, are junk and are not kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        def score(batch: pa.RecordBatch) -> list:
            chances = [np.empty((0, len(CLASSES)))]
            for texts in _text_groups(batch.column("text")):
                evidence, text, bucket = measure(texts)
                found = predict(sent.value, text, bucket, len(texts))
                found[evidence[:, 5] == 0] = np.eye(len(CLASSES))[JUNK]
                chances.append(found)
            chance = np.concatenate(chances)
            return [pa.array(chance[:, CLEAN]), pa.array([CLASSES[k] for k in chance.argmax(axis=1)], pa.string()),
                    pa.array(chance[:, CLEAN] >= keep_from)]

        return score

    return add_columns(docs, "quality double, kind string, kept boolean", start)
