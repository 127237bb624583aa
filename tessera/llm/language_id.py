"""Language identification by known words, backing off to shorter character n-grams.

Every word of a text votes with its log frequency in each language.  A word the
model does not know votes through its longest character n-grams that the model
does know.  The model is small and travels to the executors; texts are never
shuffled for a prediction.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import add_columns, slices, stage

UNDETERMINED = "und"
LONGEST_GRAM = 5
WORD = re.compile(r"[^\W\d_]+")
SMOOTHING = 0.5
KNOWN_WORDS = 200_000


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its edges marked; single characters carry no marks."""
    marked = word if size == 1 else f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies of words (length 0) and of n-grams of each length, by language."""

    def __init__(self, features: list[tuple[str, int, str, int]], priors: dict[str, int]):
        """``features`` holds (language, length, feature, count); ``priors`` documents per language."""
        self.languages = sorted(priors)
        column = {language: i for i, language in enumerate(self.languages)}
        seen = np.array([priors[x] for x in self.languages], float)
        self.prior = np.log(seen / seen.sum()) if len(seen) else seen
        # One row of votes per feature; ``tables`` finds it by length and feature.
        self.tables: dict[int, dict[str, int]] = defaultdict(dict)
        rows = np.zeros((len(features), len(self.languages)), np.float32)
        used = 0
        for language, length, feature, count in features:
            row = self.tables[length].setdefault(feature, used)
            used = max(used, row + 1)
            rows[row, column[language]] += count
        self.logs = rows[:used]
        for table in self.tables.values():
            own = np.fromiter(table.values(), np.int64, len(table))
            totals = np.maximum(self.logs[own].sum(axis=0, dtype=float), 1)
            # What a language was not seen to use is equally unlikely in all, however little was read of it.
            self.logs[own] = np.log(self.logs[own] / totals + SMOOTHING / totals.max())

    def votes(self, word: str) -> np.ndarray:
        known = self.tables.get(0, {}).get(word)
        if known is not None:
            return self.logs[known]
        for size in range(LONGEST_GRAM, 0, -1):
            table = self.tables.get(size, {})
            found = [table[g] for g in grams(word, size) if g in table]
            if found:
                return self.logs[found].mean(axis=0)
        return np.zeros(len(self.languages))


class Identifier:
    """Scores texts with a model, remembering the votes of words met before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.votes = np.zeros((1024, len(model.languages)), np.float32)

    def _row(self, word: str) -> int:
        row = len(self.rows)
        if row == len(self.votes):
            self.votes = np.concatenate([self.votes, np.zeros_like(self.votes)])
        self.votes[row] = self.model.votes(word)
        self.rows[word] = row
        return row

    def identify(self, text: str | None) -> tuple[str, float]:
        words = WORD.findall((text or "").lower())
        if not any(c.isalpha() for w in words for c in w) or not self.model.languages:
            return UNDETERMINED, 0.0
        total = self.model.prior.copy()
        for i in range(0, len(words), 1 << 16):
            if len(self.rows) > KNOWN_WORDS:
                self.rows.clear()
            known = self.rows.get
            rows = [r if (r := known(w)) is not None else self._row(w) for w in words[i:i + (1 << 16)]]
            total += np.bincount(rows, minlength=1) @ self.votes[:max(rows) + 1] if len(rows) > 4096 else self.votes[rows].sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame, sample_documents: int = 3_000, most_features: int = 50_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``sample_documents`` documents of each language.

    The sample is chosen by a hash of the text.  Features met once are left out,
    and the ``most_features`` most frequent of each language are kept, so the
    model's size is bounded by the number of languages, and a rare language is
    learned as well as a frequent one.  Rows with a null text or language teach
    nothing.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    # One row per language.
    priors = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = [x for lang, n in priors.items() if n > sample_documents
              for x in (F.lit(lang), F.lit(int(sample_documents / n * (1 << 30))))]
    if shares:
        share = F.coalesce(F.create_map(*shares)[F.col("lang")], F.lit(1 << 30))
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words per language."""
        for batch in slices(batches):
            words = Counter()
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.update(zip(repeat(language), WORD.findall(text.lower())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in words]), pa.array([k[1] for k in words]), pa.array(words.values())], names=["lang", "word", "n"])

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = Counter()
            for language, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                features[language, 0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        features[language, size, gram] += n
            yield pa.RecordBatch.from_pydict(
                {name: [k[i] for k in features] for i, name in enumerate(("lang", "length", "feature"))} | {"n": list(features.values())},
                schema=pa.schema([("lang", pa.string()), ("length", pa.int64()), ("feature", pa.string()), ("n", pa.int64())]))

    words = stage(rows.mapInArrow(count_words, "lang string, word string, n bigint")
                  .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    counted = stage(words.mapInArrow(count_grams, "lang string, length bigint, feature string, n bigint")
                    .groupBy("lang", "length", "feature").agg(F.sum("n").alias("n")), "language-features")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "length", "feature"))
    best = counted.filter("n > 1").withColumn("rank", rank).filter(F.col("rank") <= most_features)
    return LanguageModel([tuple(r) for r in best.select("lang", "length", "feature", "n").toLocalIterator()], priors)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, from ``text`` alone.

    A null text and a text without letters are ``und`` with score 0.  Where
    nothing in a text is known, the language most frequent in training wins.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        identifier = Identifier(sent.value)

        def identify(batch: pa.RecordBatch) -> list:
            found = [identifier.identify(t.as_py()) for t in batch.column("text")]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return identify

    return add_columns(docs, "lang_pred string, score double", start)
