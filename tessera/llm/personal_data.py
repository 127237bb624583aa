"""Personal data: identifiers found by form, and terms that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Removing them is not enough where a word occurs almost only together with one
of them: whoever reads that word learns whom the text is about.  Corpus counts
tell how much of an identifier's information content a term in the same document
discloses (pointwise mutual information over information content).  Terms that
disclose more than a threshold are generalised or removed wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import byte_table, word_hashes, word_spans
from tessera.llm.tables import add_columns, slices, stage, text_bytes

KINDS = ("email", "ip", "card", "phone", "term")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")
TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
TERM_BYTES = byte_table("[0-9A-Za-z]")
# A term needs this many documents together with an identifier to count as a sign of it.
LEAST_TOGETHER = 3
# Standard deviations by which a share seen in few documents may be overrated.
DOUBT = 1.0
# Entries of a frequency table that travels to the executors.
MOST_FREQUENT = 1_000_000
# Bits of a term's hash that the filter of revealing terms looks at.
FILTER_BITS = 22


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from the left; each ``@`` is tried with the whole mailbox run before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and MAILBOX.match(text[start - 1]):
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every identifier, by start and kind; kinds index ``KINDS``."""
    found = [(s, 0, e) for s, e in find_emails(text)]
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = NOT_DIGIT.sub("", m.group())
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def without_identifiers(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with a space for every character of an identifier."""
    parts, done = [], 0
    for start, _, end in spans:
        parts += [text[done:start], " " * (end - max(start, done))]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, in any case the same, and the position of its text."""
    data, offsets = text_bytes(pc.utf8_lower(pa.array(texts, pa.large_string())), gap=" ")
    begin, end = word_spans(data, TERM_BYTES)
    return word_hashes(data, begin, end).view(np.int64), np.searchsorted(offsets, begin, "right") - 1


def _read(texts: list[str | None]) -> tuple[list[set[int]], np.ndarray, np.ndarray]:
    """Identifiers (hashed) of each text, and each text's distinct terms outside them: hashes and positions of texts."""
    identifiers, visible = [], []
    for text in texts:
        spans = find_identifiers(text or "")
        identifiers.append({int.from_bytes(blake2b(f"{kind}:{text[start:end].lower()}".encode(), digest_size=8).digest(), "little", signed=True)
                            for start, kind, end in spans})
        visible.append(without_identifiers(text or "", spans))
    terms, owner = _term_hashes(visible)
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    return identifiers, terms[new], owner[new]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each identifier and each term occurs."""
    for batch in slices(batches):
        identifiers, terms, _ = _read(batch.column("text").to_pylist())
        for kind, items in (("identifier", np.array([i for found in identifiers for i in found], np.int64)), ("term", terms)):
            items, counts = np.unique(items, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(items), pa.string()), pa.array(items), pa.array(counts)], names=["kind", "item", "n"])


class Frequencies:
    """Counts of the most frequent items; ``rest`` is the most that any other can have."""

    def __init__(self, counts: DataFrame, above: float):
        found = counts.filter(F.col("n") > above).orderBy(F.desc("n")).limit(MOST_FREQUENT).select("item", "n").toArrow()
        items, n = found["item"].to_numpy(), found["n"].to_numpy()
        order = np.argsort(items)
        self.items, self.n = items[order], n[order]
        self.rest = int(n.min()) if len(n) == MOST_FREQUENT else int(above)

    def of(self, items: np.ndarray, otherwise: int) -> np.ndarray:
        if not len(self.items):
            return np.full(len(items), otherwise)
        at = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        return np.where(self.items[at] == items, self.n[at], otherwise)


def _least_share(hits: Column, n: Column) -> Column:
    """Lower end of the confidence interval of a share of ``hits`` in ``n`` (Wilson's score interval)."""
    p, z = hits / n, DOUBT
    return (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def revealing_terms(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Hashes of the terms to hide, with their ``disclosure``.

    Disclosure is PMI(identifier; term) / information content of the
    identifier, over documents: 1 where the term always comes with the
    identifier, 0 where both are independent.  The highest over all identifiers
    counts.  A rare word that once stands beside an identifier says nothing
    about it: a term must come with it in ``LEAST_TOGETHER`` documents, and the
    share of its documents that hold the identifier is taken at the lower end of
    its confidence interval.
    """
    texts = docs.select("text").filter("text is not null")
    documents = max(1, texts.count())
    counts = stage(texts.mapInArrow(_count_documents, "kind string, item bigint, n bigint")
                   .groupBy("kind", "item").agg(F.sum("n").alias("n")), "document-counts")
    uses, terms = (counts.filter(F.col("kind") == kind).select("item", "n") for kind in ("identifier", "term"))

    def most(used):
        """Documents that a term can be in and still disclose enough of an identifier in ``used`` documents."""
        return (documents / used) ** (1 - threshold) * used * (1 + 1e-9)

    sent = docs.sparkSession.sparkContext.broadcast((Frequencies(uses, LEAST_TOGETHER - 1), Frequencies(terms, most(LEAST_TOGETHER))))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Identifiers with the terms of their documents, without terms too frequent to disclose enough."""
        often_used, frequent = sent.value
        for batch in slices(batches):
            identifiers, terms, owner = _read(batch.column("text").to_pylist())
            first = np.searchsorted(owner, np.arange(len(identifiers) + 1))
            for i, found in enumerate(identifiers):
                if found:
                    own = terms[first[i]:first[i + 1]]
                    n = frequent.of(own, 0)
                    items = np.array(list(found), np.int64)
                    for item, used in zip(items, often_used.of(items, often_used.rest)):
                        if used < LEAST_TOGETHER:
                            continue
                        rare = own[n <= most(used)]
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rare), item)), pa.array(rare)], names=["identifier", "term"])

    together = (texts.mapInArrow(pair, "identifier bigint, term bigint").groupBy("identifier", "term").agg(F.count(F.lit(1)).alias("together"))
                .filter(F.col("together") >= LEAST_TOGETHER)
                .join(uses.select(F.col("item").alias("identifier"), F.col("n").alias("uses")), "identifier")
                .join(terms.select(F.col("item").alias("term"), "n"), "term"))
    content = F.log(F.lit(float(documents)) / F.col("uses"))
    disclosure = F.when(content > 0, 1 + F.log(_least_share(F.col("together"), F.col("n"))) / F.nullif(content, F.lit(0.0)))
    return stage(together.withColumn("disclosure", disclosure).filter(F.col("disclosure") >= threshold)
                 .groupBy("term").agg(F.max("disclosure").alias("disclosure")), "revealing")


def _terms_by_text(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """``text_key`` of every document that holds revealing terms, with these ``revealing_terms``."""
    low = (1 << FILTER_BITS) - 1
    bits = np.zeros(low + 1, bool)
    bits[revealing.select(F.col("term").bitwiseAND(low).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, terms, owner = _read(batch.column("text").to_pylist())
            some = sent.value[terms & low]
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(owner[some])), pa.array(terms[some])], names=["text_key", "term"])

    return (docs.select("text_key", "text").mapInArrow(holders, "text_key bigint, term bigint").distinct().join(revealing, "term")
            .groupBy("text_key").agg(F.collect_list(F.struct("term", "disclosure")).alias("revealing_terms")))


def hide(text: str, spans: list[tuple[int, int, int]], removed: set[int]) -> str:
    """``text`` with the spans named by kind; those that start in ``removed`` are cut out."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], "" if start in removed else f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitise(docs: DataFrame, generalise_from: float = 0.9, remove_from: float = 0.97) -> DataFrame:
    """Add ``personal_spans`` (kind, start, end in characters) and ``clean_text``.

    Identifiers are replaced by their kind in brackets.  In all documents, terms
    disclosing at least ``generalise_from`` of an identifier become ``[TERM]``
    and those disclosing ``remove_from`` are cut out.  A null text has no spans
    and stays null.  Columns with the names of the added ones are replaced.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    whole = docs.toDF(*names)
    text_column, doc_id = (names[docs.columns.index(c)] for c in ("text", "doc_id"))
    # Copies of a text under different ids get different keys, so that no key is crowded.
    keyed = whole.withColumns({"text_key": F.xxhash64(doc_id, text_column), "text": F.col(text_column)})
    terms = _terms_by_text(keyed, revealing_terms(docs, generalise_from))
    joined = keyed.drop("text").join(terms, "text_key", "left").drop("text_key")

    def start():
        span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

        def clean(batch: pa.RecordBatch) -> list:
            all_spans, texts = [], []
            for text, terms in zip(batch.column(text_column).to_pylist(), batch.column("revealing_terms").to_pylist()):
                spans = find_identifiers(text or "")
                removed = set()
                if terms:
                    disclosure = {t["term"]: t["disclosure"] for t in terms}
                    visible = without_identifiers(text, spans)
                    for m, term in zip(TERM.finditer(visible), _term_hashes([visible])[0].tolist()):
                        if term in disclosure:
                            spans.append((m.start(), KINDS.index("term"), m.end()))
                            if disclosure[term] >= remove_from:
                                removed.add(m.start())
                    spans.sort()
                all_spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans])
                texts.append(hide(text, spans, removed) if spans else text)
            return [pa.array(all_spans, span_type), pa.array(texts, pa.string())]

        return clean

    added = "personal_spans array<struct<kind: string, start: bigint, end: bigint>>, clean_text string"
    cleaned = add_columns(joined, added, start)
    return cleaned.select(*(F.col(n).alias(c) for n, c in zip(names, docs.columns) if c.lower() not in ("personal_spans", "clean_text")),
                          "personal_spans", "clean_text")
