"""Judging URLs by host and path rules, and by exact host lists held in Bloom filters.

A Bloom filter answers "perhaps" for keys that it was not given.  Where all keys
that will ever be asked are known, a second filter can hold exactly those false
answers, a third the listed keys that the second wrongly claims, and so on until
none is left.  The cascade then answers exactly, is far smaller than the list,
and travels with the query, so that pages are judged in the scan without a join.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stage

BITS_PER_KEY = 12
HASHES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (such as ``example.com/en/``) that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        same = (host == name) | host.endswith("." + name)
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


class FilterCascade:
    """Exact membership of keys from a closed universe, as a column expression."""

    def __init__(self, keys: DataFrame):
        """``keys`` has one row per key: ``key`` and whether it is ``listed``."""
        keys = stage(keys.select("key", "listed").filter("key is not null"), "filter-keys")
        self.levels: list[tuple[DataFrame, int]] = []
        encoded, size = keys.filter("listed"), keys.filter("listed").count()
        others = keys.filter("not listed")
        while size:
            self.levels.append((self._filter(encoded, size), self._bits(size)))
            # The next level holds this level's false answers.
            wrong = others.filter(self._claims(F.col("key"), len(self.levels) - 1))
            encoded, others, size = wrong, encoded, wrong.count()

    @staticmethod
    def _bits(size: int) -> int:
        return 64 * (size * BITS_PER_KEY // 64 + 1)

    @staticmethod
    def _positions(key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]

    def _filter(self, keys: DataFrame, size: int) -> DataFrame:
        """One row with the filter's bits as an array of 64-bit words."""
        bits = self._bits(size)
        level = len(self.levels)
        words = (keys.select(F.explode(F.array(*self._positions(F.col("key"), level, bits))).alias("at"))
                 .groupBy(F.expr("at div 64").alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")))
        dense = keys.sparkSession.range(bits // 64).join(words, F.col("id") == F.col("word"), "left")
        row = dense.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
        return stage(row.select(F.expr("transform(words, w -> w.bits)").alias("bits")), "filter-bits")

    def _claims(self, key: Column, level: int) -> Column:
        row, bits = self.levels[level]
        claimed = F.lit(True)
        for at in self._positions(key, level, bits):
            word = F.get(row.scalar(), F.shiftright(at, 6).cast("int"))
            claimed = claimed & (F.getbit(word, (at % 64).cast("int")) == 1)
        return claimed

    def contains(self, key: Column) -> Column:
        """True for listed keys and false for the others of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._claims(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], listed_host: Column) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    The longest fitting rule decides.  Without one, a page is blocked when its
    host is listed.  ``listed_host`` is a condition on the column ``key``, judged
    once per distinct host.  A null URL, or one without ``://``, has an empty host
    and path, fits no rule and is allowed unless the empty host is listed.
    """
    placed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    hosts = placed.select(F.col("host").alias("key")).distinct()
    cascade = FilterCascade(hosts.withColumn("listed", F.coalesce(listed_host, F.lit(False))))
    rule = matching_rule(F.col("host"), F.col("path"), allow + block)
    return (placed.withColumn("rule", rule)
            .withColumn("verdict", F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
                        .when(cascade.contains(F.col("host")), "block").otherwise("allow")))
