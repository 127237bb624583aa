"""Column expressions over text: tokens, cleaning and feature counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.patterns import (ASCII_PUNCT, CLEAN, HASHTAG, MENTION, MONEY, TOKEN,
                                        WHITE, WORD_CHAR)


def count_matches(text: Column, pattern: str) -> Column:
    """Non-overlapping left-to-right matches of ``pattern``; 0 for NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("int")


def tokenize_words(text: Column, pattern: str = TOKEN) -> Column:
    """Lower-cased word tokens: runs outside white space, ASCII punctuation and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def split_white(text: Column) -> Column:
    """Tokens between runs of Unicode white space, empty tokens dropped."""
    parts = F.split(text, f"[{WHITE}]+", -1)
    return F.filter(parts, lambda t: t != "")


def clean_post_text(text: Column) -> Column:
    """Lower-case, blank handles, links and non-alphanumerics in one pass, squeeze spaces."""
    blanked = F.regexp_replace(F.lower(text), CLEAN, " ")
    return F.trim(F.regexp_replace(blanked, "[ \t]+", " "))


def mention_count(text: Column) -> Column:
    return count_matches(text, MENTION)


def hashtag_count(text: Column) -> Column:
    return count_matches(text, HASHTAG)


def punct_count(text: Column) -> Column:
    return count_matches(text, ASCII_PUNCT)


def without_rt(text: Column) -> Column:
    """Delete every upper-case ``RT``, also inside words."""
    return F.replace(text, F.lit("RT"), F.lit(""))


def alnum_count(text: Column) -> Column:
    """Word characters after removing ``RT``."""
    return count_matches(without_rt(text), WORD_CHAR)


def money_count(text: Column) -> Column:
    """Money amounts after removing ``RT``."""
    return count_matches(without_rt(text), MONEY)


def term_count(text: Column, pattern: str) -> Column:
    """Case-blind substring hits of ``pattern`` (an alternation of lower-case words)."""
    return count_matches(F.lower(text), pattern)
