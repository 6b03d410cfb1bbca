"""Tokenization helpers for review text."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, lit, lower, split


def tokenize(text: Column) -> Column:
    """Lowercase the text and split it on ASCII whitespace, dropping empty tokens.

    Punctuation stays attached, non-breaking spaces are not delimiters, and null yields no tokens.
    """
    return array_remove(split(lower(coalesce(text, lit(""))), r"\s"), "")


def remove_words(tokens: Column, words: Collection[str]) -> Column:
    """Filter ``words`` out of the tokens, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(list(words)))


def has_token(text: Column, word: str) -> Column:
    """Check whether ``tokenize(text)`` contains ``word``, without building the token array."""
    if not re.fullmatch(r"\S+", word, re.ASCII):
        raise ValueError(f"{word!r} is not a single token")
    word = word.lower()
    # ASCII case-insensitive matching avoids a lowercase copy of the text. It is exact unless a
    # letter in the word has a non-ASCII uppercase form, which includes 'k' (the Kelvin sign).
    if not word.isascii() or "k" in word:
        text = lower(text)
    escaped = re.escape(word)
    # Put the lookbehind last so it is only evaluated where the word has already matched.
    return coalesce(text.rlike(rf"(?i){escaped}(?!\S)(?<!\S{escaped})"), lit(False))
