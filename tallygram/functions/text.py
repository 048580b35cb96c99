"""Tokenization and word matching for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    lit,
    lower,
    regexp_extract_all,
    split,
    upper,
)

# Tokens are delimited by space, tab, LF, CR, form feed and these 14 punctuation marks: " ! ' ? ( ) - . : ; = , [ ]
TOKEN_PATTERN = r"""[^ \t\n\r\f"!'?()\-.:;=,\[\]]+"""

# Marker prepended to a line's tokens so that n-grams capture the start of the line.
LINE_START = "#"


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates. No stemming or accent folding is applied."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in order of first occurrence."""
    return array_distinct(tokens(text))


def words(text: Column | str) -> Column:
    """Split text on spaces into distinct uppercase words. Unlike tokens, words keep their punctuation."""
    return array_except(split(upper(text), " "), array(lit("")))


def has_word(text: Column | str, word: str, *, tokenized: bool = False) -> Column:
    """Check whether the text contains ``word`` as a whole word, ignoring case.

    By default only spaces delimit words, so ``the,`` does not match ``the``. With ``tokenized``, punctuation is
    also a delimiter.
    """
    if tokenized:
        return array_contains(tokens(text), lower(lit(word)))
    return array_contains(split(upper(text), " "), upper(lit(word)))


def split_lines(text: Column | str) -> Column:
    """Split text into lines on one or more CR or LF characters."""
    return split(text, r"[\r\n]+")
