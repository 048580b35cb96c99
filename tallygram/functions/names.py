"""Parsing, blocking keys and normalization for personal names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# The two blocking rules. A blocking key has the form <rule>_<value derived from the name>.
SURNAME_RULE = "s1"
PREFIX_RULE = "s2"
SURNAME_PREFIX_LENGTH = 3

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))

# Maps lowercase Latin letters to their unaccented base. Letters with a stroke have no Unicode decomposition.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
} | {"đ": "d", "ł": "l", "ø": "o"}


def trim_name(name: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters from a name."""
    return btrim(name, lit(_TRIM_CHARS))


def split_name(name: Column | str) -> Column:
    """Split a name on spaces, dropping empty parts."""
    return array_remove(split(name, " "), "")


def surname(name: Column | str) -> Column:
    """Return the last word of a trimmed name."""
    return substring_index(name, " ", -1)


def initial(name: Column | str) -> Column:
    """Return the first code point of a name."""
    return substring(name, 1, 1)


def initial_and_surname_prefix(name: Column | str) -> Column:
    """Return the initial followed by up to three leading code points of the surname."""
    return concat(initial(name), substring(surname(name), 1, SURNAME_PREFIX_LENGTH))


def surname_key(name: Column | str) -> Column:
    """Build a blocking key from the surname, e.g. ``s1_Costa``."""
    return concat(lit(f"{SURNAME_RULE}_"), surname(name))


def prefix_key(name: Column | str) -> Column:
    """Build a blocking key from the initial and surname prefix, e.g. ``s2_ACos``. Null if the surname is too short."""
    return when(
        length(surname(name)) >= SURNAME_PREFIX_LENGTH,
        concat(lit(f"{PREFIX_RULE}_"), initial_and_surname_prefix(name)),
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, remove digits, and collapse hyphens, periods and spaces into single spaces."""
    cleaned = translate(regexp_replace(name, "[0-9]", ""), "-.", "  ")
    return trim(regexp_replace(lower(cleaned), " +", " "))


def fold_name(name: Column | str) -> Column:
    """Apply the most aggressive normalization: lowercase, unaccented, letter-only words, without "Jr." or "Sr."."""
    without_marks = replace(
        regexp_replace(lower(name), r"\p{M}", ""), lit("ß"), lit("ss")
    )
    unaccented = translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return trim(
        regexp_replace(regexp_replace(unaccented, r"\b[js]r\b", ""), r"\P{L}+", " ")
    )


def name_suffix(name: Column | str) -> Column:
    """Extract the lowercase disambiguating suffix (a number, "jr" or "sr"), or an empty string if there is none."""
    return regexp_extract(lower(name), r" ([0-9]+|[js]r)\W*$", 1)
