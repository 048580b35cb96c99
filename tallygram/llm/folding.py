"""Normalize text so that obfuscated words match their plain spelling."""

from __future__ import annotations

import re
import unicodedata

# Maps Cyrillic and Greek letters to their Latin lookalikes.
HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХ", "abesijkmhopctyx")),
    **dict(zip("авеѕіјкмнорстухһԁԛԝӏ", "abesijkmhopctyxhdqwl")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
    **dict(zip("ıɡłøđ", "iglod")),
}

# Leetspeak digits and symbols. A "1" can also mean "l"; ``matches_phrase`` handles that case.
SUBSTITUTIONS = dict(zip("0134578@$", "oieastbas"))

_SUBSTITUTION_PATTERN = re.compile(r"[0-9@$]+")
_TO_LETTERS = str.maketrans(SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$", "  ")
_MAX_SYMBOL_RUN = 2


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(_normalize_character, unicodedata.normalize("NFKD", chr(code_point)))
        )
        return self[code_point]


def _normalize_character(character: str) -> str:
    """Fold case and homoglyphs, drop accents and invisible characters, and replace punctuation with a space."""
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return ""
    if character.isalnum() or character in SUBSTITUTIONS or category == "Mc":
        return HOMOGLYPHS.get(character) or HOMOGLYPHS.get(
            character.lower(), character.lower()
        )
    return " "


class TextNormalizer:
    """Normalizes case, accents, compatibility forms, homoglyphs and leetspeak."""

    def __init__(self) -> None:
        self._characters = _LazyTranslationTable()

    def words(self, text: str) -> list[str]:
        return _SUBSTITUTION_PATTERN.sub(
            _decode_leetspeak, text.translate(self._characters)
        ).split()


def _decode_leetspeak(found: re.Match[str]) -> str:
    """Decode digits and symbols only next to a letter, so 455 stays a number. Treat long symbol runs as decoration."""
    run, text = found[0], found.string
    in_word = (
        text[found.start() - 1 : found.start()].isalpha()
        or text[found.end() : found.end() + 1].isalpha()
    )
    is_decoration = run.count("@") + run.count("$") > _MAX_SYMBOL_RUN
    return run.translate(
        _TO_LETTERS if in_word and not is_decoration else _SYMBOLS_TO_SPACES
    )


def collapse_ambiguous_letters(normalized_text: str) -> str:
    """Replace "l" with "i" in normalized text, since a "1" can mean either."""
    return normalized_text.replace("l", "i")


def matches_phrase(found: str, phrase: str) -> bool:
    """Check whether ``found`` matches ``phrase``, allowing a "1" (decoded as "i") in place of any "l".

    Assumes the two are equal after ``collapse_ambiguous_letters``.
    """
    return all(
        expected == "l" for actual, expected in zip(found, phrase) if actual == "l"
    )
